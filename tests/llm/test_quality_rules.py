"""Tests for line filters, document-level quality checks, and word metrics against reference SQL."""

import random

from pyspark.sql import functions as F

from fuelcast.llm import queries
from fuelcast.llm.dataset import DOCUMENTS, LABELS
from fuelcast.llm.quality_rules import DEFAULT_RULES, clean_documents
from fuelcast.llm.queries_sql import WORD_METRICS_SQL
from tests.builders import make_df, write_rows
from tests.comparing import assert_matches_sql, rows_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_no_python,
    connect_documents_db,
    make_edge_case_rows,
    generate_text,
    make_df_with_conflicting_columns,
)


def assert_measures_match_sql(spark, data_dir: str) -> None:
    report = queries.quality_rule_report(spark, data_dir)
    metrics_df = report.select(*report.columns[:7])
    assert_matches_sql(metrics_df, WORD_METRICS_SQL, connect_documents_db(data_dir))
    assert_no_python(report)


def collect_quality_results(spark, *texts):
    results = make_df(spark, DOCS_SCHEMA, enumerate(texts)).select(
        "doc_id", DEFAULT_RULES.assess("text")
    )
    return [result for _, result in sorted(results.collect())]


def test_word_metrics_match_sql_on_sample_corpus(spark, small_dataset):
    assert_measures_match_sql(spark, small_dataset)


def test_word_metrics_match_sql_on_edge_cases_and_repetitive_text(spark, tmp_path):
    rng = random.Random(0)
    repetitive_rows = [
        (size, "".join(rng.choice("aab") + rng.choice(" \n\t") for _ in range(size)))
        for size in range(80)
    ]
    write_rows(
        DOCUMENTS.path(str(tmp_path)),
        DOCS_SCHEMA,
        [*make_edge_case_rows(), *repetitive_rows, (1, "a\n" * 50_000)],
    )
    assert_measures_match_sql(spark, str(tmp_path))


def test_each_rule_removes_matching_lines(spark):
    valid_lines = [
        generate_text(1, 150),
        "",
        "She said “yes.”",
        "これは文です。",
        "A sentence. And a cut one",
    ]
    invalid_lines_by_rule = {
        "navigation": ["Home | News | About us.", "Skip to content", " Read more... "],
        "boilerplate": [
            "Copyright 2020. All Rights Reserved.",
            "This site uses cookies.",
        ],
        "punctuation": [
            "A heading of v1.2",
            "BUY!! NOW!! CHEAP!!",
            "so### very*** odd.",
        ],
    }
    [result] = collect_quality_results(
        spark,
        "\n".join(
            [valid_lines[0], *sum(invalid_lines_by_rule.values(), []), *valid_lines[1:]]
        ),
    )
    assert result.kept and result.clean_text == "\n".join(valid_lines)
    assert [result[f"n_{rule}_lines"] for rule in invalid_lines_by_rule] == [3, 2, 3]


def test_quality_thresholds_are_inclusive(spark):
    line = generate_text(1, 200).replace("\n", " ")[:699] + "."
    texts = (
        f"{line}\n{'x' * 300}",
        f"{line}\n{'x' * 301}",
        generate_text(1, 20),
        generate_text(1, 19),
    )
    assert [
        (result.base_failed, result.kept)
        for result in collect_quality_results(spark, *texts)
    ] == [
        (False, True),
        (False, False),
        (False, True),
        (True, False),
    ]


def test_cleaning_preserves_other_columns_and_duplicate_rows(spark):
    expected_rows = [
        (i, text)
        for i, text in make_edge_case_rows()
        if len((text or "").split()) >= 20
    ]
    docs = make_df_with_conflicting_columns(spark, make_edge_case_rows()).withColumn(
        "text", F.concat("text", F.lit("\nHome"))
    )
    assert rows_of(clean_documents(docs)) == rows_of(
        make_df_with_conflicting_columns(spark, expected_rows)
    )
    assert not rows_of(clean_documents(make_df(spark, DOCS_SCHEMA, [])))


def test_quality_filter_agrees_with_labels(spark, medium_dataset):
    report = queries.quality_rule_report(spark, medium_dataset).where("n_words >= 20")
    labelled_df = report.join(LABELS.read(spark, medium_dataset), "doc_id")
    pass_rate = F.avg(F.col("kept").cast("int"))
    [(_, low_quality_rate), (_, high_quality_rate)] = rows_of(
        labelled_df.groupBy("quality").agg(pass_rate)
    )
    assert low_quality_rate < 0.05 and high_quality_rate > 0.98
