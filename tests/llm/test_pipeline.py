"""Tests that each corpus pipeline stage removes the expected documents. All texts are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from fuelcast.llm.dataset import BENCHMARK, DOCUMENTS, LABELS, TABLES
from fuelcast.sources.scratch import materialize
from tests.builders import write_rows
from tests.comparing import rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    make_df_with_conflicting_columns,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = str(tmp_path)
    benchmark_item = generate_text(900, 30)
    texts = {
        n: generate_text(n, 80) + " You idiot, you moron." * (n % 2) for n in range(60)
    }
    texts |= {
        60: None,
        61: "",
        62: generate_text(62, 80).replace(" ", " | "),
        63: f"{texts[0]}\nThis site uses cookies.",
        64: f"{texts[2]} One more.",
        65: f"{generate_text(65, 80)} {benchmark_item}",
        66: f"Skip to content\n{generate_text(66, 30_000)}",
        None: generate_text(67, 80),
    }
    write_rows(LABELS.path(data_dir), LABELS.schema, [(n, 1, n % 2) for n in range(60)])
    write_rows(BENCHMARK.path(data_dir), BENCHMARK.schema, [(1, benchmark_item)])
    docs = make_df_with_conflicting_columns(
        spark, [*texts.items(), (4, texts[4])], DOCUMENTS.schema
    )

    input_dtypes = docs.dtypes
    removed_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        last_input = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        removed_ids = last_input.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_ids_by_stage.append([doc_id for (doc_id,) in rows_of(removed_ids)])
    assert removed_ids_by_stage == [
        list(range(1, 60, 2)),
        [60, 61, 62],
        [4, 63, 64],
        [65],
        [],
    ]
    cleaned = rows_of(
        last_input.where("doc_id = 66"), "text", "n_chars", *CONFLICTING_COLUMNS
    )
    assert cleaned == [
        (
            generate_text(66, 30_000),
            len(generate_text(66, 30_000)),
            *CONFLICTING_COLUMNS,
        )
    ]
    assert rows_of(docs, "decoded_sha256") == rows_of(last_input, F.sha2("text", 256))


def test_handles_empty_inputs(spark, tmp_path):
    for table in TABLES:
        write_rows(table.path(str(tmp_path)), table.schema, [])
    assert not rows_of(corpus_pipeline.run(spark, str(tmp_path)))
