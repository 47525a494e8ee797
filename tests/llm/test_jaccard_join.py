"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fuelcast.llm import prefix_filter, queries
from fuelcast.llm.jaccard_join import (
    SimilarityConfig,
    group_exact_duplicates,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from fuelcast.llm.queries_sql import SHINGLE_COMPONENTS_SQL
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    connect_documents_db,
    make_edge_case_rows,
    generate_text,
    make_df_with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(rows, config) -> list[tuple]:
    shingle_sets = [shingles(text, config.width) for _, text in rows]
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= config.percent * len(a | b)
    ]


def brute_force_clusters(rows, config) -> list[tuple]:
    clusters = [{index} for index in range(len(rows))]
    for i, j, _ in brute_force_similar_pairs(rows, config):
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged
    cluster_doc_ids = [
        {rows[member][0] for member in cluster} - {None} for cluster in clusters
    ]
    return [
        (
            doc_id,
            len(shingles(text, config.width)),
            min(non_null_ids, default=None),
            len(cluster),
        )
        for (doc_id, text), non_null_ids, cluster in zip(
            rows, cluster_doc_ids, clusters
        )
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate distinct texts by mutating a few base texts, so many pairs are near the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [rng.choices(vocabulary, k=size) for size in (1, 3, 6, 12, 25, 50, 90)]
    for _ in range(350):
        words = list(rng.choice(texts))
        position = rng.choice([len(words), rng.randint(0, len(words))])
        words[position : position + rng.randint(0, 2)] = rng.choices(
            vocabulary, k=rng.randint(0, 2)
        )
        texts.append(words)
    return list(enumerate(sorted({" ".join(words) for words in texts})))


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 50), (1, 100)])
def test_finds_all_similar_pairs(spark, width, percent):
    rows = generate_near_duplicates(width)
    config = SimilarityConfig(width, percent)
    expected = brute_force_similar_pairs(rows, config)
    assert expected
    assert_same_rows(
        rows_of(find_similar_pairs(make_df(spark, DOCS_SCHEMA, rows), config)), expected
    )


def test_exact_duplicates_are_paired_through_their_representative(spark):
    text = generate_text(1, 104)
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(4, text), (2, text), (None, text), (3, f"{text} x"), (7, None)],
    )
    assert rows_of(find_similar_pairs(docs)) == [(2, 3, 100 / 101)]
    assert rows_of(group_exact_duplicates(docs)) == [
        (None, 2),
        (2, 2),
        (3, 3),
        (4, 2),
        (7, 7),
    ]


def test_clusters_match_brute_force_with_large_input_plans(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "BLOCK", 2)
    rows = generate_near_duplicates(7)
    config = SimilarityConfig(4, 85)
    clusters = cluster_near_duplicates(make_df(spark, DOCS_SCHEMA, rows), config)
    assert_same_rows(rows_of(clusters), brute_force_clusters(rows, config))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(23)]
    rows = [
        *make_edge_case_rows(),
        *((200 + size, " ".join(words[:size])) for size in (23, 20, 17)),
        *enumerate(
            ["ONE two", "one\t\ntwo ", "two one", "É", "é", "a\u00a0b", "a b"],
            start=300,
        ),
        (400, generate_text(2, 40).upper()),
    ]
    clusters = cluster_near_duplicates(
        make_df_with_conflicting_columns(spark, rows), SimilarityConfig(4, 85)
    )
    assert_same_rows(
        rows_of(clusters), brute_force_clusters(rows, SimilarityConfig(4, 85))
    )
    assert {(223, 20, 220, 2), (217, 14, 217, 1)} <= set(rows_of(clusters))


def test_deduplication_keeps_one_row_per_cluster(spark):
    base = generate_text(1, 100)
    expected = [
        (3, f"{base} end"),
        (3, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (8, None),
        *[(9, " ")] * 2,
    ]
    duplicates = [(5, base), (6, base), (None, base), *expected[:3]]
    result = drop_near_duplicates(
        make_df_with_conflicting_columns(spark, expected + duplicates)
    )
    assert rows_of(result) == rows_of(make_df_with_conflicting_columns(spark, expected))


def test_candidate_count_is_linear_for_large_cluster(spark, monkeypatch):
    candidate_counts = []

    def track_candidate_counts(generate_candidates):
        def wrapper(*args):
            candidate_counts.append(generate_candidates(*args).count())
            return generate_candidates(*args)

        return wrapper

    for name in ("hub_candidates", "cross_group_candidates"):
        monkeypatch.setattr(
            prefix_filter, name, track_candidate_counts(getattr(prefix_filter, name))
        )
    text = F.concat_ws(" ", F.lit(generate_text(1, 100)), "id").alias("text")
    clusters = cluster_near_duplicates(
        spark.range(2000).select(F.col("id").alias("doc_id"), text)
    )
    assert set(rows_of(clusters, "component_id", "component_size")) == {(0, 2000)}
    assert sum(candidate_counts) <= 2 * 2000


def test_prefix_is_extended_only_while_cost_is_low(spark):
    frequencies = [[9] * 20, [9] * 5 + [10] + [9000] * 14, [9] * 5 + [9000] * 15]
    shingle_sets = [
        (node, 20, list(range(20)), counts) for node, counts in enumerate(frequencies)
    ]
    schema = (
        "node bigint, size bigint, shingles array<bigint>, frequencies array<bigint>"
    )
    prefixes = prefix_filter.with_prefix(
        make_df(spark, schema, shingle_sets), percent=80
    )
    assert rows_of(prefixes, "node", "matches") == [(0, 3), (1, 2), (2, 1)]
    assert set(rows_of(prefixes, F.size("prefix"))) == {(7,)}


def test_handles_empty_input(spark):
    assert not rows_of(drop_near_duplicates(make_df(spark, DOCS_SCHEMA, [])))


def test_sample_corpus_components_match_reference_sql(spark, medium_dataset):
    components = queries.similar_documents(spark, medium_dataset)
    assert_matches_sql(
        components, SHINGLE_COMPONENTS_SQL, connect_documents_db(medium_dataset)
    )
