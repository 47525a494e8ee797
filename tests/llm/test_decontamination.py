"""Tests for greedy string tiling and benchmark contamination detection."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fuelcast.llm import bloom, decontamination, queries
from fuelcast.llm.dataset import BENCHMARK, DOCUMENTS
from fuelcast.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from fuelcast.llm.tiling import greedy_string_tiling
from fuelcast.sources.scratch import materialize
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    make_df_with_conflicting_columns,
)

BENCHMARK_SCHEMA = BENCHMARK.schema
ITEM_WORDS = [f"item{i}" for i in range(20)]


def brute_force_tiles(pattern, text, min_match) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def get_match_length(start: int, text_start: int) -> int:
        pairs = [*zip(pattern[start:], text[text_start:]), (None, None)]
        return next(size for size, (a, b) in enumerate(pairs) if a is None or a != b)

    while pattern and text:
        offset_pairs = product(range(len(pattern)), range(len(text)))
        start, text_start = max(
            offset_pairs, key=lambda offsets: get_match_length(*offsets)
        )
        if (size := get_match_length(start, text_start)) < min_match:
            break
        pattern[start : start + size] = text[text_start : text_start + size] = [
            None
        ] * size
        tiles.append((start, text_start, size))
    return tiles


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(-1, 1), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_detects_reordered_and_partial_passages(spark):
    def join_with_filler(*parts: list[str]) -> str:
        return " é filler. ".join(" ".join(part) for part in parts)

    docs = [
        (1, join_with_filler(ITEM_WORDS[15:], ITEM_WORDS[5:15], ITEM_WORDS[:5])),
        (2, join_with_filler(["x"], ITEM_WORDS[:10]).upper().replace(" ", ",\n")),
        (3, join_with_filler(ITEM_WORDS[:9], ITEM_WORDS[:9], ITEM_WORDS[:9])),
        (
            4,
            join_with_filler(
                *(ITEM_WORDS[start : start + 3] for start in range(0, 20, 3))
            ),
        ),
    ]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(7, " ".join(ITEM_WORDS))])
    first, second = (
        find_benchmark_matches(make_df(spark, DOCS_SCHEMA, docs), benchmark)
        .sort("doc_id")
        .collect()
    )
    assert (first[:3], second[:3]) == ((1, 7, 1.0), (2, 7, 0.5))
    matched_words = [
        docs[0][1].encode()[tile.start : tile.end].decode().split()
        for tile in first.tiles
    ]
    assert matched_words == [ITEM_WORDS[5:15], ITEM_WORDS[:5], ITEM_WORDS[15:]]


@pytest.mark.parametrize("filter_words", [1, bloom.MAX_WORDS])
def test_candidate_filtering_has_no_false_negatives(
    spark, at_scale, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rng = random.Random(0)
    docs, items = (
        [rng.choices("abc", k=size) for size in range(count)] for count in (40, 15)
    )
    expected = []
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        covered = sum(size for *_, size in brute_force_tiles(item, doc, 4))
        if covered and 2 * covered >= len(item):
            expected.append((doc_id, item_id, covered / len(item)))
    matches = find_benchmark_matches(
        make_df(spark, DOCS_SCHEMA, enumerate(map(" ".join, docs))),
        make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert len(expected) > 20
    assert_same_rows(rows_of(matches, "doc_id", "item_id", "coverage"), expected)


def test_handles_edge_case_rows(spark):
    passage = " ".join(ITEM_WORDS)
    contaminated = [
        (100, passage),
        (100, passage),
        (None, f"{generate_text(5, 50_000)} {passage}"),
    ]
    items = [(1, passage), (1, passage), (None, passage), (2, None), (3, ""), (4, "x")]
    docs = make_df_with_conflicting_columns(
        spark, [*make_edge_case_rows(), *contaminated]
    )
    benchmark = make_df_with_conflicting_columns(spark, items, BENCHMARK_SCHEMA)
    assert_same_rows(
        rows_of(build_contamination_report(docs, benchmark)),
        [
            *((i, False, 0, 0.0) for i, _ in make_edge_case_rows()),
            *((i, True, 2, 1.0) for i, _ in contaminated),
        ],
    )
    assert rows_of(drop_contaminated(docs, benchmark)) == rows_of(
        make_df_with_conflicting_columns(spark, make_edge_case_rows())
    )


def test_reads_documents_in_small_parquet_batches(spark, monkeypatch):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = {}

    def materialize_spy(df, purpose):
        batch_sizes[purpose] = int(spark.conf.get(conf_key))
        return materialize(df, purpose)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    rows = [(1, " ".join(ITEM_WORDS))]
    original_batch_size = spark.conf.get(conf_key)
    report = build_contamination_report(
        make_df(spark, DOCS_SCHEMA, rows), make_df(spark, BENCHMARK_SCHEMA, rows)
    )
    assert rows_of(report) == [(1, True, 1, 1.0)]
    assert batch_sizes["excerpts"] <= 128
    assert spark.conf.get(conf_key) == original_batch_size


def test_handles_empty_inputs(spark):
    rows = [(1, " ".join(ITEM_WORDS))]
    reports = [
        rows_of(
            build_contamination_report(
                make_df(spark, DOCS_SCHEMA, docs),
                make_df(spark, BENCHMARK_SCHEMA, items),
            )
        )
        for docs, items in ((rows, []), ([], rows))
    ]
    assert reports == [[(1, False, 0, 0.0)], []]


def test_flags_contaminated_documents_in_sample_corpus(spark, medium_dataset):
    def extract_ngrams(text: str, size: int) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(size))))

    items = [text for (text,) in rows_of(BENCHMARK.read(spark, medium_dataset), "text")]
    item_ngrams = set().union(*(extract_ngrams(item, 6) for item in items))
    docs = rows_of(DOCUMENTS.read(spark, medium_dataset), "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    overlapping_ids = {
        doc_id for doc_id, text in docs if extract_ngrams(text, 6) & item_ngrams
    }
    report = queries.benchmark_contamination(spark, medium_dataset)
    assert (
        verbatim_ids
        and verbatim_ids
        <= {row[0] for row in rows_of(report) if row[1]}
        <= overlapping_ids
    )
