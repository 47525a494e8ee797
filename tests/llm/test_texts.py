"""Tests that word splitting and pre-tokenization match reference regular expressions."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fuelcast.llm import bloom
from fuelcast.llm.expressions import start_offsets
from fuelcast.llm.pre_tokens import SPLIT_PATTERN, pre_tokenize
from fuelcast.llm.sampling import bounded_sample
from fuelcast.llm.texts import (
    LETTER,
    SLICE_BYTES,
    TextBuffer,
    Tokens,
    map_texts,
    slice_by_bytes,
    use_small_batches,
)
from tests.comparing import rows_of

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\u00a0\u2003\x85\x1c'stredvlmA1٣.é😀\u0301", max_size=12
)
BATCH_STRATEGY = st.lists(
    st.none() | EDGE_CASE_TEXT_STRATEGY | st.text(max_size=8), max_size=5
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


def to_token_strings(tokens: Tokens) -> list[list[str]]:
    strings = tokens.vocabulary.take(tokens.codes).to_pylist()
    return [strings[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]


@HYPOTHESIS_SETTINGS
@given(BATCH_STRATEGY)
def test_pre_tokenize_matches_split_pattern(batch):
    texts = TextBuffer(pa.array(["skipped", *batch], pa.string())[1:])
    assert to_token_strings(pre_tokenize(texts)) == [
        regex.findall(SPLIT_PATTERN, t or "") for t in batch
    ]


@HYPOTHESIS_SETTINGS
@given(BATCH_STRATEGY)
def test_runs_and_counts_respect_text_boundaries(batch):
    texts = TextBuffer(pa.array(batch, pa.string()))
    words_per_text = [regex.findall(r"\p{L}+", text or "") for text in batch]
    assert to_token_strings(texts.runs(texts.is_kind(LETTER))) == words_per_text
    assert texts.count(texts.is_kind(LETTER)).tolist() == [
        len("".join(words)) for words in words_per_text
    ]


def test_slice_by_bytes_limits_size_without_splitting_texts():
    values = pa.array(["aa", "bb", None, "c" * 9, "d", "e"])
    assert list(slice_by_bytes(values, limit=4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_small_batches_fit_in_one_slice(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    session = spark.newSession()
    use_small_batches(session)
    text = F.lpad(F.col("id").cast("string"), 4000, "x")
    batch_sizes_df = session.range(0, 3000, 1, 1).select(
        F.arrow_udf(get_batch_bytes, "bigint")(text)
    )
    assert SLICE_BYTES / 2 < rows_of(batch_sizes_df)[-1][0] <= SLICE_BYTES


def test_replaces_invalid_utf8(spark):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    decoded_text = map_texts(
        lambda buffers: (buffer.array.cast("string") for buffer in buffers),
        "text",
        "string",
    )
    assert rows_of(invalid_df.select(decoded_text)) == [("a\ufffdb",)]


def test_offsets_accumulate_across_blocks(spark):
    [(offsets,)] = rows_of(
        spark.range(1).select(start_offsets(F.sequence(F.lit(1), F.lit(600))))
    )
    assert offsets == [n * (n + 1) // 2 for n in range(600)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        rows_of(
            bounded_sample(spark.range(0, 5000, 1, num_partitions), F.col("id"), 200)
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and 150 < len(single_partition_sample) <= 200
    )


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 64)
    candidate_rows, unmatched_rows = map(
        rows_of, bloom.split_by_bloom_filter(spark.range(5000), spark.range(500), "id")
    )
    assert sorted(candidate_rows + unmatched_rows) == rows_of(spark.range(5000))
    assert (
        candidate_rows[:500] == rows_of(spark.range(500))
        and 500 < len(candidate_rows) < 1000
    )
