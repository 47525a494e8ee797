"""Tests that token counts match the reference tokenizer's encoding lengths."""

import pytest
from tokenizers import Tokenizer

from fuelcast.llm import queries
from fuelcast.llm.dataset import DOCUMENTS
from fuelcast.llm.pre_tokens import resolve_tokenizer_path
from fuelcast.llm.token_counts import count_tokens
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    make_df_with_conflicting_columns,
)


@pytest.fixture
def path() -> str:
    return resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


def reference_token_counts(rows, tokenizer_path) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    ]


@pytest.mark.parametrize("common_size, partitions", [(0, 3), (50, 1), (100_000, 3)])
def test_edge_case_counts_match_reference_regardless_of_broadcast_size(
    spark, path, common_size, partitions
):
    docs = make_df_with_conflicting_columns(spark, make_edge_case_rows()).coalesce(
        partitions
    )
    counts = count_tokens(docs, path, common_size)
    assert_same_rows(
        rows_of(counts), reference_token_counts(make_edge_case_rows(), path)
    )


def test_empty_input_returns_no_rows(spark, path):
    assert not rows_of(count_tokens(make_df(spark, DOCS_SCHEMA, []), path))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_df(spark, DOCS_SCHEMA, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_sample_corpus_counts_match_reference(spark, small_dataset, path):
    docs = rows_of(DOCUMENTS.read(spark, small_dataset), "doc_id", "text")
    counts = queries.token_counts(spark, small_dataset)
    assert [dtype for _, dtype in counts.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert rows_of(counts) == [
        (*row, row[2] > 1024) for row in reference_token_counts(docs, path)
    ]
