"""Tests that BPE encoding matches tiktoken and that decoding is lossless."""

import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fuelcast.llm import bpe, queries
from fuelcast.llm.dataset import DOCUMENTS
from fuelcast.llm.pre_tokens import SPLIT_PATTERN, resolve_tokenizer_path
from tests.builders import make_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    make_df_with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(resolve_tokenizer_path(queries.ENCODING_RANKS))


def make_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(docs, ranks) -> None:
    encoded = docs.select("text", bpe.encode("text", ranks).alias("ids"))
    results = encoded.select(
        "text", bpe.unpack_ids("ids"), bpe.decode("ids", ranks)
    ).collect()
    encoding = make_tiktoken_encoding(ranks)
    assert len(results) == docs.count()
    for text, ids, decoded in results:
        assert ids == encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_handles_edge_case_rows(spark, ranks):
    assert_matches_tiktoken(
        make_df_with_conflicting_columns(spark, make_edge_case_rows()), ranks
    )


def test_handles_very_long_words(spark, ranks):
    rng = random.Random(0)
    words = [
        "b" + "a" * 30_001,
        " " * 5000 + "x",
        "-=" * 4000,
        "漢字" * 3000,
        "1234567890" * 900,
    ]
    words += [
        "".join(rng.choices(letters, k=20_000))
        for letters in ("ab", "etaoinshr", "!.?-")
    ]
    assert_matches_tiktoken(
        make_df(spark, DOCS_SCHEMA, enumerate(words)).coalesce(2), ranks
    )


def test_handles_shuffled_ranks_and_tokens_unreachable_by_merges(spark):
    rng = random.Random(1)
    subwords = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(40)}
    )
    rng.shuffle(subwords)
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *map(str.encode, subwords),
        b"xyz",
    ]
    texts = [
        "xyz",
        "xyzx",
        *("".join(rng.choices("aab", k=size)) for size in range(1, 400, 7)),
    ]
    synthetic_ranks = {token: rank for rank, token in enumerate(tokens)}
    assert_matches_tiktoken(
        make_df(spark, DOCS_SCHEMA, enumerate(texts)).coalesce(1), synthetic_ranks
    )


def test_word_cache_eviction_does_not_change_results(
    spark, ranks, configure, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    docs = make_df(
        spark, DOCS_SCHEMA, [(n, generate_text(n % 3, 50)) for n in range(8)]
    ).coalesce(1)
    assert_matches_tiktoken(docs, ranks)


@pytest.mark.parametrize("ids", [struct.pack("<I", 60_000), b"\x01\x02\x03"])
def test_decode_rejects_invalid_token_ids(spark, ranks, ids):
    with pytest.raises(PythonException, match="No token has the id 60000|four bytes"):
        spark.range(1).select(bpe.decode(F.lit(ids), ranks)).collect()


def test_handles_null_ids_and_empty_input(spark, ranks):
    assert rows_of(
        spark.range(1).select(bpe.decode(F.lit(None).cast("binary"), ranks))
    ) == [(b"",)]
    assert not rows_of(queries.encode_documents(make_df(spark, DOCS_SCHEMA, [])))


def test_sample_corpus_digests_match_tiktoken(spark, small_dataset, ranks):
    encoding = make_tiktoken_encoding(ranks)
    expected = []
    for doc_id, text in rows_of(DOCUMENTS.read(spark, small_dataset), "doc_id", "text"):
        ids = encoding.encode_ordinary(text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert rows_of(queries.bpe_round_trip(spark, small_dataset)) == expected
