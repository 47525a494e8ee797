"""Exact token counts for a corpus, without materializing per-document token ids."""

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelcast.llm.pre_tokens import pre_tokenize
from fuelcast.llm.texts import iter_text_batches, sanitize_text
from fuelcast.sources.scratch import materialize

COMMON_PRE_TOKEN_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_rows: int = 500_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, using a byte-level BPE `tokenizers` file.

    Each distinct pre-token in the corpus is tokenized once. The subword counts are then joined to
    each document's pre-token frequencies and summed. Up to `max_broadcast_rows` of the most
    frequent short pre-tokens, which are the join's hot keys, are broadcast; only the long tail is
    shuffled. The result does not depend on `max_broadcast_rows`.

    A special token in the text counts as one token, and none are added. Null or empty texts have
    zero tokens, and long texts are not truncated. Each input row produces one output row, including
    duplicates and rows with a null id; empty input produces empty output. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    specials = _get_special_tokens(json.loads(tokenizer_json))
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))

    vocabulary = materialize(
        texts.select("text")
        .mapInArrow(
            partial(_iter_vocabularies, specials), "pre_token string, uses bigint"
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .withColumn(
            "pieces", _count_subword_tokens(F.col("pre_token"), tokenizer_json)
        ),
        "piece-counts",
    )
    frequent_pre_tokens = _most_frequent_pre_tokens(
        vocabulary, max_broadcast_rows
    ).select("pre_token", "pieces")

    # Duplicate rows within a partition share these keys. They are aggregated, then exploded again.
    group_keys = ["doc_id", "n_bytes", "digest"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    frequencies = texts.select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.xxhash64("text", F.spark_partition_id()).alias("digest"),
        "text",
    ).mapInArrow(
        partial(_count_pre_tokens, specials),
        f"doc_id {id_type}, n_bytes bigint, digest bigint, pre_token string, frequency bigint",
    )

    def add_token_counts(df: DataFrame, subword_counts: DataFrame) -> DataFrame:
        """Add counts for pre-tokens in `subword_counts` to `n_tokens`, and null their `pre_token`."""
        n_tokens = F.col("n_tokens") + F.col("frequency") * F.coalesce(
            "pieces", F.lit(0)
        )
        is_unmatched = F.col("pieces").isNull()
        return df.join(subword_counts, "pre_token", "left").withColumns(
            {
                "n_tokens": n_tokens,
                "pre_token": F.when(is_unmatched, F.col("pre_token")),
            }
        )

    initial_counts = {
        "n_tokens": F.lit(0),
        "copies": F.col("pre_token").isNull().cast("int"),
    }
    sum_exprs = [
        F.sum(name).alias(name) for name in ("frequency", "n_tokens", "copies")
    ]
    partial_counts = add_token_counts(
        frequencies.withColumns(initial_counts), F.broadcast(frequent_pre_tokens)
    )
    partial_counts = materialize(
        partial_counts.groupBy(*group_keys, "pre_token").agg(*sum_exprs),
        "rare-pre-tokens",
    )
    is_rare = F.col("pre_token").isNotNull()
    rare_counts = add_token_counts(partial_counts.where(is_rare), vocabulary).select(
        *partial_counts.columns
    )
    totals = (
        partial_counts.where(~is_rare)
        .unionByName(rare_counts)
        .groupBy(*group_keys)
        .agg(*sum_exprs)
    )
    return totals.select(
        "doc_id",
        "n_bytes",
        F.expr("n_tokens div copies").alias("n_tokens"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    ).drop("copy")


def _most_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` most frequent short pre-tokens. A histogram cutoff avoids a global sort."""
    short_pre_tokens = vocabulary.where(
        F.octet_length("pre_token") <= COMMON_PRE_TOKEN_BYTES
    )
    frequency_bucket = F.floor(8 * F.log2("uses"))
    for bucket, count in sorted(
        short_pre_tokens.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return short_pre_tokens.where(frequency_bucket > bucket)
    return short_pre_tokens


def _get_special_tokens(tokenizer_config: dict) -> list[str]:
    """Validate that the tokenizer splits text like `pre_tokenize`, and return its special tokens."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    added_tokens = tokenizer_config["added_tokens"]
    if (
        tokenizer_config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only byte-level tokenizers with the GPT-2 split rule are supported"
        )
    return [token["content"] for token in added_tokens]


def _iter_vocabularies(
    specials: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_batches(batches):
        tokens = pre_tokenize(texts, specials)
        vocabulary = tokens.vocabulary.cast(pa.string())
        yield pa.record_batch(
            {"pre_token": vocabulary, "uses": np.bincount(tokens.codes)}
        )


def _count_pre_tokens(
    specials: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document and distinct pre-token, plus a null pre-token sentinel per document."""
    for batch, texts in iter_text_batches(batches):
        doc_keys = batch.drop_columns("text")
        tokens = pre_tokenize(texts, specials)
        text_indices, codes, counts = tokens.frequencies()
        yield _with_frequencies(
            doc_keys, pa.nulls(len(doc_keys)), np.zeros(len(doc_keys), np.int64)
        )
        yield _with_frequencies(
            doc_keys.take(text_indices), tokens.vocabulary.take(codes), counts
        )


def _with_frequencies(
    batch: pa.RecordBatch, tokens: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    with_tokens = batch.append_column("pre_token", tokens.cast(pa.string()))
    return with_tokens.append_column("frequency", pa.array(counts))


def _count_subword_tokens(pre_token: Column, tokenizer_json: str) -> Column:
    def count_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode, add_special_tokens=False)
        for batch in batches:
            yield pa.array(
                [len(encode(token)) for token in batch.to_pylist()], pa.int64()
            )

    return F.arrow_udf(count_subwords, "bigint")(pre_token)
