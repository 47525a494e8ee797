"""Queries that run each corpus operator on a corpus directory with its production settings.

Each query takes `(spark, data_dir)`; see `dataset` for the directory layout. Vocabulary files are
read from the directory given by the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm import bpe
from fuelcast.llm.chat import format_conversations
from fuelcast.llm.dataset import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    fold,
    is_held_out,
    training_labels,
)
from fuelcast.llm.decontamination import build_contamination_report
from fuelcast.llm.expressions import evaluate_once
from fuelcast.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from fuelcast.llm.language import train_language_filters
from fuelcast.llm.pre_tokens import resolve_tokenizer_path
from fuelcast.llm.quality_classifier import (
    extract_quality_features,
    train_quality_model,
)
from fuelcast.llm.quality_rules import DEFAULT_RULES
from fuelcast.llm.sharding import assign_shards, build_uniform_tree, locate_shard
from fuelcast.llm.texts import use_small_batches
from fuelcast.llm.token_counts import count_tokens
from fuelcast.llm.toxicity import THRESHOLD, train_toxicity_model
from fuelcast.operators.joins import join_lookup
from fuelcast.sources.scratch import materialize

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 8


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents is held out from training."""
    docs = _read_documents(spark, data_dir)
    filters = train_language_filters(docs.where(fold(3) != 1))
    predicted = docs.select("doc_id", filters.predict("text").alias("best"))
    held_out = fold(3).eqNullSafe(1).alias("held_out")
    return predicted.select(
        "doc_id", held_out, F.col("best.lang").alias("lang_pred"), "best.score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item."""
    return build_contamination_report(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without negative labels."""
    docs = _read_documents(spark, data_dir)
    web_features = materialize(
        docs.select("doc_id", extract_quality_features("text").alias("features")),
        "features",
    )
    positive_ids = (
        training_labels(spark, data_dir)
        .where("quality = 1")
        .select("doc_id")
        .distinct()
    )
    trusted_features = materialize(
        join_lookup(web_features, positive_ids, ["doc_id"], "left_semi"),
        "trusted-features",
    )
    model = train_quality_model(trusted_features, web_features)
    return _to_predictions(
        web_features.withColumn("score", model.score("features")), QUALITY_THRESHOLD
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word metrics, removed line counts and whether it passes the rules."""
    docs = _read_documents(spark, data_dir)
    assessed = docs.select(
        "doc_id", evaluate_once(DEFAULT_RULES.assess("text")).alias("result")
    )
    report = assessed.select("doc_id", "result.*").drop("clean_text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return report.select(
        *leading_cols, *(name for name in report.columns if name not in leading_cols)
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans of the assistant's turns."""
    return format_conversations(CONVERSATIONS.read(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, and report their shard after adding a ninth in a new region."""
    utf8 = F.coalesce("text", F.lit("")).cast("binary")
    manifest = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(utf8).cast("bigint") + 1).alias("size"),
        F.crc32(utf8).alias("text_crc32"),
    )
    return assign_shards(manifest, build_uniform_tree(NUM_SHARDS)).select(
        *manifest.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        locate_shard("doc_id", build_uniform_tree(NUM_SHARDS + 1))["shard"].alias(
            "grown_shard"
        ),
        "region",
        "rack",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(docs, training_labels(spark, data_dir))
    return _to_predictions(docs.withColumn("score", model.score("text")), THRESHOLD)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return encode_documents(_read_documents(spark, data_dir)).drop("token_ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(width=4, percent=85)
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each row as packed `token_ids`, with a token count and digests to verify the round trip."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    return docs.select(
        "doc_id", bpe.encode_and_decode("text", ranks).alias("coded")
    ).select(
        "doc_id",
        F.expr("length(coded.token_ids) div 4").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.token_ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return DOCUMENTS.read(spark, data_dir)


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
