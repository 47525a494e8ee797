"""Detect benchmark items in a corpus, even when their passages are reordered or interrupted.

Words are runs of letters and digits, compared case-insensitively by 64-bit hash. A seed is an
n-gram of `min_match` words. The corpus is scanned once, and each document is reduced to the spans
whose seeds may occur in the benchmark. Those seeds are joined to the items' seeds, and every
candidate pair that could reach the threshold is verified by greedy string tiling. The search
shuffles no text.

In all functions here, null or empty documents are clean, long documents are searched in full, and
duplicate rows and rows with a null id are evaluated like any other. An item that is null or has
fewer than `min_match` words matches nothing, and items are deduplicated. With an empty benchmark
every document is clean; an empty corpus returns no rows. Only the id and text columns are read.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.bloom import BloomFilter, build_bloom_filter, split_by_bloom_filter
from fuelcast.llm.expressions import text_digest, document_key
from fuelcast.llm.texts import (
    DIGIT,
    LETTER,
    MARK,
    TextBuffer,
    Tokens,
    hash_strings,
    group_into_lists,
    map_texts,
    window_hashes,
)
from fuelcast.llm.tiling import greedy_string_tiling
from fuelcast.operators.joins import join_lookup
from fuelcast.session import overridden
from fuelcast.sources.scratch import materialize

_ITEM = "struct<item_words: array<bigint>, seeds: array<bigint>>"
_EXCERPT = (
    "words array<bigint>, starts array<int>, ends array<int>, seeds array<bigint>"
)
_TILES = "array<struct<pattern_start: int, text_start: int, length: int>>"
_READER_ROWS_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
# Spark decodes 4,096 rows per batch regardless of their size, which is too many for full documents.
_READER_ROWS = 128


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds: tiles of at least `min_match` words must cover `min_percent` of an item."""

    min_match: int = 4
    min_percent: int = 50


DEFAULT_TILING = TilingConfig()


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: TilingConfig = DEFAULT_TILING
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for each matching document-item pair.

    Each tile holds its `start` and `end` byte offsets in the document, the index of its first word
    in the item (`item_word`), and its length (`n_words`).
    """
    _, matches_df = _find_excerpts_and_matches(docs_df, benchmark_df, config)
    return matches_df.select("doc_id", "item_id", "coverage", "tiles")


def build_contamination_report(
    docs_df: DataFrame, benchmark_df: DataFrame, config: TilingConfig = DEFAULT_TILING
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` matched and max `coverage` (or 0) for each row."""
    excerpts_df, matches_df = _find_excerpts_and_matches(docs_df, benchmark_df, config)
    stats_df = matches_df.groupBy("row").agg(
        F.count("*").alias("n"), F.max("coverage").alias("best")
    )
    return excerpts_df.join(stats_df, "row", "left").select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        F.coalesce("best", F.lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: TilingConfig = DEFAULT_TILING
) -> DataFrame:
    """Return the rows that match no benchmark item, with all columns unchanged."""
    _, matches_df = _find_excerpts_and_matches(docs_df, benchmark_df, config)
    keyed_df = docs_df.select(F.struct("*").alias("original"), _key().alias("key"))
    contaminated_df = materialize(matches_df.select("key").distinct(), "contaminated")
    candidates_df, clean_df = split_by_bloom_filter(keyed_df, contaminated_df, "key")
    return clean_df.unionByName(
        candidates_df.join(contaminated_df, "key", "left_anti")
    ).select("original.*")


def _find_excerpts_and_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: TilingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document excerpts and the benchmark matches, with `row` as their join key."""
    width = config.min_match
    parsed = map_texts(
        lambda batches: (_encode_benchmark_items(texts, width) for texts in batches),
        "text",
        _ITEM,
    )
    items_df = materialize(
        benchmark_df.select("item_id", "text")
        .distinct()
        .select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            parsed.alias("parsed"),
        )
        .select("item", "item_id", "parsed.*"),
        "benchmark-items",
    )
    required_overlap = (F.size("item_words") * config.min_percent).alias("needed")
    seeds_df = items_df.select(
        "item", required_overlap, F.explode("seeds").alias("seed")
    )
    seeds_df = materialize(
        seeds_df.groupBy("seed", "item", "needed").count(), "benchmark-seeds"
    )

    bloom_filter = build_bloom_filter(seeds_df, "seed")
    excerpt = map_texts(
        lambda batches: (
            _extract_excerpts(texts, width, bloom_filter) for texts in batches
        ),
        "text",
        _EXCERPT,
    )
    excerpts_df = docs_df.select(
        "doc_id", _key().alias("key"), excerpt.alias("excerpt")
    ).select(F.monotonically_increasing_id().alias("row"), "doc_id", "key", "excerpt.*")
    batch_size = min(
        _READER_ROWS, int(docs_df.sparkSession.conf.get(_READER_ROWS_SETTING))
    )
    with overridden(docs_df.sparkSession, _READER_ROWS_SETTING, batch_size):
        excerpts_df = materialize(excerpts_df, "excerpts")

    # Prune candidates: tiles cannot cover more words than the excerpt or the shared seeds contain.
    max_overlap = 100 * F.size("words").cast("bigint")
    doc_seeds_df = excerpts_df.select(
        "row", max_overlap.alias("offered"), F.explode("seeds").alias("seed")
    )
    candidates_df = (
        join_lookup(doc_seeds_df, seeds_df, ["seed"])
        .where(F.col("offered") >= F.col("needed"))
        .groupBy("row", "item", "needed")
        .agg(F.sum("count").alias("shared_seeds"))
        .where(100 * width * F.col("shared_seeds") >= F.col("needed"))
    )
    pairs_df = join_lookup(candidates_df, items_df.drop("seeds"), ["item"]).join(
        excerpts_df, "row"
    )
    tiled_df = pairs_df.withColumn("found", _compute_tiles(width)).select(
        "row",
        "doc_id",
        "key",
        "item_id",
        "needed",
        F.size("item_words").alias("item_size"),
        F.transform("found", _to_byte_offsets).alias("tiles"),
    )
    num_covered = F.aggregate(
        "tiles.n_words", F.lit(0), lambda acc, length: acc + length
    )
    matches_df = materialize(tiled_df, "tiles").where(
        100 * num_covered >= F.col("needed")
    )
    return excerpts_df, matches_df.withColumn(
        "coverage", num_covered / F.col("item_size")
    )


def _key() -> Column:
    return document_key(F.col("doc_id"), text_digest(F.col("text")))


def _compute_tiles(min_match: int) -> Column:
    def tile_batch(items: pa.Array, excerpts: pa.Array) -> pa.Array:
        pairs = zip(items, excerpts)
        fields = [
            (name, pa.int32()) for name in ("pattern_start", "text_start", "length")
        ]
        tiles = [
            greedy_string_tiling(item.as_py(), words.as_py(), min_match)
            for item, words in pairs
        ]
        return pa.array(tiles, pa.list_(pa.struct(fields)))

    return F.arrow_udf(tile_batch, _TILES)("item_words", "words")


def _to_byte_offsets(tile: Column) -> Column:
    return F.struct(
        F.get("starts", tile["text_start"]).alias("start"),
        F.get("ends", tile["text_start"] + tile["length"] - 1).alias("end"),
        tile["pattern_start"].alias("item_word"),
        tile["length"].alias("n_words"),
    )


def _hash_words_and_seeds(
    texts: TextBuffer, width: int
) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize the texts and return the words, word hashes, seed start indices and seed hashes."""
    words = texts.runs(texts.is_kind(LETTER | MARK | DIGIT))
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    seed_starts, seeds = window_hashes(hashes, words.text_of, width)
    return words, hashes.view(np.int64), seed_starts, seeds.view(np.int64)


def _encode_benchmark_items(texts: TextBuffer, width: int) -> pa.StructArray:
    words, hashes, seed_starts, seeds = _hash_words_and_seeds(texts, width)
    list_arrays = [
        group_into_lists(hashes, words.text_of, len(texts)),
        group_into_lists(seeds, words.text_of[seed_starts], len(texts)),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["item_words", "seeds"])


def _extract_excerpts(
    texts: TextBuffer, width: int, bloom_filter: BloomFilter
) -> pa.StructArray:
    """Return each text's seeds that pass the Bloom filter, and the words they cover.

    A 0 hash separates non-contiguous spans of covered words.
    """
    words, hashes, seed_starts, seeds = _hash_words_and_seeds(texts, width)
    is_candidate = bloom_filter.may_contain(seeds)
    seed_starts = seed_starts[is_candidate]
    seeds = seeds[is_candidate]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(width):
        is_covered[seed_starts + shift] = True
    in_excerpt = is_covered.copy()
    in_excerpt[1:] |= is_covered[:-1] & (words.text_of[1:] == words.text_of[:-1])

    word_indices = np.flatnonzero(in_excerpt)
    text_indices = words.text_of[word_indices]
    columns = [np.where(is_covered[word_indices], hashes[word_indices], 0)]
    for byte_offsets in (words.starts, words.ends):
        columns.append(
            (byte_offsets[word_indices] - texts.offsets[text_indices]).astype(np.int32)
        )
    seed_text_indices, seeds = np.unique([words.text_of[seed_starts], seeds], axis=1)
    list_arrays = [
        group_into_lists(column, text_indices, len(texts)) for column in columns
    ]
    list_arrays.append(group_into_lists(seeds, seed_text_indices, len(texts)))
    return pa.StructArray.from_arrays(list_arrays, ["words", "starts", "ends", "seeds"])
