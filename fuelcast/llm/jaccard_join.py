"""Exact Jaccard similarity self-join of documents, based on word shingles.

Texts are tokenized on ASCII whitespace and ASCII-lowercased. Each document is represented as a set
of 64-bit shingle hashes; a text shorter than the shingle width yields one shingle of all its words.

1. Prune documents with too many corpus-unique shingles to reach the threshold. Counting only one
   hash range is enough to rule out most documents, at a fraction of the cost.
2. Deduplicate the remaining texts and sort their shingles by ascending document frequency.
3. Generate candidate pairs with `prefix_filter` and verify them against the full shingle sets.

Throughout this module, null or blank texts never match, not even their exact duplicates. Texts are
never truncated, and the similarity threshold is inclusive. Rows with null or duplicate ids are
compared like any other. Only `doc_id` and `text` are used for matching, and empty input produces
empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.llm import prefix_filter
from fuelcast.llm.bloom import split_by_bloom_filter
from fuelcast.llm.expressions import text_digest, document_key
from fuelcast.llm.texts import (
    TextBuffer,
    lengths_to_offsets,
    extend_hashes,
    hash_strings,
    map_texts,
    window_hashes,
)
from fuelcast.operators.components import with_component
from fuelcast.operators.joins import join_lookup
from fuelcast.operators.ranking import top_rows_per_group
from fuelcast.sources.scratch import materialize, materialized_briefly

_WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, and the minimum Jaccard similarity for a match in `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100"
            )


DEFAULT_SIMILARITY = SimilarityConfig()


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` for every similar pair of distinct texts.

    Each text is identified by its representative id (see `group_exact_duplicates`). The output is
    quadratic in the size of a near-duplicate cluster; use `cluster_near_duplicates` to avoid that.
    """
    _, shingle_sets = _build_shingle_sets(docs, similarity)
    sorted_sets = _sort_shingles_by_frequency(shingle_sets, similarity.percent)
    singleton_groups = sorted_sets.withColumn("group", F.col("node"))
    candidates = prefix_filter.cross_group_candidates(
        singleton_groups, similarity.percent
    )
    pairs = _verify_candidates(candidates, sorted_sets, similarity.percent)
    ids = F.array_sort(F.array("set_a.doc_id", "set_b.doc_id"))
    return pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `representative_id`, the smallest id with identical text."""
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    digests = materialize(digests, "text-digests")
    representatives = digests.groupBy("digest").agg(
        F.min("doc_id").alias("representative_id")
    )
    return join_lookup(digests, representatives, ["digest"]).drop("digest")


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `component_size`.

    Each connected component of the similarity graph is identified by its minimum non-null `doc_id`.
    """
    return _with_representatives(docs, similarity).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. Break ties by content."""
    representatives = _with_representatives(docs, similarity).where(
        F.col("leader").isNull() | (F.col("leader") == _representative_sort_key())
    )
    keyed_docs = docs.select(
        F.struct("*").alias("original"),
        "doc_id",
        text_digest(F.col("text")).alias("digest"),
        F.btrim("text", F.lit(_WHITE_SPACE.decode())).alias("trimmed"),
    )
    has_word = F.coalesce(F.col("trimmed") != "", F.lit(False))
    non_blank_docs = keyed_docs.where(has_word).select("original", _key())
    unique_docs = top_rows_per_group(
        non_blank_docs, ["key"], [F.xxhash64(F.to_json("original"))], 1
    )
    deduplicated = unique_docs.join(representatives.select(_key()), "key", "left_semi")
    return deduplicated.select("original.*").union(
        keyed_docs.where(~has_word).select("original.*")
    )


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all rows with their component's representative (`leader`) and size (`members`).

    Both are null for pruned rows. Dense clusters are connected through hubs first. After that only
    cross-group pairs can change the components, so the exhaustive search skips all other pairs.
    """
    percent = similarity.percent
    set_sizes, shingle_sets = _build_shingle_sets(docs, similarity)
    sorted_sets = _sort_shingles_by_frequency(shingle_sets, percent)

    def merge_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
        merged = with_component(nodes, "group", edges).drop("group")
        return materialize(merged.withColumnRenamed("component", "group"), "groups")

    nodes = shingle_sets.select(
        "node", "doc_id", "digest", "copies", F.col("node").alias("group")
    )
    hub_edges = _verify_candidates(
        prefix_filter.hub_candidates(sorted_sets, percent), sorted_sets, percent
    )
    nodes = merge_groups(nodes, hub_edges)

    groups = nodes.select("node", "group")
    candidates = prefix_filter.cross_group_candidates(
        sorted_sets.join(groups, "node"), percent
    )
    edges = (
        _verify_candidates(candidates, sorted_sets, percent)
        .select("a", "b")
        .union(groups)
    )
    nodes = merge_groups(nodes, edges)

    representatives = nodes.groupBy("group").agg(
        F.min(_representative_sort_key()).alias("leader"),
        F.sum("copies").alias("members"),
    )
    assignments = join_lookup(
        nodes, materialize(representatives, "group-leaders"), ["group"]
    )
    assignments = materialize(
        assignments.select("digest", "leader", "members"), "text-leaders"
    )
    return join_lookup(set_sizes, assignments, ["digest"], "left")


def _key() -> Column:
    return document_key(F.col("doc_id"), F.col("digest")).alias("key")


def _representative_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row's set `size`, and the shingle sets of candidate texts with node ids."""
    texts = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), "text")
    # At most (100 - percent)% of a matching set is corpus-unique. Sample about 1.5x that fraction.
    sample_fraction = min(1.0, 0.015 * (100 - similarity.percent) + 0.01)
    sampled = texts.withColumn(
        "set", _compute_shingles("text", similarity.width, sample_fraction)
    ).select(F.monotonically_increasing_id().alias("row"), "doc_id", "digest", "set.*")
    with materialized_briefly(sampled, "shingle-slices") as samples:
        set_sizes = materialize(samples.select("doc_id", "digest", "size"), "set-sizes")
        candidates = materialize(
            _filter_candidate_texts(samples, similarity.percent), "hopeful-texts"
        )
    bloom_matches, _ = split_by_bloom_filter(
        texts.select("*", _key()), candidates, "key"
    )
    shingle_sets = (
        bloom_matches.join(candidates, "key")
        .drop("key")
        .distinct()
        .withColumn("set", _compute_shingles("text", similarity.width))
        .withColumn("node", F.monotonically_increasing_id())
        .select("node", "doc_id", "digest", "copies", "set.*")
    )
    return set_sizes, materialize(shingle_sets, "shingle-sets")


def _filter_candidate_texts(samples: DataFrame, percent: int) -> DataFrame:
    """Return `key` and `copies` per distinct text, pruning those with too many unique shingles.

    All rows sample the same hash range, so a shingle unique in the sample is unique in the corpus.
    """
    unique_counts = (
        samples.select("row", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"), F.min("row").alias("row"))
        .where("frequency = 1")
        .groupBy("row")
        .agg(F.count("*").alias("lonely"))
    )
    size = F.col("size")
    max_overlap = size - F.coalesce("lonely", F.lit(0))
    return (
        samples.join(unique_counts, "row", "left")
        .where((size > 0) & (100 * max_overlap >= percent * size))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .select(_key(), "copies")
    )


def _sort_shingles_by_frequency(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Sort shared shingles rarest first and add prefixes, dropping sets that share too few."""
    exploded = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    counts = exploded.groupBy("shingle").agg(F.count("*").alias("frequency"))
    # Materialize the counts so they join as a plain table and AQE can split skewed partitions.
    shared_shingles = materialize(counts.where("frequency > 1"), "shared-shingles")
    sorted_sets = (
        exploded.join(shared_shingles, "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
                "entries"
            )
        )
        .join(shingle_sets.select("node", "doc_id", "size"), "node")
        .withColumn("shingles", F.col("entries.shingle"))
        .withColumn("frequencies", F.col("entries.frequency"))
    )
    prefixed_sets = prefix_filter.with_prefix(sorted_sets, percent)
    return materialize(prefixed_sets.drop("entries", "frequencies"), "ordered-sets")


def _verify_candidates(
    candidates: DataFrame, sorted_sets: DataFrame, percent: int
) -> DataFrame:
    """Keep the pairs (`a`, `b`) that meet the threshold, adding `set_a`, `set_b` and `jaccard`."""
    for side in "ba":
        full_set = F.struct("doc_id", "size", "shingles").alias(f"set_{side}")
        candidates = candidates.join(
            sorted_sets.select(F.col("node").alias(side), full_set), side
        )
    sizes = F.col("set_a.size"), F.col("set_b.size")
    overlap = F.size(F.array_intersect("set_a.shingles", "set_b.shingles"))
    verified = candidates.where(overlap >= prefix_filter.min_overlap(*sizes, percent))
    return verified.withColumn("jaccard", overlap / (sizes[0] + sizes[1] - overlap))


def _compute_shingles(
    text_col: str, width: int, sample_fraction: float = 1.0
) -> Column:
    """Return the full set `size` and the `shingles` in the lowest `sample_fraction` of hash space."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(texts: TextBuffer) -> pa.StructArray:
        shingle_sets = _sorted_shingle_sets(texts, width)
        sampled = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in shingle_sets
        ]
        offsets = lengths_to_offsets([len(hashes) for hashes in sampled]).astype(
            np.int32
        )
        shingle_lists = pa.ListArray.from_arrays(
            offsets, np.concatenate(sampled).view(np.int64)
        )
        sizes = pa.array([len(hashes) for hashes in shingle_sets], pa.int64())
        return pa.StructArray.from_arrays([sizes, shingle_lists], ["size", "shingles"])

    data_type = "struct<size: bigint, shingles: array<bigint>>"
    return map_texts(lambda batches: map(shingle_batch, batches), text_col, data_type)


def _sorted_shingle_sets(texts: TextBuffer, width: int) -> list[np.ndarray]:
    words = texts.runs(~texts.is_any_of(_WHITE_SPACE))
    hashes = hash_strings(pc.ascii_lower(words.vocabulary))[words.codes]
    starts, shingles = window_hashes(hashes, words.text_of, width)
    shingle_sets = np.split(shingles, np.searchsorted(starts, words.bounds[1:-1]))
    for text_idx in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        shingle_sets[text_idx] = np.zeros(1, np.uint64)
        for word_hash in hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]:
            shingle_sets[text_idx] = extend_hashes(shingle_sets[text_idx], word_hash)
    return [_deduplicate_sorted(np.sort(hashes)) for hashes in shingle_sets]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
