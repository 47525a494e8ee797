"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.joins import join_lookup
from fuelcast.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`, the id of the connected component that contains each row's `node_col`.

    `edges` has the integer columns `a` and `b`. Each iteration merges every node into the node with
    the lowest hash among its neighbours and any others reachable within its batch of edges. This
    shrinks any graph by a constant factor, so even a long path converges in a few iterations.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = _find_representatives(edges, seed=len(mappings))
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    df = df.withColumn("component", F.col(node_col))
    if not mappings:
        return df
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _relabel_nodes(mappings.pop(), "leader", final_mapping)
    return _relabel_nodes(df, "component", final_mapping)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(F.col("a") != F.col("b"))
    canonical = non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct(), "links")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative, the lowest-hash node reachable within an edge batch."""
    hashes = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"hash_{endpoint}") for endpoint in "ab"
    ]
    hashed_edges = edges.sortWithinPartitions("a").select("a", "b", *hashes)
    candidates = hashed_edges.mapInArrow(
        _find_local_representatives, "node bigint, offer bigint, hash bigint"
    )
    representatives = candidates.groupBy("node").agg(
        F.min_by("offer", "hash").alias("leader")
    )
    return materialize(representatives, "leaders")


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, hash_a, hash_b = (column.to_numpy() for column in batch.columns)
        endpoints = np.column_stack(
            [np.concatenate([hash_a, hash_b]), np.concatenate([a, b])]
        )
        sorted_by_hash, inverse = np.unique(endpoints, axis=0, return_inverse=True)
        hashes, nodes = sorted_by_hash.T
        left, right = inverse.reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            low, high = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "offer": nodes[root], "hash": hashes[root]}
        )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    joined = join_lookup(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")
