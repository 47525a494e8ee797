"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, a hash of the row key and the child's name gives each child an exponential variate,
which is divided by its weight. The child with the lowest result is selected (Weil et al., 2006).
Each child therefore receives rows in proportion to its weight, and its variate is independent of
its siblings. When weights change, rows move only into or out of the reweighted subtrees. The
implementation is pure Spark SQL.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName, as_column
from fuelcast.operators.ranking import with_global_row_number

PLACEMENT_COLUMNS = ("region", "rack", "shard", "slot")

_CHILD_SCHEMA = "struct<path: string, weight: double, index: int>"
_PLACEMENT_SCHEMA = "struct<region: string, rack: string, shard: int>"


class Shard(NamedTuple):
    """A leaf of the placement tree. A rack's or region's weight is the sum of its shard weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    Adding a shard that starts a new region changes no existing weight, so rows move only into it.
    """
    racks = [shard // shards_per_rack for shard in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard)
        for shard, rack in enumerate(racks)
    ]


def locate_shard(key: ColumnOrName, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return a struct with the `region`, `rack` and `shard` assigned to a key.

    The result depends only on the key's string value, the tree and the seed. Null is a valid key,
    and a shard with weight 0 receives no rows.
    """
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("Shard numbers must be distinct")
    leaves = [leaf for leaf in tree if leaf.weight != 0]
    if not leaves or not all(0 < leaf.weight < math.inf for leaf in leaves):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    key_hash = F.xxhash64(F.lit(seed), as_column(key).cast("string"))

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, child["path"]), 12) + 0.5
        ) / 2.0**52
        variate = -F.log(uniform) / child["weight"]
        return F.struct(variate.alias("draw"), child["index"].alias("index"))

    nodes, selected_index = [()], F.lit(0)
    for depth in (1, 2, 3):
        weights = Counter()
        for leaf in leaves:
            weights[leaf[:depth]] += leaf.weight
        children = {parent: [] for parent in nodes}
        nodes = sorted(weights)
        for index, path in enumerate(nodes):
            child = {"path": json.dumps(path), "weight": weights[path], "index": index}
            children[path[:-1]].append(child)
        level = _nested_literal(
            list(children.values()), f"array<array<{_CHILD_SCHEMA}>>"
        )
        selected_index = F.array_min(
            F.transform(F.get(level, selected_index), score_child)
        )["index"]
    placements = [dict(zip(PLACEMENT_COLUMNS, path)) for path in nodes]
    return F.get(
        _nested_literal(placements, f"array<{_PLACEMENT_SCHEMA}>"), selected_index
    )


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `region`, `rack`, `shard` and `slot` columns, replacing existing ones with those names.

    Slots are consecutive from 0 within each shard, in a seeded pseudorandom order. Numbering uses
    range partitions, so no task has to hold a whole shard. Rows with equal keys, including null,
    share a shard and get distinct slots, ordered by content hash. Empty input produces empty output.
    """
    df = df.drop(*(name for name in PLACEMENT_COLUMNS if name != key))
    sort_keys = {
        "shard": F.col("location.shard"),
        "shuffled": F.xxhash64(F.lit(seed), F.lit("slot"), F.col("row")[key]),
        "content": F.xxhash64(F.to_json("row")),
        # Identical rows are interchangeable, so this may safely spread them across range partitions.
        "origin": F.spark_partition_id(),
    }
    located = df.select(
        F.struct("*").alias("row"), locate_shard(key, tree, seed).alias("location")
    )
    numbered = with_global_row_number(located.withColumns(sort_keys), list(sort_keys))
    # Small enough to broadcast: one row per shard.
    shard_offsets = F.broadcast(
        numbered.groupBy("shard").agg(F.min("place").alias("first_place"))
    )
    slot = (F.col("place") - F.col("first_place")).alias("slot")
    return numbered.join(shard_offsets, "shard").select("row.*", "location.*", slot)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by region, rack and shard."""
    sorted_df = sharded_df.sortWithinPartitions(*PLACEMENT_COLUMNS)
    sorted_df.write.partitionBy("region", "rack", "shard").parquet(path)


def _nested_literal(value: list, data_type: str) -> Column:
    """Encode a nested value as a single literal, so the query plan does not grow with the tree."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
