"""Tests for weighted sharding, rebalancing limited to changed subtrees, and contiguous slots."""

import zlib
from collections import Counter

import pytest

from fuelcast.llm import queries
from fuelcast.llm.dataset import DOCUMENTS
from fuelcast.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    locate_shard,
    write_shards,
)
from tests.builders import make_df, write_rows
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_no_python,
    make_edge_case_rows,
    make_df_with_conflicting_columns,
)

NUM_KEYS = 30_000


def collect_shard_assignments(spark, *trees) -> list:
    return (
        spark.range(NUM_KEYS)
        .select(*(locate_shard("id", tree) for tree in trees))
        .collect()
    )


def assert_contiguous_slots(sharded_df) -> None:
    shard_slots = rows_of(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [leaf._replace(weight=leaf.shard) for leaf in build_uniform_tree(7)]
    counts = Counter(
        assignment.shard for (assignment,) in collect_shard_assignments(spark, tree)
    )
    assert 0 not in counts
    fractions = [counts[shard] / NUM_KEYS for shard in range(7)]
    assert fractions == pytest.approx([shard / 21 for shard in range(7)], abs=0.01)


def test_adding_region_moves_rows_only_to_new_region(spark):
    reassignments = [
        new
        for old, new in collect_shard_assignments(
            spark, build_uniform_tree(8), build_uniform_tree(9)
        )
        if old != new
    ]
    assert {new.shard for new in reassignments} == {8}
    assert len(reassignments) / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_increasing_weight_moves_rows_only_to_shard_or_its_ancestors(spark):
    reweighted_tree = [
        leaf._replace(weight=3) if leaf.shard == 0 else leaf
        for leaf in build_uniform_tree(12)
    ]
    reassignments = [
        row
        for row in collect_shard_assignments(
            spark, build_uniform_tree(12), reweighted_tree[::-1]
        )
        if row[0] != row[1]
    ]
    first_changed_nodes = {
        next(new_node for old_node, new_node in zip(old, new) if old_node != new_node)
        for old, new in reassignments
    }
    assert first_changed_nodes == {"region-0", "rack-0", 0}


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    spark, at_scale
):
    docs = make_df_with_conflicting_columns(
        spark,
        [*make_edge_case_rows(), *[(None, "hot")] * 50, *((n, "x") for n in range(99))],
    )
    sharded_df = assign_shards(docs, build_uniform_tree(8))
    assert_contiguous_slots(sharded_df)
    assert rows_of(sharded_df, *docs.columns) == rows_of(docs)
    assert rows_of(
        assign_shards(sharded_df.repartition(5), build_uniform_tree(8))
    ) == rows_of(sharded_df)


def test_writes_rows_to_assigned_shard_partition(spark, tmp_path):
    sharded_df = assign_shards(
        make_df(spark, DOCS_SCHEMA, [(n, str(n)) for n in range(50)]),
        build_uniform_tree(3),
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    partition_df = spark.read.parquet(
        str(tmp_path / "shards/region=region-0/rack=rack-1/shard=2")
    )
    assert rows_of(partition_df) == rows_of(
        sharded_df.where("shard = 2"), "doc_id", "text", "slot"
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(
        assign_shards(make_df(spark, DOCS_SCHEMA, []), build_uniform_tree(8))
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "b", 0, -1)], build_uniform_tree(2) * 2]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        locate_shard("id", tree)


def test_manifest_lists_sizes_checksums_and_assignments(spark, tmp_path):
    write_rows(DOCUMENTS.path(str(tmp_path)), DOCS_SCHEMA, make_edge_case_rows())
    manifest = queries.document_shards(spark, str(tmp_path))
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in encoded_docs
    ]
    assert_same_rows(rows_of(manifest, "doc_id", "size", "text_crc32", "law"), expected)
    assert manifest.where("grown_shard NOT IN (shard, 8)").isEmpty()
    assert_contiguous_slots(manifest)
    assert_no_python(manifest)
