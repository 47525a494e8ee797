"""Candidate generation for a Jaccard join by adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted rarest first. If two sets overlap in `o` shingles, they still overlap in `m`
after dropping the last `o - m` from each. A set can therefore probe with a longer prefix and
require more matches. Each set picks its own `m` by estimated cost, and is indexed for every `m`.
The larger set of a pair is the probe side; the smaller is found through a shorter, indexed prefix.

In this module, a posting list holds all probe and index entries for one shingle and one `m`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.llm.expressions import total
from fuelcast.sources.scratch import materialize

MAX_MATCHES = 3
# Per-shingle cost of verifying a candidate, relative to reading one posting.
VERIFY_COST = 0.1
# Posting lists with at least this many indexed sets are searched through their hubs first.
CROWD = 4
# Target number of entries per join key when salting a long posting list.
BLOCK = 256


def min_overlap(size: Column, other_size: Column, percent: int) -> Column:
    """Return the overlap that sets of these sizes need for a Jaccard similarity of `percent`."""
    return _ceil_div(percent * (size + other_size), 100 + percent)


def with_prefix(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Add each set's required number of `matches` and the `prefix` used to build its postings.

    Each input row has the set's `size`, its shared `shingles` sorted rarest first, and their
    `frequencies`. Each extra required match reads one more posting list, but tightens the upper
    bound on the candidate count, since every candidate must appear in that many postings.
    """
    required_overlap = _ceil_div(percent * F.col("size"), 100)
    slack = (F.size("shingles") - required_overlap).cast("int")

    def estimate_cost(matches: int) -> Column:
        n_postings = total(F.slice("frequencies", 1, slack + matches)) - (
            slack + matches
        )
        cost = n_postings + n_postings / matches * VERIFY_COST * F.col("size")
        return F.when(
            required_overlap >= matches,
            F.struct(cost.alias("cost"), F.lit(matches).alias("n")),
        )

    return shingle_sets.where(slack >= 0).withColumns(
        {
            "matches": F.array_min(
                F.array(*map(estimate_cost, range(1, MAX_MATCHES + 1)))
            )["n"],
            "shared": F.size("shingles"),
            "prefix": F.slice("shingles", 1, slack + MAX_MATCHES),
        }
    )


def hub_candidates(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs (`a`, `b`) where `b` is a hub of a long posting list.

    A list's hubs are the set with the smallest fraction of rarer shingles and one sampled by hash.
    This connects a near-duplicate cluster using a number of pairs linear in the cluster size.
    """
    postings = _build_postings(shingle_sets.withColumn("group", F.col("node")), percent)
    posting = F.struct("node", "size", "shared", "reach")
    sort_keys = [F.col("reach") / F.col("size"), F.xxhash64("node")]
    hub_exprs = [
        F.max(F.struct(key, posting.alias("entry")))["entry"] for key in sort_keys
    ]
    hubs = materialize(
        postings.where(~F.col("is_probe"))
        .groupBy("list")
        .agg(
            F.count("*").alias("length"),
            F.array_distinct(F.array(*hub_exprs)).alias("hubs"),
        )
        .where(F.col("length") >= CROWD)
        .select("list", F.inline("hubs")),
        "hubs",
    )
    pairs = postings.where("is_probe").alias("a").join(hubs.alias("b"), "list")
    return _filter_by_match_count(
        pairs.where(F.col("a.node") != F.col("b.node")), percent
    )


def cross_group_candidates(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs (`a`, `b`) covering every similar pair of sets whose `group` differs.

    Each posting list is salted into blocks, and only entries outside its largest group are
    replicated to them. This avoids pairs within that group and spreads long lists across tasks.
    """
    postings = _build_postings(shingle_sets, percent)
    is_probe = F.col("is_probe")
    list_stats = materialize(
        postings.groupBy("list", "group")
        .agg(F.count("*").alias("length"), F.count_if(is_probe).alias("probes"))
        .groupBy("list")
        .agg(
            F.count("*").alias("groups"),
            F.max_by("group", "length").alias("largest"),
            F.sum("probes").alias("probes"),
            F.sum(F.col("length") - F.col("probes")).alias("indexed"),
        )
        .where("groups > 1 AND probes > 0 AND indexed > 0"),
        "posting-lists",
    )
    postings = materialize(postings.join(list_stats, "list"), "postings")

    def count_blocks(is_probe_side: Column) -> Column:
        return _ceil_div(
            F.when(is_probe_side, F.col("probes")).otherwise(F.col("indexed")), BLOCK
        )

    is_outside_largest = F.col("group") != F.col("largest")
    replicated = postings.where(is_outside_largest).select(
        "*",
        (~is_probe).alias("among_probes"),
        F.explode(F.sequence(F.lit(0), count_blocks(~is_probe) - 1)).alias("block"),
    )
    salted = postings.where(~is_probe | ~is_outside_largest).withColumns(
        {
            "among_probes": is_probe,
            "block": F.pmod(F.xxhash64("node"), count_blocks(is_probe)),
        }
    )
    pairs = replicated.alias("a").join(
        salted.alias("b"), ["list", "among_probes", "block"]
    )
    is_larger = F.struct("a.size", "a.node") > F.struct("b.size", "b.node")
    is_candidate = (F.col("a.group") != F.col("b.group")) & (
        is_larger == F.col("a.is_probe")
    )
    return _filter_by_match_count(pairs.where(is_candidate), percent)


def _build_postings(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build the postings. A posting is in a pair's prefix if `reach` >= their required overlap."""
    size = F.col("size")
    roles = [
        (True, F.col("matches")),
        *((False, F.lit(n + 1)) for n in range(MAX_MATCHES)),
    ]
    role_array = F.array(
        *(F.struct(F.lit(r).alias("is_probe"), n.alias("demand")) for r, n in roles)
    )
    min_reach = F.when(F.col("is_probe"), _ceil_div(percent * size, 100))
    min_reach = min_reach.otherwise(min_overlap(size, size, percent))
    set_cols = ["node", "group", "size", "shared"]
    return (
        shingle_sets.select(
            *set_cols, "matches", F.posexplode("prefix").alias("index", "shingle")
        )
        .select("*", F.inline(role_array))
        .withColumn("reach", F.col("shared") - F.col("index") + F.col("demand") - 1)
        .where(F.least("reach", "shared") >= min_reach)
        .select(
            F.xxhash64("shingle", "demand").alias("list"),
            *set_cols,
            "is_probe",
            "demand",
            "reach"
        )
    )


def _filter_by_match_count(pairs: DataFrame, percent: int) -> DataFrame:
    required_overlap = min_overlap(F.col("a.size"), F.col("b.size"), percent)
    # Either set may be on the replicated side, depending on the list, so order pairs probe first.
    node_pair = F.when(F.col("a.is_probe"), F.array("a.node", "b.node"))
    node_pair = node_pair.otherwise(F.array("b.node", "a.node"))
    return (
        pairs.where(
            F.least("a.reach", "a.shared", "b.reach", "b.shared") >= required_overlap
        )
        .select(node_pair[0].alias("a"), node_pair[1].alias("b"), "a.demand")
        .groupBy("a", "b", "demand")
        .count()
        .where(F.col("count") >= F.col("demand"))
        .select("a", "b")
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))
