"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.numbers import is_finite
from fuelcast.functions.times import week_start

PERCENTILES = (5, 25, 50, 75, 95)
TERM_FIELDS = ("station_id", "brand", "municipality")


def estimate_stations_per_brand(
    documents: DataFrame, log2_entries: int = 14
) -> DataFrame:
    """Count documents and estimate distinct stations per brand, weekly and overall (`all`).

    A theta sketch is exact up to 2^`log2_entries` stations; beyond that, the default size gives an
    error of about 0.8%. The overall estimate unions the weekly sketches, so documents are scanned
    only once.
    """
    weekly_sketches = (
        documents.where(F.col("brand").isNotNull())
        .groupBy("brand", week_start("snapshot_date").cast("string").alias("week"))
        .agg(
            F.count("*").alias("documents"),
            # Hash the ID first, because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("station_id"), log2_entries).alias("sketch"),
        )
    )
    return (
        weekly_sketches.withColumn("period", F.explode(F.array("week", F.lit("all"))))
        .groupBy("brand", "period")
        .agg(
            F.sum("documents").alias("documents"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", log2_entries)).alias(
                "stations"
            ),
        )
    )


def estimate_price_percentiles(
    reports: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the price count and approximate percentiles per day, fuel and service mode."""
    group_keys = ["snapshot_date", "fuel", "is_self"]
    is_valid = (
        F.col("fuel").isNotNull() & F.col("is_self").isin(0, 1) & is_finite("price")
    )
    estimates = F.percentile_approx(
        "price", [percent / 100 for percent in percentiles], math.ceil(1 / rank_error)
    )
    percentile_cols = [
        estimates[index].alias(f"p{p:02d}") for index, p in enumerate(percentiles)
    ]
    return (
        reports.where(is_valid)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n"), *percentile_cols)
    )


def find_frequent_terms(
    documents: DataFrame,
    fields: Sequence[str] = TERM_FIELDS,
    inverse_support: int = 100,
) -> DataFrame:
    """Find the terms that make up at least 1/`inverse_support` of each field's non-null values.

    A frequent-items sketch selects a few candidates, which a second pass counts exactly. The long
    tail of other terms is never shuffled.
    """

    def count_candidates(field: str) -> DataFrame:
        terms = documents.select(F.col(field).alias("term")).dropna()
        sketch = terms.stat.freqItems(["term"], support=1 / (2 * inverse_support))
        # Safe to broadcast: the sketch holds at most 2 * inverse_support terms.
        candidates = F.broadcast(
            sketch.select(F.explode("term_freqItems").alias("candidate"))
        )
        return (
            terms.join(candidates, F.col("term") == F.col("candidate"), "left")
            .groupBy(F.lit(field).alias("field"), F.col("candidate").alias("term"))
            .agg(F.count("*").alias("documents"))
        )

    counts = reduce(DataFrame.unionByName, map(count_candidates, fields))
    totals = counts.withColumn(
        "field_total", F.sum("documents").over(Window.partitionBy("field"))
    )
    is_frequent = F.col("documents") * inverse_support >= F.col("field_total")
    return totals.where(F.col("term").isNotNull() & is_frequent)
