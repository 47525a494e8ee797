"""Size checks that operators use to choose between a simple plan and a scalable one.

The checks read Spark's plan statistics, so they trigger no job. Both plans return the same rows.
"""

from pyspark.sql import DataFrame

# Measured as compressed Parquet; about two million price lines.
ONE_TASK_BYTES = 16 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        _estimate_plan_bytes(plan)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the combined inputs of `df` are small enough for a single task."""
    return estimate_input_bytes(df) <= ONE_TASK_BYTES


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files and other inputs that `df` is computed from."""
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(inputs.apply(index)) for index in range(inputs.size())
    )


def _estimate_plan_bytes(plan) -> int:
    return int(plan.stats().sizeInBytes())
