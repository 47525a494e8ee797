"""Named queries: functions of `(spark, data_dir)` that run a report or job on a dataset directory.

Jobs write to new directories under `spark.checkpoint.dir`, so the dataset is never modified. Each
module has a companion `<module>_sql` with the equivalent DuckDB SQL, stored under the query's name
in uppercase; the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "ingest",
    "quality",
    "registry",
    "history",
    "forecasts",
    "dashboard",
    "market",
    "streams",
    "steps.files",
    "steps.cleaning",
    "steps.pairs",
    "steps.scoring",
    "steps.panels",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    queries = {}
    for module in (import_module(f"{__name__}.{name}") for name in _MODULES):
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return a query's equivalent DuckDB SQL, or None if it cannot be expressed in SQL."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
