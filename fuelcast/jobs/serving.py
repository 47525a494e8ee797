"""Jobs that read the dashboard's serving tables, whose names start with `prices`."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.functions.geo import WORLD_BOUNDS, BoundingBox
from fuelcast.functions.times import DAY, MINUTE, SECOND
from fuelcast.operators.documents import prepare_for_search_index, deduplicate_documents
from fuelcast.reports import dashboard
from fuelcast.reports.dashboard import (
    DEFAULT_TIME_SPAN,
    DEFAULT_VIEWPORT,
    TimeRange,
    DashboardView,
)
from fuelcast.reports.search import search_stations
from fuelcast.sources.paths import join_path
from fuelcast.sources.scratch import short_lived_scratch
from fuelcast.sources.stores import read_documents
from fuelcast.sources.table import Table


def refresh_dashboard(
    spark: SparkSession,
    *,
    serving: str,
    start: datetime | None = None,
    end: datetime | None = None,
    station_id: str | None = None,
    fuel: str | None = None,
    bucket_minutes: int | None = None,
    viewport: BoundingBox = DEFAULT_VIEWPORT,
) -> DataFrame:
    """Compute all dashboard panels from a consistent snapshot of the serving tables.

    By default, the time range spans two hours and ends at the latest document. Unless
    `bucket_minutes` is given, the chart bucket width scales with the range: one minute for two
    hours, one day for a quarter.
    """
    documents = read_documents(spark, serving)
    end = end or TimeRange.latest(documents).end
    time_range = TimeRange(start or (end and end - DEFAULT_TIME_SPAN), end)
    width = (
        bucket_minutes * MINUTE
        if bucket_minutes
        else max(MINUTE, time_range.automatic_width())
    )
    filtered = dashboard.filter_by_series(documents, station_id, fuel)
    return dashboard.build_all_panels(filtered, time_range, width, viewport)


def explore(
    spark: SparkSession,
    *,
    serving: str,
    output: str,
    view_name: str = "view",
    start: datetime | None = None,
    end: datetime | None = None,
    viewport: BoundingBox = WORLD_BOUNDS,
    station_id: str | None = None,
    fuel: str | None = None,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Compute the dashboard panels and map points for any time range and viewport.

    By default, the view covers all documents and the whole world. Unless `bucket_seconds` is given,
    the chart bucket width scales with the range, from one second to one year. Returns the panels
    and overwrites the table named `view_name` in `output` with the map points.
    """
    documents = read_documents(spark, serving)
    width = None if bucket_seconds is None else bucket_seconds * SECOND
    view = DashboardView(
        view_name, TimeRange.covering(documents, start, end), viewport, width
    )
    return show_views(
        dashboard.filter_by_series(documents, station_id, fuel), [view], output
    )


def show_views(
    documents: DataFrame, views: Sequence[DashboardView], output: str
) -> DataFrame:
    """Return the panels for all views, and write each view's map points to a table in `output`.

    Each point includes its tooltip fields and a `place` column that ranks it newest first.
    """
    for view in views:
        path = join_path(output, view.name)
        points = Table(
            documents.sparkSession, path, dashboard.MAP_POINTS_SCHEMA, sort_by=["place"]
        )
        with short_lived_scratch():
            points.replace(dashboard.build_view_map_layer(documents, view))
    return reduce(
        DataFrame.unionByName,
        (dashboard.build_view_panels(documents, view) for view in views),
    )


def find_stations(
    spark: SparkSession, *, serving: str, searches: Sequence[str]
) -> DataFrame:
    """Find stations whose manager, name and address together contain every term of a search query.

    Matching is whole-word and accent-sensitive, and ignores case, word order and punctuation. Each
    result includes the station's matching document count and the details of its latest match.
    """
    return search_stations(read_documents(spark, serving), searches)


def chart_series(
    spark: SparkSession,
    *,
    serving: str,
    station_id: str | None = None,
    fuel: str | None = None,
) -> DataFrame:
    """Compute the daily price and forecast chart for all series, or for a given station or fuel."""
    documents = dashboard.filter_by_series(
        read_documents(spark, serving), station_id, fuel
    )
    return dashboard.build_timeline(documents, ["station_id", "fuel"], DAY)


def merge_tables(spark: SparkSession, *, serving: str, output: str) -> DataFrame:
    """Overwrite `output` with all served documents, removing duplicates appended by retries."""
    schema = f"{schemas.SERVED_PRICES}, copies bigint"
    merged = Table(spark, output, schema, sort_by=["scored_at"])
    return merged.replace(deduplicate_documents(read_documents(spark, serving)))


def export_documents(spark: SparkSession, *, serving: str, output: str) -> DataFrame:
    """Export documents for a search index, and return the export status of each.

    Overwrites two tables in `output`: `accepted` with JSON lines that conform to the index mapping,
    and `refused` with documents whose location the index would reject.
    """
    prepared = prepare_for_search_index(read_documents(spark, serving))
    lines = prepared.where("accepted").select(F.col("document").alias("value"))
    Table(
        spark, join_path(output, "accepted"), "value string", file_format="text"
    ).replace(lines)
    rejected = prepared.where(~F.col("accepted"))
    Table(spark, join_path(output, "refused"), schemas.SERVED_PRICES).replace(rejected)
    return prepared.select(
        "doc_id", "accepted", "stamp", "price", "prediction", "document"
    )
