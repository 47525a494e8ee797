"""Queries over the served documents. Charts cover the two hours up to the latest document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.functions.geo import WORLD_BOUNDS, BoundingBox
from fuelcast.functions.times import DAY, MINUTE
from fuelcast.jobs import serving
from fuelcast.reports import dashboard, sketches
from fuelcast.sources.dataset import SERVED
from fuelcast.sources.scratch import new_scratch_path
from fuelcast.sources.stores import read_documents

WESTERN_VIEWPORT = BoundingBox(west=6, east=15, south=37, north=47)
SAMPLE_SEARCHES = ("stazione nord", "LOCALITÀ", "Carburanti S.r.l.", "lavaggio bar")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard charts from a consistent snapshot of the serving tables."""
    return serving.refresh_dashboard(spark, serving=SERVED.path(data_dir))


def explore_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard for the last 15 minutes, the week before last and all time."""
    documents = _read_served_documents(spark, data_dir)
    all_time = dashboard.TimeRange.covering(documents)
    views = [
        dashboard.DashboardView("recent", all_time.before_end(15 * MINUTE)),
        dashboard.DashboardView(
            "past_week", all_time.before_end(14 * DAY, 7 * DAY), WESTERN_VIEWPORT
        ),
        dashboard.DashboardView("all", all_time, WORLD_BOUNDS),
    ]
    return serving.show_views(documents, views, new_scratch_path(spark, "map-points"))


def search_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for stations by keywords in their manager, name or address."""
    return serving.find_stations(
        spark, serving=SERVED.path(data_dir), searches=SAMPLE_SEARCHES
    )


def fuel_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the latest petrol and diesel prices and the latest forecast per minute."""
    return dashboard.build_fuel_timeline(_read_recent_documents(spark, data_dir))


def station_price_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the latest price and forecast per day for every station and fuel."""
    return serving.chart_series(spark, serving=SERVED.path(data_dir))


def record_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per minute, including empty buckets."""
    documents = _read_served_documents(spark, data_dir)
    return dashboard.count_records_per_bucket(
        documents, dashboard.TimeRange.latest(documents)
    )


def municipality_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the count and percentage of documents for up to 59 municipalities."""
    return dashboard.compute_municipality_shares(
        _read_recent_documents(spark, data_dir)
    )


def brand_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 30 brands, both by the saved panel's metric and by station count."""
    documents = _read_recent_documents(spark, data_dir)
    by_panel_metric, by_station_count = (
        dashboard.compute_brand_weights(documents, counted=field).select(
            F.lit(field).alias("counted"), "*"
        )
        for field in ("brand", "station_id")
    )
    return by_panel_metric.unionByName(by_station_count)


def station_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five stations with the most documents, for the station filter."""
    return dashboard.get_station_options(_read_served_documents(spark, data_dir))


def fuel_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every station's fuels, for the fuel filter."""
    return dashboard.get_fuel_options(_read_served_documents(spark, data_dir))


def price_colour_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map colour scale's price range, within three standard deviations of the mean."""
    return dashboard.compute_colour_range(_read_recent_documents(spark, data_dir))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents in the map's saved viewport, newest first."""
    return dashboard.build_map_layer(_read_recent_documents(spark, data_dir))


def map_tile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices per map tile at every zoom level, for views with too many points to draw."""
    return dashboard.aggregate_map_tiles(_read_recent_documents(spark, data_dir))


def expected_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by the largest next-day price drop in their latest forecast."""
    return dashboard.get_top_predicted_drops(_read_served_documents(spark, data_dir))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct station count per brand, by week and overall."""
    return sketches.estimate_stations_per_brand(_read_served_documents(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent stations, brands and municipalities in the served documents."""
    return sketches.find_frequent_terms(_read_served_documents(spark, data_dir))


def merge_serving_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all serving tables into one, removing duplicates appended by retries."""
    merged = serving.merge_tables(
        spark, serving=SERVED.path(data_dir), output=new_scratch_path(spark, "merged")
    )
    output_cols = [
        "snapshot_date",
        "station_id",
        "fuel",
        "price",
        "prediction",
        "scored_at",
    ]
    return merged.select("doc_id", "index_name", *output_cols, "copies")


def export_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as JSON Lines for a search index, excluding those it would reject."""
    return serving.export_documents(
        spark, serving=SERVED.path(data_dir), output=new_scratch_path(spark, "export")
    )


def _read_served_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, SERVED.path(data_dir))


def _read_recent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_by_time_range(_read_served_documents(spark, data_dir))
