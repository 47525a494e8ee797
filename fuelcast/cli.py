"""Command-line interface: `fuelcast <job> --option ...` and `fuelcast query <name> <data_dir>`.

Each job's options and help text are generated from its signature and docstring, which keeps the
CLI in sync with the code.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fuelcast.jobs import forecast, history, ingest, serving
from fuelcast.plans import get_named_queries
from fuelcast.session import build_session
from fuelcast.streaming import intake, landing, live, prices, upkeep

JOBS: tuple[Callable[..., DataFrame], ...] = (
    live.install,
    live.forecast_and_retrain,
    live.forecast_with_saved_models,
    live.extend_history,
    landing.publish_files,
    landing.apply_corrections,
    intake.clean_prices,
    intake.drop_recent_repeats,
    prices.keep_latest_prices,
    prices.keep_daily_stats,
    prices.alert_on_jumps,
    prices.track_outages,
    upkeep.keep_timeline,
    upkeep.feed_search_index,
    upkeep.track_accuracy,
    upkeep.update_models,
    history.backfill_archives,
    history.backfill_folder,
    history.import_pairs,
    history.import_station_files,
    history.rebuild_pairs,
    history.roll_forward,
    history.compact_pairs,
    ingest.unpack,
    ingest.load_files,
    ingest.triage_topic,
    ingest.consolidate_prices,
    ingest.import_registry,
    ingest.update_registry,
    forecast.train,
    forecast.serve_forecasts,
    serving.refresh_dashboard,
    serving.explore,
    serving.find_stations,
    serving.chart_series,
    serving.merge_tables,
    serving.export_documents,
)

_SHARED_OPTION_HELP = {
    "archives": "folder of *.tar.gz files, or a *.parquet table of them",
    "landing": "folder of price files, or a *.parquet table of them",
    "topic": "kafka://<servers>/<name>, or a folder that stands for a topic",
    "reports": "table of parsed price lines",
    "registry": "table of stations",
    "pair_store": "table of training pairs",
    "price_history": "table of dated prices of all fuels",
    "model_store": "table of saved models",
    "serving_table": "table that documents are added to; the dashboard reads those named prices*",
    "serving": "folder of serving tables, or a *.parquet table of documents",
    "output": "folder for the job's result",
    "state": "folder for the stream's checkpoint and memory; pass the same one to resume",
    "marker": "what is stored for an absent price, or 'none' for null",
    "penalty": "strength of the elastic net; 0 gives least squares",
    "mix": "share of the penalty that is L1",
    "positions": "how many of each series' latest pairs count; 182 are two quarters",
    "bucket_minutes": "width of the charts' buckets; by default it follows the time range",
    "bucket_seconds": "width of the charts' buckets; by default it follows the time range",
    "searches": "one or more searches, each a quoted list of words",
    "interval": "keep running, and catch up this often, such as '1 minute'",
    "batch_limit": "most table writes, files or Kafka messages in one micro-batch",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or a named query, and show or save its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    result = options.run(build_session(options.master), options)
    if options.save:
        result.write.parquet(options.save)
    elif options.show:
        result.show(options.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="fuelcast")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        subparsers, name: str, function: Callable
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(function)
        return subparsers.add_parser(
            name, parents=[common], help=doc.splitlines()[0], description=doc
        )

    query_parser = commands.add_parser(
        "query", help="Run a named query on a dataset folder."
    )
    query_commands = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in get_named_queries().items():
        command = add_command(query_commands, name, query)
        command.add_argument("data_dir")
        command.set_defaults(run=_run_query, function=query)

    for job in JOBS:
        command = add_command(commands, job.__name__.replace("_", "-"), job)
        _add_options(command, job)
        command.set_defaults(run=_run_job, function=job)
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.function(spark, options.data_dir)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return options.function(spark, **_build_arguments(options.function, options))


def _add_options(
    command: argparse.ArgumentParser, function: Callable, defaults=None
) -> None:
    """Add an option for each parameter parsable from a string, expanding dataclasses to fields."""
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(command, parameter.annotation, parameter.default)
        elif converter := _get_converter(parameter.annotation):
            flag = f"--{name.replace('_', '-')}"
            default = getattr(defaults, name, parameter.default)
            is_required = default is parameter.empty
            help_text = _SHARED_OPTION_HELP.get(name, "")
            if not is_required and default is not None:
                help_text += f" (default: {default})"
            nargs = "+" if parameter.annotation == Sequence[str] else None
            command.add_argument(
                flag,
                type=converter,
                nargs=nargs,
                required=is_required,
                default=default,
                help=help_text,
            )


def _build_arguments(function: Callable, options: argparse.Namespace) -> dict:
    arguments = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            arguments[name] = parameter.annotation(
                **_build_arguments(parameter.annotation, options)
            )
        elif name in options:
            arguments[name] = getattr(options, name)
    return arguments


def _get_converter(annotation) -> Callable[[str], object] | None:
    if annotation == float | None:
        return _number_or_none
    is_optional = type(None) in typing.get_args(annotation)
    base_type = typing.get_args(annotation)[0] if is_optional else annotation
    return {
        str: str,
        Sequence[str]: str,
        int: int,
        float: float,
        datetime: _instant,
    }.get(base_type)


def _number_or_none(text: str) -> float | None:
    return None if text.lower() == "none" else float(text)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
