"""Command-line interface. Each job is exposed as a subcommand generated from its signature and docstring."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystar.plans import (
    exports,
    history,
    imports,
    incremental,
    learning,
    loading,
    pack,
    summaries,
)
from tallystar.queries import all_queries
from tallystar.session import build_session
from tallystar.sources.formats import FORMATS
from tallystar.sources.store import Store
from tallystar.sources.tables import load_star
from tallystar.streaming import feed, sales
from tallystar.streaming.runner import Inbox


def query(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Run a built-in query on an input directory."""
    return all_queries()[name](spark, source)


def sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run an ad hoc Spark SQL query against the six star schema tables."""
    load_star(spark, source).register_views()
    return spark.sql(statement)


def show_release(spark: SparkSession, target: str) -> Store:
    """Print the current release of an output directory, including each table's paths."""
    return Store(spark, target)


def list_stale(spark: SparkSession, target: str) -> list[str]:
    """Print the paths that the current release no longer references, for a retention policy to remove."""
    return Store(spark, target).stale_paths()


COMMANDS = (
    loading.rebuild_star,
    loading.upsert_fact,
    loading.enforce_references,
    loading.quarantine_feed,
    loading.backfill_measures,
    loading.extend_calendar,
    loading.build_planned_fact,
    history.record_history,
    history.fact_as_known,
    imports.stage_csv_files,
    imports.import_fact_csv,
    imports.upsert_customer_csv,
    imports.import_star,
    imports.import_database,
    incremental.refresh_regional_extract,
    exports.export_kpis,
    exports.export_extracts,
    exports.export_star,
    exports.export_dashboard,
    pack.build_pack,
    pack.refresh_pack,
    pack.compare_packs,
    pack.report_page,
    pack.sliced_visuals,
    summaries.store_customer_sketches,
    learning.forecast_revenue,
    learning.score_repeat_purchases,
    feed.ingest_feed,
    feed.track_monthly_kpis,
    feed.monitor_deliveries,
    sales.track_revenue_alerts,
    sales.track_new_vs_repeat,
    query,
    sql,
    show_release,
    list_stale,
)

# argparse options for each non-string parameter type.
ARGUMENT_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[str] | None: {"nargs": "+"},
    # Read from a file so that passwords never appear in the process list.
    Mapping[str, str]
    | None: {
        "type": lambda path: json.loads(Path(path).read_text()),
        "metavar": "JSON_FILE",
    },
}


def _add_subcommand(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job)
    type_hints = typing.get_type_hints(job)
    name = job.__name__.replace("_", "-")
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        options = ARGUMENT_TYPES.get(type_hints[parameter.name], {})
        if job is query and parameter.name == "name":
            options = {
                "choices": sorted(all_queries()),
                "metavar": "name",
                "help": "one of: %(choices)s",
            }
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **options)
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **options,
            )
    if type_hints["return"] is StreamingQuery:
        subparser.add_argument(
            "--files-per-batch", type=int, default=Inbox.files_per_batch
        )
        subparser.add_argument(
            "--interval",
            help='keep running and look for files this often, such as "5 minutes"',
        )
    if type_hints["return"] is DataFrame:
        subparser.add_argument(
            "--output", help="write the result to this new folder instead of showing it"
        )
        subparser.add_argument("--format", choices=sorted(FORMATS), default="parquet")
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallystar", description="Monthly sales reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        _add_subcommand(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    job_kwargs = {
        name: getattr(args, name)
        for name in list(inspect.signature(args.job).parameters)[1:]
    }
    if "inbox" in job_kwargs:
        job_kwargs["inbox"] = Inbox(args.inbox, args.files_per_batch, args.interval)

    spark = build_session()
    result = args.job(spark, **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        result = Store(spark, args.target)
    if isinstance(result, Store):
        paths = {table: result.paths(table) for table in sorted(result.tables)}
        print(
            json.dumps(
                {"release": result.release, "notes": result.notes, "tables": paths},
                indent=2,
            )
        )
    elif not isinstance(result, DataFrame):
        print(*result, sep="\n")
    elif args.output:
        FORMATS[args.format].write(result, args.output)
    else:
        result.show(args.rows, truncate=40)
