"""The command line: ``python -m deedmill`` or ``spark-submit deedmill/__main__.py``."""

import argparse
import datetime
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from deedmill import schemas
from deedmill.functions.months import month_range, parse_month
from deedmill.lake import Lake
from deedmill.models import queries as model_queries
from deedmill.operators import queries as operator_queries
from deedmill.plans import (
    collect,
    daily,
    maintenance,
    refresh,
    reload,
    summary,
    widening,
)
from deedmill.plans import queries as job_queries
from deedmill.reports import queries as report_queries
from deedmill.reports.inspection import inspect_lake
from deedmill.reports.serving import build_dashboard_panels
from deedmill.session import build_session
from deedmill.sources.catalog import publish
from deedmill.sources.inputs import read_input, read_pages
from deedmill.sources.partitioned import write_partitioned
from deedmill.sources.service import Service
from deedmill.streaming import queries as stream_queries
from deedmill.streaming.requests import FetchHealth, PageCompleteness
from deedmill.streaming.trades import DailyVolume, NewTrades, RestateDocuments

# The key is read from the environment, so that it shows in no process list.
SERVICE_KEY_ENV_VAR = "DEEDMILL_SERVICE_KEY"

STREAMING_JOBS = {
    job.name: job
    for job in (RestateDocuments, NewTrades, DailyVolume, PageCompleteness, FetchHealth)
}
QUERIES = {
    name: function
    for module in (
        job_queries,
        operator_queries,
        report_queries,
        stream_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and function.__annotations__.get("return") is DataFrame
    if function.__module__ == module.__name__
}


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    default = Lake.under(spark, args.lake)
    return Lake(
        spark, args.raw or default.raw, args.curated or default.curated, default.records
    )


def _read_regions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    reader = spark.read.schema(schemas.REGIONS_SCHEMA)
    if args.regions.endswith(".parquet"):
        return reader.parquet(args.regions)
    return reader.csv(args.regions, comment="#", ignoreTrailingWhiteSpace=True).dropna()


def _create_service(args: argparse.Namespace) -> Service:
    if SERVICE_KEY_ENV_VAR not in os.environ:
        raise SystemExit(f"set {SERVICE_KEY_ENV_VAR} to the key for the service")
    return Service(
        args.url, os.environ[SERVICE_KEY_ENV_VAR], connections=args.connections
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the month before the run date and replace it in the curated table."""
    lake = _create_lake(spark, args)
    service = _create_service(args)
    regions = _read_regions(spark, args)
    daily.run_daily(
        lake,
        service,
        regions,
        args.run_date,
        args.allow_empty,
        args.keep_history,
        args.publish,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect and replace a range of months, from the service or from logged pages."""
    lake = _create_lake(spark, args)
    regions = _read_regions(spark, args)
    months = month_range(args.first, args.last)
    if args.pages:
        requests = spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(args.pages)
        refresh.refresh_months(lake, months, requests, regions)
        summary.refresh_summary_months(lake, months)
    else:
        daily.run_months(lake, _create_service(args), regions, months)


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one month by what the raw zone holds for it."""
    lake = _create_lake(spark, args)
    reload.restate(lake, args.month, lake.zone.read([args.month]), args.allow_empty)
    summary.refresh_summary_months(lake, [args.month])


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the curated table anew. Months that have no raw documents are gone afterwards."""
    lake = _create_lake(spark, args)
    reload.rebuild(lake, lake.zone.read(), args.allow_empty)
    _summarise(spark, args)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw zone's documents anew from the lake's log of requests."""
    lake = _create_lake(spark, args)
    collect.restore_raw_zone(lake, read_pages(spark, lake.records))


def _widen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add complex numbers and cancellations to the published table, from the kept history."""
    lake = _create_lake(spark, args)
    widening.evolve_schema(
        lake, read_input(spark, lake.records, "raw_items"), args.name
    )
    _summarise(spark, args)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the curated table's repeated rows and refile its misplaced ones."""
    maintenance.repair_table(_create_lake(spark, args).trades)
    _summarise(spark, args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the curated table's small files."""
    _create_lake(spark, args).trades.compact()


def _summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the stored monthly summary anew from the whole curated table."""
    lake = _create_lake(spark, args)
    summary.build_summary(lake, lake.trades.read())


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the curated table in the catalog, or bring its partitions up to date."""
    publish(_create_lake(spark, args).trades, args.name)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the curated table and store the series for the dashboards in the lake."""
    lake = _create_lake(spark, args)
    publish(lake.trades, args.name)
    write_partitioned(
        build_dashboard_panels(spark, args.name),
        f"{lake.records}/dashboard_panels",
        ["level"],
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a range of months in the raw zone and the curated table; fail on any finding."""
    lake = _create_lake(spark, args)
    months = month_range(args.first, args.last)
    counts = inspect_lake(lake, _read_regions(spark, args), months)
    if findings := [f"{count} {name}" for name, count in counts.items() if count]:
        raise SystemExit(
            f"found {', '.join(findings)}; see those folders in {lake.records}"
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in an inbox folder."""
    STREAMING_JOBS[args.job](_create_lake(spark, args)).start(
        args.inbox, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, a model or a trial of a job on a folder of tables, such as a lake."""
    _write_or_show(QUERIES[args.name](spark, args.tables), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement in which the curated table is called trades."""
    _create_lake(spark, args).trades.read().createOrReplaceTempView("trades")
    _write_or_show(spark.sql(args.statement), args)


def _month(key: str) -> str:
    try:
        parse_month(key)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None
    return key


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="the folder that holds all data")
    lake.add_argument("--raw", help="another place for the raw zone")
    lake.add_argument("--curated", help="another place for the curated table")
    listed = argparse.ArgumentParser(add_help=False, parents=[lake])
    listed.add_argument(
        "--regions", required=True, help="a code per line, or a .parquet table"
    )
    collector = argparse.ArgumentParser(add_help=False, parents=[listed])
    collector.add_argument("--connections", type=int, default=Service.connections)
    span = argparse.ArgumentParser(add_help=False)
    span.add_argument("first", type=_month, help="the first month, as YYYYMM")
    span.add_argument("last", type=_month, help="the last month, as YYYYMM")
    emptying = argparse.ArgumentParser(add_help=False)
    emptying.add_argument(
        "--allow-empty", action="store_true", help="let no rows clear old ones"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--out", help="a new folder for the result; without it, 20 rows are shown"
    )

    parser = argparse.ArgumentParser(
        prog="deedmill",
        description="Jobs on a lake of apartment sales.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(run=run)
        return added

    today = datetime.datetime.now(datetime.UTC).date()
    scheduled = command(_daily, collector, emptying)
    scheduled.add_argument("--url", required=True, help="the address of the service")
    scheduled.add_argument(
        "--run-date", type=datetime.date.fromisoformat, default=today
    )
    scheduled.add_argument(
        "--keep-history", action="store_true", help="keep every day's items"
    )
    scheduled.add_argument(
        "--publish", metavar="NAME", help="a catalog table to keep up to date"
    )

    backfill = command(_backfill, collector, span)
    source = backfill.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="the address of the service")
    source.add_argument("--pages", help="a Parquet log of earlier requests")

    command(_restate, lake, emptying).add_argument("month", type=_month)
    command(_rebuild, lake, emptying)
    for upkeep in (_restore, _repair, _compact, _summarise):
        command(upkeep, lake)
    command(_check, listed, span)
    for serve in (_publish, _dashboard, _widen):
        command(serve, lake).add_argument(
            "name", help="the table's name in the catalog"
        )
    command(_sql, lake, output).add_argument("statement")

    stream = command(_stream, lake)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or the like"
    )

    query = command(_query, output)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the names below"
    )
    query.add_argument("tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Any failure ends the process with a status other than zero."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deedmill").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
