"""Run the inventory jobs and reports. Locations are folders on any file system that Spark can reach."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans import deliveries, export, ingest, period_close, refresh
from tallybook.queries import reports
from tallybook.session import build_session
from tallybook.sources.exports import read_exports
from tallybook.sources.inputs import ChangedInputError, SchemaError, Sources
from tallybook.sources.tables import MissingTableError

Arguments = argparse.Namespace

_OPTIONS = {
    "--inputs": {
        "required": True,
        "action": "append",
        "help": "folder with the input tables, or catalog:<database>; if repeated, the first that has a table wins",
    },
    "--output": {"required": True, "help": "folder for the tables that the job stores"},
    "--exports": {
        "required": True,
        "help": "folder with sheet=<table>/export_id=<number>/<file>.csv",
    },
    "--report-date": {
        "type": date.fromisoformat,
        "help": "yyyy-mm-dd; today by default",
    },
}


class UsageError(ValueError):
    """Raised when the options are invalid for the selected report."""


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish all eighteen tables, or those of one job. A stopped run of all jobs resumes where it was."""
    sources = Sources(spark, args.inputs)
    output_dir = f"{args.output}/{args.job}"
    if args.job == "stock":
        totals = refresh.refresh_stock(sources, output_dir, args.report_date)
    elif args.job == "supply":
        totals = refresh.refresh_supply(sources, output_dir)
    elif args.job == "demand":
        totals = refresh.refresh_demand(sources, f"{args.output}/stock", output_dir)
    else:
        totals = refresh.refresh_all(sources, args.output, args.report_date)
    if args.database:
        refresh.create_views(spark, args.output, args.database)
    return totals


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV exports into typed tables, and quarantine what cannot be loaded."""
    return ingest.ingest_sheets(spark, args.exports, args.output)


def _refresh_from_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply CSV exports to copies of the inputs, and publish all tables from those."""
    records = read_exports(spark, args.exports)
    return deliveries.refresh_from_sheets(
        Sources(spark, args.inputs), records, args.output, args.report_date
    )


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the seven stock reports as CSV files."""
    return export.export_stock_reports(
        Sources(spark, args.inputs), args.output, args.report_date
    )


def _close_period(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fold old stock movements into new opening counts, and archive them."""
    return period_close.close_stock_period(
        Sources(spark, args.inputs), args.output, args.new_period
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL query over the tables that a refresh has published."""
    refresh.create_views(spark, args.output)
    return spark.sql(args.query)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the reports that the command `list` names."""
    report = reports()[args.name]
    report_params = inspect.signature(report).parameters
    options = {
        name: value
        for name in ("day", "output", "every")
        if (value := getattr(args, name))
    }
    for name in options.keys() - report_params.keys():
        raise UsageError(f"{args.name} takes no --{name}")
    if args.every and not args.output:
        raise UsageError(
            "--every needs an --output, where the results can be read while the stream runs"
        )
    if "report_date" in report_params:
        options["report_date"] = args.report_date
    return report(spark, args.inputs, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Arguments], DataFrame],
        *options: str,
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="without --save, the rows to print"
        )
        subparser.set_defaults(run=handler, report_date=date.today())
        return subparser

    job_options = ("--inputs", "--output", "--report-date")
    refresh_parser = add_command("refresh", _refresh, *job_options)
    refresh_parser.add_argument("--job", choices=refresh.JOBS, help="run only this job")
    refresh_parser.add_argument(
        "--database",
        help="existing catalog database in which to keep a view of each table",
    )
    add_command("ingest", _ingest, "--exports", "--output")
    add_command("refresh-from-sheets", _refresh_from_csv, "--exports", *job_options)
    add_command("export", _export, *job_options)
    close_parser = add_command("close-period", _close_period, "--inputs", "--output")
    close_parser.add_argument(
        "new_period", type=date.fromisoformat, help="the first day that stays open"
    )
    add_command("sql", _sql, "--output").add_argument("query")
    report_parser = add_command("report", _report, "--inputs", "--report-date")
    report_parser.add_argument("name", choices=reports(), metavar="name")
    report_parser.add_argument(
        "--day", type=date.fromisoformat, help="the day to look back to or predict from"
    )
    report_parser.add_argument(
        "--output", help="folder for any tables that the report stores"
    )
    report_parser.add_argument(
        "--every",
        help="keep a stream running, and poll at this interval, such as '1 minute'",
    )
    subparsers.add_parser("list", help="Name and describe the reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in reports().items():
            print(f"{name:30}{inspect.getdoc(report).splitlines()[0]}")
        return 0
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ChangedInputError, MissingTableError, SchemaError, UsageError) as error:
        print(f"tallybook: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)
    return 0
