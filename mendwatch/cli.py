"""Recheck reports, exports and analyses for condition monitoring."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mendwatch.catalogue import discover_queries
from mendwatch.functions.filters import ALL
from mendwatch.jobs.daily import DailyJob
from mendwatch.jobs.exports import export_form, export_latest_requests, import_export
from mendwatch.jobs.incremental import update_report
from mendwatch.jobs.monthly import backfill
from mendwatch.jobs.runlog import StepFailed, read_run_logs
from mendwatch.jobs.settings import JobSettings
from mendwatch.jobs.validation import validate
from mendwatch.plans.export_layout import COMPANY_NAME
from mendwatch.plans.on_demand import ReportForm
from mendwatch.session import build_session
from mendwatch.sinks.exports import read_export_lines
from mendwatch.sinks.lake import LakeTable
from mendwatch.sources.tables import Tables
from mendwatch.streaming.alerts import AlarmEpisodes, OverdueRechecks
from mendwatch.streaming.counts import DailyOutcomes
from mendwatch.streaming.reports import LiveReport, ReportLog

LIVE_TABLES = {
    "report-log": lambda spark, args: ReportLog(spark, args.output, args.data),
    "report": lambda spark, args: LiveReport(spark, args.output, args.data),
    "outcomes": lambda spark, args: DailyOutcomes(spark, args.output),
    "episodes": lambda spark, args: AlarmEpisodes(spark, args.output),
    "overdue": lambda spark, args: OverdueRechecks(spark, args.output),
}


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """refresh the outputs named in a settings file, and load the warehouse"""
    job = DailyJob(spark, JobSettings.load(spark, args.settings), args.run_id)
    for name, action in job.run(args.run_at, args.history, args.until).items():
        print(f"{name}: {action}")


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """update a report to reflect the latest version of every work order"""
    update_report(
        spark,
        args.data,
        args.output,
        args.run_at,
        args.history,
        args.until,
        renew_master_data=args.renew,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """recompute a range of months in a report table that is partitioned by year and month"""
    backfill(
        LakeTable(spark, args.output),
        Tables(spark, args.data),
        args.from_date,
        args.to_date,
        args.run_at,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """write one user's tab-separated export of OK rechecks"""
    filters = (args.group, args.department, args.section, args.check_type)
    form = ReportForm(
        args.company, args.from_date, args.to_date, args.run_at.date(), *filters
    )
    records = export_form(
        Tables(spark, args.data), form, args.output, args.user, args.company_name
    )
    print(f"{records.count()} records")


def _export_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """write every user's export for their latest stored request"""
    exports = export_latest_requests(
        Tables(spark, args.data), args.output, args.company_name
    )
    print(f"{exports.count()} exports")


def _import_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """parse an export into a typed table, quarantining malformed lines"""
    table = LakeTable(spark, args.output, gather=False)
    import_export(read_export_lines(spark, args.parts), table)
    table.read().groupBy("line_kind").count().show()


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """validate the work orders and quarantine invalid rows"""
    validate(Tables(spark, args.data), args.output).read().groupBy(
        "outcome"
    ).count().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a live table's streaming query, resuming from its last checkpoint"""
    live_table = LIVE_TABLES[args.table](spark, args)
    live_table.start(
        Tables(spark, args.data).stream(live_table.source), args.every
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """compact a lake table's small files, and list the superseded files"""
    table = LakeTable(spark, args.table)
    table.compact()
    print(*table.superseded_files(), sep="\n")


def _logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """show the phases, counts and errors of a job's latest runs"""
    entries = read_run_logs(spark, f"{args.folder}/run_logs").orderBy(
        F.desc("run_id"), "entry_no"
    )
    entries.show(args.entries, truncate=100)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a built-in query with its default parameters"""
    result = discover_queries()[args.name](spark, args.data)
    if args.explain:
        result.printSchema()
        result.explain("formatted")
    elif args.output:
        LakeTable(spark, args.output).replace(result)
    else:
        result.show()


def _build_parent_parser(*options: tuple[str, dict]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    for flag, kwargs in options:
        parser.add_argument(flag, **kwargs)
    return parser


def build_parser() -> argparse.ArgumentParser:
    timestamp_kwargs = {"type": datetime.fromisoformat}
    date_kwargs = {"type": date.fromisoformat, "required": True}
    data = _build_parent_parser(
        ("--data", {"required": True, "help": "folder of the source tables"})
    )
    output = _build_parent_parser(
        ("--output", {"required": True, "help": "folder to write to"})
    )
    run_at = _build_parent_parser(
        (
            "--run-at",
            {
                **timestamp_kwargs,
                "default": datetime.now(),
                "help": "plant clock time; default: now",
            },
        )
    )
    date_range = _build_parent_parser(
        ("--from-date", date_kwargs), ("--to-date", date_kwargs)
    )
    banner = _build_parent_parser(
        (
            "--company-name",
            {"default": COMPANY_NAME, "help": "as printed in the banner"},
        )
    )
    load = _build_parent_parser(
        (
            "--history",
            {"action": "store_true", "help": "start again from the whole history"},
        ),
        (
            "--until",
            {
                **timestamp_kwargs,
                "help": "leave changes loaded from then on to the next run",
            },
        ),
    )

    parser = argparse.ArgumentParser(prog="mendwatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; not needed under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    daily = add_command("daily", _daily, run_at, load)
    daily.add_argument("settings", help="JSON settings file")
    daily.add_argument(
        "--run-id",
        help="a retry with the same id takes up the work of the failed attempt",
    )

    update = add_command("update", _update, data, output, run_at, load)
    update.add_argument(
        "--renew",
        action="store_true",
        help="also renew the owners and names of unchanged orders",
    )

    add_command("backfill", _backfill, data, output, run_at, date_range)

    export = add_command("export", _export, data, output, run_at, date_range, banner)
    export.add_argument("--company", required=True)
    export.add_argument("--user", help="default: the session's user")
    for flag in ("--group", "--department", "--section", "--check-type"):
        export.add_argument(
            flag, default=ALL, help="ALL, a value, or a pattern with %% and _"
        )

    add_command("export-requests", _export_requests, data, output, banner)
    import_parser = add_command("import-export", _import_export, output)
    import_parser.add_argument(
        "parts", nargs="+", help="the export's file, or its parts in order"
    )

    add_command("validate", _validate, data, output)

    stream = add_command("stream", _stream, data, output)
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--every",
        help='interval such as "5 minutes"; default: take what has arrived and stop',
    )

    add_command("tidy", _compact).add_argument("table", help="folder of the table")

    logs = add_command("logs", _logs)
    logs.add_argument("folder", help="the folder that the job writes to")
    logs.add_argument("--entries", type=int, default=40, help="how many to show")

    queries = discover_queries()
    query = add_command("query", _query, data)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(func).splitlines()[0]}"
        for name, func in queries.items()
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--output",
        help="store the result as a lake table; default: show its first rows",
    )
    query.add_argument(
        "--explain", action="store_true", help="print the result's schema and plan"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mendwatch").setLevel(logging.INFO)
    try:
        args.handler(spark or build_session(args.master), args)
    except (StepFailed, ValueError, FileNotFoundError) as error:
        print(f"mendwatch: {error}", file=sys.stderr)
        return 1
    return 0
