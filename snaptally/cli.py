"""Command-line interface with one subcommand per report, plus store maintenance commands."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from textwrap import indent

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from snaptally.period import Period
from snaptally.plans import storage
from snaptally.plans.catalog import REPORTS, sort_for_display
from snaptally.plans.defaults import LAST_DAY
from snaptally.session import build_session
from snaptally.sources import polling
from snaptally.sources.connections import Connection
from snaptally.sources.fleet import Fleet
from snaptally.sources.schemas import SERVER_TABLES
from snaptally.sources.store import FleetStore
from snaptally.sources.views import update_view_definitions
from snaptally.streaming.activity import (
    ActivityJob,
    LoadAlertsJob,
    StatisticFeedJob,
    WaitDeltasJob,
)
from snaptally.streaming.arrivals import CompletenessJob, CountersJob
from snaptally.streaming.job import read_streams
from snaptally.streaming.statements import (
    PlanCatalogJob,
    StatementDeltasJob,
    TopStatementsJob,
    TrackedStatementDeltasJob,
)

JOBS = {
    job.name: job
    for job in (
        ActivityJob,
        CompletenessJob,
        CountersJob,
        LoadAlertsJob,
        PlanCatalogJob,
        StatementDeltasJob,
        StatisticFeedJob,
        TopStatementsJob,
        TrackedStatementDeltasJob,
        WaitDeltasJob,
    )
}

_TEXT_COLUMNS = ("sql_text", "plan", "report")


def utc_time(text: str) -> datetime:
    """Parse ``now`` or an ISO timestamp as a naive UTC datetime. The default offset is UTC."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


# argparse option settings, keyed by report parameter name.
_OPTIONS = {
    "servers": {"nargs": "+", "metavar": "NAME", "help": "only these servers"},
    "server": {"required": True, "metavar": "NAME", "help": "the server to load"},
    "replace": {
        "action": "store_true",
        "help": "first drop what is stored for the server",
    },
    "class_prefixes": {
        "nargs": "+",
        "metavar": "PREFIX",
        "help": "only these wait classes",
    },
    "sql_id": {"help": "only this statement"},
    "tag": {"help": "only this version or platform"},
    "tags": {
        "nargs": "+",
        "metavar": "TAG",
        "help": "only these versions and platforms",
    },
    "folder": {"required": True, "help": "the new folder to export to"},
    "database": {"help": "the database of the catalog that gets the views"},
    "as_of": {"type": utc_time, "metavar": "TIME", "help": "when open runs end"},
    "cutoff": {"type": utc_time, "metavar": "TIME", "help": "where the past ends"},
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "snaptally", description="Reports on database performance snapshots."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> ArgumentParser:
        summary = inspect.getdoc(doc_source).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    for name, report in REPORTS.items():
        _add_report_options(add_command(name, report, _run_report), report)

    follow = add_command("follow", _follow, _follow)
    follow.add_argument("job", choices=JOBS)
    follow.add_argument(
        "--inbox", required=True, help="holds one folder of new files per table"
    )
    follow.add_argument("--store", required=True, help="the store to keep current")
    follow.add_argument(
        "--source", help="the other raw tables, if they are not in the store"
    )
    follow.add_argument(
        "--tables", nargs="+", help="the tables to stream, if not the usual ones"
    )
    follow.add_argument(
        "--every", help='keep running, with a pause such as "5 minutes"'
    )
    follow.add_argument(
        "--files-per-batch", type=int, help="the most files of a table per batch"
    )

    connect = add_command("connect", _connect, _connect)
    connect.add_argument("server")
    connect.add_argument(
        "url", help="a JDBC URL without a password, or a folder of exports"
    )
    connect.add_argument("--store", required=True)
    connect.add_argument("--user")
    connect.add_argument(
        "--password-variable", help="the environment variable to take it from"
    )
    connect.add_argument(
        "--time-zone", help="the zone of the server's clock, if not UTC"
    )
    connect.add_argument(
        "--query",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "SQL"),
        help="how to select a raw table that the source keeps in another layout",
    )

    poll = add_command("poll", _poll, _poll)
    poll.add_argument("--store", required=True)
    poll.add_argument(
        "--tables", nargs="+", choices=SERVER_TABLES, default=SERVER_TABLES
    )
    poll.add_argument(
        "--inbox", help="also put the new samples here, for jobs that follow it"
    )

    add_command("compact", _compact, _compact).add_argument("--store", required=True)
    return parser


def _add_report_options(
    parser: ArgumentParser, report: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(report, eval_str=True).parameters
    requires_path = parameters["source"].annotation is str
    parser.add_argument(
        "--source", required=requires_path, help="a folder of raw Parquet tables"
    )
    parser.add_argument(
        "--store",
        required=report.__module__ == storage.__name__,
        help="the store to write to, and to read without --source",
    )
    parser.add_argument(
        "--output", help="write all rows to this new folder instead of printing"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    if "period" in parameters:
        parser.add_argument(
            "--start", type=utc_time, metavar="TIME", help="start of the period"
        )
        parser.add_argument(
            "--end", type=utc_time, metavar="TIME", help="its end, or now"
        )
    for name, option in _OPTIONS.items():
        if name in parameters:
            parser.add_argument(f"--{name.replace('_', '-')}", **option)


def _run_report(spark: SparkSession, arguments: Namespace) -> None:
    report = REPORTS[arguments.command]
    parameters = inspect.signature(report).parameters
    options = {
        name: value for name, value in vars(arguments).items() if value is not None
    }
    options.setdefault("source", arguments.store and FleetStore(spark, arguments.store))
    if "start" in options or "end" in options:
        default = parameters["period"].default or LAST_DAY
        end = options.get("end", default.end)
        options["period"] = Period(
            options.get("start", end - (default.end - default.start)), end
        )

    report_df = report(
        spark, **{name: options[name] for name in parameters if name in options}
    )
    if arguments.output:
        report_df.write.parquet(arguments.output)
    else:
        _print_rows(sort_for_display(arguments.command, report_df), arguments.show)


def _print_rows(df: DataFrame, limit: int) -> None:
    """Print up to ``limit`` rows as a table, or as records if there are multiline text columns."""
    text_columns = [name for name in df.columns if name in _TEXT_COLUMNS]
    if not text_columns:
        df.show(limit, truncate=False)
        return
    for row in df.take(limit):
        print(
            ", ".join(
                f"{name}={row[name]}" for name in df.columns if name not in text_columns
            )
        )
        for name in text_columns:
            print(indent(row[name] or f"(no {name})", "    "), end="\n\n")


def _follow(spark: SparkSession, arguments: Namespace) -> None:
    """Keep a dataset of a store current from the files that arrive in an inbox."""
    fleet = Fleet.from_folder(spark, arguments.source) if arguments.source else None
    job = JOBS[arguments.job](FleetStore(spark, arguments.store), fleet)
    tables = arguments.tables or job.streamed
    streams = read_streams(spark, arguments.inbox, tables, arguments.files_per_batch)
    job.start(streams, arguments.every).awaitTermination()


def _connect(spark: SparkSession, arguments: Namespace) -> None:
    """Register how to reach a server, so that every later poll includes it."""
    connection = Connection(
        arguments.url,
        arguments.user,
        arguments.password_variable,
        queries=dict(arguments.query),
    )
    store = FleetStore(spark, arguments.store)
    polling.register_source(store, arguments.server, connection, arguments.time_zone)


def _poll(spark: SparkSession, arguments: Namespace) -> None:
    """Add the new rows of all connected servers to a store, and print the log, failures first."""
    log_df = polling.poll(
        FleetStore(spark, arguments.store), arguments.tables, arguments.inbox
    )
    log_df.orderBy(log_df["failed"].desc(), "server", "dataset").show(
        200, truncate=False
    )


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite a store's tables without their deleted rows, and print the folders now unused."""
    store = FleetStore(spark, arguments.store)
    for table in store.tables():
        table.compact()
    update_view_definitions(store)
    for table in store.tables():
        for folder in table.unused_folders():
            print(folder)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if not (arguments.store or arguments.source):
        parser.error("give --source, --store or both")
    try:
        arguments.run(spark or build_session(), arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{parser.prog}: {error}") from error
