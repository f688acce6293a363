"""Command-line interface. Exits with 0 on success, 1 if a job or check fails, and 2 on a usage error."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from textwrap import indent

from pyspark.sql import SparkSession

from tillwater import commands
from tillwater.catalog import discover_queries
from tillwater.functions.payments import LOOKBACK_DAYS
from tillwater.functions.times import current_utc_datetime
from tillwater.operators.events import PROCESSING_VERSION
from tillwater.plans.nightly import RETRY_PAUSE_SECONDS
from tillwater.session import get_or_create_session
from tillwater.sources.store import Store
from tillwater.sources.tables import MissingTableError
from tillwater.sources.topic import KafkaTopic
from tillwater.streaming.ingest import METRICS_SECONDS, ROUTING_SECONDS

log = logging.getLogger("tillwater")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = get_or_create_session(
            f"tillwater {options.command}",
            options.master,
            {"spark.log.level": options.log_level},
        )
    try:
        options.run(Store(spark, options.store, dict(options.location)), options)
    except (commands.DataCheckError, MissingTableError) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("The command %s failed.", options.command)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwater", description="Payment analytics on Spark."
    )
    parser.add_argument(
        "--store",
        required=True,
        metavar="FOLDER",
        help="where tables and checkpoints lie",
    )
    _add_key_value_option(
        parser, "--location", "keep a table, or 'checkpoints', in another folder"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--log-level",
        default="WARN",
        metavar="LEVEL",
        help="how much Spark itself logs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_stream_commands(add_command)
    _add_warehouse_commands(add_command)
    _add_lake_commands(add_command)
    _add_report_commands(add_command)
    _add_table_commands(add_command)
    return parser


def _add_stream_commands(add_command: Callable) -> None:
    ingest_parser = add_command("ingest", commands.ingest)
    ingest_parser.add_argument(
        "--metrics-every", type=float, default=METRICS_SECONDS, metavar="SECONDS"
    )
    ingest_parser.add_argument(
        "--print-metrics",
        action="store_true",
        help="print the newest minutes after each update",
    )
    ingest_parser.add_argument(
        "--strict-timestamp",
        action="store_true",
        help="also reject unreadable event times",
    )
    ingest_parser.add_argument(
        "--broker-clock",
        action="store_true",
        help="stamp rows with their arrival at the broker",
    )
    ingest_parser.add_argument("--processing-version", default=PROCESSING_VERSION)

    stream_parser = add_command("stream", commands.stream)
    stream_parser.add_argument("name", choices=commands.STREAMS)

    for subparser in (ingest_parser, stream_parser):
        _add_topic_arguments(subparser)
        subparser.add_argument(
            "--every",
            type=float,
            default=ROUTING_SECONDS,
            metavar="SECONDS",
            help="pace of the batches",
        )
        subparser.add_argument(
            "--once", action="store_true", help="work off what has arrived, then exit"
        )


def _add_warehouse_commands(add_command: Callable) -> None:
    load_parser = add_command("load", commands.load)
    load_parser.add_argument(
        "--late-rows",
        action="store_true",
        help="look back for transactions that are still missing",
    )

    build_parser = add_command("build", commands.build)
    build_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the fact table instead of merging",
    )

    nightly_parser = add_command("nightly", commands.nightly)
    nightly_parser.add_argument(
        "--retry-pause", type=float, default=RETRY_PAUSE_SECONDS, metavar="SECONDS"
    )
    mode_group = nightly_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--guarded",
        nargs="?",
        type=datetime.fromisoformat,
        const=current_utc_datetime(),
        metavar="TIME",
        help="stop on a stale lake, load only finished dates and alert on fraud, as of now or of TIME",
    )

    for subparser in (load_parser, nightly_parser):
        subparser.add_argument(
            "--through",
            type=date.fromisoformat,
            metavar="DATE",
            help="leave later dates in the lake",
        )
    for subparser in (load_parser, build_parser, nightly_parser):
        subparser.add_argument(
            "--lookback-days", type=int, default=LOOKBACK_DAYS, metavar="DAYS"
        )
    for subparser in (build_parser, mode_group):
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            metavar="DATE",
            help="default: today in UTC",
        )

    for subparser in (
        add_command("refresh-facts", commands.refresh_facts),
        add_command("refresh-summary", commands.refresh_summary),
    ):
        subparser.add_argument(
            "--since", type=datetime.fromisoformat, required=True, metavar="TIME"
        )
    add_command("refresh-risk", commands.refresh_risk)
    add_command("test", commands.test)
    add_command("train", commands.train).add_argument(
        "outcome", choices=commands.OUTCOMES
    )


def _add_lake_commands(add_command: Callable) -> None:
    add_command("inventory", commands.inventory)
    freshness_parser = add_command("freshness", commands.freshness)
    freshness_parser.add_argument(
        "--at", type=datetime.fromisoformat, metavar="TIME", help="default: now in UTC"
    )

    backfill_parser = add_command("backfill", commands.backfill)
    backfill_parser.add_argument("csv", help="a CSV file, or a folder of them")
    backfill_parser.add_argument(
        "--header",
        action="store_true",
        help="take the names of the cells from the first line",
    )
    backfill_parser.add_argument(
        "--run-epoch",
        type=int,
        required=True,
        help="seconds since 1970 that name this export",
    )

    replay_parser = add_command("replay", commands.replay)
    _add_topic_arguments(replay_parser)
    replay_parser.add_argument(
        "--since", type=datetime.fromisoformat, required=True, metavar="TIME"
    )
    replay_parser.add_argument("--processing-version", required=True)

    repair_parser = add_command("repair", commands.repair)
    repair_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="skip older dead letters",
    )

    compact_parser = add_command("compact", commands.compact)
    compact_parser.add_argument(
        "tables", nargs="*", default=["lake_transactions", "dead_letters"]
    )
    compact_parser.add_argument(
        "--open-from",
        type=date.fromisoformat,
        metavar="DATE",
        help="default: today in UTC",
    )


def _add_report_commands(add_command: Callable) -> None:
    queries = discover_queries()
    query_parser = add_command("query", commands.query)
    query_parser.epilog = "\n\n".join(
        f"{name}\n{indent(inspect.getdoc(query_fn), '    ')}"
        for name, query_fn in queries.items()
    )
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    query_parser.add_argument(
        "--data", metavar="FOLDER", help="an export to read instead of the store"
    )
    _add_key_value_option(
        query_parser, "--set", "give the query an argument, such as run_date=2025-01-31"
    )
    query_parser.add_argument(
        "--publish",
        action="store_true",
        help="store the result as the table reports/NAME",
    )

    show_parser = add_command("show", commands.show)
    show_parser.add_argument("table")
    show_parser.add_argument("--version", type=int, help="default: the newest")

    changes_parser = add_command("changes", commands.changes)
    changes_parser.add_argument(
        "--from-version", type=int, required=True, metavar="VERSION"
    )
    changes_parser.add_argument(
        "--to-version", type=int, metavar="VERSION", help="default: the newest"
    )

    sql_parser = add_command("sql", commands.sql)
    sql_parser.add_argument("statement")

    active_customers_parser = add_command("active-customers", commands.active_customers)
    active_customers_parser.add_argument(
        "--since", type=datetime.fromisoformat, default=datetime.min, metavar="TIME"
    )
    add_command("reconcile", commands.reconcile)
    close_ledger_parser = add_command("close-ledger", commands.close_ledger)
    close_ledger_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        metavar="DATE",
        help="default: yesterday in UTC",
    )

    for subparser in (
        query_parser,
        show_parser,
        changes_parser,
        sql_parser,
        active_customers_parser,
    ):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )


def _add_table_commands(add_command: Callable) -> None:
    retired_parser = add_command("retired", commands.retired)
    retired_parser.add_argument("table")
    retired_parser.add_argument(
        "--keep-versions", type=int, required=True, metavar="COUNT"
    )

    import_parser = add_command("import", commands.import_table)
    import_parser.add_argument("table", choices=commands.IMPORTABLE_TABLES)
    import_parser.add_argument("path")
    import_parser.add_argument(
        "--in-place",
        action="store_true",
        help="read the files where they are instead of copying",
    )

    export_parser = add_command("export", commands.export_table)
    export_parser.add_argument("table")
    target_group = export_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--url", help="the database's JDBC URL")
    target_group.add_argument(
        "--folder", help="a folder of Parquet files that stands in for the database"
    )
    export_parser.add_argument("--into", metavar="TABLE", help="default: the same name")
    export_parser.add_argument("--connections", type=int, default=8)
    _add_key_value_option(export_parser, "--property", "a connection property")

    export_lake_parser = add_command("export-lake", commands.export_lake)
    export_lake_parser.add_argument("folder")
    export_lake_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        metavar="DATE",
        help="default: today in UTC",
    )


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--files",
        metavar="PATH",
        help="Parquet files of messages that stand in for the topic",
    )
    parser.add_argument("--topic", default=KafkaTopic.name)
    _add_key_value_option(
        parser,
        "--source-option",
        "an option of Spark's source, such as startingOffsets=earliest",
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, description: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=description,
    )
