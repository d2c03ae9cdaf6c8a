"""Load a shop's click events into a star schema, maintain it and report from it."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from viewmart.catalog import get_all_jobs
from viewmart.functions.times import utc_date
from viewmart.operators.counts import count_rows_by_table
from viewmart.operators.events import decode_events
from viewmart.plans import derived, erasure, exports, facts, loads, maintenance
from viewmart.settings import Settings, SettingsError, load_agent_rules
from viewmart.sinks.streams import console_sink, folder_sink
from viewmart.sinks.warehouse import FolderWarehouse
from viewmart.sources.topic import read_dump
from viewmart.streaming import dedup, devices, products
from viewmart.streaming.loader import log_preview, start_loader
from viewmart.streaming.relay import start_relay
from viewmart.streaming.runner import Schedule, await_query, start_append_query
from viewmart.streaming.taps import extract_raw_payloads, start_archiver
from viewmart.workspace import materialize, new_output_path, session_defaults

# Unlike Spark's default, this encoding has statistics, by which filters on time skip files.
_SESSION_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Live tables that need only the topic: how to open each, and how to keep it current.
_UPDATED_TABLES = {
    "hourly-views": (products.hourly_views_table, products.start_hourly_views),
    "trending": (products.trending_table, products.start_trending),
    "sessions": (devices.sessions_table, devices.start_sessions),
    "recently-viewed": (devices.recently_viewed_table, devices.start_recently_viewed),
    "view-to-cart": (devices.CartMatches, devices.start_cart_matches),
}

_OTHER_LIVE_TABLES = ("unknown-products", "unique-views", "recent-views")

_KEYED_LIVE_TABLES = {
    **{
        name: opened
        for name, (opened, _) in _UPDATED_TABLES.items()
        if name != "view-to-cart"
    },
    "unknown-products": products.unknown_products_table,
}


def load(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the warehouse, a batch every 30 seconds, until stopped."""
    settings = args.settings
    query = start_loader(
        settings.source(spark),
        settings.warehouse(spark),
        settings.agent_rules(spark),
        settings.schedule("load", args.once),
        args.remember_ids,
        settings.event_schema(),
        log_preview if args.preview else None,
    )
    await_query(query)


def relay(spark: SparkSession, args: Namespace) -> None:
    """Copy the topic's JSON messages to a second topic."""
    settings = args.settings
    schedule = settings.schedule("relay", args.once)
    await_query(start_relay(settings.source(spark), settings.relay_target(), schedule))


def tap(spark: SparkSession, args: Namespace) -> None:
    """Show the topic's messages as they arrive, decoded or raw."""
    messages = args.settings.source(spark)
    rows = extract_raw_payloads(messages) if args.raw else decode_events(messages)
    sink = folder_sink(args.output) if args.output else console_sink()
    at_once = Schedule(
        new_output_path(spark, "tap"), every_seconds=None if args.once else 0
    )
    await_query(start_append_query(rows, sink, at_once))


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive decoded events of all kinds in daily folders."""
    schedule = args.settings.schedule("archive", args.once)
    await_query(start_archiver(args.settings.source(spark), args.output, schedule))


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from the topic."""
    messages = args.settings.source(spark)
    schedule = args.settings.schedule(args.table, args.once)
    if args.table == "unique-views":
        query = start_append_query(
            dedup.unique_views(messages), folder_sink(args.output), schedule
        )
    elif args.table == "recent-views":
        table = dedup.recent_views_table(spark, args.output)
        query = dedup.start_recent_views(messages, table, schedule, args.lateness_hours)
    elif args.table == "unknown-products":
        known = materialize(args.settings.warehouse(spark).read("dim_product"))
        table = products.unknown_products_table(spark, args.output)
        query = products.start_unknown_products_query(messages, known, table, schedule)
    else:
        open_table, start = _UPDATED_TABLES[args.table]
        query = start(messages, open_table(spark, args.output), schedule)
    await_query(query)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Build a warehouse in folders from archived events, replacing what it held."""
    warehouse = FolderWarehouse(spark, args.output)
    loads.backfill(
        spark.read.parquet(args.input),
        warehouse,
        load_agent_rules(spark, args.agent_rules),
    )
    count_rows_by_table(rows=warehouse.read_star()).show()


def load_dump(spark: SparkSession, args: Namespace) -> None:
    """Load JSON-lines files into the warehouse, unless they have been loaded before."""
    warehouse = args.settings.warehouse(spark)
    rules = args.settings.agent_rules(spark)
    batch = loads.batch_of_files(spark, args.input, warehouse)
    loads.load_dump(read_dump(spark, args.input), warehouse, rules, batch)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Sort new facts into days and fold the dimensions' changes. The loader may keep running."""
    warehouse = args.settings.folder_warehouse(spark)
    if args.drop_repeats:
        facts.compact(warehouse.facts)
    else:
        warehouse.facts.sort_into_dates(utc_date())
    for dimension in warehouse.dimensions.values():
        dimension.compact()


def compact_live(spark: SparkSession, args: Namespace) -> None:
    """Fold a live table's changes into one folder. Its stream may keep running."""
    _KEYED_LIVE_TABLES[args.table](spark, args.folder).compact()


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the facts of visitors who ask for it, and list the old folders left to remove."""
    table = args.settings.folder_warehouse(spark).facts
    erasure.erase_visitors(table, spark.read.parquet(args.requests), args.report)
    for folder in table.unused_folders():
        print(folder)


def export_new(spark: SparkSession, args: Namespace) -> None:
    """Copy the facts that were loaded since the last export into daily folders."""
    export = exports.export_table(spark, args.output)
    until = datetime.now(UTC) - args.settle_hours
    exports.export_new_facts(args.settings.warehouse(spark), export, until)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Add the dimension rows that facts refer to but that are missing."""
    warehouse = args.settings.warehouse(spark)
    rules = args.settings.agent_rules(spark)
    count_rows_by_table(added=maintenance.repair_dimensions(warehouse, rules)).show()


def relabel(spark: SparkSession, args: Namespace) -> None:
    """Label all stored user agents by the current rules."""
    warehouse = args.settings.folder_warehouse(spark)
    rules = args.settings.agent_rules(spark)
    maintenance.relabel_agents(warehouse, rules).sort("views", ascending=False).show()


def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete old facts, and the dimension rows that nothing uses any more."""
    maintenance.expire(args.settings.folder_warehouse(spark), args.before).show()


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the warehouse no longer uses, so that an operator can delete them."""
    for table in args.settings.folder_warehouse(spark).tables.values():
        for folder in table.unused_folders():
            print(folder)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the facts with all dimension attributes as one flat table."""
    derived.export_wide_table(
        args.settings.folder_warehouse(spark).read_star(), args.output
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a named job on a folder of tables."""
    result = get_all_jobs()[args.job](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the session that spark-submit has configured, or in a local one."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command is None:
        for name, job in get_all_jobs().items():
            print(f"{name:28} {_get_doc_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewmart").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"viewmart {args.command.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        with session_defaults(spark, _SESSION_DEFAULTS):
            args.command(spark, args)
    except SettingsError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, settings: bool = True, streams: bool = False):
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        if settings:
            options.add_argument(
                "settings", type=_settings, help="TOML file; see examples/"
            )
        if streams:
            options.add_argument(
                "--once", action="store_true", help="stop when caught up"
            )
        return options

    either = add(load, streams=True).add_mutually_exclusive_group()
    either.add_argument(
        "--remember-ids", action="store_true", help="store each _id once ever"
    )
    either.add_argument(
        "--preview", action="store_true", help="log five messages of each batch"
    )
    add(relay, streams=True)
    options = add(tap, streams=True)
    options.add_argument("--raw", action="store_true", help="do not parse the payloads")
    either = options.add_mutually_exclusive_group(required=True)
    either.add_argument("--output", help="new folder to write to")
    either.add_argument(
        "--console", action="store_true", help="print all; for a quiet topic only"
    )
    add(archive, streams=True).add_argument("output", help="folder of the archive")
    options = add(follow, streams=True)
    options.add_argument("table", choices=[*_UPDATED_TABLES, *_OTHER_LIVE_TABLES])
    options.add_argument("output", help="folder of the table")
    options.add_argument(
        "--lateness-hours",
        type=_hours,
        default=dedup.DEFAULT_LATENESS,
        help="for recent-views: when ids are forgotten",
    )
    options = add(backfill, settings=False)
    options.add_argument("input", help="Parquet files of decoded events")
    options.add_argument("output", help="folder of the warehouse")
    options.add_argument(
        "--agent-rules", help="Parquet table to use for the built-in rules"
    )
    add(load_dump).add_argument("input", help="file or folder of JSON lines")
    add(compact).add_argument(
        "--drop-repeats",
        action="store_true",
        help="rewrite all facts, keeping each _id once",
    )
    options = add(compact_live, settings=False)
    options.add_argument("table", choices=_KEYED_LIVE_TABLES)
    options.add_argument("folder", help="folder of the table")
    options = add(erase)
    options.add_argument("requests", help="Parquet table of the requests")
    options.add_argument(
        "report", help="new folder for the number of facts of each request"
    )
    options = add(export_new)
    options.add_argument("output", help="folder of the export")
    options.add_argument(
        "--settle-hours",
        type=_hours,
        default="1",
        help="longest time that a load may take",
    )
    add(repair)
    add(relabel)
    add(expire).add_argument(
        "--before", required=True, type=_instant, help="ISO load time, UTC"
    )
    add(unused)
    add(export).add_argument("output", help="new folder for the flat table")
    options = add(run, settings=False)
    options.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="see the jobs command"
    )
    options.add_argument("data", help="folder of tables, or of a warehouse")
    options.add_argument(
        "--output", help="new folder for the whole result; else a few rows print"
    )
    commands.add_parser("jobs", help="List the named jobs.").set_defaults(command=None)
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
