"""Bid-ask spread monitoring on Spark: run a job on your own paths, or run a built-in query.

Inputs are Parquet files or folders, except --outbox, which contains the JSON lines published by
a collector. A streaming command processes the available data and stops, unless --interval-s keeps it
running. With --jdbc-url, --table is a database table name, and
--jdbc-properties is a JSON file of connection settings, such as user and password.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spreadlake.functions.numbers import PRICE_PLACES
from spreadlake.functions.times import utc_datetime
from spreadlake.jobs import export as export_jobs
from spreadlake.jobs import ingest as ingest_jobs
from spreadlake.jobs import lake_care, retention, table_care
from spreadlake.jobs.ingest import Store
from spreadlake.operators.alerts import (
    CONTEXT_S,
    get_alert_context,
    get_current_thresholds,
    detect_spread_alerts,
)
from spreadlake.operators.book_changes import (
    reconstruct_books_as_of,
    compute_order_book_changes,
)
from spreadlake.operators.quotes import PREVIEW_ROWS
from spreadlake.operators.sequential import COOLDOWN_S
from spreadlake.plans import catalog
from spreadlake.schemas import TABLE_SCHEMAS
from spreadlake.session import build_session
from spreadlake.sinks.series_table import SeriesTable
from spreadlake.sinks.spread_table import SpreadTable, read_recent_hours
from spreadlake.sinks.triage import outcome_totals, read_batch_counts
from spreadlake.sources.database import Database
from spreadlake.sources.exchange import HttpFetcher
from spreadlake.sources.lake import read_lake_lines, scan_lake_around, scan_lake_window
from spreadlake.sources.landing import (
    MAX_BYTES_PER_BATCH,
    read_landing_stream,
    read_outbox,
)
from spreadlake.sources.tables import read_location
from spreadlake.streaming import consumed, cooldown, flows, monitors
from spreadlake.streaming import ingest as streams
from spreadlake.streaming.live_rules import RuleBasedAlerts
from spreadlake.streaming.polling import POLL_CYCLE_S, poll_continuously
from spreadlake.streaming.runner import TriggerInterval, start_foreach_batch
from spreadlake.streaming.sealing import SealedBatches

View = typing.Literal[
    "sliding-stats",
    "posted-stats",
    "latest-quotes",
    "silent-books",
    "alert-board",
    "alert-episodes",
    "alert-context",
    "alert-notifications",
]

_COMMANDS: list[Callable[..., DataFrame | None]] = []


def command(function):
    """Register a function as a CLI command. Its parameters after the session become the options."""
    _COMMANDS.append(function)
    return function


def _arriving(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_landing_stream(spark, folder, TABLE_SCHEMAS[table])


def _read_posted_messages(
    spark: SparkSession,
    messages: str | None,
    outbox: str | None,
    as_stream: bool,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    if (messages is None) == (outbox is None):
        raise SystemExit("Pass either --messages or --outbox")
    if outbox:
        return read_outbox(spark, outbox, as_stream, max_bytes)
    if as_stream:
        return read_landing_stream(
            spark, messages, TABLE_SCHEMAS["spread_messages"], max_bytes
        )
    return read_location(spark, messages, "spread_messages")


def _every(interval_s: float | None) -> TriggerInterval:
    return None if interval_s is None else timedelta(seconds=interval_s)


def _build_database(
    table: str, jdbc_url: str, jdbc_properties: Path | None
) -> Database:
    return Database(
        jdbc_url,
        table,
        json.loads(jdbc_properties.read_text()) if jdbc_properties else {},
    )


def _resolve_store(
    spark: SparkSession, table: str, jdbc_url: str | None, jdbc_properties: Path | None
) -> Store:
    return (
        _build_database(table, jdbc_url, jdbc_properties)
        if jdbc_url
        else SpreadTable(spark, table)
    )


def _load_thresholds(spark: SparkSession, rules: str | None) -> DataFrame:
    if rules is None:
        raise SystemExit("This needs the alert rules: pass --rules")
    return get_current_thresholds(read_location(spark, rules, "alert_rules"))


@command
def poll(
    spark,
    base_url: str,
    request_path: str,
    books: str,
    landing: str,
    shift_s: int = POLL_CYCLE_S,
):
    """Fetch the comma-separated books once per second and land the responses each polling cycle, until stopped."""
    run_row = (
        0,
        "spark",
        "archive",
        base_url,
        request_path,
        books,
        utc_datetime(0),
        None,
    )
    runs = spark.createDataFrame([run_row], TABLE_SCHEMAS["collector_runs"])
    poll_continuously(runs, HttpFetcher(), landing, shift_s=shift_s)


@command
def collect(
    spark,
    responses: str,
    outbox: str,
    quarantine: str,
    places: int = PRICE_PLACES,
    change_id: str | None = None,
):
    """Parse raw responses into spread records and publish them as JSON messages."""
    responses_df = read_location(spark, responses, "book_responses")
    ingest_jobs.collect_records(responses_df, outbox, quarantine, places, change_id)


@command
def ingest(
    spark,
    table: str,
    quarantine: str,
    messages: str | None = None,
    outbox: str | None = None,
    change_id: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: Path | None = None,
):
    """Validate posted records and append them to the spread table, in files or in a database."""
    messages_df = _read_posted_messages(spark, messages, outbox, as_stream=False)
    sink = _resolve_store(spark, table, jdbc_url, jdbc_properties)
    ingest_jobs.ingest_messages(messages_df, sink, quarantine, change_id)


@command
def store(
    spark,
    responses: str,
    table: str,
    root: str,
    quarantine: str,
    places: int = PRICE_PLACES,
    change_id: str | None = None,
):
    """Load raw responses into the spread table, and into the batch folders and lake under the root."""
    ingest_jobs.store_responses(
        read_location(spark, responses, "book_responses"),
        SpreadTable(spark, table),
        export_jobs.lake_under(root),
        quarantine,
        batches=root,
        places=places,
        change_id=change_id,
    )


@command
def backfill_table(spark, responses: str, table: str):
    """Backfill quotes missing from the spread table using archived responses, and list them."""
    archived_df = read_location(spark, responses, "book_responses")
    return table_care.backfill_from_archive(archived_df, SpreadTable(spark, table))


@command
def reprocess(
    spark,
    responses: str,
    table: str,
    quarantine: str,
    places: int = table_care.REPROCESS_PRICE_PLACES,
    change_id: str | None = None,
):
    """Recover the quotes of very low-priced books from quarantined responses, and list them."""
    rejected_df = read_location(spark, responses, "book_responses")
    return table_care.reprocess_quarantine(
        rejected_df, SpreadTable(spark, table), quarantine, places, change_id
    )


@command
def export(
    spark,
    table: str,
    root: str,
    now: datetime | None = None,
    minutes: int = 10,
    jdbc_url: str | None = None,
    jdbc_properties: Path | None = None,
    retries: int = export_jobs.RETRIES,
):
    """Export the last minutes of the spread table, in files or in a database, to a batch and the lake."""
    now = now or datetime.now(UTC)
    duration = timedelta(minutes=minutes)
    if jdbc_url:
        spreads_df = _build_database(table, jdbc_url, jdbc_properties).read_window(
            spark, now, duration
        )
    else:
        spreads_df = read_recent_hours(spark, table, now, duration)
    print(export_jobs.export_window(spreads_df, root, now, duration, retries))


@command
def export_history(spark, table: str, root: str, export_id: str):
    """Export a whole table to ten-minute batches and the lake. Run it again to resume."""
    export_jobs.ResumableExport(
        read_location(spark, table, "spread_books"), root, export_id
    ).run()


@command
def export_schedule(
    spark, table: str, runs: str, root: str, change_id: str | None = None
):
    """Replay every successful run in a scheduler log, and summarize what each exported."""
    spreads_df = read_location(spark, table, "spread_books")
    runs_df = read_location(spark, runs, "export_runs")
    return export_jobs.export_schedule(spreads_df, runs_df, root, change_id)


@command
def export_missed(spark, table: str, runs: str, lake: str):
    """Backfill the lake with rows that fall in the gaps between the windows in a scheduler log."""
    spreads_df = read_location(spark, table, "spread_books")
    runs_df = read_location(spark, runs, "export_runs")
    export_jobs.export_missed(spreads_df, runs_df, lake)


@command
def backfill(
    spark, table: str, root: str, offset_s: int = 0, change_id: str | None = None
):
    """Split a whole table into consecutive ten-minute batch folders, and summarize them."""
    spreads_df = read_location(spark, table, "spread_books")
    return export_jobs.backfill_batches(spreads_df, root, offset_s, change_id=change_id)


@command
def scan(spark, lake: str, start: datetime, end: datetime):
    """Read an inclusive time range from the lake, scanning only the overlapping minute partitions."""
    return scan_lake_window(spark, lake, start, end)


@command
def scan_alerts(spark, table: str, rules: str, lake: str, radius_s: int = CONTEXT_S):
    """Read the archived quotes around all alerts of a table, scanning only the overlapping minute partitions."""
    alerts = detect_spread_alerts(
        read_location(spark, table, "spread_books"), _load_thresholds(spark, rules)
    )
    return scan_lake_around(alerts, lake, radius_s)


@command
def expire(spark, table: str, lake: str, cutoff: datetime):
    """Delete table rows older than the cutoff, after archiving any that are missing from the lake."""
    return retention.expire_spread_table(SpreadTable(spark, table), lake, cutoff)


@command
def spent_files(spark, table: str):
    """List the table's files whose rows have all expired. Delete them to reclaim storage."""
    return SpreadTable(spark, table).spent_files()


@command
def consumed_files(spark, folder: str, progress: str):
    """List the landing or outbox files consumed by all streams, given their comma-separated checkpoint paths."""
    return consumed.list_consumed_files(spark, folder, progress.split(","))


@command
def restore(spark, batches: str, lake: str, table: str, quarantine: str):
    """Restore rows that are missing from the table but still exist in the batch folders or the lake."""
    return retention.restore_spread_table(
        batches, lake, SpreadTable(spark, table), quarantine
    )


@command
def book_changes(spark, responses: str, as_of: datetime | None = None):
    """List the levels that changed between snapshots; with --as-of, reconstruct every book at that time."""
    changes_df = compute_order_book_changes(
        read_location(spark, responses, "book_responses")
    )
    return reconstruct_books_as_of(changes_df, as_of) if as_of else changes_df


@command
def context(
    spark,
    series: str,
    rules: str,
    start: datetime,
    end: datetime,
    radius_s: int = CONTEXT_S,
):
    """List a period's alerts and their surrounding quotes in that period, from the stream-series table."""
    return get_alert_context(
        SeriesTable(spark, series).series((start, end)),
        _load_thresholds(spark, rules),
        radius_s,
    )


@command
def outcomes(spark, counts: str):
    """Summarize the running stages' accepted counts and rejection reasons."""
    return outcome_totals(read_batch_counts(spark, counts))


@command
def compact(spark, lake: str, target: str, quarantine: str):
    """Rewrite the lake as Parquet partitioned by hour, with no duplicate or mispartitioned rows."""
    lake_care.compact_lake(read_lake_lines(spark, lake), target, quarantine)


@command
def repair(spark, table: str, lake: str):
    """Append stored quotes that are missing from the lake, and list them."""
    return lake_care.repair_lake(read_location(spark, table, "spread_books"), lake)


@command
def live_record(
    spark,
    responses: str,
    root: str,
    progress: str,
    interval_s: float = 1,
    export_interval_s: float = 600,
):
    """Run the collector, ingest and export concurrently, with all outputs under the root, until stopped."""
    responses_df = _arriving(spark, responses, "book_responses")
    intervals = map(_every, (interval_s, export_interval_s))
    with flows.start_recording(
        responses_df, flows.Outputs(root), progress, *intervals
    ) as flow:
        flow.wait()


@command
def live_monitor(
    spark, responses: str, rules: str, root: str, progress: str, interval_s: float = 1
):
    """Run the collector with downstream alerts and a spread board, with outputs under the root, until stopped."""
    responses_df = _arriving(spark, responses, "book_responses")
    thresholds_df = _load_thresholds(spark, rules)
    with flows.start_monitoring(
        responses_df, thresholds_df, flows.Outputs(root), progress, _every(interval_s)
    ) as flow:
        flow.wait()


@command
def stream_collect(
    spark,
    responses: str,
    outbox: str,
    quarantine: str,
    progress: str,
    interval_s: float | None = None,
    counts: str | None = None,
):
    """Publish raw responses as JSON spread records as they arrive."""
    responses_df = _arriving(spark, responses, "book_responses")
    streams.start_publishing(
        responses_df, outbox, quarantine, progress, _every(interval_s), counts
    ).awaitTermination()


@command
def stream_ingest(
    spark,
    table: str,
    quarantine: str,
    progress: str,
    messages: str | None = None,
    outbox: str | None = None,
    interval_s: float | None = None,
    counts: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: Path | None = None,
):
    """Append posted records to the spread table, in files or in a database, as they arrive."""
    messages_df = _read_posted_messages(spark, messages, outbox, as_stream=True)
    sink = _resolve_store(spark, table, jdbc_url, jdbc_properties)
    streams.start_ingest(
        messages_df, sink, quarantine, progress, _every(interval_s), counts
    ).awaitTermination()


@command
def stream_store(
    spark,
    responses: str,
    table: str,
    lake: str,
    quarantine: str,
    progress: str,
    batches: str | None = None,
    interval_s: float | None = None,
):
    """Load raw responses into the spread table, the lake and the batch folders as they arrive."""
    responses_df = _arriving(spark, responses, "book_responses")
    sink = SpreadTable(spark, table)
    job = streams.start_storing_responses(
        responses_df, sink, lake, quarantine, progress, _every(interval_s), batches
    )
    job.awaitTermination()


@command
def stream_export(
    spark,
    table: str,
    lake: str,
    quarantine: str,
    progress: str,
    batches: str | None = None,
    interval_s: float | None = None,
):
    """Stream new table rows to the lake and the batch folders, partitioning late rows by their event time."""
    spreads_df = _arriving(spark, table, "spread_books")
    streams.start_lake_export(
        spreads_df, lake, quarantine, progress, _every(interval_s), batches, table
    ).awaitTermination()


@command
def stream_sealed(
    spark,
    batches: str,
    location: str,
    messages: str | None = None,
    outbox: str | None = None,
    grace_s: int = 60,
    interval_s: float | None = None,
):
    """Write posted records to ten-minute batch folders, and seal each once the stream passes its window."""
    sealed_batches = SealedBatches(spark, location, batches, grace_s=grace_s)
    sealed_batches.start(
        _read_posted_messages(spark, messages, outbox, as_stream=True),
        _every(interval_s),
    ).awaitTermination()
    return sealed_batches.read()


@command
def stream_series(
    spark,
    table: str,
    series: str,
    progress: str,
    buckets: int | None = None,
    interval_s: float | None = None,
):
    """Maintain a bucketed copy of the table's per-second series, so analysis can read it without a shuffle."""
    spreads_df = _arriving(spark, table, "spread_books")
    series_table = SeriesTable(spark, series, buckets)
    start_foreach_batch(
        spreads_df, series_table.append, progress, _every(interval_s)
    ).awaitTermination()


@command
def stream_alerts(
    spark,
    rules: str,
    alerts: str,
    progress: str,
    messages: str | None = None,
    outbox: str | None = None,
    interval_s: float | None = None,
):
    """Append an alert for each incoming record whose spread is above its book's threshold."""
    messages_df = _read_posted_messages(spark, messages, outbox, as_stream=True)
    thresholds_df = _load_thresholds(spark, rules)
    monitors.start_alerts(
        messages_df, thresholds_df, alerts, progress, _every(interval_s)
    ).awaitTermination()


@command
def stream_notify(
    spark,
    rules: str,
    decisions: str,
    progress: str,
    messages: str | None = None,
    outbox: str | None = None,
    cooldown_s: int = COOLDOWN_S,
    interval_s: float | None = None,
):
    """Classify each incoming alert as notifying, suppressed by a notification's cooldown, or late."""
    messages_df = _read_posted_messages(
        spark, messages, outbox, as_stream=True, max_bytes=cooldown.MAX_BATCH_BYTES
    )
    thresholds_df = _load_thresholds(spark, rules)
    cooldown.start_cooldown(
        messages_df, thresholds_df, decisions, progress, _every(interval_s), cooldown_s
    ).awaitTermination()


@command
def stream_ruled_alerts(
    spark, table: str, rules: str, location: str, interval_s: float | None = None
):
    """Read the table and a folder of rules as two streams, and show the currently valid alerts."""
    live_view = RuleBasedAlerts(spark, location)
    spreads_df = _arriving(spark, table, "spread_books")
    live_view.start(
        spreads_df, _arriving(spark, rules, "alert_rules"), _every(interval_s)
    ).awaitTermination()
    return live_view.read()


@command
def monitor(
    spark,
    view: View,
    location: str,
    source: str | None = None,
    outbox: str | None = None,
    rules: str | None = None,
    interval_s: float | None = None,
):
    """Refresh a live view and show it.

    The posted-stats, latest-quotes, silent-books and alert-board views read a folder of posted messages
    or an --outbox. The other views read the spread table. The alert views require --rules.
    """
    view_class, table = {
        "sliding-stats": (monitors.SlidingStats, "spread_books"),
        "posted-stats": (monitors.PostedStats, "spread_messages"),
        "latest-quotes": (monitors.LatestQuotes, "spread_messages"),
        "silent-books": (monitors.SilentBooks, "spread_messages"),
        "alert-board": (monitors.SpreadBoard, "spread_messages"),
        "alert-episodes": (monitors.AlertEpisodes, "spread_books"),
        "alert-context": (monitors.AlertContext, "spread_books"),
        "alert-notifications": (monitors.Notifications, "spread_books"),
    }[view]
    if (source is None) == (outbox is None) or (outbox and table != "spread_messages"):
        raise SystemExit(
            "Pass either --source or, for a view of posted messages, --outbox"
        )
    stream_df = (
        read_outbox(spark, outbox, as_stream=True)
        if outbox
        else _arriving(spark, source, table)
    )
    live_view = view_class(
        _load_thresholds(spark, rules) if view.startswith("alert") else spark, location
    )
    live_view.start(stream_df, _every(interval_s)).awaitTermination()
    return live_view.read()


@command
def query(spark, name: str, data: str):
    """Run a built-in query on a folder of stored tables. Use the list command to see the query names."""
    queries = catalog.queries()
    if name not in queries:
        raise SystemExit(f"No query is called {name}")
    return queries[name](spark, data)


def _argument_options(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    if typing.get_origin(arg_type) is typing.Literal:
        type_options = {"choices": typing.get_args(arg_type)}
    else:
        arg_type = next(iter(typing.get_args(arg_type)), arg_type)
        type_options = {
            "type": datetime.fromisoformat if arg_type is datetime else arg_type
        }
    if parameter.default is parameter.empty:
        return type_options | {"required": True}
    return type_options | {"default": parameter.default}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="spreadlake", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; spark-submit decides by default"
    )
    parser.add_argument(
        "--output", help="a new Parquet folder for the result, instead of showing it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Name the ready-made queries.").set_defaults(
        run=None
    )
    for function in _COMMANDS:
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(run=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write the DataFrame that it returns."""
    options = vars(build_parser().parse_args(argv))
    handler, master, output = (
        options.pop(name) for name in ("run", "master", "output")
    )
    if handler is None:
        for name, function in catalog.queries().items():
            print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spreadlake").setLevel(logging.INFO)
    result_df = handler(build_session(master=master), **options)
    if result_df is not None and output:
        result_df.write.parquet(output)
    elif result_df is not None:
        result_df.show(PREVIEW_ROWS, truncate=False)
