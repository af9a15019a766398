"""Queries for order book collection and spread record ingestion."""

from pyspark.sql import DataFrame, SparkSession

from spreadlake.jobs.export import lake_under
from spreadlake.jobs.ingest import collect_records, ingest_messages, store_responses
from spreadlake.operators import book_changes, collectors, depth, snapshots
from spreadlake.operators.records import (
    filter_accepted,
    parse_valid_records,
    validate_messages,
    filter_rejected,
)
from spreadlake.schemas import RECORD_SCHEMA, SPREAD_COLUMNS
from spreadlake.session import new_workspace_path
from spreadlake.sinks.spread_table import SpreadTable
from spreadlake.sinks.storage import append_parquet, read_parquet
from spreadlake.sources.lake import read_lake
from spreadlake.sources.tables import read_table


def poll_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scheduled collector request with its URL."""
    return collectors.build_request_plan(read_table(spark, data_dir, "collector_runs"))


def collector_settings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book configured for a collector, with its URL and any configuration problem."""
    return collectors.audit_collector_settings(
        read_table(spark, data_dir, "collector_runs"),
        read_table(spark, data_dir, "spread_books"),
    )


def spread_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid, best ask and spread of each valid response, without writing any output."""
    validated = snapshots.validate_responses(
        read_table(spark, data_dir, "book_responses")
    )
    return filter_accepted(validated).select("response_id", *SPREAD_COLUMNS)


def collect_spread_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw responses to spread records, publish them as JSON, and read the messages back."""
    workspace = new_workspace_path(spark, "collect")
    responses = read_table(spark, data_dir, "book_responses")
    collect_records(responses, f"{workspace}/outbox", f"{workspace}/quarantine")
    return spark.read.schema(RECORD_SCHEMA).json(f"{workspace}/outbox")


def ingest_webhook_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate webhook records, append them to a new spread table, and return the table."""
    workspace = new_workspace_path(spark, "ingest")
    table = SpreadTable(spark, f"{workspace}/table")
    ingest_messages(
        read_table(spark, data_dir, "spread_messages"), table, f"{workspace}/quarantine"
    )
    return table.read()


def snapshots_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw responses into the spread table, ten-minute batches and the lake, and return the lake's rows."""
    workspace = new_workspace_path(spark, "snapshots")
    export_root = f"{workspace}/exports"
    store_responses(
        read_table(spark, data_dir, "book_responses"),
        SpreadTable(spark, f"{workspace}/table"),
        lake_under(export_root),
        f"{workspace}/quarantine",
        batches=export_root,
    )
    return read_lake(spark, lake_under(export_root))


def _quarantine_rejects(validated: DataFrame) -> DataFrame:
    spark = validated.sparkSession
    rejected = filter_rejected(validated)
    quarantine_path = new_workspace_path(spark, "quarantine")
    append_parquet(rejected, quarantine_path)
    return read_parquet(spark, quarantine_path, rejected)


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that fail validation and return each with its reject reason."""
    validated = snapshots.validate_responses(
        read_table(spark, data_dir, "book_responses")
    )
    return _quarantine_rejects(validated).select(
        "response_id", "requested_book", "reject_reason"
    )


def record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine webhook records that fail validation and return each with its reject reason."""
    validated = validate_messages(read_table(spark, data_dir, "spread_messages"))
    return _quarantine_rejects(validated).select(
        "message_id", "received_at", "reject_reason"
    )


def snapshot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw responses into one row per order book level."""
    return snapshots.explode_snapshot_levels(
        read_table(spark, data_dir, "book_responses")
    )


def top_of_book_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots whose first level is not the best price."""
    return depth.audit_top_of_book(read_table(spark, data_dir, "book_responses"))


def rounding_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread error and data loss per book caused by rounding prices to two decimal places."""
    return depth.compute_rounding_loss(read_table(spark, data_dir, "book_responses"))


def depth_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's depth and imbalance over the top five price levels per side."""
    return depth.compute_depth_imbalance(read_table(spark, data_dir, "book_responses"))


def spread_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's effective spread for three order sizes."""
    return depth.compute_spread_by_order_size(
        read_table(spark, data_dir, "book_responses")
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rate limit usage, failures, latency and staleness per host and minute."""
    return collectors.compute_fetch_health(
        read_table(spark, data_dir, "book_responses"),
        read_table(spark, data_dir, "collector_runs"),
    )


def polling_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled, recorded, answered and valid requests, and distinct snapshot seconds, per run and book."""
    return collectors.compute_polling_funnel(
        read_table(spark, data_dir, "book_responses"),
        read_table(spark, data_dir, "collector_runs"),
    )


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ingestion delay of webhook records per book and hour."""
    return collectors.profile_ingest_delay(
        parse_valid_records(read_table(spark, data_dir, "spread_messages"))
    )


def window_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected, observed, missing and duplicate seconds per book and ten-minute window."""
    return collectors.audit_window_completeness(
        read_table(spark, data_dir, "spread_books"),
        read_table(spark, data_dir, "collector_runs"),
    )


def order_book_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price levels added, resized and removed between each book's consecutive snapshots."""
    return book_changes.compute_order_book_changes(
        read_table(spark, data_dir, "book_responses")
    )
