"""Scans, audits and maintenance jobs for the lake and the stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spreadlake.jobs import lake_care, retention, table_care
from spreadlake.jobs.ingest import store_responses
from spreadlake.operators import audits
from spreadlake.operators.alerts import (
    CONTEXT_S,
    get_current_thresholds,
    detect_spread_alerts,
)
from spreadlake.operators.lines import parse_valid_lines
from spreadlake.session import new_workspace_path
from spreadlake.sinks.csv_files import LAKE_NAME, restore_batches, restore_lake
from spreadlake.sinks.spread_table import SpreadTable
from spreadlake.sources import lake
from spreadlake.sources.tables import read_location, read_table

SCAN_START = datetime(2024, 12, 29, 12, 29, 30, tzinfo=UTC)
SCAN_END = datetime(2024, 12, 29, 17, 30, 10, tzinfo=UTC)
EXPIRY_CUTOFF = datetime(2025, 1, 1, 0, 0, 30, tzinfo=UTC)


def _restore_archived_lake(
    spark: SparkSession, data_dir: str, keep_files: bool = False
) -> str:
    lake_path = f"{new_workspace_path(spark, 'lake')}/{LAKE_NAME}"
    restore_lake(read_table(spark, data_dir, "lake_lines"), lake_path, keep_files)
    return lake_path


def _copy_spread_table(spark: SparkSession, data_dir: str) -> SpreadTable:
    table = SpreadTable(spark, new_workspace_path(spark, "table"))
    table.append(read_table(spark, data_dir, "spread_books"))
    return table


def read_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived lake and load it as typed rows, quarantining malformed lines."""
    return lake_care.load_lake(
        spark,
        _restore_archived_lake(spark, data_dir),
        new_workspace_path(spark, "quarantine"),
    )


def scan_lake_window(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
) -> DataFrame:
    """Restore the archived lake and read an inclusive time range, scanning only the matching minute partitions."""
    return lake.scan_lake_window(
        spark, _restore_archived_lake(spark, data_dir), start, end
    )


def scan_lake_around_alerts(
    spark: SparkSession, data_dir: str, radius_s: int = CONTEXT_S
) -> DataFrame:
    """Restore the archived lake and read the quotes around each alert, scanning only the matching minute partitions."""
    thresholds_df = get_current_thresholds(read_table(spark, data_dir, "alert_rules"))
    alerts_df = detect_spread_alerts(
        read_table(spark, data_dir, "spread_books"), thresholds_df
    )
    return lake.scan_lake_around(
        alerts_df, _restore_archived_lake(spark, data_dir), radius_s
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archived lake into hourly Parquet partitions, with no duplicate or misplaced rows."""
    workspace = new_workspace_path(spark, "compaction")
    lines_df = read_table(spark, data_dir, "lake_lines")
    return lake_care.compact_lake(
        lines_df, f"{workspace}/hourly", f"{workspace}/quarantine"
    )


def repair_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived lake, backfill missing quotes from the spread table, and return the added rows."""
    spreads_df = read_table(spark, data_dir, "spread_books")
    return lake_care.repair_lake(spreads_df, _restore_archived_lake(spark, data_dir))


def lake_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, malformed lines, misplaced rows and duplicates per minute partition of the lake."""
    return audits.audit_lake_partitions(read_table(spark, data_dir, "lake_lines"))


def batch_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch folder's contents against its name and the expected 600 rows per book."""
    return audits.audit_batch_folders(read_table(spark, data_dir, "batch_lines"))


def batch_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the batch folders with the lake and return the mismatched rows."""
    return audits.reconcile(
        parse_valid_lines(read_table(spark, data_dir, "batch_lines")),
        parse_valid_lines(read_table(spark, data_dir, "lake_lines")),
    )


def table_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable timestamps, time zone offsets, invalid numbers, incorrect spreads and duplicates per book."""
    return audits.profile_table_quality(read_table(spark, data_dir, "spread_books"))


def backfill_table_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the spread table with missing quotes from the archive, and return the inserted rows."""
    table = _copy_spread_table(spark, data_dir)
    return table_care.backfill_from_archive(
        read_table(spark, data_dir, "book_responses"), table
    )


def expire_spread_table(
    spark: SparkSession, data_dir: str, cutoff: datetime = EXPIRY_CUTOFF
) -> DataFrame:
    """Archive and then delete expired rows from a copy of the spread table; return row counts per minute."""
    table = _copy_spread_table(spark, data_dir)
    expired_df = retention.expire_spread_table(
        table, _restore_archived_lake(spark, data_dir), cutoff
    )
    return retention.with_retained_counts(expired_df, table.read())


def restore_spread_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore rows found only in the exports into a copy of the spread table; return occurrence counts per row."""
    batches_path = new_workspace_path(spark, "batches")
    quarantine_path = new_workspace_path(spark, "quarantine")
    restore_batches(read_table(spark, data_dir, "batch_lines"), batches_path)
    lake_path = _restore_archived_lake(spark, data_dir, keep_files=True)
    return retention.restore_spread_table(
        batches_path, lake_path, _copy_spread_table(spark, data_dir), quarantine_path
    )


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the responses, revalidate the rejected ones with more decimal places, and return the recovered rows."""
    workspace = new_workspace_path(spark, "reprocess")
    table = SpreadTable(spark, f"{workspace}/table")
    quarantine_path = f"{workspace}/quarantine"
    store_responses(
        read_table(spark, data_dir, "book_responses"),
        table,
        lake=None,
        quarantine=quarantine_path,
    )
    rejected_df = read_location(spark, quarantine_path, "book_responses")
    return table_care.reprocess_quarantine(
        rejected_df, table, f"{workspace}/still_refused"
    )


def merge_messages_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert posted records into a table keyed by book and second, and return the full table."""
    workspace = new_workspace_path(spark, "merge")
    table = table_care.QuoteTable(spark, f"{workspace}/quotes")
    table.load(read_table(spark, data_dir, "spread_books"))
    table.merge(
        read_table(spark, data_dir, "spread_messages"),
        f"{workspace}/quarantine",
        "posted",
    )
    return table.read("posted")


def refresh_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-minute summary table, update it incrementally with the posted records, and return it."""
    stats_table = table_care.MinuteStats(spark, new_workspace_path(spark, "minutes"))
    stats_table.load(read_table(spark, data_dir, "spread_books"))
    stats_table.add(read_table(spark, data_dir, "spread_messages"), "posted")
    return stats_table.read()


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current thresholds, recalibrate each to its book's 99th percentile spread, and return them."""
    threshold_table = table_care.ThresholdTable(
        spark, new_workspace_path(spark, "thresholds")
    )
    threshold_table.load(read_table(spark, data_dir, "alert_rules"))
    threshold_table.calibrate(
        read_table(spark, data_dir, "spread_books"), "calibration"
    )
    return threshold_table.read()
