"""Retention jobs: archive expired spread table rows to the lake, and restore lost rows from exports.

Both jobs compare per-row copy counts between source and target and append only the difference. They
store no state of their own, so a rerun after any failure picks up the remaining work.
"""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import replicate_rows
from spreadlake.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    second_to_timestamp,
    epoch_micros,
    event_micros,
    floor_to,
    wall_clock_second,
)
from spreadlake.operators.lines import validate_lines
from spreadlake.operators.quotes import filter_valid_times, with_second
from spreadlake.operators.records import filter_accepted, filter_rejected
from spreadlake.operators.snapshots import reject_long_texts
from spreadlake.session import cached, pin
from spreadlake.sinks.csv_files import append_to_lake
from spreadlake.sinks.spread_table import SpreadTable, read_hour_partitions
from spreadlake.sinks.storage import append_missing_rows, recover_micro_batches
from spreadlake.sources.lake import (
    read_batch_lines,
    read_lake_lines,
    read_matching_partitions,
    scan_matching_partitions,
)


def _record_key() -> Column:
    """Build a struct join key from a row's five values, in which null equals null and NaN equals NaN.

    CSV cannot distinguish an empty book from a null one, so the key treats them as equal.
    """
    book = F.nullif("book", F.lit("")).alias("book")
    return F.struct("orderbook_timestamp", book, "bid", "ask", "spread").alias("record")


def _count_copies(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(_record_key()).agg(F.count("*").alias(name))


def _with_copy_count(records_df: DataFrame, rows_df: DataFrame, name: str) -> DataFrame:
    return records_df.join(_count_copies(rows_df, name), "record", "left").fillna(
        {name: 0}
    )


def expire_spread_table(table: SpreadTable, lake: str, cutoff: datetime) -> DataFrame:
    """Delete rows with an event time before `cutoff`, after archiving any copies missing from the lake.

    Returns `n_deleted` and `n_appended` for each `minute_start` with deleted rows. Rows without a valid
    timestamp never expire. A lake line counts as archived only if it is in the partition for its own
    minute, and existing lines are never modified.

    The delete runs last, is atomic, and targets only the files that were archived. A failure at any
    point therefore loses no data, and an expired row that arrives mid-run is left for the next run.
    Only the table's hour partitions up to the cutoff and the lake's minute partitions with expired
    rows are read.

    A streaming export must not write to the same lake concurrently, but it may be lagging or have crashed.
    """
    recover_micro_batches(table.spark, lake)
    minute = floor_to("second", SECONDS_PER_MINUTE).alias("second")
    has_line_break = F.col("book").rlike("[\r\n]")
    is_expired = (event_micros() < epoch_micros(cutoff)).eqNullSafe(True)
    stored_df = with_second(table.read_files_before(cutoff))
    file_stats_df = pin(
        stored_df.groupBy("file_path", F.when(is_expired, minute).alias("second")).agg(
            F.count("*").alias("n_rows"), F.bool_or(has_line_break).alias("has_break")
        )
    )
    expired_stats_df = file_stats_df.filter(F.isnotnull("second"))

    archived_df = scan_matching_partitions(expired_stats_df, lake)
    if not (multiline_df := expired_stats_df.filter("has_break")).isEmpty():
        # A book name containing a line break produces a multiline record, which only a CSV reader can parse.
        archived_df = archived_df.drop("second").union(
            read_matching_partitions(multiline_df, lake).filter(has_line_break)
        )
    counts_df = _with_copy_count(
        _count_copies(stored_df.filter(is_expired), "n_stored"),
        archived_df,
        "n_archived",
    )
    diff_df = counts_df.select(
        "record.*", (F.col("n_stored") - F.col("n_archived")).alias("n_appended")
    )
    missing_df = pin(filter_valid_times(diff_df.filter(F.col("n_appended") > 0)))

    if not missing_df.isEmpty():
        append_to_lake(
            replicate_rows(missing_df, "n_appended"), lake, f"expiry-{uuid.uuid4().hex}"
        )
    if not expired_stats_df.isEmpty():
        is_expired_group = F.isnotnull("second")
        files_df = file_stats_df.groupBy("file_path").agg(
            F.some(is_expired_group).alias("is_due"),
            F.every(is_expired_group).alias("is_spent"),
        )
        table.delete_before(cutoff, files_df.filter("is_due"))

    return (
        expired_stats_df.select("second", F.col("n_rows").alias("n_deleted"))
        .unionByName(missing_df.select(minute, "n_appended"), allowMissingColumns=True)
        .fillna(0)
        .groupBy(second_to_timestamp("second").alias("minute_start"))
        .agg(
            F.sum("n_deleted").alias("n_deleted"),
            F.sum("n_appended").alias("n_appended"),
        )
    )


def with_retained_counts(
    expiry_report_df: DataFrame, retained_df: DataFrame
) -> DataFrame:
    """Add `n_kept` per minute to an expiry report. Rows without a valid timestamp are grouped under null."""
    retained_minutes_df = with_second(retained_df).select(
        second_to_timestamp(floor_to("second", SECONDS_PER_MINUTE)).alias(
            "minute_start"
        ),
        F.lit(1).alias("n_kept"),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_kept", "n_deleted", "n_appended")
    )
    return (
        retained_minutes_df.unionByName(expiry_report_df, allowMissingColumns=True)
        .groupBy("minute_start")
        .agg(*totals)
    )


def restore_spread_table(
    batches: str, lake: str, table: SpreadTable, quarantine: str
) -> DataFrame:
    """Append the copies of each row that exist in the exports but are missing from the table.

    Export runs overlap, so copy counts are never summed across them. `n_exported` is the maximum count
    in any single batch folder or lake file. Returns each exported row with `n_exported` and its copy
    counts in the table, `n_before` and `n_after`. Rejected lines are written to `quarantine` only once.
    """
    spark = table.spark
    batch_lines_df = read_batch_lines(spark, batches).select(
        "line", "file_path", F.col("batch_folder").alias("export")
    )
    lake_lines_df = read_lake_lines(spark, lake).select(
        "line", "file_path", F.col("file_path").alias("export")
    )
    with cached(
        reject_long_texts(validate_lines(batch_lines_df.union(lake_lines_df)))
    ) as validated_df:
        append_missing_rows(filter_rejected(validated_df).drop("export"), quarantine)
        export_counts_df = (
            filter_accepted(validated_df).groupBy(_record_key(), "export").count()
        )
        exported_df = pin(
            export_counts_df.groupBy("record").agg(F.max("count").alias("n_exported"))
        )

    hour = F.floor(wall_clock_second("record.orderbook_timestamp") / SECONDS_PER_HOUR)
    min_hour, max_hour = exported_df.agg(F.min(hour), F.max(hour)).first()
    hours = range(0) if min_hour is None else range(min_hour, max_hour + 1)
    counts_df = pin(
        _with_copy_count(
            exported_df, read_hour_partitions(spark, table.location, hours), "n_before"
        )
    )
    diff_df = counts_df.select(
        "record.*", (F.col("n_exported") - F.col("n_before")).alias("copies")
    )
    if not (missing_df := diff_df.filter(F.col("copies") > 0)).isEmpty():
        table.append(
            replicate_rows(missing_df, "copies"), f"restore-{uuid.uuid4().hex}"
        )
    report_df = _with_copy_count(
        counts_df, read_hour_partitions(spark, table.location, hours), "n_after"
    )
    return report_df.select("record.*", "n_exported", "n_before", "n_after")
