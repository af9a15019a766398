"""Data quality checks for the spread table and its batch and lake exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import with_columns_evaluated_once
from spreadlake.functions.numbers import is_finite, round_price, spread_pct
from spreadlake.functions.times import (
    SECONDS_PER_MINUTE,
    second_to_timestamp,
    parse_batch_window,
    floor_to,
    partition_keys_from_path,
    offset_seconds,
    second_from_fields,
    wall_clock_second,
)
from spreadlake.operators.lines import parse_valid_lines, validate_lines
from spreadlake.schemas import SPREAD_COLUMNS

ROWS_PER_BATCH = 600


def _sum_copies_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def profile_table_quality(rows: DataFrame) -> DataFrame:
    """Count the stored rows that fail each quality check, per book. A row can fail several checks."""
    distinct_rows = rows.groupBy(*SPREAD_COLUMNS).agg(F.count("*").alias("copies"))
    checked_rows = with_columns_evaluated_once(
        distinct_rows,
        valid_time=F.isnotnull(wall_clock_second("orderbook_timestamp")),
        finite=is_finite("bid", "ask", "spread"),
        exact=spread_pct("bid", "ask"),
    )
    has_valid_time = F.col("valid_time")
    has_finite_values = F.col("finite")
    has_wrong_spread = (F.col("bid") == 0) | (F.col("spread") != round_price("exact"))
    return checked_rows.groupBy("book").agg(
        F.sum("copies").alias("n_rows"),
        _sum_copies_if(~has_valid_time).alias("n_bad_time"),
        _sum_copies_if(
            has_valid_time & (offset_seconds("orderbook_timestamp") != 0)
        ).alias("n_offset"),
        _sum_copies_if(~has_finite_values).alias("n_bad_number"),
        _sum_copies_if(has_finite_values & has_wrong_spread).alias("n_wrong_spread"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
    )


def audit_lake_partitions(lake_lines: DataFrame) -> DataFrame:
    """Count files and lines per minute partition, along with malformed, misplaced and duplicate lines."""
    is_valid = F.isnull("reject_reason")
    lines_with_partition = with_columns_evaluated_once(
        validate_lines(lake_lines.select("file_path", "line")),
        folder=second_from_fields(*partition_keys_from_path("file_path").values()),
    )
    return lines_with_partition.groupBy(
        second_to_timestamp("folder").alias("folder_minute")
    ).agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.count_if(~is_valid).alias("n_bad"),
        F.count_if(
            is_valid & (floor_to("second", SECONDS_PER_MINUTE) != F.col("folder"))
        ).alias("n_misplaced"),
        (
            F.count_if(is_valid) - F.count_distinct(F.when(is_valid, F.col("line")))
        ).alias("n_repeats"),
    )


def audit_batch_folders(
    batch_lines: DataFrame, rows_per_book: int = ROWS_PER_BATCH
) -> DataFrame:
    """Count missing seconds and rows outside the folder name's time window, per batch folder and book."""
    wall_clock = F.col("second") + offset_seconds("orderbook_timestamp")
    start, end = parse_batch_window("batch_folder")
    in_window = F.col("wall_second").between(F.col("start"), F.col("end"))
    counts_per_second = (
        parse_valid_lines(batch_lines.select("file_path", "line"))
        .filter(F.isnotnull("book"))
        .groupBy(
            F.substring_index("file_path", "/", 1).alias("batch_folder"),
            "book",
            wall_clock.alias("wall_second"),
        )
        .agg(F.count("*").alias("copies"))
    )
    return (
        with_columns_evaluated_once(counts_per_second, start=start, end=end)
        .groupBy(
            "batch_folder",
            "book",
            second_to_timestamp("start").alias("window_start"),
            second_to_timestamp("end").alias("window_end"),
        )
        .agg(
            F.sum("copies").alias("n_rows"),
            _sum_copies_if(~in_window).alias("n_outside"),
            F.count_if(in_window).alias("n_seconds"),
        )
        .withColumn(
            "short_by", F.greatest(rows_per_book - F.col("n_seconds"), F.lit(0))
        )
    )


def reconcile(batch_rows: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between the batches and the lake."""
    combined_rows = batch_rows.select(
        *SPREAD_COLUMNS, F.lit(True).alias("in_batch")
    ).unionByName(lake_rows.select(*SPREAD_COLUMNS, F.lit(False).alias("in_batch")))
    return (
        combined_rows.groupBy(*SPREAD_COLUMNS)
        .agg(
            F.count_if("in_batch").alias("batch_copies"),
            F.count_if(~F.col("in_batch")).alias("lake_copies"),
        )
        .filter(F.col("batch_copies") != F.col("lake_copies"))
    )
