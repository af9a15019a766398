"""Maintenance jobs that load, compact and repair a CSV lake with malformed, duplicate or missing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.functions.times import (
    second_to_timestamp,
    event_time,
    partition_keys,
    format_iso_time,
)
from spreadlake.operators.lines import parse_valid_lines, validate_lines
from spreadlake.operators.quotes import build_quote_series
from spreadlake.operators.records import filter_accepted, filter_rejected
from spreadlake.schemas import LAKE_PARTITION_COLUMNS, SPREAD_COLUMNS
from spreadlake.session import cached, pin
from spreadlake.sinks.csv_files import append_to_lake
from spreadlake.sinks.storage import Folder, append_parquet, read_parquet, write_once
from spreadlake.sources.lake import read_lake_lines

HOUR_KEYS = LAKE_PARTITION_COLUMNS[:4]


def load_lake(spark: SparkSession, lake: str, quarantine: str) -> DataFrame:
    """Load valid lake lines as typed rows with event time and partition keys, and quarantine the rest."""
    validated_df = validate_lines(read_lake_lines(spark, lake))
    append_parquet(filter_rejected(validated_df), quarantine)
    event_ts = event_time("orderbook_timestamp", "second")
    return filter_accepted(validated_df).select(
        *SPREAD_COLUMNS, event_ts.alias("ts"), *LAKE_PARTITION_COLUMNS
    )


def compact_lake(lines_df: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Deduplicate a lake's lines and write them as a new Parquet lake partitioned by event hour.

    If the input has changed since the last run, atomically add a generation `<number>-<input digest>`
    under `target` and quarantine any new invalid lines. Return the latest generation; older ones
    can be expired.
    """
    spark = lines_df.sparkSession
    with cached(validate_lines(lines_df)) as validated_df:
        event_ts = event_time("orderbook_timestamp", "second")
        compacted_df = (
            filter_accepted(validated_df)
            .groupBy("book", event_ts.alias("ts"), "bid", "ask", "spread")
            .agg(F.count("*").alias("copies"))
            .withColumns(partition_keys(F.unix_seconds("ts")))
            .select("book", "ts", "bid", "ask", "spread", *HOUR_KEYS, "copies")
        )
        # Sort the files to enable data skipping by book and time.
        sorted_df = compacted_df.hint("rebalance", *HOUR_KEYS).sortWithinPartitions(
            *HOUR_KEYS, "book", "ts"
        )
        generations_dir = Folder(spark, target)
        generation_name = _resolve_generation_name(generations_dir, validated_df)
        Folder(spark, quarantine).create()
        rejected_df = filter_rejected(validated_df)
        append_parquet(
            rejected_df.exceptAll(read_parquet(spark, quarantine, rejected_df)),
            quarantine,
            f"compaction-{generation_name}",
        )
        latest_generation = write_once(
            generations_dir,
            generation_name,
            sorted_df.write.partitionBy(*HOUR_KEYS).parquet,
        )
    return read_parquet(spark, latest_generation.path, compacted_df).select(
        *compacted_df.columns
    )


def _resolve_generation_name(generations_dir: Folder, lines_df: DataFrame) -> str:
    hash_sum = lines_df.agg(F.sum(F.xxhash64("line").cast("decimal(38,0)"))).first()[0]
    digest = f"{int(hash_sum or 0) % 2**64:016x}"
    latest_number, _, latest_digest = max(
        generations_dir.names(), default="0-"
    ).partition("-")
    return f"{int(latest_number) + (digest != latest_digest):06d}-{digest}"


def repair_lake(spreads_df: DataFrame, lake: str) -> DataFrame:
    """Append and return a quote for each book and second that is in the table but missing from the lake.

    Rows with an empty book name are skipped, because CSV cannot distinguish it from a null.
    """
    existing_keys_df = (
        parse_valid_lines(read_lake_lines(spreads_df.sparkSession, lake))
        .select("book", "second")
        .distinct()
    )
    series_df = build_quote_series(spreads_df.filter(F.col("book") != ""))
    missing_df = pin(series_df.join(existing_keys_df, ["book", "second"], "left_anti"))
    append_to_lake(
        missing_df.withColumn("orderbook_timestamp", format_iso_time("second")), lake
    )
    return missing_df.withColumns(
        {"ts": second_to_timestamp("second"), **partition_keys("second")}
    ).select("book", "ts", "bid", "ask", "spread", *LAKE_PARTITION_COLUMNS)
