"""The five-column spread table, with no primary key, no deduplication and immutable files.

Rows are partitioned by wall-clock hour, such as `hour=2025-01-01T00`, so jobs on recent data can skip
older partitions. The partition key is not a table column. Rows with invalid timestamps go to a separate
partition, so that every other file eventually expires in full.

Old rows are soft-deleted with tombstones in `_deleted`, which record a cutoff timestamp per file. The
delete is atomic, and concurrent batch or streaming readers never see missing files or duplicated rows.
A file whose rows are all deleted is flagged `is_spent`, and the table's owner may remove it.
"""

import hashlib
import sys
from collections.abc import Container
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    event_time,
    wall_clock_second,
    epoch_second_bounds,
)
from spreadlake.operators.lookup import lookup_join
from spreadlake.schemas import (
    MAX_BOOK_LENGTH,
    MAX_TIMESTAMP_LENGTH,
    SPREAD_COLUMNS,
    SPREAD_ROW_SCHEMA,
    MAX_COLUMN_LENGTHS,
)
from spreadlake.sinks.storage import (
    Folder,
    append,
    coarse_listing,
    list_files,
    to_sql_literal,
    write_once,
)

# Exclusive upper bound on the UTC offset of a wall-clock timestamp.
MAX_OFFSET_HOURS = 24

_TOMBSTONE_SCHEMA = "file_path STRING, deleted_before_us BIGINT, is_spent BOOLEAN"


class SpreadTable:
    """A catalog table backed by a Parquet directory, created if missing.

    `name` defaults to a unique name derived from the location. SQL queries on the table ignore
    tombstones; use `read` to exclude soft-deleted rows.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = location
        self.name = (
            name or f"spread_books_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        Folder(spark, location).create()
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} (
                orderbook_timestamp VARCHAR({MAX_TIMESTAMP_LENGTH}),
                book VARCHAR({MAX_BOOK_LENGTH}),
                bid DOUBLE,
                ask DOUBLE,
                spread DOUBLE
            ) USING parquet OPTIONS (recursiveFileLookup true) LOCATION {to_sql_literal(location)}
            """)

    def append(self, rows: DataFrame, change_id: str | None = None) -> None:
        """Append rows, idempotently if `change_id` is given. Fail if a string exceeds its length limit."""
        validated_df = rows.select(*SPREAD_COLUMNS).withColumns(
            {
                name: _enforce_max_length(name, max_length)
                for name, max_length in MAX_COLUMN_LENGTHS.items()
            }
        )
        raw_timestamp = F.col("orderbook_timestamp")
        hour = F.when(
            F.isnotnull(wall_clock_second(raw_timestamp)),
            F.substring(raw_timestamp, 1, 13),
        ).otherwise("invalid")
        writer = (
            validated_df.withColumn("hour", hour)
            .hint("rebalance", "hour")
            .write.partitionBy("hour")
        )
        append(
            self.spark,
            self.location,
            lambda path: writer.parquet(path, "append"),
            change_id,
        )

    def read(self) -> DataFrame:
        """Read the table, excluding soft-deleted rows."""
        self.spark.catalog.refreshTable(self.name)
        return read_hour_partitions(self.spark, self.location)

    def read_files_before(self, cutoff: datetime) -> DataFrame:
        """Read rows, with their `file_path`, from all files that may contain event times before `cutoff`."""
        last_hour = (
            epoch_micros(cutoff) // MICROS_PER_SECOND // SECONDS_PER_HOUR
            + MAX_OFFSET_HOURS
        )
        return read_hour_partitions(
            self.spark,
            self.location,
            range(-sys.maxsize, last_hour + 1),
            with_files=True,
        )

    def delete_before(self, cutoff: datetime, files_df: DataFrame) -> None:
        """Soft-delete rows with an event time before `cutoff` from the given files; later files are unaffected.

        `files_df` has a `file_path` column and an `is_spent` flag, true if the delete covers the whole file.
        """
        cutoff_us = F.lit(epoch_micros(cutoff)).cast("long")
        new_tombstones_df = files_df.select(
            "file_path", cutoff_us.alias("deleted_before_us"), "is_spent"
        )
        existing_tombstones_df = _read_tombstones(self.spark, self.location)
        tombstones_df = (
            new_tombstones_df
            if existing_tombstones_df is None
            else new_tombstones_df.unionByName(
                self._still_there(existing_tombstones_df)
            )
        )
        merged_df = tombstones_df.groupBy("file_path").agg(
            *(F.max(name).alias(name) for name in tombstones_df.columns[1:])
        )
        tombstone_dir = Folder(self.spark, self.location) / "_deleted"
        write_once(
            tombstone_dir,
            f"{int(max(tombstone_dir.names(), default=-1)) + 1:09d}",
            merged_df.write.parquet,
        )

    def spent_files(self) -> DataFrame:
        """Return the `file_path` of each fully deleted file, which can be removed to reclaim storage."""
        tombstones_df = _read_tombstones(self.spark, self.location)
        if tombstones_df is None:
            return self.spark.createDataFrame([], "file_path STRING")
        return self._still_there(tombstones_df.filter("is_spent")).select("file_path")

    def _still_there(self, files_df: DataFrame) -> DataFrame:
        return files_df.join(
            list_files(self.spark, [self.location]), "file_path", "left_semi"
        )


def _read_tombstones(spark: SparkSession, location: str) -> DataFrame | None:
    root = Folder(spark, location)
    versions = (root / "_deleted").names() if root.is_folder() else []
    return (
        spark.read.schema(_TOMBSTONE_SCHEMA).parquet(
            f"{root.path}/_deleted/{versions[-1]}"
        )
        if versions
        else None
    )


def _matches_hours(partition_name: str, hours: Container[int]) -> bool:
    try:
        return (
            epoch_micros(datetime.strptime(partition_name, "hour=%Y-%m-%dT%H"))
            // MICROS_PER_SECOND
            // SECONDS_PER_HOUR
            in hours
        )
    except ValueError:
        return not partition_name.startswith("hour=")


def _list_paths_for_hours(
    spark: SparkSession,
    location: str,
    hours: Container[int] | None,
    tombstones_df: DataFrame | None,
) -> list[str]:
    """Return the paths to scan for the given hours, pruning fully deleted partitions."""
    names = (
        []
        if hours is None and tombstones_df is None
        else Folder(spark, location).names()
    )
    if not any(name.startswith("hour=") for name in names):
        return [location]
    paths = {
        name: f"{location}/{name}"
        for name in names
        if hours is None or _matches_hours(name, hours)
    }
    if tombstones_df is None or not paths:
        return list(paths.values())
    files_df = list_files(spark, list(paths.values())).join(
        tombstones_df, "file_path", "left"
    )
    files_by_partition = files_df.groupBy(
        F.regexp_extract("file_path", r"/(hour=[^/]+)/[^/]+\z", 1)
    )
    is_fully_deleted = dict(
        files_by_partition.agg(F.every(F.col("is_spent").eqNullSafe(True))).collect()
    )
    return [path for name, path in paths.items() if not is_fully_deleted.get(name)]


def read_hour_partitions(
    spark: SparkSession,
    location: str,
    hours: Container[int] | None = None,
    with_files: bool = False,
) -> DataFrame:
    """Read a table directory, optionally pruned to the given wall-clock `hours` since the epoch.

    Files outside the hour partitions, such as those of an unpartitioned Parquet table, are always read.
    Set `with_files` to include a `file_path` column.
    """
    tombstones_df = _read_tombstones(spark, location)
    columns = [*SPREAD_COLUMNS, *["file_path"] * with_files]
    if not (paths := _list_paths_for_hours(spark, location, hours, tombstones_df)):
        return spark.createDataFrame(
            [], f"{SPREAD_ROW_SCHEMA}, file_path STRING"
        ).select(*columns)
    with coarse_listing(spark):
        rows = spark.read.schema(SPREAD_ROW_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )
    # Selecting the file path adds a hidden metadata column to the scan, even if it is dropped later.
    if with_files or tombstones_df is not None:
        rows = rows.select("*", "_metadata.file_path")
    return (
        rows
        if tombstones_df is None
        else _apply_tombstones(rows, tombstones_df).select(*columns)
    )


def _apply_tombstones(rows: DataFrame, tombstones_df: DataFrame) -> DataFrame:
    is_deleted = F.col("deleted_before_us") > F.unix_micros(
        event_time("orderbook_timestamp")
    )
    return (
        lookup_join(rows, tombstones_df, ["file_path"], "left")
        .filter(~is_deleted.eqNullSafe(True))
        .select(*rows.columns)
    )


def exclude_deleted_rows(rows: DataFrame, location: str) -> DataFrame:
    """Filter out soft-deleted rows from data read directly from the table's files. Requires `file_path`."""
    tombstones_df = _read_tombstones(rows.sparkSession, location)
    return rows if tombstones_df is None else _apply_tombstones(rows, tombstones_df)


def read_recent_hours(
    spark: SparkSession, location: str, now: datetime, lookback: timedelta
) -> DataFrame:
    """Read the hour partitions that overlap the window from `now - lookback` to `now`."""
    first_second, last_second = epoch_second_bounds(now - lookback, now)
    return read_hour_partitions(
        spark,
        location,
        range(first_second // SECONDS_PER_HOUR, last_second // SECONDS_PER_HOUR + 1),
    )


def _enforce_max_length(name: str, max_length: int) -> Column:
    message = f"{name} is longer than {max_length} characters"
    return F.when(F.length(name) > max_length, F.raise_error(message)).otherwise(
        F.col(name)
    )
