"""CSV writers for the two export outputs: named batch directories and the minute-partitioned lake."""

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from spreadlake.functions.times import (
    SECONDS_PER_MINUTE,
    SECONDS_PER_TEN_MINUTES,
    batch_folder,
    floor_to,
    partition_keys_from_path,
    partition_keys,
)
from spreadlake.schemas import LAKE_PARTITION_COLUMNS, SPREAD_COLUMNS
from spreadlake.sinks.storage import Folder, append, stage_change, write_once

LAKE_NAME = "spread_books_partitioned"
# Marker file indicating that no more rows will be added to a batch directory.
SEAL_MARKER = "_SEALED"

# No header, RFC 4180 quote escaping, and no whitespace trimming.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
MAX_ROWS_PER_FILE = 2_000_000


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)


def _maybe_rebalance(rows: DataFrame, start: Column, rebalance: bool) -> DataFrame:
    """Optionally rebalance by `start`, so small partitions get one file and skewed ones are split across tasks."""
    output_df = rows.select(*SPREAD_COLUMNS, start.alias("start"))
    return output_df.hint("rebalance", "start") if rebalance else output_df


def append_to_lake(
    rows: DataFrame, lake: str, change_id: str | None = None, rebalance: bool = True
) -> None:
    """Append spread rows to the lake, partitioned by the year/month/day/hour/minute of `second`.

    Consecutive exports share a minute partition, so existing files are never overwritten.
    `rebalance` can be disabled if the input is already partitioned by time.
    """
    output_df = (
        _maybe_rebalance(rows, floor_to("second", SECONDS_PER_MINUTE), rebalance)
        .withColumns(partition_keys("start"))
        .drop("start")
    )
    writer = _csv_writer(output_df).partitionBy(*LAKE_PARTITION_COLUMNS)
    append(rows.sparkSession, lake, lambda path: writer.csv(path, "append"), change_id)


def restore_lake(lines: DataFrame, lake: str, keep_files: bool = False) -> None:
    """Restore archived lines to the minute partitions in their `file_path`, preserving malformed lines.

    Files within a partition are merged unless `keep_files` is set.
    """
    partitioned_df = lines.withColumns(partition_keys_from_path("file_path"))
    partitioned_df = (
        _repartition_by_file(partitioned_df)
        if keep_files
        else partitioned_df.hint("rebalance", *LAKE_PARTITION_COLUMNS)
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *LAKE_PARTITION_COLUMNS, "file_path", "line_no"
    )
    sorted_df.select("line", *LAKE_PARTITION_COLUMNS).write.partitionBy(
        *LAKE_PARTITION_COLUMNS
    ).text(lake)


def _repartition_by_file(lines: DataFrame) -> DataFrame:
    """Repartition so that each file goes to a single task and no task gets two files from the same minute."""
    max_files_per_minute = (
        lines.groupBy(*LAKE_PARTITION_COLUMNS)
        .agg(F.count_distinct("file_path").alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )
    n_tasks = max(
        max_files_per_minute or 0,
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    file_rank = F.dense_rank().over(
        Window.partitionBy(*LAKE_PARTITION_COLUMNS).orderBy("file_path")
    )
    partition_id = (
        F.pmod(F.hash(*LAKE_PARTITION_COLUMNS), F.lit(n_tasks)) + file_rank
    ) % n_tasks
    return lines.withColumn("task", partition_id).repartitionById(
        n_tasks, F.col("task")
    )


def restore_batches(lines: DataFrame, root: str) -> None:
    """Restore archived lines to the batch directories in their `file_path`, which must not already exist."""
    partitioned_df = lines.withColumn(
        "folder", F.substring_index("file_path", "/", 1)
    ).hint("rebalance", "folder")
    sorted_df = partitioned_df.sortWithinPartitions(
        "folder", "file_path", "line_no"
    ).select("line", "folder")
    target_dir = Folder(lines.sparkSession, root)
    staging_dir = stage_change(
        target_dir, uuid.uuid4().hex, sorted_df.write.partitionBy("folder").text
    )
    for entry in staging_dir.names():
        (staging_dir / entry).move_to(target_dir / entry.removeprefix("folder="))


def write_batch(rows: DataFrame, root: str, name: str) -> None:
    """Write spread rows to the batch directory `root/name`, which must not already exist."""
    parent = Folder(rows.sparkSession, root)
    if (parent / name).exists():
        raise FileExistsError(f"{parent.path}/{name}")
    write_once(
        parent, name, _csv_writer(rows.select(*SPREAD_COLUMNS).hint("rebalance")).csv
    )


def write_batches(
    rows: DataFrame,
    root: str,
    change_id: str | None = None,
    window_s: int = SECONDS_PER_TEN_MINUTES,
    extend: bool = False,
    rebalance: bool = True,
) -> None:
    """Write spread rows in a single pass, with one batch directory per window `start`.

    If any of the directories exists, fail without publishing, unless `extend` allows appending files.
    Retrying with the same `change_id` completes an interrupted write and is otherwise a no-op.
    `rebalance` can be disabled if the input is already partitioned by window.
    """
    spark, start = rows.sparkSession, F.col("start")
    target_dir = Folder(spark, root)
    writer = _csv_writer(_maybe_rebalance(rows, start, rebalance)).partitionBy("start")
    staging_dir = stage_change(target_dir, change_id or uuid.uuid4().hex, writer.csv)
    window_starts = pa.array(
        (int(entry.removeprefix("start=")) for entry in staging_dir.names()), pa.int64()
    )
    batch_names_df = spark.createDataFrame(pa.table({"start": window_starts})).select(
        start, batch_folder(start, start + window_s)
    )
    moves = [
        (staging_dir / f"start={window_start}", target_dir / name)
        for window_start, name in batch_names_df.collect()
    ]
    if not extend and (
        existing_paths := [
            batch_dir.path for _, batch_dir in moves if batch_dir.exists()
        ]
    ):
        raise FileExistsError(existing_paths[0])
    for source_dir, batch_dir in moves:
        if extend and batch_dir.exists():
            source_dir.move_content_to(batch_dir)
        else:
            source_dir.move_to(batch_dir)
