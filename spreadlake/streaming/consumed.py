"""Find landing files that every stream has finished processing.

A file stream lists its entire source folder on every trigger, so it slows down as a landing folder or
outbox grows. Each stream's checkpoint records which files it has processed. Once all streams reading
a folder have processed a file, the folder's owner can archive it.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.sinks.storage import Folder, list_files

_SOURCE_LOG_SCHEMA = "path STRING, batchId BIGINT"
# An offset log file starts with a version line and a metadata line, followed by one line per source.
_HEADER_LINES = 2


def _normalize_uri(uri_col: str) -> Column:
    """Normalize a URI without a host so that `scheme:///path` and `scheme:/path` compare equal."""
    return F.regexp_replace(uri_col, "^([^:/]+):///", "$1:/").alias("address")


def _read_committed_files(spark: SparkSession, progress: str) -> DataFrame:
    """Return the URI (`address`) of each file a stream processed before its last committed batch.

    The last committed batch is excluded because a restart reopens its files.
    """
    files_df = spark.createDataFrame([], "address STRING")
    last_batch_id = max(
        map(int, (Folder(spark, progress) / "commits").names()), default=0
    )
    if last_batch_id == 0:
        return files_df
    offset_log = (
        spark.read.text(f"{progress}/offsets/{last_batch_id - 1}", wholetext=True)
        .first()
        .value
    )
    for source_index, offset in enumerate(offset_log.splitlines()[_HEADER_LINES:]):
        if "logOffset" in offset:
            source_log_df = spark.read.schema(_SOURCE_LOG_SCHEMA).json(
                f"{progress}/sources/{source_index}"
            )
            committed_df = source_log_df.filter(
                F.col("batchId") <= json.loads(offset)["logOffset"]
            )
            files_df = files_df.union(committed_df.select(_normalize_uri("path")))
    return files_df


def list_consumed_files(
    spark: SparkSession, folder: str, checkpoints: Sequence[str]
) -> DataFrame:
    """Return the `file_path` of each file under `folder` that all the given streams have processed.

    `checkpoints` must list the checkpoint location of every stream that reads the folder; the streams
    may still be running. If any has not started, or reads a different folder, no files are returned.
    """
    if not checkpoints:
        raise ValueError("Name the progress of each stream that follows the folder")
    files_df = list_files(spark, [folder]).select(
        "file_path", _normalize_uri("file_path")
    )
    for checkpoint in checkpoints:
        files_df = files_df.join(
            _read_committed_files(spark, checkpoint), "address", "left_semi"
        )
    return files_df.select("file_path")
