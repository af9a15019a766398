"""Streaming sources for landing folders, and helpers to replay a stored table as a stream."""

import math
import re
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from spreadlake.sinks.storage import Folder

# Caps the micro-batch size when a stream starts with a large backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30
# By default Spark skips files over a week older than the newest one, such as a restored archive.
_MAX_FILE_AGE = "1000000d"
_ID_BITS = 21


def _create_stream_reader(spark: SparkSession, max_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge=_MAX_FILE_AGE
    )


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first and with no age limit."""
    return (
        _create_stream_reader(spark, max_bytes)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def read_outbox(
    spark: SparkSession,
    outbox: str,
    as_stream: bool = False,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the lines published by a collector as posted messages.

    `received_at` is the file's modification time. `message_id` increases with that time, so the later
    message wins an upsert. Duplicate lines within a file share the same id.
    """
    Folder(spark, outbox).create()
    reader = _create_stream_reader(spark, max_bytes) if as_stream else spark.read
    modified_at = F.col("_metadata.file_modification_time")
    line_hash = F.pmod(F.xxhash64("_metadata.file_name", "value"), F.lit(1 << _ID_BITS))
    return reader.text(outbox).select(
        (F.shiftleft(F.unix_millis(modified_at), _ID_BITS) + line_hash).alias(
            "message_id"
        ),
        modified_at.alias("received_at"),
        F.col("value").alias("body"),
    )


class TableReplayer:
    """Replay a stored table into a landing folder in `count` deliveries, optionally sorted by `order`."""

    def __init__(
        self,
        table: DataFrame,
        workspace: str,
        count: int = 2,
        order: Sequence[str] = (),
    ):
        self.table, self.count = table, count
        spark = table.sparkSession
        self.waiting, self.landing = (
            Folder(spark, f"{workspace}/{name}") for name in ("waiting", "landing")
        )
        records_per_file = math.ceil(
            table.count() / (count * spark.sparkContext.defaultParallelism)
        )
        df = table.orderBy(*order) if order else table
        df.write.option("maxRecordsPerFile", records_per_file).parquet(
            self.waiting.path
        )
        self.landing.create()
        file_names = sorted(self.waiting.names(), key=_part_file_sort_key)
        # Assign increasing modification times, since a rate-limited stream reads files in that order.
        self.files = list(enumerate(file_names, time.time_ns() // 1_000_000))

    def land(self, delivery_index: int) -> None:
        """Move the files of one delivery into the landing folder. `delivery_index` is zero-based."""
        start, end = (
            len(self.files) * index // self.count
            for index in (delivery_index, delivery_index + 1)
        )
        for mtime_ms, name in self.files[start:end]:
            (self.waiting / name).set_time(mtime_ms)
            (self.waiting / name).move_to(self.landing / name)

    def stream(self, max_bytes: int = MAX_BYTES_PER_BATCH) -> DataFrame:
        """Return a streaming DataFrame over the landing folder."""
        return read_landing_stream(
            self.table.sparkSession, self.landing.path, self.table.schema, max_bytes
        )


def _part_file_sort_key(name: str) -> list[int]:
    """Parse the task number and per-task file counter from a part file name."""
    return [
        int(number)
        for number in re.fullmatch(r"part-(\d+)-.*-c(\d+)\..*", name).groups()
    ]


def replay(
    table: DataFrame,
    workspace: str,
    start: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 2,
    order: Sequence[str] = (),
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> None:
    """Replay a table through a streaming job in several deliveries, restarting the job for each.

    `start` must return a query that stops once it has processed all available data. Only the job's
    checkpoint carries over between deliveries, as it would after a crash.
    """
    replayer = TableReplayer(table, workspace, deliveries, order)
    for delivery_index in range(deliveries):
        replayer.land(delivery_index)
        start(replayer.stream(max_bytes)).awaitTermination()
