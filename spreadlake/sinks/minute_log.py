"""Append-only streaming state, stored as plain Parquet."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.functions.times import SECONDS_PER_MINUTE, floor_to
from spreadlake.sinks.storage import Folder, append, coarse_listing


def explode_nearby_minutes(margin_s: int) -> Column:
    """Explode each row into one row per `minute` within `margin_s` seconds of its `second`."""
    first_minute, last_minute = (
        floor_to(F.col("second") + offset, SECONDS_PER_MINUTE)
        for offset in (-margin_s, margin_s)
    )
    return F.explode(
        F.sequence(first_minute, last_minute, F.lit(SECONDS_PER_MINUTE))
    ).alias("minute")


class MinutePartitionedLog:
    """An append-only log partitioned by minute.

    Appends write only the new rows and lookups read only the requested partitions, so the cost of
    both is independent of the size of the log.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self.empty = spark.createDataFrame([], schema).limit(0)

    def append(self, rows: DataFrame, change_id: str) -> None:
        """Append rows, partitioned by the minute of `second`. Idempotent for a given `change_id`."""
        output_df = rows.select(
            *self.empty.columns, floor_to("second", SECONDS_PER_MINUTE).alias("minute")
        )
        writer = output_df.hint("rebalance", "minute").write.partitionBy("minute")
        append(self.spark, self.root.path, writer.parquet, change_id)

    def read(self, minutes: Iterable[int] | None = None) -> DataFrame:
        """Read the given minute partitions, or the entire log by default."""
        partition_names = (
            self.root.names()
            if minutes is None
            else (f"minute={minute}" for minute in minutes)
        )
        if not (
            existing_paths := [
                partition_dir.path
                for name in partition_names
                if (partition_dir := self.root / name).exists()
            ]
        ):
            return self.empty
        with coarse_listing(self.spark):
            return self.spark.read.schema(self.empty.schema).parquet(*existing_paths)

    def around(self, rows: DataFrame, margin_s: int = 0) -> DataFrame:
        """Read all minute partitions within `margin_s` seconds of any `second` in `rows`."""
        return self.read(
            row.minute
            for row in rows.select(explode_nearby_minutes(margin_s))
            .distinct()
            .collect()
        )


class LogGenerations:
    """Numbered generation directories for a stream's appends. Only the latest is active.

    When a generation is full, the writer compacts it into a table and rolls over to the next. A running
    stream finds the latest generation without listing the older ones.
    """

    def __init__(self, spark: SparkSession, root: str, max_changes: int):
        self.root = Folder(spark, root)
        self.max_changes = max_changes
        self._number = 0

    def _folder(self, generation: int) -> Folder:
        return self.root / f"{generation:09d}"

    def current(self) -> Folder:
        if (
            not self._folder(self._number).exists()
            or self._folder(self._number + 1).exists()
        ):
            self._number = int(max(self.root.names(), default=0))
        return self._folder(self._number)

    def admit(self) -> bool:
        """Reserve a slot for one change in the current generation. Return False if it is full."""
        slots_dir = self.current() / "_slots"
        for slot_index in range(self.max_changes):
            if not (slot := slots_dir / str(slot_index)).exists():
                slot.create()
                return True
        return False

    def open_next(self) -> None:
        self.current()
        self._folder(self._number + 1).create()

    def superseded(self) -> list[str]:
        """Return the paths of all generations except the current one."""
        return [f"{self.root.path}/{name}" for name in self.root.names()[:-1]]
