"""The per-second quote series, bucketed for shuffle-free aggregations and joins.

Most analyses start by grouping quotes by book and second, which shuffles the entire spread table.
This table performs that shuffle once, at write time. Bucketing by both book *and* second avoids skew,
even when a single book accounts for a third of all rows.
"""

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.functions.times import SECONDS_PER_DAY, floor_to, epoch_second_bounds
from spreadlake.operators.quotes import build_quote_series, select_widest_per_second
from spreadlake.sinks.storage import Folder, append, to_sql_literal

_KEY_COLUMNS = ("book", "second")


class SeriesTable:
    """A catalog table partitioned by day, bucketed and sorted by book and second; created if missing.

    Reads use one task per bucket, so `n_buckets` defaults to the number of shuffle partitions. It is
    stored with the data on creation, since reading with a different count would split keys across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        n_buckets: int | None = None,
        name: str | None = None,
    ):
        self.spark, self.location = spark, location
        self.name = (
            name
            or f"spread_series_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        bucket_metadata_dir = Folder(spark, location) / "_buckets"
        if not bucket_metadata_dir.names():
            (
                bucket_metadata_dir
                / str(n_buckets or spark.conf.get("spark.sql.shuffle.partitions"))
            ).create()
        self.n_buckets = int(bucket_metadata_dir.names()[0])
        if n_buckets not in (None, self.n_buckets):
            raise ValueError(
                f"{location} has {self.n_buckets} buckets, not {n_buckets}"
            )
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} (
                book STRING, second BIGINT, bid DOUBLE, ask DOUBLE, spread DOUBLE, day BIGINT
            ) USING parquet PARTITIONED BY (day)
            CLUSTERED BY (book, second) SORTED BY (book, second) INTO {self.n_buckets} BUCKETS
            LOCATION {to_sql_literal(location)}
            """)

    def append(self, rows: DataFrame, change_id: str | None = None) -> None:
        """Build the quote series from spread rows and append it as one file per day and bucket.

        Late and duplicate rows are allowed: reads deduplicate by book and second within each bucket.
        """
        series_df = (
            build_quote_series(rows)
            .withColumn("day", floor_to("second", SECONDS_PER_DAY))
            .repartition(self.n_buckets, *_KEY_COLUMNS)
        )
        writer = (
            series_df.write.partitionBy("day")
            .bucketBy(self.n_buckets, *_KEY_COLUMNS)
            .sortBy(*_KEY_COLUMNS)
        )

        def write_bucketed(path: str) -> None:
            # Bucketed writes require a table. Dropping an external table leaves its files in place.
            temp_table = f"{self.name}_{uuid.uuid4().hex}"
            try:
                writer.saveAsTable(temp_table, "parquet", path=path)
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

        append(self.spark, self.location, write_bucketed, change_id or uuid.uuid4().hex)

    def series(self, period: tuple[datetime, datetime] | None = None) -> DataFrame:
        """Read the quote series without a shuffle, optionally filtered to an inclusive time range.

        The result matches `build_quote_series` over the appended rows. It remains partitioned by book
        and second, so a join on those keys shuffles only the other side.
        """
        self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)
        quotes_df = self.spark.table(self.name)
        if period:
            first_second, last_second = epoch_second_bounds(*period)
            pruned_df = quotes_df.filter(
                F.col("day").between(
                    first_second - first_second % SECONDS_PER_DAY, last_second
                )
            )
            quotes_df = pruned_df.filter(
                F.col("second").between(first_second, last_second)
            )
        return select_widest_per_second(quotes_df)
