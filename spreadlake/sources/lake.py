"""Readers for the minute-partitioned CSV lake and the batch folders."""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.functions.columns import ColumnOrName
from spreadlake.functions.times import (
    BATCH_FOLDER_TEMPLATE,
    SECONDS_PER_MINUTE,
    epoch_micros,
    event_time,
    floor_to,
    partition_keys_from_path,
    partition_keys,
    utc_fields,
)
from spreadlake.operators.alerts import CONTEXT_S, find_quotes_near_alerts
from spreadlake.operators.lines import parse_valid_lines
from spreadlake.schemas import (
    LAKE_PARTITION_SCHEMA,
    LAKE_PARTITION_COLUMNS,
    SPREAD_COLUMNS,
    SPREAD_ROW_SCHEMA,
)
from spreadlake.session import pin
from spreadlake.sinks.csv_files import CSV_OPTIONS, SEAL_MARKER
from spreadlake.sinks.storage import Folder, coarse_listing

_STRICT_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "mode": "FAILFAST",
    "multiLine": "true",
    "lineSep": "\n",
}

# One year of hours, which caps each scan's broadcast at 527,040 minute keys.
_HOURS_PER_SCAN = 366 * 24

PartitionValues = tuple[str, ...]


def _read_folders(
    spark: SparkSession, folders: list[str], schema: str, kind: str, **options: str
) -> DataFrame:
    """Read the given folders and add a `file_path` column."""
    if not folders:
        return spark.createDataFrame([], f"{schema}, file_path STRING")
    with coarse_listing(spark):
        return spark.read.load(folders, kind, schema, **options).select(
            "*", "_metadata.file_path"
        )


def _list_hour_partitions(spark: SparkSession, lake: str) -> list[str]:
    return Folder(spark, lake).matching(
        "/".join(f"{key}=*" for key in LAKE_PARTITION_COLUMNS[:-1])
    )


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Read the lake with its five partition columns, failing on malformed rows. An empty book is read as null."""
    schema = f"{SPREAD_ROW_SCHEMA}, {LAKE_PARTITION_SCHEMA}"
    return _read_folders(
        spark,
        _list_hour_partitions(spark, lake),
        schema,
        "csv",
        basePath=lake,
        **_STRICT_CSV_OPTIONS,
    ).drop("file_path")


def _encode_partition_key(keys: Iterable[ColumnOrName]) -> Column:
    return F.concat(*keys).try_cast("long")


def _read_pruned_partitions(
    df: DataFrame, lake: str, read_fn: Callable[[list[str]], DataFrame]
) -> DataFrame:
    """Use `read_fn` to read only the minute partitions that contain a `second` from `df`.

    Only the matching hour partitions are listed. The minute keys stay in a DataFrame that is joined
    on the partition columns, so Spark skips the other files through dynamic partition pruning.
    """
    spark = df.sparkSession
    hour_number = F.col("hour_number")
    hour_folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(_list_hour_partitions(spark, lake), pa.string())})
    )
    *hour_keys, _ = partition_keys_from_path(F.concat("folder", F.lit("/"))).values()
    keys = list(partition_keys("second").values())
    minutes_df = pin(
        df.select(floor_to("second", SECONDS_PER_MINUTE).alias("second"))
        .distinct()
        .select(
            _encode_partition_key(keys).alias("minute_number"),
            _encode_partition_key(keys[:-1]).alias("hour_number"),
        )
        .join(
            hour_folders_df.withColumn("hour_number", _encode_partition_key(hour_keys)),
            "hour_number",
        )
    )
    hours = sorted(minutes_df.select("hour_number", "folder").distinct().collect())

    def scan_chunk(start: int) -> DataFrame:
        hour_numbers, folders = zip(*hours[start : start + _HOURS_PER_SCAN])
        minute_keys_df = F.broadcast(
            minutes_df.filter(
                hour_number.between(hour_numbers[0], hour_numbers[-1])
            ).select("minute_number")
        )
        return read_fn(list(folders)).join(
            minute_keys_df,
            _encode_partition_key(LAKE_PARTITION_COLUMNS) == F.col("minute_number"),
            "left_semi",
        )

    return (
        reduce(DataFrame.union, map(scan_chunk, range(0, len(hours), _HOURS_PER_SCAN)))
        if hours
        else read_fn([])
    )


def read_matching_partitions(df: DataFrame, lake: str) -> DataFrame:
    """Read the minute partitions that contain a `second` from `df`, dropping malformed rows."""
    schema = f"{SPREAD_ROW_SCHEMA}, {LAKE_PARTITION_SCHEMA}"
    options = _STRICT_CSV_OPTIONS | {"mode": "DROPMALFORMED", "basePath": lake}
    read_fn = partial(
        _read_folders, df.sparkSession, schema=schema, kind="csv", **options
    )
    return _read_pruned_partitions(df, lake, read_fn).select(*SPREAD_COLUMNS)


def scan_matching_partitions(df: DataFrame, lake: str) -> DataFrame:
    """Parse the minute partitions that contain a `second` from `df` into spread rows with their `second`.

    Invalid lines and lines stored in the wrong partition are dropped.
    """
    lines_df = _read_pruned_partitions(
        df, lake, partial(read_lake_lines, df.sparkSession, lake)
    )
    is_in_correct_partition = _encode_partition_key(
        LAKE_PARTITION_COLUMNS
    ) == _encode_partition_key(partition_keys("second").values())
    return (
        parse_valid_lines(lines_df)
        .filter(is_in_correct_partition)
        .select(*SPREAD_COLUMNS, "second")
    )


def _list_batch_folders(
    spark: SparkSession, root: str, sealed_only: bool = False
) -> list[str]:
    pattern = BATCH_FOLDER_TEMPLATE.format(end="*", start="*")
    marker_suffix = f"/{SEAL_MARKER}" if sealed_only else ""
    return [
        path.removesuffix(marker_suffix)
        for path in Folder(spark, root).matching(pattern + marker_suffix)
    ]


def _with_batch_folder(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "batch_folder",
        F.substring_index(F.substring_index("file_path", "/", -2), "/", 1),
    )


def read_batches(
    spark: SparkSession, root: str, sealed_only: bool = False
) -> DataFrame:
    """Read all or only the sealed batch folders under `root` and add `batch_folder`. Fails on malformed rows."""
    df = _read_folders(
        spark,
        _list_batch_folders(spark, root, sealed_only),
        SPREAD_ROW_SCHEMA,
        "csv",
        **_STRICT_CSV_OPTIONS,
    )
    return _with_batch_folder(df).drop("file_path")


def read_batch_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read every raw `line` of the batch folders, even if malformed, with its `file_path` and `batch_folder`."""
    return _with_batch_folder(
        _read_folders(spark, _list_batch_folders(spark, root), "line STRING", "text")
    )


def read_lake_lines(
    spark: SparkSession, lake: str, folders: list[str] | None = None
) -> DataFrame:
    """Read every raw `line` of the lake, even if malformed, with its partition columns and `file_path`."""
    folders = _list_hour_partitions(spark, lake) if folders is None else folders
    return _read_folders(
        spark, folders, f"line STRING, {LAKE_PARTITION_SCHEMA}", "text", basePath=lake
    )


def _to_partition_values(timestamp: datetime) -> PartitionValues:
    return utc_fields(timestamp)[: len(LAKE_PARTITION_COLUMNS)]


def _list_partitions_in_range(
    folder: Folder, low: PartitionValues, high: PartitionValues
) -> Iterator[str]:
    """Yield the hour and minute partition paths covering `low` to `high`. An empty bound means unbounded."""
    if (
        not low
        and not high
        and folder.path.rpartition("/")[2].startswith(("hour=", "minute="))
    ):
        yield folder.path
        return
    for name in folder.names():
        value = name.partition("=")[2]
        if (not low or value >= low[0]) and (not high or value <= high[0]):
            child_low = low[1:] if low and value == low[0] else ()
            child_high = high[1:] if high and value == high[0] else ()
            yield from _list_partitions_in_range(folder / name, child_low, child_high)


def scan_lake_window(
    spark: SparkSession, lake: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the valid rows with an event time between `start` and `end`, inclusive.

    Partitions outside the range are neither listed nor read, so the cost does not depend on the
    size of the lake. Rows wrongly stored in those partitions are not returned.
    """
    folders = list(
        _list_partitions_in_range(
            Folder(spark, lake), _to_partition_values(start), _to_partition_values(end)
        )
    )
    event_us = F.unix_micros(event_time("orderbook_timestamp", "second"))
    return (
        parse_valid_lines(read_lake_lines(spark, lake, folders))
        .filter(event_us.between(epoch_micros(start), epoch_micros(end)))
        .select(*SPREAD_COLUMNS, *LAKE_PARTITION_COLUMNS)
    )


def scan_lake_around(
    alerts: DataFrame, lake: str, radius_s: int = CONTEXT_S
) -> DataFrame:
    """Return the archived quotes within `radius_s` seconds of an alert for the same book.

    `alerts` must have `book` and `ts` columns. Regardless of the number of alerts, only the minute
    partitions within the radius are read. See `find_quotes_near_alerts` for the output format.
    """
    alert_times_df = pin(alerts.select("book", "ts").distinct())
    first_minute, last_minute = (
        floor_to(F.unix_seconds("ts") + offset_s, SECONDS_PER_MINUTE)
        for offset_s in (-radius_s, radius_s)
    )
    minutes_df = alert_times_df.select(
        F.explode(
            F.sequence(first_minute, last_minute, F.lit(SECONDS_PER_MINUTE))
        ).alias("second")
    )
    quotes_df = scan_matching_partitions(minutes_df, lake).withColumn(
        "ts", event_time("orderbook_timestamp", "second")
    )
    return find_quotes_near_alerts(
        quotes_df.select("book", "ts", "bid", "ask", "spread"), alert_times_df, radius_s
    )
