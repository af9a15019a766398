"""Readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spreadlake.schemas import TABLE_SCHEMAS
from spreadlake.sinks.spread_table import read_hour_partitions


def read_location(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a Parquet file, or a folder recursively, using the declared schema of `table_name`.

    Rows deleted from a spread table are excluded.
    """
    if table_name == "spread_books":
        return read_hour_partitions(spark, location)
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        location, recursiveFileLookup=True
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`."""
    return read_location(spark, f"{data_dir}/{table_name}.parquet", table_name)
