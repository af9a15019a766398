"""Shared test helpers."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadlake.schemas import RECORD_KEYS, SPREAD_ROW_SCHEMA, TABLE_SCHEMAS

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)
BASE_EPOCH_S = int(BASE_TIME.timestamp())


def datetime_at(seconds: float) -> datetime:
    """Return the datetime `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: int) -> str:
    """Return the time `seconds` after `BASE_TIME` in the exchange's ISO 8601 format."""
    return datetime_at(seconds).isoformat()


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_spread_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, SPREAD_ROW_SCHEMA)


def quote(
    seconds: int, book: str | None = "dov_pel", spread: float | None = 0.1
) -> tuple:
    """Build a spread table row."""
    return iso_timestamp_at(seconds), book, 10.0, 10.01, spread


def series(spark: SparkSession, points: Iterable[tuple]) -> DataFrame:
    """Build a per-second series from (book, seconds after `BASE_TIME`, spread) tuples."""
    rows = ((book, BASE_EPOCH_S + seconds, spread) for book, seconds, spread in points)
    return make_df(spark, rows, "book STRING, second BIGINT, spread DOUBLE")


def make_snapshot_body(
    bid="17.621", ask="17.629", book="dov_pel", time=iso_timestamp_at(0), **payload
) -> str:
    """Build a response body with one price level per side; `payload` overrides or adds keys."""
    bids, asks = (
        [{"book": book, "price": price, "amount": "1"}] for price in (bid, ask)
    )
    return json.dumps(
        {
            "success": True,
            "payload": {"bids": bids, "asks": asks, "updated_at": time} | payload,
        }
    )


def make_responses_df(spark: SparkSession, bodies: Iterable[str | None]) -> DataFrame:
    rows = (
        (response_id, 1, "dov_pel", BASE_TIME, BASE_TIME, 200, body)
        for response_id, body in enumerate(bodies)
    )
    return make_df(spark, rows, TABLE_SCHEMAS["book_responses"])


def make_record_body(row: tuple, **overrides) -> str:
    """Build the JSON body of a posted record from a spread table row."""
    return json.dumps(dict(zip(RECORD_KEYS, row)) | overrides)


def make_messages_df(
    spark: SparkSession, bodies: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    rows = (
        (message_id, BASE_TIME, body)
        for message_id, body in enumerate(bodies, first_id)
    )
    return make_df(spark, rows, TABLE_SCHEMAS["spread_messages"])


def list_data_files(root: Path | str) -> list[Path]:
    """List the data files under `root`, skipping hidden and metadata paths."""
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return sorted(
        path
        for path in files
        if not any(part[0] in "._" for part in path.relative_to(root).parts)
    )


def read_data_lines(root: Path | str) -> list[str]:
    return sorted(
        line for path in list_data_files(root) for line in path.read_text().splitlines()
    )


def physical_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as seconds after `BASE_TIME`."""
    columns = [
        (
            pc.divide(
                pc.subtract(column.cast(pa.int64()), BASE_EPOCH_S * 10**6).cast(
                    pa.float64()
                ),
                1e6,
            )
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in to_arrow(data).columns
    ]
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order. Doubles get a tolerance as summation order varies."""
    actual, expected = to_arrow(actual), to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if name in float_columns:
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-10,
                equal_nan=True,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~matches)[:3]
        assert matches.all(), (
            name,
            actual.take(mismatches).to_pylist(),
            expected.take(mismatches).to_pylist(),
        )
