"""Small helpers for building projections."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MAX_COPIES_PER_ARRAY = 100_000


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With `withColumn`, Catalyst inlines an expression into every downstream filter on it, so the same
    JSON or timestamp string is parsed repeatedly. A one-row generator acts as an optimization barrier.
    """
    fields = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.drop(*columns).select("*", F.inline(F.array(fields)))


def with_sequential_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `with_columns_evaluated_once`, but let each reference the ones before it."""
    for name, expr in columns.items():
        df = with_columns_evaluated_once(df, **{name: expr})
    return df


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*names: str) -> Column:
    """Return whether all the named columns are non-null."""
    return all_of(map(F.isnotnull, names))


def as_non_nullable(key: Column) -> Column:
    """Mark a derived integer join key as non-nullable.

    Catalyst otherwise infers a null check from the join and pushes it down one side. Two branches
    that start from the same aggregate then differ, and the source is scanned twice instead of the
    shuffle being reused.
    """
    return F.coalesce(key, F.lit(0))


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive `count_col` and drop that column. Chunking bounds the array size."""
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.col(count_col) - 1, F.lit(_MAX_COPIES_PER_ARRAY)
    )
    chunk_size = F.least(
        F.col(count_col) - F.col("lot_start"), F.lit(_MAX_COPIES_PER_ARRAY)
    ).cast("int")
    chunks_df = df.withColumn("lot_start", F.explode(chunk_starts))
    return chunks_df.withColumn(
        count_col, F.explode(F.array_repeat(F.lit(1), chunk_size))
    ).drop("lot_start", count_col)
