"""Skew-tolerant joins between a large table and a lookup table with one row per join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
N_SALTS = 64
_TEXT_BYTES_PER_ROW = 64


def fits_broadcast(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether `table` is small enough to broadcast.

    Each array element counts as an extra row, as does every 64 bytes of string data.
    """
    array_sizes = [
        F.array_size(name) for name, dtype in table.dtypes if dtype.startswith("array")
    ]
    string_sizes = [
        F.octet_length(F.col(name).cast("string"))
        for name, dtype in table.dtypes
        if "string" in dtype
    ]
    extra_row_counts = [
        *array_sizes,
        *(F.floor(n_bytes / _TEXT_BYTES_PER_ROW) for n_bytes in string_sizes),
    ]
    row_weight = sum(
        (F.coalesce(count, F.lit(0)) for count in extra_row_counts), F.lit(1)
    )
    return (table.agg(F.sum(row_weight)).first()[0] or 0) <= max_rows


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join `df` to a narrow lookup `table` that is unique on `keys`.

    Checking the table's size triggers a job, so `pin` it first if it is expensive to compute. A small
    table is broadcast. A larger one is replicated per salt, and `df` is salted by a hash of each row.
    """
    if fits_broadcast(table, max_broadcast_rows):
        return df.join(F.broadcast(table), keys, how)
    salted_df = df.withColumn("salt", F.pmod(F.hash(*df.columns), F.lit(N_SALTS)))
    salted_lookup_df = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))


def salted_join(
    df: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a `table` that is unique on `key` and may be as large as `df`.

    `df` is salted by a hash of the `salt_by` column, with as many salts as shuffle partitions.
    Each row of `table` is replicated only for the salts that actually occur for its key.
    """
    salted_df = _with_salt(df, salt_by)
    salts_per_key_df = salted_df.groupBy(key).agg(F.collect_set("salt").alias("salts"))
    salted_lookup_df = (
        table.join(salts_per_key_df, key)
        .withColumn("salt", F.explode("salts"))
        .drop("salts")
    )
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row like a window function, salting to split groups across tasks."""
    salted_df = _with_salt(df, salt_by)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregates_df = salted_df.groupBy(key).agg(
        *agg_exprs, F.collect_set("salt").alias("salts")
    )
    salted_aggregates_df = aggregates_df.withColumn("salt", F.explode("salts")).drop(
        "salts"
    )
    return salted_df.join(salted_aggregates_df, [key, "salt"]).drop("salt")
