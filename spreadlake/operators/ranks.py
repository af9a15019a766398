"""Exact ranks and quantiles for groups of any size.

Rows are first reduced to a count per distinct value, using map-side aggregation before the shuffle.
Each group's values are then split into ordered bands, so only the band totals need to be processed
in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.functions.columns import as_non_nullable
from spreadlake.functions.times import SECONDS_PER_MINUTE, floor_to

BANDS_PER_DOUBLING = 64


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count `n_rows` per group and distinct value, treating negative zero as zero."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("n_rows"))


def _with_running_total(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(value_col)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    return counts_df.withColumns(
        {
            "n_up_to": F.sum("n_rows").over(
                window_spec.rowsBetween(start, Window.currentRow)
            ),
            "n_group": F.sum("n_rows").over(window_spec.rowsBetween(start, end)),
        }
    )


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `n_up_to`, the group's row count at or below each value, and the group total `n_group`."""
    log_magnitude = F.floor(
        F.log2(F.abs(F.col(value_col).cast("double")) + 1) * BANDS_PER_DOUBLING
    )
    band = F.when(F.col(value_col) < 0, -log_magnitude - 1).otherwise(log_magnitude)
    banded_df = counts_df.withColumn("band", as_non_nullable(band))
    band_totals_df = banded_df.groupBy(*keys, "band").agg(
        F.sum("n_rows").alias("n_rows")
    )
    band_offsets_df = _with_running_total(band_totals_df, keys, "band").select(
        *keys, "band", "n_group", (F.col("n_up_to") - F.col("n_rows")).alias("n_before")
    )
    return (
        _with_running_total(banded_df, [*keys, "band"], value_col)
        .drop("n_group")
        .join(band_offsets_df, [*keys, "band"])
        .withColumn("n_up_to", F.col("n_up_to") + F.col("n_before"))
        .drop("band", "n_before")
    )


def quantile(value_col: str, percentile: int) -> Column:
    """Aggregate cumulative counts to the value at 1-based rank ceil(n * percentile / 100)."""
    return F.min(
        F.when(
            F.col("n_up_to") * 100 >= F.col("n_group") * percentile, F.col(value_col)
        )
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute `n_rows` and one column per named percentile for each group, without interpolation."""
    return (
        with_cumulative_counts(value_counts(df, keys, value_col), keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                quantile(value_col, percentile).alias(name)
                for name, percentile in percentiles.items()
            ),
        )
    )


def compute_minute_distribution(
    observations_df: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute cumulative spread counts per book and `minute`, plus any extra aggregates.

    A single minute has few distinct spreads, so banding is unnecessary.
    """
    counts_df = (
        observations_df.withColumn("minute", floor_to("second", SECONDS_PER_MINUTE))
        .groupBy("book", "minute", "spread")
        .agg(F.count("*").alias("n_rows"), *extra_aggregates)
    )
    return _with_running_total(counts_df, ["book", "minute"], "spread")


def compute_minute_levels(observations_df: DataFrame) -> DataFrame:
    """Compute `level`, the lower median spread per book and `minute`, which is robust to bad ticks."""
    return (
        compute_minute_distribution(observations_df)
        .groupBy("book", "minute")
        .agg(quantile("spread", 50).alias("level"))
    )
