"""Approximate aggregations that keep little state per group and need only one shuffle of sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.numbers import is_finite
from spreadlake.functions.times import (
    SECONDS_PER_HOUR,
    second_to_timestamp,
    floor_to,
    utc_date,
)
from spreadlake.operators.quotes import filter_valid_times
from spreadlake.operators.timeline import build_merge_aggregates

# These settings keep each sketch's error well within the bound documented on its function.
QUANTILE_ACCURACY = 2_000
THETA_LOG_SIZE = 13
KLL_SIZE = 400
MAX_TRACKED_VALUES = 1_000

_EXACT_AGGREGATES = {"n_rows": F.sum, "min_spread": F.min, "max_spread": F.max}


def approx_quantiles(observations_df: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 spread per book and hour, with a rank error of at most 0.5%."""
    percentiles = F.percentile_approx("spread", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return observations_df.groupBy(
        "book",
        second_to_timestamp(floor_to("second", SECONDS_PER_HOUR)).alias("hour_start"),
    ).agg(
        F.count("*").alias("n_rows"),
        *(percentiles[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))),
    )


def approx_distinct_quotes(df: DataFrame) -> DataFrame:
    """Estimate the distinct seconds and bid/ask pairs per book and day, to within a few percent.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    quote_hash = F.xxhash64(F.col("bid") + 0.0, F.col("ask") + 0.0)
    return (
        filter_valid_times(df.filter(F.isnotnull("book") & is_finite("bid", "ask")))
        .groupBy("book", utc_date("second").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.theta_sketch_estimate(
                    F.theta_sketch_agg(value, THETA_LOG_SIZE)
                ).alias(name)
                for name, value in {
                    "approx_seconds": F.col("second"),
                    "approx_quotes": quote_hash,
                }.items()
            ),
        )
    )


def find_frequent_spreads(
    observations_df: DataFrame, min_share: float = 0.045
) -> DataFrame:
    """Return the spread values that account for roughly `min_share` or more of a book's rows.

    Counts are accurate to within 0.4% of the book's row count.
    """
    candidates = F.call_function(
        "approx_top_k",
        F.col("spread") + 0.0,
        F.lit(int(2 / min_share)),
        F.lit(MAX_TRACKED_VALUES),
    )
    return (
        observations_df.groupBy("book")
        .agg(F.count("*").alias("book_rows"), candidates.alias("candidates"))
        .select("book", "book_rows", F.inline("candidates"))
        .filter(F.col("count") >= min_share * F.col("book_rows"))
        .select(
            "book",
            F.col("item").alias("spread"),
            F.col("count").alias("approx_rows"),
            "book_rows",
        )
    )


def build_hourly_sketches(observations_df: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, plus a KLL sketch of a few kilobytes, per book and hour."""
    return observations_df.groupBy(
        "book",
        second_to_timestamp(floor_to("second", SECONDS_PER_HOUR)).alias("hour_start"),
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.kll_sketch_agg_double("spread", KLL_SIZE).alias("sketch"),
    )


def percentiles_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge hourly sketches into p50 and p95 per book, for each day and for the `all` period.

    The rank error is at most 2%. KLL sketches are randomised, so runs may differ within that bound.
    """
    day = utc_date(F.unix_seconds("hour_start")).cast("string")
    return (
        sketches_df.withColumn("period", F.explode(F.array(day, F.lit("all"))))
        .groupBy("book", "period")
        .agg(
            *build_merge_aggregates(_EXACT_AGGREGATES),
            F.kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch"),
        )
        .select(
            "book",
            "period",
            *_EXACT_AGGREGATES,
            F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("p95"),
        )
    )
