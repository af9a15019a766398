"""Batch evaluation of analyst requests, each for one book and one time range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.times import (
    MICROS_PER_SECOND,
    second_to_timestamp,
    ceil_second,
    floor_second,
)
from spreadlake.operators.ranges import aggregate_ranges
from spreadlake.operators.statistics import row_summary_columns, mean_spread
from spreadlake.operators.timeline import as_of_join


def compute_request_stats(series_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Compute spread statistics over each request's inclusive range; `n_rows` is 0 if nothing matches."""
    ranges_df = requests_df.select(
        "request_id",
        "book",
        ceil_second("from_ts").alias("first"),
        floor_second("to_ts").alias("last"),
    )
    points_df = series_df.withColumns(row_summary_columns()).withColumn(
        "peak", F.struct("spread", (-F.col("second")).alias("earliness"))
    )
    measures = {
        "n_rows": F.sum,
        "min_spread": F.min,
        "total_spread": F.sum,
        "peak": F.max,
    }
    return aggregate_ranges(ranges_df, points_df, ["book"], measures).select(
        "request_id",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "min_spread",
        F.col("peak.spread").alias("max_spread"),
        mean_spread(),
        second_to_timestamp(-F.col("peak.earliness")).alias("peak_ts"),
    )


def get_quote_as_of(series_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the latest quote as of each request's `from_ts`, regardless of age, or nulls if none exists."""
    keyed_requests_df = requests_df.select(
        "request_id", "from_ts", "book", floor_second("from_ts").alias("second")
    )
    lookup_keys_df = keyed_requests_df.select("book", "second").dropna().distinct()
    return keyed_requests_df.join(
        as_of_join(lookup_keys_df, series_df), ["book", "second"], "left"
    ).select(
        "request_id",
        second_to_timestamp("fact.second").alias("quote_ts"),
        "fact.bid",
        "fact.ask",
        "fact.spread",
        (F.unix_micros("from_ts") - F.col("fact.second") * MICROS_PER_SECOND).alias(
            "age_us"
        ),
    )
