"""Exact and approximate summary statistics of the stored spreads."""

from pyspark.sql import DataFrame, SparkSession

from spreadlake.operators import sketches, statistics
from spreadlake.operators.quotes import filter_valid_observations
from spreadlake.operators.ranks import compute_minute_levels
from spreadlake.session import new_workspace_path
from spreadlake.sinks.storage import append_parquet, read_parquet
from spreadlake.sources.tables import read_table


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_observations(read_table(spark, data_dir, "spread_books"))


def spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and the minimum, maximum and mean spread per book and ten-minute window."""
    return statistics.compute_spread_stats(_read_observations(spark, data_dir))


def spread_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spread statistics at every calendar grain, per book and across all books."""
    return statistics.compute_calendar_rollup(_read_observations(spark, data_dir))


def spread_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact spread distribution per book and day."""
    return statistics.compute_spread_distribution(_read_observations(spark, data_dir))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each book's spread by hour of day to show when it is typically wide or tight."""
    return statistics.compute_intraday_profile(_read_observations(spark, data_dir))


def daily_book_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank books by daily median spread and include the day-over-day rank change."""
    return statistics.rank_books_daily(_read_observations(spark, data_dir))


def spread_mean_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quickly each book's spread reverts to its long-run mean."""
    return statistics.fit_mean_reversion(
        compute_minute_levels(_read_observations(spark, data_dir))
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of the spread per book and hour."""
    return sketches.approx_quantiles(_read_observations(spark, data_dir))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct seconds and quotes stored per book and day."""
    return sketches.approx_distinct_quotes(read_table(spark, data_dir, "spread_books"))


def frequent_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's most frequent spread values, with approximate counts."""
    return sketches.find_frequent_spreads(_read_observations(spark, data_dir))


def mergeable_spread_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact hourly sketches, then compute daily and all-time percentiles from the sketches alone."""
    sketches_path = new_workspace_path(spark, "summaries")
    hourly_sketches_df = sketches.build_hourly_sketches(
        _read_observations(spark, data_dir)
    )
    append_parquet(hourly_sketches_df, sketches_path)
    return sketches.percentiles_from_sketches(
        read_parquet(spark, sketches_path, hourly_sketches_df)
    )
