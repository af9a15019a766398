"""Queries on the deduplicated time series, which holds one quote per book and second."""

from pyspark.sql import DataFrame, SparkSession

from spreadlake.operators import (
    continuity,
    questions,
    quotes,
    sequential,
    statistics,
    trends,
)
from spreadlake.session import new_workspace_path
from spreadlake.sinks.storage import read_parquet
from spreadlake.sources.tables import read_table


def _read_quote_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.build_quote_series(read_table(spark, data_dir, "spread_books"))


def _read_spread_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.build_spread_series(read_table(spark, data_dir, "spread_books"))


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed quote per book and second, quarantine invalid rows, and return the clean series."""
    validated_df = quotes.validate_series(read_table(spark, data_dir, "spread_books"))
    table_path = new_workspace_path(spark, "series")
    # Partition by reject reason so that a single write separates the valid series from each kind of rejected row.
    validated_df.write.partitionBy("reject_reason").parquet(table_path)
    return quotes.get_clean_series(read_parquet(spark, table_path, validated_df))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every range of consecutive seconds in which a book has no quote."""
    return continuity.find_series_gaps(_read_spread_series(spark, data_dir))


def fill_missing_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per book and second, forward-filling the last quote for up to a minute."""
    return continuity.fill_missing_seconds(_read_quote_series(spark, data_dir))


def quote_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the series into runs of unchanged quotes and flag frozen feeds."""
    return continuity.build_quote_change_log(_read_quote_series(spark, data_dir))


def crossed_book_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a book's ask was at or below its bid."""
    return continuity.find_crossed_book_episodes(_read_quote_series(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect quotes whose mid price deviates by more than 5% from the median of a centered one-minute window."""
    return continuity.detect_price_spikes(_read_quote_series(spark, data_dir))


def spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, ten-minute and hourly OHLC bars of the spread and mid price."""
    return trends.build_spread_bars(_read_quote_series(spark, data_dir))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly mean spread, weighted by how long each quote was in effect."""
    return trends.compute_time_weighted_spread(_read_spread_series(spark, data_dir))


def spread_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized price volatility and mean spread per book and ten-minute window."""
    return trends.compute_spread_volatility(_read_quote_series(spark, data_dir))


def rolling_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every quote against its book's trailing ten-minute window."""
    return trends.compute_rolling_spread_stats(_read_spread_series(spark, data_dir))


def smoothed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially weighted moving average of the spread with a one-minute half-life."""
    return trends.compute_spread_ewma(_read_spread_series(spark, data_dir))


def spread_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained spread increases that a fixed threshold would miss."""
    return sequential.detect_spread_shifts(_read_spread_series(spark, data_dir))


def widest_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten widest spreads per book and day."""
    return statistics.find_widest_spreads(_read_quote_series(spark, data_dir))


def sample_quotes(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible uniform sample of 100 quotes per book and day, with sampling weights."""
    return statistics.sample_quotes(_read_quote_series(spark, data_dir), seed=seed)


def answer_window_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread statistics for each requested book and time range."""
    requests_df = read_table(spark, data_dir, "window_requests")
    return questions.compute_request_stats(
        _read_spread_series(spark, data_dir), requests_df
    )


def quote_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote as of the start of each requested range."""
    return questions.get_quote_as_of(
        _read_quote_series(spark, data_dir),
        read_table(spark, data_dir, "window_requests"),
    )
