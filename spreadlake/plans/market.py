"""Queries that analyze relationships between books."""

from pyspark.sql import DataFrame, SparkSession

from spreadlake.operators import comovement, currencies
from spreadlake.operators.quotes import (
    filter_valid_observations,
    build_quote_series,
    build_spread_series,
)
from spreadlake.operators.ranks import compute_minute_levels
from spreadlake.session import pin
from spreadlake.sources.tables import read_table

HOME_CURRENCY = "pel"


def _read_minute_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return pin(
        compute_minute_levels(
            filter_valid_observations(read_table(spark, data_dir, "spread_books"))
        )
    )


def book_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of books whose spreads are positively correlated."""
    return comovement.compute_book_correlations(_read_minute_levels(spark, data_dir))


def comoving_book_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group books into connected components linked by strongly correlated spreads."""
    return comovement.find_comoving_groups(_read_minute_levels(spark, data_dir))


def spread_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation between each book's spread and that of the most active book."""
    return comovement.compute_lead_lag(
        build_spread_series(read_table(spark, data_dir, "spread_books"))
    )


def cross_rate_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each direct quote with the cross rate implied through a common currency."""
    return currencies.compute_cross_rate_spreads(
        build_quote_series(read_table(spark, data_dir, "spread_books"))
    )


def cheapest_conversion(
    spark: SparkSession, data_dir: str, home_currency: str = HOME_CURRENCY
) -> DataFrame:
    """Find the cheapest conversion path from each currency to the home currency."""
    return currencies.find_cheapest_conversion(
        filter_valid_observations(read_table(spark, data_dir, "spread_books")),
        home_currency,
    )
