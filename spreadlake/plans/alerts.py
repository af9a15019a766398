"""Queries for threshold alerts and related analysis."""

from pyspark.sql import DataFrame, SparkSession

from spreadlake.operators import alerts, sequential, similarity
from spreadlake.operators.quotes import (
    filter_valid_observations,
    build_quote_series,
    build_spread_series,
)
from spreadlake.session import new_workspace_path
from spreadlake.sinks.series_table import SeriesTable
from spreadlake.sources.tables import read_table


def _read_rows_and_thresholds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    rules = read_table(spark, data_dir, "alert_rules")
    return read_table(spark, data_dir, "spread_books"), alerts.get_current_thresholds(
        rules
    )


def spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose spread exceeds their book's threshold."""
    return alerts.detect_spread_alerts(*_read_rows_and_thresholds(spark, data_dir))


def alerts_as_of_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alerts using the threshold in effect at each row's event time."""
    return alerts.detect_alerts_as_of_rules(
        read_table(spark, data_dir, "spread_books"),
        read_table(spark, data_dir, "alert_rules"),
    )


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book's quotes from 30 seconds before to 30 seconds after each alert."""
    rows, thresholds = _read_rows_and_thresholds(spark, data_dir)
    return alerts.get_alert_context(build_quote_series(rows), thresholds)


def bucketed_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series to a bucketed table, then read each alert's context without shuffling the series."""
    rows, thresholds = _read_rows_and_thresholds(spark, data_dir)
    table = SeriesTable(spark, new_workspace_path(spark, "series"))
    table.append(rows)
    return alerts.get_alert_context(table.series(), thresholds)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts into episodes and return each episode's time range and peak spread."""
    return alerts.build_alert_episodes(
        alerts.detect_series_alerts(*_read_rows_and_thresholds(spark, data_dir))
    )


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that trigger a notification, given a five-minute cooldown per book."""
    return sequential.apply_alert_cooldown(
        alerts.detect_series_alerts(*_read_rows_and_thresholds(spark, data_dir))
    )


def alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spread and mid price in the five minutes before and after each alert episode."""
    rows, thresholds = _read_rows_and_thresholds(spark, data_dir)
    return alerts.compute_alert_impact(build_quote_series(rows), thresholds)


def market_wide_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which many books have alerts."""
    rows, thresholds = _read_rows_and_thresholds(spark, data_dir)
    return alerts.detect_market_wide_stress(filter_valid_observations(rows), thresholds)


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts and episodes that lower and higher thresholds would have produced."""
    rows, thresholds = _read_rows_and_thresholds(spark, data_dir)
    return alerts.backtest_thresholds(build_spread_series(rows), thresholds)


def similar_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each episode, find the three earlier ones with the most similar first minute, within a 10% tolerance."""
    rows, thresholds = _read_rows_and_thresholds(spark, data_dir)
    return similarity.find_nearest_earlier_episodes(
        similarity.compute_episode_shapes(build_spread_series(rows), thresholds),
        slack=0.1,
    )
