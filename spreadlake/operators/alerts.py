"""Detect threshold alerts, group them into episodes and look up the surrounding quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.functions.columns import as_non_nullable
from spreadlake.functions.numbers import mid_price
from spreadlake.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    second_to_timestamp,
    ceil_second,
    event_time,
    floor_to,
)
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.quotes import filter_valid_observations, build_spread_series
from spreadlake.operators.timeline import as_of_join, sessionize, with_block_overlap
from spreadlake.session import pin

# Maximum gap between consecutive alerts in the same episode.
EPISODE_GAP_S = 30
CONTEXT_S = 30


def get_current_thresholds(rules: DataFrame) -> DataFrame:
    """Return each book's `threshold` from its latest rule; null disables its alerts."""
    return rules.groupBy("book").agg(
        F.max_by("threshold", "rule_id").alias("threshold")
    )


def is_alert() -> Column:
    """Return whether a row's spread is strictly above its threshold."""
    return F.col("spread") > F.col("threshold")


def with_threshold(
    df: DataFrame, thresholds: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each book's `threshold`. An inner join drops books with a missing or null threshold."""
    return lookup_join(df, thresholds.filter(F.isnotnull("threshold")), ["book"], how)


def filter_above_threshold(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the alerting rows with their `threshold`. Supports batch and streaming input."""
    return with_threshold(df, thresholds).filter(is_alert())


def detect_spread_alerts(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return every valid alerting row, including duplicates, with its exact event time."""
    return filter_valid_observations(filter_above_threshold(df, thresholds)).select(
        "book",
        event_time("orderbook_timestamp", "second").alias("ts"),
        "bid",
        "ask",
        "spread",
        "threshold",
    )


def detect_series_alerts(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per book and alerting second, with its spread.

    A second's widest quote alerts if any does, so rows can be filtered before parsing and shuffling.
    """
    return build_spread_series(filter_above_threshold(df, thresholds))


def detect_alerts_as_of_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the series rows that exceed the threshold in effect at their timestamp.

    The effective rule has the latest `valid_from` at or before the row; the highest `rule_id` breaks ties.
    """
    effective_rules_df = (
        rules.groupBy("book", ceil_second("valid_from").alias("second"))
        .agg(F.max(F.struct("valid_from", "rule_id", "threshold")).alias("rule"))
        .select("book", "second", "rule.rule_id", "rule.threshold")
    )
    min_thresholds_df = rules.groupBy("book").agg(F.min("threshold").alias("threshold"))
    return (
        as_of_join(pin(detect_series_alerts(df, min_thresholds_df)), effective_rules_df)
        .select(
            "book",
            second_to_timestamp("second").alias("ts"),
            "spread",
            "fact.rule_id",
            "fact.threshold",
        )
        .filter(is_alert())
    )


def get_alert_context(
    series: DataFrame, thresholds: DataFrame, radius_s: int = CONTEXT_S
) -> DataFrame:
    """Join each alert to its book's quotes within `radius_s` seconds, including the alerting quote.

    Exploding each alert into one row per second turns the range join into an equi-join on the keys
    that the series is already partitioned by.
    """
    exploded_alerts_df = (
        filter_above_threshold(series, thresholds)
        .withColumn(
            "offset_s", F.explode(F.sequence(F.lit(-radius_s), F.lit(radius_s)))
        )
        .select(
            "book",
            second_to_timestamp("second").alias("alert_ts"),
            "offset_s",
            F.col("spread").alias("alert_spread"),
            (F.col("second") + F.col("offset_s")).alias("second"),
        )
    )
    return exploded_alerts_df.join(series, ["book", "second"]).select(
        "book", "alert_ts", "offset_s", "alert_spread", "bid", "ask", "spread"
    )


def find_quotes_near_alerts(
    quotes: DataFrame, alerts: DataFrame, radius_s: int = CONTEXT_S
) -> DataFrame:
    """Return quotes within `radius_s` seconds of their book's alerts, with `n_alerts` and `nearest_alert_ts`.

    Both inputs need `book` and `ts` columns, and alerts must be distinct. Ties go to the earlier alert.
    To avoid a range join, the inputs are unioned, sorted within time blocks and matched by running counts.
    """
    radius_us = radius_s * MICROS_PER_SECOND
    block_us = max(2 * radius_s, SECONDS_PER_MINUTE) * MICROS_PER_SECOND
    ts_us, prev_alert, next_alert = map(F.col, ("moment", "before", "after"))
    overlapping_blocks = F.sequence(
        floor_to(ts_us - radius_us, block_us),
        floor_to(ts_us + radius_us, block_us),
        F.lit(block_us),
    )
    alert_blocks_df = alerts.select("book", F.unix_micros("ts").alias("moment")).select(
        "*", ts_us.alias("alert"), F.explode(overlapping_blocks).alias("block")
    )
    quote_blocks_df = quotes.withColumn("moment", F.unix_micros("ts")).withColumn(
        "block", floor_to(ts_us, block_us)
    )
    block_window = Window.partitionBy("book", "block")

    def running_window(offset: int, order: Column = ts_us) -> Window:
        return block_window.orderBy(order).rangeBetween(
            Window.unboundedPreceding, offset
        )

    window_cols = {
        "n_alerts": F.count("alert").over(running_window(radius_us))
        - F.count("alert").over(running_window(-radius_us - 1)),
        "before": F.max("alert").over(running_window(0)),
        "after": F.min("alert").over(running_window(0, ts_us.desc())),
    }
    nearest = F.when(
        F.isnull(next_alert) | (ts_us - prev_alert <= next_alert - ts_us), prev_alert
    ).otherwise(next_alert)
    return (
        quote_blocks_df.filter(F.isnotnull("book"))
        .unionByName(alert_blocks_df, allowMissingColumns=True)
        .withColumns(window_cols)
        .filter(F.isnull("alert") & (F.col("n_alerts") > 0))
        .select(
            *quotes.columns,
            "n_alerts",
            F.timestamp_micros(nearest).alias("nearest_alert_ts"),
        )
    )


def build_alert_episodes(alerts: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Sessionize per-second alerts into episodes, each with its alert count and earliest peak."""
    events_df = alerts.select(
        "book",
        "second",
        F.lit(1).alias("n_alerts"),
        F.struct("spread", (-F.col("second")).alias("earliness")).alias("peak"),
    )
    return sessionize(events_df, gap_s, {"n_alerts": F.sum, "peak": F.max}).select(
        "book",
        second_to_timestamp("first").alias("first_ts"),
        second_to_timestamp("last").alias("last_ts"),
        "n_alerts",
        F.col("peak.spread").alias("peak_spread"),
        second_to_timestamp(-F.col("peak.earliness")).alias("peak_ts"),
    )


def compute_alert_impact(
    series: DataFrame,
    thresholds: DataFrame,
    span_s: int = 300,
    gap_s: int = EPISODE_GAP_S,
) -> DataFrame:
    """Compute the mean spread and latest mid price in the `span_s` seconds before and after each episode."""
    quotes_df = series.select("book", "second", "spread", mid_price().alias("mid"))
    first = F.col("first")
    last = F.col("last")
    second = F.col("second")
    bounds = (first - span_s, first - 1, last + 1, last + span_s)
    buckets = F.array_distinct(F.array(*(floor_to(bound, span_s) for bound in bounds)))
    alerts_df = filter_above_threshold(quotes_df, thresholds).select("book", "second")
    bucketed_df = quotes_df.withColumn(
        "bucket", as_non_nullable(floor_to(second, span_s))
    )
    periods = {
        "before": second.between(first - span_s, first - 1),
        "after": second.between(last + 1, last + span_s),
    }
    return (
        sessionize(alerts_df, gap_s, {})
        .select("book", "first", "last", F.explode(buckets).alias("bucket"))
        .join(bucketed_df, ["book", "bucket"], "left")
        .groupBy(
            "book",
            second_to_timestamp(first).alias("first_ts"),
            second_to_timestamp(last).alias("last_ts"),
        )
        .agg(
            *(
                F.count_if(in_period).alias(f"n_{period}")
                for period, in_period in periods.items()
            ),
            *(
                F.avg(F.when(in_period, F.col("spread"))).alias(f"mean_{period}")
                for period, in_period in periods.items()
            ),
            *(
                F.max_by("mid", F.when(in_period, second)).alias(f"mid_{period}")
                for period, in_period in periods.items()
            ),
        )
    )


def detect_market_wide_stress(
    observations: DataFrame,
    thresholds: DataFrame,
    min_books: int = 3,
    min_share: float = 0.25,
) -> DataFrame:
    """Return the minutes in which at least `min_books` books and `min_share` of the active books alert."""
    is_alerting = F.col("n_alerts") > 0
    worst_book_key = F.struct((-F.col("peak")).alias("narrowness"), "book")
    return (
        with_threshold(
            observations.select("book", "second", "spread"), thresholds, "left"
        )
        .groupBy("book", floor_to("second", SECONDS_PER_MINUTE).alias("minute"))
        .agg(F.count_if(is_alert()).alias("n_alerts"), F.max("spread").alias("peak"))
        .groupBy(second_to_timestamp("minute").alias("minute_start"))
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(is_alerting).alias("n_alerting"),
            F.sum("n_alerts").alias("n_alerts"),
            F.min(F.when(is_alerting, worst_book_key)).book.alias("worst_book"),
            F.max(F.when(is_alerting, F.col("peak"))).alias("worst_spread"),
        )
        .filter(
            F.col("n_alerting")
            >= F.greatest(F.lit(min_books), F.col("n_active") * min_share)
        )
    )


def backtest_thresholds(
    series: DataFrame,
    thresholds: DataFrame,
    factors: Sequence[float] = (0.5, 0.75, 1.0, 1.5, 2.0),
    gap_s: int = EPISODE_GAP_S,
) -> DataFrame:
    """Count each book's alerts, episodes and alerting days for each multiple of its threshold.

    All factors share one pass: an alert starts an episode if there is none in the preceding `gap_s` seconds.
    """
    second = F.col("second")
    block_window = Window.partitionBy("book", "block").orderBy("second")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    flags = {}
    daily_aggs = []
    total_aggs = []
    result_structs = []
    for i, factor in enumerate(factors):
        alerts_col, starts_col, days_col = (
            f"{name}_{i}" for name in ("alerts", "opens", "days")
        )
        flags[alerts_col] = F.col("spread") > F.col("threshold") * factor
        since_last_alert = second - F.max(F.when(flags[alerts_col], second)).over(
            preceding_window
        )
        flags[starts_col] = flags[alerts_col] & F.coalesce(
            since_last_alert > gap_s, F.lit(True)
        )
        daily_aggs += [
            F.count_if(alerts_col).alias(alerts_col),
            F.count_if(starts_col).alias(starts_col),
        ]
        total_aggs += [
            F.sum(alerts_col).alias(alerts_col),
            F.sum(starts_col).alias(starts_col),
            F.count_if(F.col(alerts_col) > 0).alias(days_col),
        ]
        result_structs.append(
            F.struct(
                F.lit(float(factor)).alias("factor"),
                "n_rows",
                F.col(alerts_col).alias("n_alerts"),
                F.col(starts_col).alias("n_episodes"),
                F.col(days_col).alias("n_days"),
            )
        )
    return (
        with_block_overlap(with_threshold(series, thresholds), gap_s, 0)
        .withColumns(flags)
        .filter("own")
        .groupBy("book", floor_to(second, SECONDS_PER_DAY))
        .agg(F.count("*").alias("n_rows"), *daily_aggs)
        .groupBy("book")
        .agg(F.sum("n_rows").alias("n_rows"), *total_aggs)
        .select("book", F.inline(F.array(*result_structs)))
    )
