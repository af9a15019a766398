"""OHLC bars, rolling statistics and other time-series metrics over the per-second series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spreadlake.functions.columns import as_non_nullable
from spreadlake.functions.numbers import mid_price
from spreadlake.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    SECONDS_PER_TEN_MINUTES,
    second_to_timestamp,
    floor_to,
)
from spreadlake.operators.continuity import MAX_QUOTE_AGE_S
from spreadlake.operators.timeline import with_block_overlap, with_next_row

# After this many half-lives, a double-precision weight underflows to exactly zero.
_HALF_LIVES_TO_UNDERFLOW = 1075


def build_spread_bars(
    series: DataFrame,
    lengths_s: Sequence[int] = (
        SECONDS_PER_MINUTE,
        SECONDS_PER_TEN_MINUTES,
        SECONDS_PER_HOUR,
    ),
) -> DataFrame:
    """Build OHLC bars of the spread and mid price. Longer bars are rolled up from the shortest."""
    base_length_s = min(lengths_s)
    if any(length % base_length_s for length in lengths_s):
        raise ValueError("Bar lengths must be multiples of the shortest")

    def build_ohlc_aggs(
        metric: str, source_cols: Sequence[str], time_col: str
    ) -> list[Column]:
        open_col, high_col, low_col, close_col = source_cols
        return [
            F.min_by(open_col, time_col).alias(f"open_{metric}"),
            F.max(high_col).alias(f"high_{metric}"),
            F.min(low_col).alias(f"low_{metric}"),
            F.max_by(close_col, time_col).alias(f"close_{metric}"),
        ]

    def build_rollup_aggs(metric: str) -> list[Column]:
        ohlc_cols = [
            f"{prefix}_{metric}" for prefix in ("open", "high", "low", "close")
        ]
        return build_ohlc_aggs(metric, ohlc_cols, "start")

    bar_start = F.col("start") - F.pmod("start", "bar_s")
    return (
        series.withColumn("mid", mid_price())
        .groupBy("book", floor_to("second", base_length_s).alias("start"))
        .agg(
            F.count("*").alias("n_rows"),
            *build_ohlc_aggs("spread", ["spread"] * 4, "second"),
            *build_ohlc_aggs("mid", ["mid"] * 4, "second"),
        )
        .withColumn("bar_s", F.explode(F.lit(list(lengths_s))))
        .groupBy("book", "bar_s", second_to_timestamp(bar_start).alias("bar_start"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *build_rollup_aggs("spread"),
            *build_rollup_aggs("mid"),
        )
    )


def compute_time_weighted_spread(
    series: DataFrame, max_age_s: int = MAX_QUOTE_AGE_S
) -> DataFrame:
    """Compute the hourly mean spread, weighting each quote by its duration, capped at `max_age_s`."""
    second = F.col("second")
    hour = F.col("hour")
    until = F.col("until")
    duration_s = F.least(
        F.coalesce(F.col("next.second") - second, F.lit(1)), F.lit(max_age_s)
    )
    hours = F.sequence(
        floor_to(second, SECONDS_PER_HOUR),
        floor_to(until - 1, SECONDS_PER_HOUR),
        F.lit(SECONDS_PER_HOUR),
    )
    overlap_s = F.least(until, hour + SECONDS_PER_HOUR) - F.greatest(second, hour)
    return (
        with_next_row(series.select("book", "second", "spread"))
        .withColumn("until", second + duration_s)
        .withColumn("hour", F.explode(hours))
        .groupBy("book", second_to_timestamp(hour).alias("hour_start"))
        .agg(
            F.sum(overlap_s).alias("covered_s"),
            (F.sum(F.col("spread") * overlap_s) / F.sum(overlap_s)).alias(
                "weighted_spread"
            ),
        )
    )


def with_returns(series: DataFrame, block_s: int) -> DataFrame:
    """Add `block`, plus `log_return` and `moved` relative to the row exactly one second earlier.

    `log_return` and `moved` are null if that row is missing or either mid price is not positive.
    """
    block_window = Window.partitionBy("book", "block").orderBy("second")
    prev = {name: F.lag(name).over(block_window) for name in ("second", "bid", "ask")}
    mid = mid_price()
    prev_mid = mid_price(prev["bid"], prev["ask"])
    has_valid_return = (
        (prev["second"] == F.col("second") - 1) & (mid > 0) & (prev_mid > 0)
    )
    quote_changed = (F.col("bid") != prev["bid"]) | (F.col("ask") != prev["ask"])
    return (
        with_block_overlap(series, 1, 0, block_s)
        .withColumns(
            {
                "log_return": F.when(
                    has_valid_return, F.log(F.try_divide(mid, prev_mid))
                ),
                "moved": F.when(has_valid_return, quote_changed),
            }
        )
        .filter("own")
        .drop("own")
    )


def compute_spread_volatility(
    series: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Compute the realised volatility of one-second returns and the mean spread per book and window."""
    return (
        with_returns(series, window_s)
        .groupBy("book", "block")
        .agg(
            F.count("moved").alias("n_returns"),
            F.count_if("moved").alias("n_moves"),
            (100 * F.sqrt(F.sum(F.col("log_return") * F.col("log_return")))).alias(
                "volatility_pct"
            ),
            F.avg("spread").alias("mean_spread"),
        )
        .select(
            "book",
            second_to_timestamp("block").alias("window_start"),
            "n_returns",
            "n_moves",
            "volatility_pct",
            "mean_spread",
        )
    )


def _window_moments(
    prefix: str, values: Column, frame: WindowSpec
) -> dict[str, Column]:
    return {
        f"{prefix}_n": F.count(values).over(frame),
        f"{prefix}_mean": F.avg(values).over(frame),
        f"{prefix}_variance": F.var_pop(values).over(frame),
        f"{prefix}_min": F.min(values).over(frame),
        f"{prefix}_max": F.max(values).over(frame),
    }


def compute_rolling_spread_stats(
    series: DataFrame,
    history_s: int = SECONDS_PER_TEN_MINUTES,
    min_history: int = 30,
    sigmas: float = 4.0,
) -> DataFrame:
    """Compute each book's spread statistics over the preceding `history_s` seconds and flag high outliers.

    A sliding frame would aggregate every row `history_s` times. Instead, rows are partitioned into
    blocks of that length, so each lookback window is the tail of the previous block plus the head
    of the current one. Both are running aggregates, merged with the parallel variance formula.
    """
    spread = F.col("spread")
    is_shifted_copy = F.col("echo")
    rows = (
        series.select(
            "book", "second", "spread", F.explode(F.lit([False, True])).alias("echo")
        )
        .withColumn(
            "place", F.col("second") + F.when(is_shifted_copy, history_s).otherwise(0)
        )
        .withColumn("block", floor_to("place", history_s))
    )
    block_window = Window.partitionBy("book", "block")
    head_window = block_window.orderBy("place", "echo").rowsBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = block_window.orderBy(F.desc("place"), F.desc("echo")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partial_stats = (
        rows.withColumns(
            _window_moments("tail", F.when(is_shifted_copy, spread), tail_window)
        )
        .filter(~is_shifted_copy)
        .withColumns(_window_moments("head", spread, head_window))
        .fillna(0.0, ["head_mean", "head_variance", "tail_mean", "tail_variance"])
    )

    n_head, n_tail = F.col("head_n"), F.col("tail_n")
    n_past = n_head + n_tail
    mean_diff = F.col("head_mean") - F.col("tail_mean")
    sum_squared_deviations = (
        n_head * F.col("head_variance")
        + n_tail * F.col("tail_variance")
        + F.try_divide(mean_diff * mean_diff * n_head * n_tail, n_past)
    )
    max_spread = F.greatest("head_max", "tail_max")
    is_constant = max_spread == F.least("head_min", "tail_min")
    mean = F.try_divide(
        n_head * F.col("head_mean") + n_tail * F.col("tail_mean"), n_past
    )
    stddev = F.when(is_constant, 0.0).otherwise(
        F.sqrt(F.try_divide(sum_squared_deviations, n_past - 1))
    )
    rolling_stats = partial_stats.select(
        "book",
        second_to_timestamp("second").alias("ts"),
        "spread",
        n_past.alias("n_past"),
        F.when(is_constant, max_spread).otherwise(mean).alias("mean_past"),
        max_spread.alias("max_past"),
        F.when(n_past >= 2, stddev).alias("std_past"),
    )
    excess = spread - (F.col("mean_past") + sigmas * F.col("std_past"))
    is_outlier = (
        (F.col("n_past") >= min_history) & (F.col("std_past") > 0) & (excess > 1e-6)
    )
    return rolling_stats.withColumn("unusual", F.coalesce(is_outlier, F.lit(False)))


def compute_spread_ewma(
    series: DataFrame, half_life_s: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Compute the spread's exponentially weighted moving average (EWMA) with half-life `half_life_s`.

    Weights decay with elapsed time. The recurrence is linear, so within a block the EWMA is the
    decayed value at the block's first row plus a running sum, `gain`. Each block's initial value is
    computed by folding the summaries of all earlier blocks whose weight has not underflowed to zero.
    """

    def decay_factor(elapsed_s: Column) -> Column:
        return F.pow(F.lit(0.5), elapsed_s / half_life_s)

    def compute_initial_ewma(state: Column, block: Column) -> Column:
        prev_weight = decay_factor(block.first - state.last)
        return F.coalesce(
            prev_weight * state.value + (1 - prev_weight) * block.spread, block.spread
        )

    def update_state(state: Column, block: Column) -> Column:
        final_ewma = (
            compute_initial_ewma(state, block) * decay_factor(block.last - block.first)
            + block.gain
        )
        return F.struct(block.last.alias("last"), final_ewma.alias("value"))

    block_s = 60 * half_life_s
    block_start = as_non_nullable(floor_to("second", block_s))
    second, spread = F.col("second"), F.col("spread")
    block_window = Window.partitionBy("book", "block").orderBy("second")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    decay_to_block_end = decay_factor(F.col("block") + block_s - second)
    alpha = 1 - decay_factor(second - F.lag("second", 1).over(block_window))
    rows = (
        series.select("book", "second", "spread", block_start.alias("block"))
        .withColumn(
            "addition", F.coalesce(alpha * spread * decay_to_block_end, F.lit(0.0))
        )
        .withColumns(
            {
                "gain": F.sum("addition").over(running_window) / decay_to_block_end,
                "low": F.min("spread").over(running_window),
                "high": F.max("spread").over(running_window),
            }
        )
    )

    block_summary = F.struct(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.min_by("spread", "second").alias("spread"),
        F.max_by("gain", "second").alias("gain"),
        F.min("spread").alias("low"),
        F.max("spread").alias("high"),
    )
    lookback_s = _HALF_LIVES_TO_UNDERFLOW * half_life_s + block_s
    lookback_window = (
        Window.partitionBy("book").orderBy("block").rangeBetween(-lookback_s, -1)
    )
    empty_state = F.struct(
        F.lit(None).cast("long").alias("last"),
        F.lit(None).cast("double").alias("value"),
    )
    initial_values = (
        rows.groupBy("book", "block")
        .agg(block_summary.alias("summary"))
        .withColumn(
            "earlier", F.sort_array(F.collect_list("summary").over(lookback_window))
        )
        .withColumn("state", F.aggregate("earlier", empty_state, update_state))
        .select(
            "book",
            "block",
            "summary.first",
            compute_initial_ewma(F.col("state"), F.col("summary")).alias("opening"),
            F.array_min("earlier.low").alias("low_before"),
            F.array_max("earlier.high").alias("high_before"),
        )
    )

    ewma = F.col("opening") * decay_factor(second - F.col("first")) + F.col("gain")
    # An average is bounded by its inputs; clamping removes floating-point noise when the spread is constant.
    lower_bound = F.least("low", "low_before")
    upper_bound = F.greatest("high", "high_before")
    return rows.join(initial_values, ["book", "block"]).select(
        "book",
        second_to_timestamp("second").alias("ts"),
        "spread",
        F.least(F.greatest(ewma, lower_bound), upper_bound).alias("smoothed"),
    )
