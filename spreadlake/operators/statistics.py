"""Exact summary statistics for observed spreads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.functions.columns import as_non_nullable
from spreadlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_TEN_MINUTES,
    second_to_timestamp,
    floor_to,
    partition_keys,
    utc_date,
)
from spreadlake.operators.ranks import (
    with_cumulative_counts,
    compute_exact_quantiles,
    quantile,
    value_counts,
)
from spreadlake.operators.timeline import build_merge_aggregates
from spreadlake.session import pin

# Partial aggregates of spreads, which can be merged in any order.
SUMMARY_MEASURES = {
    "n_rows": F.sum,
    "min_spread": F.min,
    "max_spread": F.max,
    "total_spread": F.sum,
}
SUMMARY_SCHEMA = (
    "n_rows BIGINT, min_spread DOUBLE, max_spread DOUBLE, total_spread DOUBLE"
)


def row_summary_columns() -> dict[str, Column]:
    """Return the column expressions that initialise a summary from a single row."""
    spread = F.col("spread")
    return {
        "n_rows": F.lit(1).cast("long"),
        "min_spread": spread,
        "max_spread": spread,
        "total_spread": spread,
    }


def mean_spread() -> Column:
    """Return the mean spread derived from the summary columns."""
    return (F.col("total_spread") / F.col("n_rows")).alias("mean_spread")


def summarise(observations_df: DataFrame, window_s: int) -> DataFrame:
    """Aggregate spreads per book into clock-aligned tumbling windows `[start, start + window_s)`."""
    return (
        observations_df.withColumns(row_summary_columns())
        .groupBy("book", floor_to("second", window_s).alias("start"))
        .agg(*build_merge_aggregates(SUMMARY_MEASURES))
    )


def merge_sliding_windows(
    summaries_df: DataFrame, window_s: int, slide_s: int
) -> DataFrame:
    """Merge tumbling-window summaries of `slide_s` seconds into sliding windows of `window_s` seconds."""
    if window_s % slide_s:
        raise ValueError("The window length must be a multiple of the slide")
    start = F.col("start")
    window_starts = F.sequence(start - window_s + slide_s, start, F.lit(slide_s))
    return (
        summaries_df.withColumn("start", F.explode(window_starts))
        .groupBy("book", "start")
        .agg(*build_merge_aggregates(SUMMARY_MEASURES))
    )


def finalize_window_stats(summaries_df: DataFrame) -> DataFrame:
    """Convert window summaries to the final count, minimum, maximum and mean."""
    return summaries_df.select(
        "book",
        second_to_timestamp("start").alias("window_start"),
        "n_rows",
        "min_spread",
        "max_spread",
        mean_spread(),
    )


def compute_spread_stats(
    observations_df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Compute the count, minimum, maximum and mean spread per book and window."""
    return finalize_window_stats(summarise(observations_df, window_s))


def compute_calendar_rollup(observations_df: DataFrame) -> DataFrame:
    """Roll up spread statistics by hour, day, month, year and all time; a null book means all books."""
    year, month, day, hour, _ = partition_keys("start").values()
    date = F.concat_ws("-", year, month, day)
    periods = {
        "year": year,
        "month": F.concat_ws("-", year, month),
        "day": date,
        "hour": F.concat_ws(" ", date, hour),
        "all": F.lit("all"),
    }
    period_by_grain = F.create_map(
        *(col for grain, period in periods.items() for col in (F.lit(grain), period))
    )
    return (
        summarise(observations_df, SECONDS_PER_HOUR)
        .select(
            "book",
            *SUMMARY_MEASURES,
            F.explode(period_by_grain).alias("grain", "period"),
        )
        .groupBy("grain", "period", "book")
        .agg(*build_merge_aggregates(SUMMARY_MEASURES))
        .groupingSets(
            [["grain", "period", "book"], ["grain", "period"]],
            "grain",
            "period",
            "book",
        )
        .agg(F.count("*").alias("n_books"), *build_merge_aggregates(SUMMARY_MEASURES))
        .select(
            "grain",
            "period",
            "book",
            "n_rows",
            "n_books",
            "min_spread",
            "max_spread",
            mean_spread(),
        )
    )


def compute_spread_distribution(observations_df: DataFrame) -> DataFrame:
    """Return each distinct spread per book and day with its count, cumulative share and median flag."""
    keys = ["book", "day"]
    counts_df = value_counts(
        observations_df.withColumn("day", utc_date("second")), keys, "spread"
    )
    cumulative_count = F.col("n_up_to")
    group_count = F.col("n_group")
    count_below = cumulative_count - F.col("n_rows")
    return with_cumulative_counts(counts_df, keys, "spread").select(
        *keys,
        "spread",
        "n_rows",
        "n_up_to",
        (cumulative_count / group_count).alias("share_up_to"),
        ((2 * count_below < group_count) & (2 * cumulative_count >= group_count)).alias(
            "is_median"
        ),
    )


def compute_intraday_profile(observations_df: DataFrame) -> DataFrame:
    """Compute the median and p95 spread per book and UTC hour of day.

    `relative_level` is the ratio of the hour's median to the book's overall median.
    """
    all_hours_sentinel = -1
    hourly_df = value_counts(
        observations_df.withColumn("hour", floor_to("second", SECONDS_PER_HOUR)),
        ["book", "hour"],
        "spread",
    )
    hour_of_day = as_non_nullable(
        (F.pmod("hour", F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")
    )
    keys = ["book", "hour_of_day"]
    counts_df = (
        hourly_df.withColumn(
            "hour_of_day", F.explode(F.array(hour_of_day, F.lit(all_hours_sentinel)))
        )
        .groupBy(*keys, "spread")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    day_counts_df = hourly_df.groupBy("book", hour_of_day.alias("hour_of_day")).agg(
        F.count_distinct(F.when(F.col("n_rows") > 0, F.col("hour"))).alias("n_days")
    )
    overall_median = F.min_by("median_spread", "hour_of_day").over(
        Window.partitionBy("book")
    )
    return (
        with_cumulative_counts(counts_df, keys, "spread")
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            quantile("spread", 50).alias("median_spread"),
            quantile("spread", 95).alias("p95_spread"),
        )
        .withColumn("relative_level", F.try_divide("median_spread", overall_median))
        .join(day_counts_df, keys)
        .select(
            *keys, "n_rows", "n_days", "median_spread", "p95_spread", "relative_level"
        )
    )


def rank_books_daily(observations_df: DataFrame, min_rows: int = 60) -> DataFrame:
    """Rank books by daily median spread, tightest first, with the rank change from the previous day."""
    daily_df = observations_df.withColumn("day", utc_date("second"))
    medians_df = pin(
        compute_exact_quantiles(
            daily_df, ["day", "book"], "spread", median_spread=50
        ).filter(F.col("n_rows") >= min_rows)
    )
    tie_counts_df = value_counts(medians_df, ["day"], "median_spread")
    ranks_df = with_cumulative_counts(tie_counts_df, ["day"], "median_spread").select(
        "day",
        "median_spread",
        (F.col("n_up_to") - F.col("n_rows") + 1).cast("int").alias("place"),
    )
    previous_day_window = (
        Window.partitionBy("book").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    )
    return (
        medians_df.join(ranks_df, ["day", "median_spread"])
        .select("day", "book", "n_rows", "median_spread", "place")
        .withColumn("previous_place", F.max("place").over(previous_day_window))
        .withColumn("places_gained", F.col("previous_place") - F.col("place"))
    )


def find_widest_spreads(series_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` widest quotes per book and day, breaking ties by earliest timestamp."""
    rank_window = Window.partitionBy("book", "day").orderBy(F.desc("spread"), "second")
    return (
        series_df.withColumn("day", utc_date("second"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "book",
            "day",
            "place",
            second_to_timestamp("second").alias("ts"),
            "bid",
            "ask",
            "spread",
        )
    )


def sample_quotes(
    series_df: DataFrame, samples_per_day: int = 100, seed: int = 0
) -> DataFrame:
    """Sample quotes uniformly per book and day; `weight` is the number of quotes each row represents.

    Rows are selected by a seeded hash of book and second, so the sample is deterministic regardless
    of input order or retries.
    """
    row_hash = F.xxhash64(F.lit(seed), "book", "second")
    sample_window = Window.partitionBy("book", "day").orderBy(row_hash, "second")
    full_day_window = sample_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_rows = F.col("n_rows")
    return (
        series_df.withColumn("day", utc_date("second"))
        .withColumns(
            {
                "turn": F.row_number().over(sample_window),
                "n_rows": F.count("*").over(full_day_window),
            }
        )
        .filter(F.col("turn") <= samples_per_day)
        .select(
            "book",
            second_to_timestamp("second").alias("ts"),
            "bid",
            "ask",
            "spread",
            (n_rows / F.least(n_rows, F.lit(samples_per_day))).alias("weight"),
        )
    )


def fit_mean_reversion(levels_df: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit an AR(1) model per book by least squares, regressing each minute's level on the previous one.

    A slope between 0 and 1 indicates mean reversion and determines the half-life and long-run spread.
    """
    minute = F.col("minute")
    level = F.col("level")
    slope = F.col("slope")
    regression_terms = F.array(
        F.struct(
            minute.alias("step"),
            F.lit(None).cast("double").alias("x"),
            level.alias("y"),
        ),
        F.struct(
            (minute + 60).alias("step"),
            level.alias("x"),
            F.lit(None).cast("double").alias("y"),
        ),
    )
    is_mean_reverting = (F.round(slope, 9) > 0) & (F.round(slope, 9) < 1)
    return (
        levels_df.select("book", F.inline(regression_terms))
        .groupBy("book", "step")
        .agg(F.max("x").alias("x"), F.max("y").alias("y"))
        .dropna(subset=["x", "y"])
        .groupBy("book")
        .agg(
            F.count("*").alias("n_pairs"),
            (F.min("x") < F.max("x")).alias("varies"),
            F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")).alias("slope"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
        .filter((F.col("n_pairs") >= min_pairs) & F.col("varies"))
        .select(
            "book",
            "n_pairs",
            "slope",
            (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        )
        .withColumn(
            "long_run_spread",
            F.when(is_mean_reverting, F.try_divide("intercept", 1 - slope)),
        )
        .withColumn(
            "half_life_min",
            F.when(is_mean_reverting, F.try_divide(F.log(F.lit(0.5)), F.log(slope))),
        )
    )
