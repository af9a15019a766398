"""Training examples for the one-minute-ahead models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    epoch_micros,
)
from spreadlake.operators.ranks import compute_minute_distribution, quantile
from spreadlake.operators.timeline import with_block_overlap


def build_minute_examples(observations: DataFrame) -> DataFrame:
    """Build one example per book and `minute` whose preceding minute also has data.

    The targets are that minute's `next_level` and `next_highest` spread. The features are all known
    before it starts: the previous minute's `level`, `low_quartile`, `highest` and `closing` spread,
    and `usual`, the median level over the trailing hour.
    """
    minute_stats_df = (
        compute_minute_distribution(observations, F.max("second").alias("latest"))
        .groupBy("book", "minute")
        .agg(
            quantile("spread", 50).alias("level"),
            quantile("spread", 25).alias("low_quartile"),
            F.max("spread").alias("highest"),
            F.max(F.struct("latest", "spread")).spread.alias("closing"),
        )
        .withColumnRenamed("minute", "second")
    )
    block_window = Window.partitionBy("book", "block").orderBy("second")
    past_hour = F.sort_array(
        F.collect_list("level").over(block_window.rangeBetween(1 - SECONDS_PER_HOUR, 0))
    )
    return (
        with_block_overlap(
            minute_stats_df, SECONDS_PER_HOUR, SECONDS_PER_MINUTE, SECONDS_PER_DAY
        )
        .withColumns(
            {
                "past_hour": past_hour,
                "minute": F.lead("second").over(block_window),
                "next_level": F.lead("level").over(block_window),
                "next_highest": F.lead("highest").over(block_window),
            }
        )
        .filter(
            F.col("own") & (F.col("minute") == F.col("second") + SECONDS_PER_MINUTE)
        )
        .withColumn(
            "usual", F.get("past_hour", F.shiftright(F.size("past_hour") - 1, 1))
        )
        .drop("past_hour", "second", "block", "own")
    )


def split_train_test(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into training examples that end by `cutoff` and test examples that start at or after it."""
    cutoff_s = epoch_micros(cutoff) / MICROS_PER_SECOND
    minute = F.col("minute")
    return examples.filter(minute + SECONDS_PER_MINUTE <= cutoff_s), examples.filter(
        minute >= cutoff_s
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to `[low, high]`, so that one bad tick cannot dominate a fit."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def weighted_sum(weights, values: list[Column]) -> Column:
    """Return the dot product of `weights` and `values`."""
    return sum(
        (value * float(weight) for weight, value in zip(weights, values)), F.lit(0.0)
    )
