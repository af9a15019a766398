"""Gaps, unchanged quotes and bad ticks in the per-second series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import with_columns_evaluated_once
from spreadlake.functions.numbers import mid_price
from spreadlake.functions.times import second_to_timestamp
from spreadlake.operators.timeline import sessionize, with_block_overlap, with_next_row

MAX_QUOTE_AGE_S = 60


def find_series_gaps(series: DataFrame) -> DataFrame:
    """Find every gap of missing seconds between consecutive quotes of a book, regardless of length."""
    missing_s = F.col("next.second") - F.col("second") - 1
    gaps = with_next_row(
        series.select("book", "second", "spread"), ["spread"], keep=missing_s > 0
    )
    return gaps.select(
        "book",
        second_to_timestamp(F.col("second") + 1).alias("gap_start"),
        second_to_timestamp(F.col("next.second") - 1).alias("gap_end"),
        missing_s.alias("missing_s"),
        F.col("spread").alias("spread_before"),
        F.col("next.spread").alias("spread_after"),
    )


def fill_missing_seconds(
    series: DataFrame, max_age_s: int = MAX_QUOTE_AGE_S
) -> DataFrame:
    """Forward-fill each quote until the next, for at most `max_age_s` and never past a book's last quote."""
    missing_s = F.coalesce(F.col("next.second") - F.col("second") - 1, F.lit(0))
    ages = F.sequence(F.lit(0), F.least(missing_s, F.lit(max_age_s)).cast("int"))
    return (
        with_next_row(series)
        .withColumn("age_s", F.explode(ages))
        .select(
            "book",
            second_to_timestamp(F.col("second") + F.col("age_s")).alias("ts"),
            "bid",
            "ask",
            "spread",
            "age_s",
        )
    )


def build_quote_change_log(
    series: DataFrame, max_gap_s: int = 10, frozen_s: int = 60
) -> DataFrame:
    """Return the periods of unchanged bid and ask. One lasting `frozen_s` or more suggests a stalled feed."""
    quotes = series.select("book", "second", "bid", "ask", F.lit(1).alias("n_rows"))
    return sessionize(quotes, max_gap_s, {"n_rows": F.sum}, same=["bid", "ask"]).select(
        "book",
        second_to_timestamp("first").alias("first_ts"),
        second_to_timestamp("last").alias("last_ts"),
        second_to_timestamp("next_first").alias("next_ts"),
        "bid",
        "ask",
        "n_rows",
        (F.col("last") - F.col("first") >= frozen_s).alias("frozen"),
    )


def find_crossed_book_episodes(series: DataFrame) -> DataFrame:
    """Find runs of consecutive seconds in which the book was locked (ask == bid) or crossed (ask < bid)."""
    locked_or_crossed = series.filter(F.col("ask") <= F.col("bid")).select(
        "book",
        "second",
        F.lit(1).alias("n_rows"),
        F.col("spread").alias("min_spread"),
        (F.col("ask") < F.col("bid")).alias("crossed"),
    )
    return sessionize(
        locked_or_crossed, 1, {"n_rows": F.sum, "min_spread": F.min, "crossed": F.max}
    ).select(
        "book",
        second_to_timestamp("first").alias("first_ts"),
        second_to_timestamp("last").alias("last_ts"),
        "n_rows",
        "min_spread",
        F.when(F.col("crossed"), "crossed").otherwise("locked").alias("kind"),
    )


def detect_price_spikes(
    series: DataFrame,
    radius_s: int = 30,
    tolerance: float = 0.05,
    min_neighbours: int = 5,
) -> DataFrame:
    """Find quotes whose mid price deviates from the rolling lower median by more than `tolerance`.

    Computing a median for every row would be expensive. With `min_neighbours` or more quotes the
    median is never one of the few most extreme values, so the sorted mids of a short time block bound
    all of its rolling medians. The exact median is computed only for rows that deviate from those bounds.
    """

    def exceeds_tolerance(mid: Column, reference: Column) -> Column:
        return F.abs(mid - reference) > tolerance * reference

    def is_candidate(quote: Column) -> Column:
        return quote.own & (
            exceeds_tolerance(quote.mid, F.col("low"))
            | exceeds_tolerance(quote.mid, F.col("high"))
        )

    bound_rank = (min_neighbours + 1) // 2
    mids = series.select("book", "second", mid_price().alias("mid"))
    blocks = (
        with_block_overlap(mids, radius_s, radius_s, block_s=max(4 * radius_s, 1))
        .groupBy("book", "block")
        .agg(
            F.collect_list(F.struct("mid", "second", "own")).alias("quotes"),
            F.min("mid").alias("least"),
            F.max("mid").alias("greatest"),
        )
        .filter(
            (F.size("quotes") >= min_neighbours)
            & exceeds_tolerance(F.col("greatest"), F.col("least"))
        )
    )
    sorted_blocks = with_columns_evaluated_once(
        blocks, sorted_quotes=F.sort_array("quotes")
    )
    candidates = (
        sorted_blocks.withColumn(
            "low", F.try_element_at("sorted_quotes.mid", F.lit(bound_rank))
        )
        .withColumn("high", F.try_element_at("sorted_quotes.mid", F.lit(-bound_rank)))
        .withColumn("suspect", F.explode(F.filter("sorted_quotes", is_candidate)))
    )
    neighbours = F.filter(
        "sorted_quotes",
        lambda quote: F.abs(quote.second - F.col("suspect.second")) <= radius_s,
    )
    n_neighbours = F.size("near")
    return (
        with_columns_evaluated_once(candidates, near=neighbours.mid)
        .select(
            "book",
            second_to_timestamp("suspect.second").alias("ts"),
            "suspect.mid",
            F.get("near", F.shiftright(n_neighbours - 1, 1)).alias("median_mid"),
            n_neighbours.alias("n_near"),
        )
        .filter((F.col("n_near") >= min_neighbours) & (F.col("median_mid") > 0))
        .filter(exceeds_tolerance(F.col("mid"), F.col("median_mid")))
    )
