"""Base views of the spread table for downstream analysis.

*Observations* are the stored rows that are valid for analysis, including duplicates. The *series*
has one quote per book and second, which bounds the row count of any time range however active a
book is.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import with_columns_evaluated_once
from spreadlake.functions.numbers import is_finite
from spreadlake.functions.times import (
    second_to_timestamp,
    event_second,
    offset_seconds,
    utc_datetime,
    wall_clock_second,
    epoch_second_bounds,
)
from spreadlake.schemas import SPREAD_COLUMNS

PREVIEW_ROWS = 20


def with_second(df: DataFrame) -> DataFrame:
    """Add `second`, the event time in epoch seconds, or null for an invalid timestamp."""
    return with_columns_evaluated_once(df, second=event_second("orderbook_timestamp"))


def filter_valid_times(df: DataFrame) -> DataFrame:
    """Return the rows with a valid timestamp, adding `second`."""
    return with_second(df).filter(F.isnotnull("second"))


def with_wall_and_utc_seconds(df: DataFrame) -> DataFrame:
    """Add `wall_second` and the UTC `second`, dropping rows with an invalid timestamp."""
    return (
        with_columns_evaluated_once(
            df, wall_second=wall_clock_second("orderbook_timestamp")
        )
        .filter(F.isnotnull("wall_second"))
        .withColumn(
            "second", F.col("wall_second") - offset_seconds("orderbook_timestamp")
        )
    )


def get_timestamp_text_range(first_second: int, last_second: int) -> tuple[str, str]:
    """Convert an inclusive range of wall-clock seconds to a half-open range of timestamp strings."""
    lower_bound, upper_bound = (
        utc_datetime(second).replace(tzinfo=None)
        for second in (first_second, last_second + 1)
    )
    return lower_bound.isoformat(), upper_bound.isoformat()


def filter_trailing_window(
    df: DataFrame, now: datetime, duration: timedelta
) -> DataFrame:
    """Return the rows with a wall-clock time from `now - duration` to `now`, inclusive.

    Valid timestamp strings sort in wall-clock order, so the window is a range predicate on the raw
    string that can be pushed down to Parquet and databases. Only matching rows are parsed.
    """
    lower_bound, upper_bound = get_timestamp_text_range(
        *epoch_second_bounds(now - duration, now)
    )
    raw_timestamp = F.col("orderbook_timestamp")
    return filter_valid_times(
        df.filter((raw_timestamp >= lower_bound) & (raw_timestamp < upper_bound))
    )


def preview(df: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `n_rows` spread rows, sorted so the result is deterministic."""
    return df.select(*SPREAD_COLUMNS).orderBy(*SPREAD_COLUMNS).limit(n_rows)


def has_spread() -> Column:
    """Check whether a row has a non-null book and a finite spread."""
    return F.isnotnull("book") & is_finite("spread")


def has_quote() -> Column:
    """Check whether a row has a non-null book and a finite bid, ask and spread."""
    return F.isnotnull("book") & is_finite("bid", "ask", "spread")


def filter_valid_observations(df: DataFrame) -> DataFrame:
    """Return the rows with a book, a finite spread and a valid timestamp, adding `second`."""
    return filter_valid_times(df.filter(has_spread()))


def select_widest_per_second(quotes_df: DataFrame) -> DataFrame:
    """Keep the widest quote per book and `second`, breaking ties by highest bid, then highest ask."""
    return (
        quotes_df.groupBy("book", "second")
        .agg(F.max(F.struct("spread", "bid", "ask")).alias("quote"))
        .select("book", "second", "quote.bid", "quote.ask", "quote.spread")
    )


def build_quote_series(df: DataFrame) -> DataFrame:
    """Deduplicate to one row per book and second, keeping the widest valid quote."""
    return select_widest_per_second(filter_valid_times(df.filter(has_quote())))


def build_spread_series(df: DataFrame) -> DataFrame:
    """Build the series without bid and ask, which allows a cheaper hash aggregate instead of a sort."""
    return (
        filter_valid_times(df.filter(has_quote()))
        .groupBy("book", "second")
        .agg(F.max("spread").alias("spread"))
    )


def validate_series(df: DataFrame) -> DataFrame:
    """Return the deduplicated series together with the rejected rows, in a single pass.

    Each quote has its number of source rows in `copies` and of distinct values in `versions`. A rejected
    row has a `reject_reason`, keeps its `orderbook_timestamp`, and represents `copies` identical rows.
    """
    reject_reason = (
        F.when(F.isnull("book"), "no_book")
        .when(~is_finite("bid", "ask", "spread"), "bad_number")
        .when(F.isnull("second"), "bad_timestamp")
    )
    is_rejected = F.isnotnull("reject_reason")
    quote = F.struct("spread", "bid", "ask")
    group_keys = ["book", "second", "reject_reason", "orderbook_timestamp"]
    return (
        with_second(df)
        .withColumn("reject_reason", reject_reason)
        .withColumn(
            "orderbook_timestamp", F.when(is_rejected, F.col("orderbook_timestamp"))
        )
        .groupBy(*group_keys, "spread", "bid", "ask")
        .count()
        .groupBy(*group_keys, F.when(is_rejected, quote))
        .agg(
            F.max(quote).alias("quote"),
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
        )
        .withColumn("ts", second_to_timestamp("second"))
        .select(
            "book",
            "ts",
            "quote.bid",
            "quote.ask",
            "quote.spread",
            "copies",
            "versions",
            *group_keys[2:]
        )
    )


def get_clean_series(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from `validate_series`: one quote per book and second."""
    return validated_df.filter(F.isnull("reject_reason")).drop(
        "reject_reason", "orderbook_timestamp"
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows rejected by `validate_series`, with their `copies` and `reject_reason`."""
    return validated_df.filter(F.isnotnull("reject_reason")).select(
        *SPREAD_COLUMNS, "copies", "reject_reason"
    )
