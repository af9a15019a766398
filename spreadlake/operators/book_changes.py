"""Price level changes between consecutive order book snapshots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.functions.columns import with_columns_evaluated_once
from spreadlake.functions.times import (
    SECONDS_PER_HOUR,
    epoch_micros,
    event_time,
    floor_second,
    floor_to,
)
from spreadlake.operators.depth import valid_levels
from spreadlake.operators.snapshots import parse_snapshots

_SIDES = {"bid": "bids", "ask": "asks"}


def _merge_price_levels(side: str) -> Column:
    """Merge the levels of a side that share a price, summing their amounts in list order."""
    prices = F.array_distinct(f"{side}.price")

    def merge_levels_at(price: Column) -> Column:
        def add_amount(total: Column, level: Column) -> Column:
            return F.when(level.price == price, total + level.amount).otherwise(total)

        return F.struct(
            price.alias("price"),
            F.aggregate(side, F.lit(0.0), add_amount).alias("amount"),
        )

    return F.when(F.size(prices) == F.size(side), F.col(side)).otherwise(
        F.transform(prices, merge_levels_at)
    )


def build_book_snapshots(responses: DataFrame) -> DataFrame:
    """Return the merged `bids` and `asks` for each `requested_book` and timestamp `ts`.

    A response must have a valid timestamp and valid levels on both sides. Duplicates for a timestamp
    are dropped before the shuffle, keeping the response that was ingested first.
    """
    levels = {side: valid_levels(side) for side in _SIDES.values()}
    return (
        with_columns_evaluated_once(
            parse_snapshots(responses), ts=event_time("payload.updated_at"), **levels
        )
        .filter(F.isnotnull("ts") & (F.size("bids") > 0) & (F.size("asks") > 0))
        .groupBy("requested_book", "ts")
        .agg(F.min_by(F.struct(*levels), "response_id").alias("first"))
        .select("requested_book", "ts", "first.*")
        .withColumns({side: _merge_price_levels(side) for side in levels})
    )


def _with_previous_snapshot(snapshots: DataFrame, block_s: int) -> DataFrame:
    """Pair each snapshot's levels (`new`) with the previous snapshot's (`old`, null for a book's first).

    The lag is computed within time blocks. Only the first and last row of each block go through the
    window partitioned by book alone.
    """
    block_window = Window.partitionBy(
        "requested_book", floor_to(floor_second("ts"), block_s)
    ).orderBy("ts")
    paired = snapshots.select(
        "requested_book", "ts", F.struct(*_SIDES.values()).alias("new")
    ).withColumns(
        {
            "old": F.lag("new").over(block_window),
            "closes": F.isnull(F.lead("ts").over(block_window)),
        }
    )
    block_first_rows = (
        paired.filter(F.isnull("old") | F.col("closes"))
        .withColumn(
            "before",
            F.lag("new").over(Window.partitionBy("requested_book").orderBy("ts")),
        )
        .filter(F.isnull("old"))
        .select("requested_book", "ts", "new", F.col("before").alias("old"))
    )
    return (
        paired.filter(F.isnotnull("old")).drop("closes").unionByName(block_first_rows)
    )


def compute_order_book_changes(
    responses: DataFrame, block_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return one row per snapshot, `side` and `price` whose amount changed since the previous snapshot.

    A missing level has amount 0, and a book's first snapshot is compared with an empty book, so
    `reconstruct_books_as_of` can rebuild every snapshot from these rows. An unchanged book adds no rows.
    """

    def pair_amounts(price: Column, old: Column, new: Column) -> Column:
        zero = F.lit(0.0)
        return F.struct(
            F.coalesce(old, zero).alias("old_amount"),
            F.coalesce(new, zero).alias("new_amount"),
        )

    def compare_side(label: str, side: str) -> Column:
        old, new = (
            F.map_from_entries(F.coalesce(f"{version}.{side}", F.array()))
            for version in ("old", "new")
        )
        return F.struct(
            F.lit(label).alias("side"),
            F.map_zip_with(old, new, pair_amounts).alias("levels"),
        )

    return (
        _with_previous_snapshot(build_book_snapshots(responses), block_s)
        .select(
            "requested_book",
            "ts",
            F.inline(F.array(*(compare_side(*side) for side in _SIDES.items()))),
        )
        .select(
            "requested_book",
            "ts",
            "side",
            F.explode("levels").alias("price", "amounts"),
        )
        .select("requested_book", "ts", "side", "price", "amounts.*")
        .filter(F.col("old_amount") != F.col("new_amount"))
    )


def reconstruct_books_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Rebuild each book's `amount` per `side` and `price` at time `as_of` from its change log."""
    return (
        changes.filter(F.col("ts") <= F.timestamp_micros(F.lit(epoch_micros(as_of))))
        .groupBy("requested_book", "side", "price")
        .agg(F.max_by("new_amount", "ts").alias("amount"))
        .filter(F.col("amount") > 0)
    )
