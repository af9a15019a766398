"""Order book depth metrics. Each response's levels are processed within its row, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import with_columns_evaluated_once
from spreadlake.functions.numbers import (
    PRICE_PLACES,
    is_finite,
    parse_decimal,
    spread_pct,
)
from spreadlake.operators.snapshots import (
    parse_snapshots,
    with_stored_quote,
    with_top_of_book,
)
from spreadlake.schemas import SNAPSHOT_PRICES_SCHEMA

_KEY_COLUMNS = ("response_id", "requested_book")


def valid_levels(side: str) -> Column:
    """Return the levels on one side of `payload` with a finite, positive price and amount, in their original order."""
    levels = F.transform(
        f"payload.{side}",
        lambda level: F.struct(
            parse_decimal(level.price).alias("price"),
            parse_decimal(level.amount).alias("amount"),
        ),
    )
    return F.filter(
        levels,
        lambda level: (level.price > 0)
        & (level.amount > 0)
        & is_finite(level.price, level.amount),
    )


def parse_two_sided_books(responses: DataFrame) -> DataFrame:
    """Parse the valid `bids` and `asks`, sorted best price first, dropping books with an empty side."""
    books = with_columns_evaluated_once(
        parse_snapshots(responses),
        bids=F.sort_array(valid_levels("bids"), asc=False),
        asks=F.sort_array(valid_levels("asks")),
    )
    return books.filter((F.size("bids") > 0) & (F.size("asks") > 0)).select(
        *_KEY_COLUMNS, "bids", "asks"
    )


def compute_depth_imbalance(responses: DataFrame, n_prices: int = 5) -> DataFrame:
    """Compute the resting amount at each side's best `n_prices` prices, and the bid share of the total."""

    def sum_depth(side: str) -> Column:
        best_prices = F.slice(f"{side}_prices", 1, n_prices)

        def add_amount(total: Column, level: Column) -> Column:
            return F.when(
                F.array_contains(best_prices, level.price), total + level.amount
            ).otherwise(total)

        return F.aggregate(f"{side}s", F.lit(0.0), add_amount)

    books_with_prices = with_columns_evaluated_once(
        parse_two_sided_books(responses),
        bid_prices=F.array_distinct("bids.price"),
        ask_prices=F.array_distinct("asks.price"),
    )
    return with_columns_evaluated_once(
        books_with_prices, bid_depth=sum_depth("bid"), ask_depth=sum_depth("ask")
    ).select(
        *_KEY_COLUMNS,
        "bid_depth",
        "ask_depth",
        (F.col("bid_depth") / (F.col("bid_depth") + F.col("ask_depth"))).alias(
            "bid_share"
        ),
        F.size("bid_prices").alias("n_bid_prices"),
        F.size("ask_prices").alias("n_ask_prices"),
    )


def _average_fill_price(side: str) -> Column:
    """Return the volume-weighted fill price for `order_value`, or null if the side has too little depth."""
    order_value = F.col("order_value")

    def fill_level(filled: Column, level: Column) -> Column:
        remaining_amount = (order_value - filled.value) / level.price
        next_filled = F.struct(
            (filled.value + level.price * level.amount).alias("value"),
            (filled.amount + F.least(level.amount, remaining_amount)).alias("amount"),
        )
        return F.when(filled.value >= order_value, filled).otherwise(next_filled)

    def to_average_price(filled: Column) -> Column:
        return F.when(
            filled.value >= order_value, F.try_divide(order_value, filled.amount)
        )

    return F.aggregate(
        side,
        F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("amount")),
        fill_level,
        to_average_price,
    )


def compute_spread_by_order_size(
    responses: DataFrame, order_values: Sequence[int] = (1_000, 10_000, 50_000)
) -> DataFrame:
    """Compute the average fill prices and effective spread for each order value by walking the book."""
    orders = parse_two_sided_books(responses).withColumn(
        "order_value", F.explode(F.lit(list(order_values)))
    )
    fills = with_columns_evaluated_once(
        orders,
        buy_price=_average_fill_price("asks"),
        sell_price=_average_fill_price("bids"),
    )
    return fills.select(
        "response_id",
        "order_value",
        "requested_book",
        "buy_price",
        "sell_price",
        spread_pct("sell_price", "buy_price").alias("effective_spread"),
    )


def audit_top_of_book(responses: DataFrame) -> DataFrame:
    """Find snapshots whose first level is not the best price, which makes the stored spread too wide."""

    def parse_prices(side: str) -> Column:
        prices = F.transform(f"payload.{side}.price", lambda text: parse_decimal(text))
        return F.transform(prices, lambda price: F.when(is_finite(price), price))

    books_with_prices = with_columns_evaluated_once(
        parse_snapshots(responses, SNAPSHOT_PRICES_SCHEMA),
        bids=parse_prices("bids"),
        asks=parse_prices("asks"),
    )
    return (
        books_with_prices.select(
            *_KEY_COLUMNS,
            F.get("bids", 0).alias("first_bid"),
            F.array_max("bids").alias("best_bid"),
            F.get("asks", 0).alias("first_ask"),
            F.array_min("asks").alias("best_ask"),
        )
        .filter(F.isnotnull("first_bid") & F.isnotnull("first_ask"))
        .filter(
            (F.col("first_bid") != F.col("best_bid"))
            | (F.col("first_ask") != F.col("best_ask"))
        )
    )


def compute_rounding_loss(
    responses: DataFrame, places: int = PRICE_PLACES
) -> DataFrame:
    """Count the bids and spreads that price rounding reduces to zero, and measure the spread error, per book."""
    valid_quotes = with_top_of_book(responses).filter(
        (F.col("raw_bid") > 0) & F.isnotnull("raw_ask")
    )
    bid_rounds_to_zero = F.col("bid") == 0
    spread_rounds_to_zero = (
        ~bid_rounds_to_zero
        & (F.col("raw_bid") != F.col("raw_ask"))
        & (F.col("bid") == F.col("ask"))
    )
    spread_error = F.abs(spread_pct("raw_bid", "raw_ask") - F.col("spread"))
    return (
        with_stored_quote(valid_quotes, places)
        .groupBy("requested_book")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.count_if(bid_rounds_to_zero).alias("n_lost"),
            F.count_if(spread_rounds_to_zero).alias("n_vanished"),
            F.avg(spread_error).alias("mean_error"),
            F.max(spread_error).alias("max_error"),
        )
    )
