"""Parse raw exchange responses into spread records and order-book levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import with_columns_evaluated_once
from spreadlake.functions.documents import has_path, with_parsed_document
from spreadlake.functions.numbers import (
    PRICE_PLACES,
    parse_price,
    round_price,
    spread_pct,
)
from spreadlake.functions.times import event_second
from spreadlake.operators.records import apply_reject_rules, has_long_text
from spreadlake.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_PRICES_SCHEMA

RESPONSE_REJECT_REASONS = (
    "no_payload",
    "no_bids",
    "no_asks",
    "bad_price",
    "no_book",
    "bad_timestamp",
    "zero_bid",
)


def _payload_book(payload: Column) -> Column:
    return F.get(payload.bids, 0).book


def parse_snapshots(
    responses_df: DataFrame, schema: str = SNAPSHOT_SCHEMA
) -> DataFrame:
    """Parse each `body` into a `payload` column, which is null if the body contains no snapshot."""
    parsed_df = with_parsed_document(
        responses_df,
        schema,
        lambda document: F.isnotnull(_payload_book(document.payload)),
    )
    return parsed_df.withColumn("payload", F.col("document.payload")).drop("document")


def with_top_of_book(responses_df: DataFrame) -> DataFrame:
    """Add `payload` and the unrounded top-of-book prices `raw_bid` and `raw_ask`, null if unparseable.

    Levels are selected by position rather than price, because the exchange sends the best level first.
    """
    return with_columns_evaluated_once(
        parse_snapshots(responses_df, SNAPSHOT_PRICES_SCHEMA),
        raw_bid=parse_price(F.get("payload.bids", 0).price),
        raw_ask=parse_price(F.get("payload.asks", 0).price),
    )


def with_stored_quote(df: DataFrame, decimal_places: int = PRICE_PLACES) -> DataFrame:
    """Add `bid`, `ask` and `spread` rounded for storage, computing the spread from the rounded prices."""
    rounded_prices_df = with_columns_evaluated_once(
        df,
        bid=round_price("raw_bid", decimal_places),
        ask=round_price("raw_ask", decimal_places),
    )
    spread_df = with_columns_evaluated_once(
        rounded_prices_df, spread=spread_pct("bid", "ask")
    )
    return spread_df.withColumn("spread", round_price("spread", decimal_places))


def validate_responses(
    responses_df: DataFrame, decimal_places: int = PRICE_PLACES
) -> DataFrame:
    """Add the five spread record columns, `second`, and `reject_reason`, which is null for valid bodies.

    The book and timestamp come from the snapshot, not the request. The HTTP status is ignored and
    crossed books are kept. Supports both batch and streaming DataFrames.
    """
    quotes_df = with_stored_quote(with_top_of_book(responses_df), decimal_places)
    timestamped_df = with_columns_evaluated_once(
        quotes_df, second=event_second("payload.updated_at")
    )
    book = _payload_book(F.col("payload"))
    reject_reason = (
        F.when(F.isnull("payload"), "no_payload")
        .when(F.isnull("payload.bids") | (F.size("payload.bids") == 0), "no_bids")
        .when(F.isnull("payload.asks") | (F.size("payload.asks") == 0), "no_asks")
        .when(F.isnull("raw_bid") | F.isnull("raw_ask"), "bad_price")
        .when(
            F.isnull(book) & ~has_path("unusual", "$.payload.bids[0].book"), "no_book"
        )
        .when(F.isnull("second"), "bad_timestamp")
        .when(F.col("bid") == 0, "zero_bid")
    )
    return with_columns_evaluated_once(
        timestamped_df, reject_reason=reject_reason
    ).select(
        *responses_df.columns,
        F.col("payload.updated_at").alias("orderbook_timestamp"),
        book.alias("book"),
        "bid",
        "ask",
        "spread",
        "second",
        "reject_reason",
    )


def reject_long_texts(validated_df: DataFrame) -> DataFrame:
    """Additionally reject records as `bad_text` if their strings are too long for the spread table."""
    return apply_reject_rules(validated_df, bad_text=has_long_text())


def explode_snapshot_levels(responses_df: DataFrame) -> DataFrame:
    """Return one row per order-book level, without sorting or merging; unparseable numbers become null."""
    levels_by_side = F.create_map(
        F.lit("bid"), "payload.bids", F.lit("ask"), "payload.asks"
    )
    return (
        parse_snapshots(responses_df)
        .select(
            "response_id",
            "payload.updated_at",
            F.explode(levels_by_side).alias("side", "levels"),
        )
        .select(
            "response_id",
            "updated_at",
            "side",
            F.posexplode("levels").alias("place", "level"),
        )
        .select(
            "response_id",
            "side",
            (F.col("place") + 1).alias("level_no"),
            "updated_at",
            "level.book",
            parse_price("level.price").alias("price"),
            parse_price("level.amount").alias("amount"),
        )
    )
