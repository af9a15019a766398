"""Explicit schemas for all inputs and outputs. Schema inference is never used."""

# Maximum lengths of the spread table's string columns, in characters.
MAX_TIMESTAMP_LENGTH = 50
MAX_BOOK_LENGTH = 10
MAX_COLUMN_LENGTHS = {
    "orderbook_timestamp": MAX_TIMESTAMP_LENGTH,
    "book": MAX_BOOK_LENGTH,
}

# Spread table columns, in the order used by every CSV file. Spreads are a percentage of the bid.
SPREAD_COLUMNS = ("orderbook_timestamp", "book", "bid", "ask", "spread")
SPREAD_ROW_SCHEMA = (
    "orderbook_timestamp STRING, book STRING, bid DOUBLE, ask DOUBLE, spread DOUBLE"
)

# Lake partition columns, outermost first. Typed as strings to preserve zero padding.
LAKE_PARTITION_COLUMNS = ("year", "month", "day", "hour", "minute")
LAKE_PARTITION_SCHEMA = ", ".join(
    f"{column} STRING" for column in LAKE_PARTITION_COLUMNS
)

# The full exchange response schema, plus pruned versions for the spread calculation and staleness check.
# Prices arrive as either strings or numbers, so they are read as strings.
_SNAPSHOT_SCHEMA_TEMPLATE = (
    "payload STRUCT<updated_at: STRING, bids: ARRAY<{0}>, asks: ARRAY<{0}>>"
)
SNAPSHOT_SCHEMA = _SNAPSHOT_SCHEMA_TEMPLATE.format(
    "STRUCT<book: STRING, price: STRING, amount: STRING>"
)
SNAPSHOT_PRICES_SCHEMA = _SNAPSHOT_SCHEMA_TEMPLATE.format(
    "STRUCT<book: STRING, price: STRING>"
)
SNAPSHOT_TIME_SCHEMA = "payload STRUCT<updated_at: STRING>"

# A posted spread record; `bids` and `asks` are single prices.
RECORD_KEYS = ("orderbook_timestamp", "book", "bids", "asks", "spread")
RECORD_SCHEMA = (
    "orderbook_timestamp STRING, book STRING, bids DOUBLE, asks DOUBLE, spread DOUBLE"
)

_ARCHIVED_LINE_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"

TABLE_SCHEMAS = {
    "book_responses": (
        "response_id BIGINT, run_id BIGINT, requested_book STRING, requested_at TIMESTAMP, "
        "received_at TIMESTAMP, http_status INT, body STRING"
    ),
    "spread_messages": "message_id BIGINT, received_at TIMESTAMP, body STRING",
    "spread_books": SPREAD_ROW_SCHEMA,
    "collector_runs": (
        "run_id BIGINT, host STRING, target STRING, base_url STRING, request_path STRING, "
        "requested_books STRING, started_at TIMESTAMP, stopped_at TIMESTAMP"
    ),
    "export_runs": (
        "export_id BIGINT, scheduled_at TIMESTAMP, attempt INT, started_at TIMESTAMP, state STRING"
    ),
    "batch_lines": _ARCHIVED_LINE_SCHEMA,
    "lake_lines": _ARCHIVED_LINE_SCHEMA,
    "alert_rules": "rule_id BIGINT, book STRING, threshold DOUBLE, valid_from TIMESTAMP",
    "window_requests": "request_id BIGINT, book STRING, from_ts TIMESTAMP, to_ts TIMESTAMP",
}
