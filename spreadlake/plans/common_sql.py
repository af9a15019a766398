"""Shared expressions and CTEs for the DuckDB reference SQL, which favours readability over performance.

Times are represented as epoch seconds (`sec`, or `wall` for wall-clock time) and microseconds (`us`).
"""


def floor_to(value: str, step: int) -> str:
    return f"(({value}) - ((({value}) % {step}) + {step}) % {step})"


def to_timestamp(second: str) -> str:
    return f"make_timestamp(({second})::BIGINT * 1000000)"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def round_to(value: str, places: int = 2) -> str:
    return f"(printf('%.{places}f', {value})::DOUBLE + 0.0)"


def parse_decimal(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def lake_keys(second: str = "sec") -> str:
    formats = {"year": "%Y", "month": "%m", "day": "%d", "hour": "%H", "minute": "%M"}
    return ", ".join(
        f"strftime({to_timestamp(second)}, '{fmt}') AS {key}"
        for key, fmt in formats.items()
    )


def batch_folder(start: str, end: str) -> str:
    end_text, start_text = (
        f"strftime({to_timestamp(second)}, '%Y%m%d%H%M%S')" for second in (end, start)
    )
    return f"'spread_book_' || {end_text} || '_' || {start_text} || '.csv'"


def exact_quantile(value: str, percent: int) -> str:
    """Return an aggregate expression for the nearest-rank percentile, at rank ceil(n * percent / 100)."""
    return f"list_sort(list({value}))[(count(*) * {percent} + 99) // 100]"


def with_parsed_times(source: str, column: str = "orderbook_timestamp") -> str:
    """Return a subquery that adds `wall`, `sec` and `us` to `source`, all null for an invalid timestamp."""
    return rf"""(
    SELECT *,
        wall - CASE WHEN regexp_matches({column}, '[+-]\d\d:\d\d$')
            THEN (CASE WHEN {column}[-6] = '-' THEN -1 ELSE 1 END)
                * (try_cast({column}[-5:-4] AS INT) * 3600 + try_cast({column}[-2:] AS INT) * 60)
            ELSE 0 END AS sec,
        sec * 1000000 + rpad(regexp_extract({column}, '\.(\d{{1,6}})', 1), 6, '0')::BIGINT AS us
    FROM (
        SELECT *, CASE WHEN {column} NOT LIKE '0000%' AND regexp_full_match({column},
            '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN epoch(try_cast({column}[:19] AS TIMESTAMP))::BIGINT END AS wall
        FROM {source}
    )
)"""


def validate_lines(table: str) -> str:
    """Return a subquery that parses each CSV line of `table` into five fields, times and a `good` validity flag."""
    field_pattern = '("(?:[^"]|"")*"|[^,]*)'
    number_pattern = r"(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?"
    fields_subquery = f"""(
        SELECT file_path, line, parts[1] AS orderbook_timestamp, parts[2] AS book,
            try_cast(parts[3] AS DOUBLE) AS bid, try_cast(parts[4] AS DOUBLE) AS ask,
            try_cast(parts[5] AS DOUBLE) AS spread,
            len(parts) = 5
                AND len(list_filter(parts[3:], lambda p: NOT regexp_full_match(p, '{number_pattern}'))) = 0
                AS readable
        FROM (
            SELECT *, list_transform(regexp_extract_all(line || ',', '{field_pattern},', 1), lambda p: nullif(
                CASE WHEN p LIKE '"%"' THEN replace(p[2:-2], '""', '"') ELSE p END, '')) AS parts
            FROM {table}
        )
    )"""
    return f"(SELECT *, readable AND sec IS NOT NULL AS good FROM {with_parsed_times(fields_subquery)})"


SPREAD_COLUMNS = "orderbook_timestamp, book, bid, ask, spread"
CSV_SPREAD_COLUMNS = "orderbook_timestamp, nullif(book, '') AS book, bid, ask, spread"
SPREAD_AGGREGATES = (
    "min(spread) AS min_spread, max(spread) AS max_spread, avg(spread) AS mean_spread"
)

VALID_TIMES_CTE = f"timed AS MATERIALIZED (SELECT * FROM {with_parsed_times('spread_books')} WHERE sec IS NOT NULL)"

OBSERVED_CTE = f"""{VALID_TIMES_CTE},
observed AS (SELECT * FROM timed WHERE book IS NOT NULL AND isfinite(spread))"""

SERIES_CTE = f"""{OBSERVED_CTE},
series AS MATERIALIZED (
    SELECT book, sec, bid, ask, spread, (bid + ask) / 2 AS mid
    FROM observed WHERE isfinite(bid) AND isfinite(ask)
    QUALIFY row_number() OVER (PARTITION BY book, sec ORDER BY spread DESC, bid DESC, ask DESC) = 1
)"""

LEVELS_CTE = f"""{OBSERVED_CTE},
levels AS MATERIALIZED (
    SELECT book, {floor_to("sec", 60)} AS minute, {exact_quantile("spread", 50)} AS level
    FROM observed GROUP BY ALL
)"""

THRESHOLDS_CTE = """thresholds AS (
    SELECT book, threshold FROM alert_rules
    QUALIFY row_number() OVER (PARTITION BY book ORDER BY rule_id DESC) = 1
)"""

EXPORTS_CTE = """exports AS (
    SELECT export_id, epoch_us(started_at) AS end_us, end_us - 600000000 AS start_us
    FROM export_runs WHERE state = 'success' AND started_at IS NOT NULL
)"""

DOCUMENTS_CTE = """documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM book_responses
)"""

_TOP_OF_BOOK_SUBQUERY = f"""(
    SELECT response_id, requested_book, doc,
        doc ->> '$.payload.updated_at' AS orderbook_timestamp,
        doc ->> '$.payload.bids[0].book' AS book,
        {parse_decimal("(doc ->> '$.payload.bids[0].price')")} AS raw_bid,
        {parse_decimal("(doc ->> '$.payload.asks[0].price')")} AS raw_ask,
        {round_to("raw_bid")} AS bid, {round_to("raw_ask")} AS ask,
        CASE WHEN bid <> 0 THEN {round_to("(ask - bid) * 100 / bid")} END AS spread
    FROM documents
)"""

SNAPSHOTS_CTE = f"""{DOCUMENTS_CTE},
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
        WHEN coalesce(json_array_length(doc, '$.payload.bids'), 0) = 0 THEN 'no_bids'
        WHEN coalesce(json_array_length(doc, '$.payload.asks'), 0) = 0 THEN 'no_asks'
        WHEN raw_bid IS NULL OR raw_ask IS NULL THEN 'bad_price'
        WHEN NOT json_exists(doc, '$.payload.bids[0].book') THEN 'no_book'
        WHEN sec IS NULL THEN 'bad_timestamp'
        WHEN abs(raw_bid) < 0.005 THEN 'zero_bid' END AS reject_reason
    FROM {with_parsed_times(_TOP_OF_BOOK_SUBQUERY)}
),
snapshots AS (SELECT * FROM judged WHERE reject_reason IS NULL),
storable AS (
    SELECT * FROM snapshots WHERE coalesce(length(book), 0) <= 10 AND length(orderbook_timestamp) <= 50
)"""

_MESSAGES_SUBQUERY = f"""(
    SELECT message_id, received_at, doc,
        doc ->> '$.orderbook_timestamp' AS orderbook_timestamp, doc ->> '$.book' AS book,
        {parse_decimal("(doc ->> '$.bids')")} AS bid, {parse_decimal("(doc ->> '$.asks')")} AS ask,
        {parse_decimal("(doc ->> '$.spread')")} AS spread
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM spread_messages)
)"""

RECORDS_CTE = f"""posted AS MATERIALIZED (
    SELECT *, epoch_us(received_at) AS received_us, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN NOT list_has_all(json_keys(doc), ['orderbook_timestamp', 'book', 'bids', 'asks', 'spread'])
            THEN 'missing_key'
        WHEN json_type(doc, '$.orderbook_timestamp') NOT IN ('NULL', 'VARCHAR')
            OR json_type(doc, '$.book') NOT IN ('NULL', 'VARCHAR')
            OR length(orderbook_timestamp) > 50 OR length(book) > 10 THEN 'bad_text'
        WHEN (bid IS NULL AND json_type(doc, '$.bids') <> 'NULL')
            OR (ask IS NULL AND json_type(doc, '$.asks') <> 'NULL')
            OR (spread IS NULL AND json_type(doc, '$.spread') <> 'NULL') THEN 'bad_number'
        END AS reject_reason
    FROM {with_parsed_times(_MESSAGES_SUBQUERY)}
),
records AS (SELECT * FROM posted WHERE reject_reason IS NULL),
complete AS (
    SELECT * FROM records
    WHERE sec IS NOT NULL AND book IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL AND spread IS NOT NULL
)"""


def with_episode_number(alerts: str, partition_cols: str = "book") -> str:
    """Return a subquery that adds an `episode` number to `alerts`, incremented after each gap over 30 seconds."""
    return f"""(
    SELECT *, sum(opens) OVER (PARTITION BY {partition_cols} ORDER BY sec) AS episode
    FROM (
        SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY {partition_cols} ORDER BY sec) > 30, true)::INT AS opens
        FROM {alerts}
    )
)"""
