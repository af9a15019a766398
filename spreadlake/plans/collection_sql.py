"""DuckDB reference SQL for the queries in `collection`."""

from spreadlake.plans.common_sql import (
    CSV_SPREAD_COLUMNS,
    DOCUMENTS_CTE,
    RECORDS_CTE,
    SNAPSHOTS_CTE,
    SPREAD_COLUMNS,
    VALID_TIMES_CTE,
    to_timestamp,
    parse_decimal,
    floor_to,
    lake_keys,
    exact_quantile,
    to_utc,
    with_parsed_times,
)

_TICKS_CTE = """ticks AS (
    SELECT *, unnest(range(epoch_us(started_at), epoch_us(stopped_at), 1000000)) AS tick_us
    FROM (
        SELECT *, unnest(string_split(requested_books, ',')) AS book,
            generate_subscripts(string_split(requested_books, ','), 1) AS book_no
        FROM collector_runs
    )
)"""

_LEVELS_CTE = f"""{DOCUMENTS_CTE},
levels AS MATERIALIZED (
    SELECT response_id, requested_book, side, level_no::INT AS level_no, updated_at,
        level ->> '$.book' AS book,
        {parse_decimal("(level ->> '$.price')")} AS price, {parse_decimal("(level ->> '$.amount')")} AS amount
    FROM (
        SELECT * EXCLUDE (list), unnest(list) AS level, generate_subscripts(list, 1) AS level_no
        FROM (
            SELECT response_id, requested_book, doc ->> '$.payload.updated_at' AS updated_at,
                unnest(['bid', 'ask']) AS side,
                unnest([json_extract(doc, '$.payload.bids[*]'),
                    json_extract(doc, '$.payload.asks[*]')]) AS list
            FROM documents
        )
    )
),
usable AS (
    SELECT *, CASE WHEN side = 'bid' THEN -price ELSE price END AS badness
    FROM levels WHERE price > 0 AND amount > 0
    QUALIFY count(DISTINCT side) OVER (PARTITION BY response_id) = 2
)"""

POLL_REQUEST_PLAN = f"""WITH {_TICKS_CTE}
SELECT run_id, book_no::INT AS book_no, make_timestamp(tick_us) AS tick_at, book,
    base_url || request_path || book AS url
FROM ticks"""

COLLECTOR_SETTINGS_AUDIT = """WITH listed AS (
    SELECT *, string_split(requested_books, ',') AS books, unnest(books) AS book,
        generate_subscripts(books, 1)::INT AS book_no, base_url || request_path AS prefix
    FROM collector_runs
)
SELECT run_id, book_no, book, prefix || book AS url, CASE
    WHEN book = '' THEN 'empty'
    WHEN book LIKE ' %' OR book LIKE '% ' THEN 'padded'
    WHEN row_number() OVER (PARTITION BY run_id, book ORDER BY book_no) > 1 THEN 'repeated'
    WHEN prefix IS NULL THEN 'no_url'
    WHEN target = 'table' AND book NOT IN (SELECT book FROM spread_books WHERE book IS NOT NULL)
        THEN 'never_stored' END AS problem,
    len(books) * 60 > 60 AS over_limit
FROM listed"""

SPREAD_RECORDS = (
    f"WITH {SNAPSHOTS_CTE} SELECT response_id, {SPREAD_COLUMNS} FROM snapshots"
)

COLLECT_SPREAD_RECORDS = f"""WITH {SNAPSHOTS_CTE}
SELECT orderbook_timestamp, book, bid AS bids, ask AS asks, spread FROM snapshots"""

INGEST_WEBHOOK_RECORDS = f"WITH {RECORDS_CTE} SELECT {SPREAD_COLUMNS} FROM records"

SNAPSHOTS_TO_LAKE = (
    f"WITH {SNAPSHOTS_CTE} SELECT {CSV_SPREAD_COLUMNS}, {lake_keys()} FROM storable"
)

SNAPSHOT_REJECTS = f"""WITH {SNAPSHOTS_CTE}
SELECT response_id, requested_book, reject_reason FROM judged WHERE reject_reason IS NOT NULL"""

RECORD_REJECTS = f"""WITH {RECORDS_CTE}
SELECT message_id, {to_utc("received_at")} AS received_at, reject_reason
FROM posted WHERE reject_reason IS NOT NULL"""

SNAPSHOT_LEVELS = f"""WITH {_LEVELS_CTE}
SELECT response_id, side, level_no, updated_at, book, price, amount FROM levels"""

TOP_OF_BOOK_AUDIT = f"""WITH {_LEVELS_CTE}
SELECT response_id, requested_book,
    max(price) FILTER (side = 'bid' AND level_no = 1) AS first_bid,
    max(price) FILTER (side = 'bid') AS best_bid,
    min(price) FILTER (side = 'ask' AND level_no = 1) AS first_ask,
    min(price) FILTER (side = 'ask') AS best_ask
FROM levels GROUP BY ALL
HAVING first_bid IS NOT NULL AND first_ask IS NOT NULL AND (first_bid <> best_bid OR first_ask <> best_ask)"""

ROUNDING_LOSS = f"""WITH {SNAPSHOTS_CTE}
SELECT requested_book, count(*) AS n_snapshots, count(*) FILTER (bid = 0) AS n_lost,
    count(*) FILTER (bid <> 0 AND raw_bid <> raw_ask AND bid = ask) AS n_vanished,
    avg(abs((raw_ask - raw_bid) * 100 / raw_bid - spread)) AS mean_error,
    max(abs((raw_ask - raw_bid) * 100 / raw_bid - spread)) AS max_error
FROM judged WHERE raw_bid > 0 AND raw_ask IS NOT NULL GROUP BY ALL"""

DEPTH_IMBALANCE = f"""WITH {_LEVELS_CTE},
placed AS (SELECT *, dense_rank() OVER (PARTITION BY response_id, side ORDER BY badness) AS place FROM usable)
SELECT response_id, requested_book,
    sum(amount) FILTER (side = 'bid' AND place <= 5) AS bid_depth,
    sum(amount) FILTER (side = 'ask' AND place <= 5) AS ask_depth,
    bid_depth / (bid_depth + ask_depth) AS bid_share,
    (max(place) FILTER (side = 'bid'))::INT AS n_bid_prices,
    (max(place) FILTER (side = 'ask'))::INT AS n_ask_prices
FROM placed GROUP BY response_id, requested_book"""

SPREAD_BY_ORDER_SIZE = f"""WITH {_LEVELS_CTE},
walked AS (
    SELECT *, unnest([1000, 10000, 50000]) AS order_value,
        coalesce(sum(price * amount) OVER (PARTITION BY response_id, side ORDER BY badness, level_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS value_before
    FROM usable
),
prices AS (
    SELECT response_id, order_value, requested_book, side,
        CASE WHEN max(value_before + price * amount) >= order_value
            THEN order_value / sum(greatest(least(amount, (order_value - value_before) / price), 0))
        END AS price
    FROM walked GROUP BY response_id, order_value, requested_book, side
)
SELECT response_id, order_value, requested_book,
    max(price) FILTER (side = 'ask') AS buy_price, max(price) FILTER (side = 'bid') AS sell_price,
    (buy_price - sell_price) * 100 / sell_price AS effective_spread
FROM prices GROUP BY response_id, order_value, requested_book"""

_DOCUMENTS_WITH_UPDATED_AT = (
    "(SELECT *, doc ->> '$.payload.updated_at' AS updated_at FROM documents)"
)

FETCH_HEALTH = f"""WITH {DOCUMENTS_CTE},
calls AS (
    SELECT *, epoch_us(requested_at) AS requested_us FROM {with_parsed_times(_DOCUMENTS_WITH_UPDATED_AT, "updated_at")}
    QUALIFY row_number() OVER (PARTITION BY run_id, requested_book, requested_at ORDER BY response_id) = 1
)
SELECT host, make_timestamp({floor_to("requested_us", 60_000_000)}) AS minute_start,
    count(*) AS n_calls, count(*) > 60 AS over_limit, count(*) FILTER (body IS NULL) AS n_failed,
    count(*) FILTER (http_status = 429) AS n_throttled,
    max(epoch_us(received_at) - requested_us) AS max_latency_us,
    count(*) FILTER (requested_us - us > 5000000) AS n_stale
FROM calls JOIN collector_runs USING (run_id) GROUP BY ALL"""

POLLING_FUNNEL = f"""WITH {SNAPSHOTS_CTE}, {_TICKS_CTE},
listed AS (
    SELECT DISTINCT run_id, unnest(string_split(requested_books, ',')) AS book, stopped_at
    FROM collector_runs WHERE target = 'archive'
),
due AS (
    SELECT run_id, book AS requested_book,
        CASE WHEN listed.stopped_at IS NOT NULL THEN count(tick_us) END AS n_due
    FROM listed LEFT JOIN ticks USING (run_id, book) GROUP BY run_id, book, listed.stopped_at
),
calls AS (
    SELECT run_id, answers.requested_book, requested_at, count(body) > 0 AS answered, min(sec) AS sec
    FROM book_responses answers LEFT JOIN snapshots USING (response_id) GROUP BY ALL
)
SELECT run_id, requested_book, n_due, count(requested_at) AS n_landed,
    count(*) FILTER (answered) AS n_answered, count(sec) AS n_usable, count(DISTINCT sec) AS n_seconds
FROM due FULL JOIN calls USING (run_id, requested_book) GROUP BY ALL"""

INGEST_DELAY_PROFILE = f"""WITH {RECORDS_CTE},
delays AS (SELECT *, received_us - us AS delay FROM records WHERE book IS NOT NULL AND us IS NOT NULL)
SELECT book, make_timestamp({floor_to("received_us", 3_600_000_000)}) AS hour_start,
    count(*) AS n_messages, {exact_quantile("delay", 50)} AS p50_us, {exact_quantile("delay", 99)} AS p99_us,
    max(delay) AS max_us, count(*) FILTER (delay > 600000000) AS n_late
FROM delays GROUP BY ALL"""

WINDOW_COMPLETENESS = f"""WITH {VALID_TIMES_CTE}, {_TICKS_CTE},
due AS (
    SELECT DISTINCT book, {floor_to("tick_us", 1_000_000)} // 1000000 AS sec
    FROM ticks WHERE target = 'table' AND book <> ''
),
stored AS (SELECT book, sec, count(*) AS copies FROM timed GROUP BY ALL)
SELECT book, {to_timestamp(floor_to("sec", 600))} AS window_start, count(*) AS expected, count(copies) AS observed,
    count(*) - count(copies) AS missing, coalesce(sum(copies - 1), 0)::BIGINT AS duplicates
FROM due LEFT JOIN stored USING (book, sec) GROUP BY ALL"""

ORDER_BOOK_CHANGES = f"""WITH {_LEVELS_CTE},
firsts AS (
    SELECT requested_book, us, min(response_id) AS response_id,
        lead(us) OVER (PARTITION BY requested_book ORDER BY us) AS next_us
    FROM {with_parsed_times("usable", "updated_at")} WHERE us IS NOT NULL GROUP BY requested_book, us
),
resting AS (
    SELECT requested_book, us, next_us, side, price,
        list_reduce(list(amount ORDER BY level_no), lambda total, more: total + more) AS amount
    FROM usable JOIN firsts USING (requested_book, response_id) GROUP BY requested_book, us, next_us, side, price
)
SELECT requested_book, make_timestamp(us) AS ts, side, price, max(before) AS old_amount, max(after) AS new_amount
FROM (
    SELECT requested_book, us, side, price, 0::DOUBLE AS before, amount AS after FROM resting
    UNION ALL SELECT requested_book, next_us, side, price, amount, 0 FROM resting WHERE next_us IS NOT NULL
) GROUP BY ALL HAVING old_amount <> new_amount"""
