"""DuckDB SQL equivalents of the `upkeep` plans."""

from spreadlake.plans.common_sql import (
    CSV_SPREAD_COLUMNS,
    OBSERVED_CTE,
    RECORDS_CTE,
    SERIES_CTE,
    SNAPSHOTS_CTE,
    SPREAD_COLUMNS,
    SPREAD_AGGREGATES,
    THRESHOLDS_CTE,
    VALID_TIMES_CTE,
    to_timestamp,
    floor_to,
    validate_lines,
    lake_keys,
    exact_quantile,
    round_to,
    with_parsed_times,
)

_LAKE_CTE = rf"""lake AS (
    SELECT *, strptime(year || month || day || hour || minute, '%Y%m%d%H%M') AS folder
    FROM (
        SELECT *, unnest(regexp_extract(file_path,
            'year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)/minute=(\d+)',
            ['year', 'month', 'day', 'hour', 'minute']))
        FROM {validate_lines("lake_lines")}
    )
)"""

READ_LAKE_FILES = f"""WITH {_LAKE_CTE}
SELECT {SPREAD_COLUMNS}, make_timestamp(us) AS ts, year, month, day, hour, minute FROM lake WHERE good"""

SCAN_LAKE_WINDOW = f"""WITH {_LAKE_CTE}
SELECT {SPREAD_COLUMNS}, year, month, day, hour, minute FROM lake
WHERE good AND folder BETWEEN TIMESTAMP '2024-12-29 12:29:00' AND TIMESTAMP '2024-12-29 17:30:00'
    AND make_timestamp(us) BETWEEN TIMESTAMP '2024-12-29 12:29:30' AND TIMESTAMP '2024-12-29 17:30:10'"""

COMPACT_LAKE = f"""SELECT * EXCLUDE (minute) FROM (
    SELECT book, make_timestamp(us) AS ts, bid, ask, spread, {lake_keys()}, count(*) AS copies
    FROM {validate_lines("lake_lines")} WHERE good GROUP BY ALL
)"""

REPAIR_LAKE = f"""WITH {SERIES_CTE}, {_LAKE_CTE}
SELECT book, {to_timestamp("sec")} AS ts, bid, ask, spread, {lake_keys()}
FROM series ANTI JOIN (SELECT book, sec FROM lake WHERE good) USING (book, sec) WHERE book <> ''"""

LAKE_PARTITION_AUDIT = f"""WITH {_LAKE_CTE}
SELECT folder AS folder_minute, count(DISTINCT file_path) AS n_files, count(*) AS n_lines,
    count(*) FILTER (NOT good) AS n_bad,
    count(*) FILTER (good AND {to_timestamp(floor_to("sec", 60))} <> folder) AS n_misplaced,
    count(*) FILTER (good) - count(DISTINCT line) FILTER (good) AS n_repeats
FROM lake GROUP BY ALL"""

BATCH_FOLDER_AUDIT = f"""WITH placed AS (
    SELECT book, split_part(file_path, '/', 1) AS batch_folder,
        strptime(batch_folder[28:41], '%Y%m%d%H%M%S') AS window_start,
        strptime(batch_folder[13:26], '%Y%m%d%H%M%S') AS window_end,
        wall, {to_timestamp("wall")} BETWEEN window_start AND window_end AS inside
    FROM {validate_lines("batch_lines")} WHERE good AND book IS NOT NULL
)
SELECT batch_folder, book, window_start, window_end, count(*) AS n_rows,
    count(*) FILTER (NOT inside) AS n_outside, count(DISTINCT wall) FILTER (inside) AS n_seconds,
    greatest(600 - n_seconds, 0) AS short_by
FROM placed GROUP BY batch_folder, book, window_start, window_end"""

BATCH_LAKE_RECONCILE = f"""SELECT {SPREAD_COLUMNS},
    count(*) FILTER (in_batch) AS batch_copies, count(*) FILTER (NOT in_batch) AS lake_copies
FROM (
    SELECT *, true AS in_batch FROM {validate_lines("batch_lines")}
    UNION ALL SELECT *, false FROM {validate_lines("lake_lines")}
) WHERE good GROUP BY ALL HAVING batch_copies <> lake_copies"""

TABLE_QUALITY_PROFILE = f"""SELECT book, count(*) AS n_rows,
    count(*) FILTER (sec IS NULL) AS n_bad_time, count(*) FILTER (sec <> wall) AS n_offset,
    count(*) FILTER (NOT finite) AS n_bad_number,
    count(*) FILTER (finite AND (bid = 0 OR spread <> {round_to("(ask - bid) * 100 / bid")}))
        AS n_wrong_spread,
    count(*) - count(DISTINCT (orderbook_timestamp, bid, ask, spread)) AS n_repeats
FROM (
    SELECT *, (isfinite(bid) AND isfinite(ask) AND isfinite(spread)) IS TRUE AS finite
    FROM {with_parsed_times("spread_books")}
) GROUP BY book"""

BACKFILL_TABLE_FROM_ARCHIVE = f"""WITH {VALID_TIMES_CTE}, {SNAPSHOTS_CTE}
SELECT book, {to_timestamp("sec")} AS ts, response_id, orderbook_timestamp, bid, ask, spread
FROM storable ANTI JOIN timed USING (book, sec) WHERE book IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY book, sec ORDER BY response_id) = 1"""

REPROCESS_QUARANTINE = f"""WITH {SNAPSHOTS_CTE},
finer AS (
    SELECT book, sec, response_id, orderbook_timestamp,
        {round_to("raw_bid", 6)} AS bid, {round_to("raw_ask", 6)} AS ask
    FROM judged
    WHERE reject_reason = 'zero_bid' AND length(book) <= 10 AND length(orderbook_timestamp) <= 50
)
SELECT book, {to_timestamp("sec")} AS ts, response_id, orderbook_timestamp, bid, ask,
    {round_to("(ask - bid) * 100 / bid", 6)} AS spread
FROM finer ANTI JOIN storable USING (book, sec) WHERE ask > 0 AND ask < 2 * bid
QUALIFY row_number() OVER (PARTITION BY book, sec ORDER BY response_id) = 1"""

MERGE_MESSAGES_INTO_TABLE = f"""WITH {SERIES_CTE}, {RECORDS_CTE},
latest AS (
    SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY book, sec ORDER BY message_id DESC) = 1
)
SELECT book, {to_timestamp("sec")} AS ts, coalesce(m.bid, s.bid) AS bid, coalesce(m.ask, s.ask) AS ask,
    coalesce(m.spread, s.spread) AS spread,
    CASE WHEN s.spread IS NULL THEN 'inserted'
        WHEN m.bid <> s.bid OR m.ask <> s.ask OR m.spread <> s.spread THEN 'updated'
        ELSE 'kept' END AS outcome
FROM series s FULL JOIN latest m USING (book, sec)"""

REFRESH_MINUTE_STATS = f"""WITH {OBSERVED_CTE}, {RECORDS_CTE}
SELECT book, {to_timestamp(floor_to("sec", 60))} AS minute_start, count(*) AS n_rows,
    count(*) FILTER (is_new) AS n_new, {SPREAD_AGGREGATES}
FROM (
    SELECT book, sec, spread, false AS is_new FROM observed
    UNION ALL SELECT book, sec, spread, true FROM records
    WHERE book IS NOT NULL AND sec IS NOT NULL AND spread IS NOT NULL
) GROUP BY ALL"""

CALIBRATE_THRESHOLDS = f"""WITH {OBSERVED_CTE}, {THRESHOLDS_CTE},
measured AS (SELECT book, count(*) AS n, {exact_quantile("spread", 99)} AS p99 FROM observed GROUP BY ALL)
SELECT book, CASE WHEN n >= 100 THEN p99 ELSE t.threshold END AS threshold, t.threshold AS old_threshold,
    coalesce(n, 0) AS n_rows, CASE WHEN n >= 100 THEN 'calibrated' ELSE 'rule' END AS source
FROM thresholds t FULL JOIN measured USING (book) WHERE t.book IS NOT NULL OR n >= 100"""

_CORRECTLY_PARTITIONED_CTE = f"""{_LAKE_CTE},
in_place AS (SELECT *, row_number() OVER () AS line_id FROM lake WHERE good AND folder = {to_timestamp(floor_to("sec", 60))})"""

SCAN_LAKE_AROUND_ALERTS = f"""WITH {OBSERVED_CTE}, {THRESHOLDS_CTE}, {_CORRECTLY_PARTITIONED_CTE},
alerts AS (SELECT DISTINCT book, us FROM observed JOIN thresholds USING (book) WHERE spread > threshold)
SELECT l.book, make_timestamp(l.us) AS ts, bid, ask, spread, count(*) AS n_alerts,
    make_timestamp(first(a.us ORDER BY abs(a.us - l.us), a.us)) AS nearest_alert_ts
FROM in_place l JOIN alerts a ON a.book = l.book AND abs(a.us - l.us) <= 30000000
GROUP BY line_id, l.book, l.us, bid, ask, spread"""

EXPIRE_SPREAD_TABLE = f"""WITH {_CORRECTLY_PARTITIONED_CTE},
stored AS (
    SELECT *, (us < epoch_us(TIMESTAMP '2025-01-01 00:00:30')) IS TRUE AS expires FROM {with_parsed_times("spread_books")}
),
appended AS (SELECT {CSV_SPREAD_COLUMNS}, sec FROM stored WHERE expires EXCEPT ALL SELECT {SPREAD_COLUMNS}, sec FROM in_place)
SELECT {to_timestamp(floor_to("sec", 60))} AS minute_start, count(*) FILTER (NOT expires) AS n_kept,
    count(*) FILTER (expires) AS n_deleted, count(*) FILTER (expires IS NULL) AS n_appended
FROM (SELECT sec, expires FROM stored UNION ALL SELECT sec, NULL FROM appended) GROUP BY ALL"""

RESTORE_SPREAD_TABLE = f"""WITH exported AS (
    SELECT {SPREAD_COLUMNS}, export, count(*) AS copies
    FROM (
        SELECT *, split_part(file_path, '/', 1) AS export FROM {validate_lines("batch_lines")}
        UNION ALL SELECT *, file_path FROM {validate_lines("lake_lines")}
    ) WHERE good AND length(orderbook_timestamp) <= 50 AND coalesce(length(book), 0) <= 10 GROUP BY ALL
)
SELECT {SPREAD_COLUMNS}, max(copies) AS n_exported, count(*) FILTER (copies IS NULL) AS n_before,
    greatest(n_exported, n_before) AS n_after
FROM (SELECT * EXCLUDE (export) FROM exported UNION ALL SELECT {CSV_SPREAD_COLUMNS}, NULL FROM spread_books)
GROUP BY {SPREAD_COLUMNS} HAVING n_exported IS NOT NULL"""
