"""DuckDB SQL equivalents of the final results of `streams`, computed in batch over the full input."""

from spreadlake.plans.collection_sql import INGEST_WEBHOOK_RECORDS, SNAPSHOTS_TO_LAKE
from spreadlake.plans.common_sql import (
    CSV_SPREAD_COLUMNS,
    OBSERVED_CTE,
    RECORDS_CTE,
    SNAPSHOTS_CTE,
    SPREAD_COLUMNS,
    SPREAD_AGGREGATES,
    THRESHOLDS_CTE,
    VALID_TIMES_CTE,
    to_timestamp,
    batch_folder,
    with_episode_number,
    floor_to,
    lake_keys,
)

_ALERTS_CTE = f"""{OBSERVED_CTE}, {THRESHOLDS_CTE},
alerts AS (SELECT * FROM observed JOIN thresholds USING (book) WHERE spread > threshold)"""

STREAM_SPREADS = (
    f"WITH {SNAPSHOTS_CTE} SELECT response_id, {SPREAD_COLUMNS} FROM snapshots"
)

STREAM_INGEST_TABLE = INGEST_WEBHOOK_RECORDS

STREAM_SNAPSHOTS_TO_LAKE = SNAPSHOTS_TO_LAKE

STREAM_TO_LAKE = (
    f"WITH {VALID_TIMES_CTE} SELECT {CSV_SPREAD_COLUMNS}, {lake_keys()} FROM timed"
)

STREAM_DEDUPE = f"""WITH {RECORDS_CTE}
SELECT DISTINCT book, make_timestamp(us) AS ts, bid + 0.0 AS bid, ask + 0.0 AS ask, spread + 0.0 AS spread
FROM complete WHERE received_us - us <= 3 * 3600000000"""

STREAM_ALERTS = f"""WITH {RECORDS_CTE}, {THRESHOLDS_CTE}
SELECT message_id, book, orderbook_timestamp, spread, threshold
FROM records JOIN thresholds USING (book) WHERE spread > threshold"""

STREAM_SPREAD_STATS = f"""WITH {RECORDS_CTE}
SELECT book, {to_timestamp(floor_to("sec", 600))} AS window_start, count(*) AS n_rows, {SPREAD_AGGREGATES}
FROM records WHERE book IS NOT NULL AND spread IS NOT NULL AND received_us - us <= 600000000 GROUP BY ALL"""

STREAM_SLIDING_STATS = f"""WITH {OBSERVED_CTE}
SELECT book, {to_timestamp(floor_to("sec", 60) + " - back")} AS window_start, count(*) AS n_rows, {SPREAD_AGGREGATES}
FROM (SELECT *, unnest(range(0, 600, 60)) AS back FROM observed) GROUP BY ALL"""

STREAM_LATEST_QUOTES = f"""WITH {RECORDS_CTE}
SELECT book, make_timestamp(us) AS ts, message_id, bid, ask, spread,
    count(*) OVER (PARTITION BY book) AS n_messages
FROM complete QUALIFY row_number() OVER (PARTITION BY book ORDER BY us DESC, message_id DESC) = 1"""

STREAM_ALERT_EPISODES = f"""WITH {_ALERTS_CTE}
SELECT book, {to_timestamp("min(sec)")} AS first_ts, {to_timestamp("max(sec)")} AS last_ts, count(*) AS n_alerts,
    max(spread) AS peak_spread
FROM {with_episode_number("alerts")} GROUP BY book, episode"""

STREAM_ALERT_CONTEXT = f"""WITH {_ALERTS_CTE}
SELECT a.book, {to_timestamp("a.sec")} AS alert_ts, count(DISTINCT o.sec)::INT AS n_seconds,
    min(spread) AS min_spread, max(spread) AS max_spread
FROM (SELECT DISTINCT book, sec FROM alerts) a
JOIN observed o ON o.book = a.book AND o.sec BETWEEN a.sec - 30 AND a.sec + 30 GROUP BY ALL"""

STREAM_SILENT_BOOKS = f"""WITH {RECORDS_CTE}
SELECT book, make_timestamp(received_us) AS silent_since, make_timestamp(next_us) AS resumed_at
FROM (
    SELECT *, lead(received_us) OVER (PARTITION BY book ORDER BY received_us) AS next_us,
        max(received_us) OVER () AS end_us
    FROM (SELECT DISTINCT book, received_us FROM records WHERE book IS NOT NULL)
) WHERE coalesce(next_us, end_us) - received_us > 30000000"""

_WINDOW_START = floor_to("sec", 600)

STREAM_COLLECT_INGEST_EXPORT = f"""WITH {SNAPSHOTS_CTE}
SELECT {CSV_SPREAD_COLUMNS}, max({batch_folder(_WINDOW_START, f"{_WINDOW_START} + 600")}) FILTER (is_stored) AS batch_folder,
    count(*) AS n_messages, count(*) FILTER (is_stored) AS n_table, n_table AS n_batches, n_table AS n_lake
FROM (SELECT *, response_id IN (SELECT response_id FROM storable) AND isfinite(spread) AS is_stored FROM snapshots)
GROUP BY 1, 2, 3, 4, 5"""

STREAM_COLLECT_MONITOR = f"""WITH {SNAPSHOTS_CTE}, {THRESHOLDS_CTE}
SELECT book, {to_timestamp(_WINDOW_START)} AS window_start, count(*) AS n_records, count(*) FILTER (spread > threshold) AS n_alerts,
    max(spread) AS max_spread, make_timestamp(max(us)) AS last_ts, last(spread ORDER BY us, spread) AS last_spread
FROM snapshots LEFT JOIN thresholds USING (book) WHERE length(book) <= 10 AND isfinite(spread) GROUP BY ALL"""

STREAM_REJECT_COUNTS = f"""WITH {SNAPSHOTS_CTE}, {RECORDS_CTE}
SELECT stage, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS n_rows
FROM (SELECT 'collect' AS stage, reject_reason FROM judged UNION ALL SELECT 'ingest', reject_reason FROM posted)
GROUP BY ALL"""

STREAM_SEALED_BATCHES = f"""WITH {RECORDS_CTE},
feed AS (
    SELECT *, {_WINDOW_START} AS opens, row_number() OVER (ORDER BY received_us, message_id) AS turn
    FROM records WHERE sec IS NOT NULL
),
seals AS (
    SELECT w.opens, min(turn) AS sealed_at, arg_min(message_id, turn) AS sealed_by
    FROM (SELECT DISTINCT opens FROM feed) w JOIN feed ON least(us, received_us) >= (w.opens + 660) * 1000000
    GROUP BY ALL
)
SELECT {batch_folder("opens", "opens + 600")} AS batch_folder,
    count(*) FILTER ((turn > sealed_at) IS NOT TRUE) AS n_rows, count(*) FILTER (turn > sealed_at) AS n_late, sealed_by
FROM feed LEFT JOIN seals USING (opens) GROUP BY ALL"""

STREAM_ALERT_COOLDOWN = f"""WITH RECURSIVE {RECORDS_CTE}, {THRESHOLDS_CTE},
raised AS MATERIALIZED (
    SELECT message_id, book, received_us, spread, (received_us - us > 600000000) IS TRUE AS is_late,
        row_number() OVER (PARTITION BY book, is_late ORDER BY received_us, message_id) AS turn
    FROM records JOIN thresholds USING (book) WHERE spread > threshold
),
notified AS (
    SELECT book, turn, received_us, message_id FROM raised WHERE turn = 1 AND NOT is_late
    UNION ALL
    SELECT a.book, min(a.turn), min(a.received_us), arg_min(a.message_id, a.turn)
    FROM notified n JOIN raised a ON a.book = n.book AND NOT is_late AND a.received_us >= n.received_us + 300000000
    GROUP BY a.book
)
SELECT a.message_id, a.book, make_timestamp(a.received_us) AS received_at, spread,
    CASE WHEN is_late THEN 'late' WHEN a.turn = n.turn THEN 'notified' ELSE 'suppressed' END AS outcome,
    CASE WHEN outcome = 'suppressed' THEN n.message_id END AS silenced_by
FROM raised a ASOF LEFT JOIN notified n ON a.book = n.book AND a.turn >= n.turn"""

STREAM_ALERTS_LIVE_RULES = f"""WITH {OBSERVED_CTE},
in_force AS (
    SELECT *, epoch_us(valid_from) AS from_us FROM alert_rules
    QUALIFY row_number() OVER (PARTITION BY book, valid_from ORDER BY rule_id DESC) = 1
)
SELECT o.book, make_timestamp(us) AS ts, spread, rule_id, threshold
FROM observed o ASOF JOIN in_force r ON o.book = r.book AND us >= from_us WHERE spread > threshold"""
