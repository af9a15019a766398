"""DuckDB reference SQL for the queries in `exports`."""

from spreadlake.plans.common_sql import (
    CSV_SPREAD_COLUMNS,
    EXPORTS_CTE,
    RECORDS_CTE,
    SPREAD_COLUMNS,
    VALID_TIMES_CTE,
    to_timestamp,
    batch_folder,
    floor_to,
    lake_keys,
    to_utc,
)

_IN_WINDOW = f"""{to_timestamp("wall")}
    BETWEEN TIMESTAMP '2024-12-31 23:54:33.5' AND TIMESTAMP '2025-01-01 00:04:33.5'"""
_RUN_COVERS_ROW = "wall * 1000000 BETWEEN start_us AND end_us"

PREVIEW_WINDOW = f"""WITH {VALID_TIMES_CTE}
SELECT {SPREAD_COLUMNS} FROM timed WHERE {_IN_WINDOW} ORDER BY ALL NULLS FIRST LIMIT 20"""

EXPORT_PLACEMENT = f"""WITH {VALID_TIMES_CTE},
placed AS (SELECT *, {floor_to("sec", 600)} AS start FROM timed)
SELECT {SPREAD_COLUMNS}, {to_timestamp("wall")} AS wall_clock, make_timestamp(us) AS ts,
    {batch_folder("start", "start + 600")} AS batch_folder, {lake_keys()}
FROM placed"""

EXPORT_RECENT_WINDOW = f"""WITH {VALID_TIMES_CTE}
SELECT {CSV_SPREAD_COLUMNS}, {lake_keys()}, 'spread_book_20250101000433_20241231235433.csv' AS batch_folder
FROM timed WHERE {_IN_WINDOW}"""

EXPORT_SCHEDULED_RUNS = f"""WITH {VALID_TIMES_CTE}, {EXPORTS_CTE},
runs AS (
    SELECT *, end_us // 1000000 AS end_s FROM exports
    QUALIFY row_number() OVER (PARTITION BY end_s ORDER BY export_id) = 1
)
SELECT export_id, {batch_folder("end_s - 600", "end_s")} AS batch_folder, count(*) AS n_rows,
    count(DISTINCT book) AS n_books, count(DISTINCT {floor_to("sec", 60)}) AS n_partitions
FROM runs JOIN timed ON {_RUN_COVERS_ROW} GROUP BY ALL"""

EXPORT_MISSED_ROWS = f"""WITH {VALID_TIMES_CTE}, {EXPORTS_CTE}
SELECT {CSV_SPREAD_COLUMNS}, {lake_keys()} FROM timed ANTI JOIN exports ON {_RUN_COVERS_ROW}
WHERE wall * 1000000 <= (SELECT max(end_us) FROM exports)"""

BACKFILL_WINDOW_BATCHES = f"""WITH {VALID_TIMES_CTE},
placed AS (SELECT *, {floor_to("sec - 274", 600)} + 274 AS start FROM timed)
SELECT {batch_folder("start", "start + 600")} AS batch_folder, {to_timestamp("start")} AS window_start,
    count(*) AS n_rows, count(DISTINCT book) AS n_books,
    make_timestamp(min(us)) AS first_at, make_timestamp(max(us)) AS last_at
FROM placed GROUP BY ALL"""

RESUME_EXPORT = f"""WITH {VALID_TIMES_CTE}
SELECT {to_timestamp(floor_to("sec", 600))} AS window_start, count(*) AS batch_rows, count(*) AS lake_rows
FROM timed GROUP BY ALL"""

SCAN_DATABASE_WINDOW = f"""WITH {VALID_TIMES_CTE}
SELECT {SPREAD_COLUMNS} FROM timed
WHERE book IS NOT NULL AND {_IN_WINDOW}
    AND isfinite(coalesce(bid, 0)) AND isfinite(coalesce(ask, 0)) AND isfinite(coalesce(spread, 0))"""

EXPORT_COVERAGE_AUDIT = f"""WITH {VALID_TIMES_CTE}, {EXPORTS_CTE},
coverage AS (
    SELECT wall, count(export_id) AS times
    FROM (SELECT DISTINCT wall FROM timed) LEFT JOIN exports ON {_RUN_COVERS_ROW} GROUP BY ALL
)
SELECT book, {to_timestamp(floor_to("wall", 3600))} AS hour_start, count(*) FILTER (times = 0) AS n_never,
    count(*) FILTER (times = 1) AS n_once, count(*) FILTER (times > 1) AS n_many,
    sum(times)::BIGINT AS n_exported
FROM timed JOIN coverage USING (wall) WHERE book IS NOT NULL GROUP BY ALL"""

EXPORT_SCHEDULE_GAPS = f"""WITH {VALID_TIMES_CTE}, {EXPORTS_CTE},
seams AS (
    SELECT export_id, CASE WHEN before < start_us THEN 'gap' ELSE 'overlap' END AS kind,
        least(before, start_us) AS from_us, greatest(before, start_us) AS to_us
    FROM (SELECT *, lag(end_us) OVER (ORDER BY end_us, export_id) AS before FROM exports)
    WHERE before <> start_us
)
SELECT export_id, kind, make_timestamp(from_us) AS from_ts, make_timestamp(to_us) AS to_ts,
    count(wall) FILTER (kind = 'overlap' OR wall * 1000000 NOT IN (from_us, to_us)) AS n_rows
FROM seams LEFT JOIN timed ON wall * 1000000 BETWEEN from_us AND to_us GROUP BY ALL"""

EXPORT_SLOT_REPORT = f"""WITH {VALID_TIMES_CTE},
logged AS (
    SELECT epoch_us(scheduled_at) // 1000000 AS slot, count(*) AS n_attempts,
        CASE count(*) FILTER (state = 'success')
            WHEN 0 THEN CASE WHEN bool_or(state = 'running') THEN 'running' ELSE 'failed' END
            WHEN 1 THEN CASE WHEN count(*) > 1 THEN 'retried' ELSE 'exported' END
            ELSE 'exported_twice' END AS outcome,
        min(epoch_us(started_at) // 1000000) FILTER (state = 'success') AS began
    FROM export_runs GROUP BY 1
),
slots AS (
    SELECT slot, outcome, n_attempts, began - slot AS delay_s FROM logged
    UNION ALL
    SELECT unnest(generate_series(slot + 600, following - 600, 600)), 'skipped', 0, NULL
    FROM (SELECT slot, lead(slot) OVER (ORDER BY slot) AS following FROM logged)
)
SELECT {to_timestamp("slot")} AS scheduled_at, outcome, n_attempts, delay_s, count(wall) AS n_rows
FROM slots LEFT JOIN timed ON wall > slot - 600 AND wall <= slot GROUP BY ALL"""

LATE_ROWS_MISSED_BY_EXPORT = f"""WITH {RECORDS_CTE}, {EXPORTS_CTE}
SELECT message_id, orderbook_timestamp, book, {to_utc("received_at")} AS received_at,
    make_timestamp(max(end_us)) AS last_export_at
FROM records JOIN exports ON {_RUN_COVERS_ROW} GROUP BY ALL HAVING max(received_us) > max(end_us)"""
