"""DuckDB SQL equivalents of the queries in `series`."""

from spreadlake.plans.common_sql import (
    SERIES_CTE,
    SPREAD_AGGREGATES,
    to_timestamp,
    floor_to,
)

_BOOK_WINDOW_SPEC = "PARTITION BY book ORDER BY sec"

CLEAN_SERIES = f"""WITH {SERIES_CTE},
counts AS (
    SELECT book, sec, count(*) AS copies, count(DISTINCT (bid, ask, spread)) AS versions
    FROM observed WHERE isfinite(bid) AND isfinite(ask) GROUP BY ALL
)
SELECT book, {to_timestamp("sec")} AS ts, bid, ask, spread, copies, versions
FROM series JOIN counts USING (book, sec)"""

SERIES_GAPS = f"""WITH {SERIES_CTE}
SELECT book, {to_timestamp("sec + 1")} AS gap_start, {to_timestamp("next_sec - 1")} AS gap_end, next_sec - sec - 1 AS missing_s,
    spread AS spread_before, spread_after
FROM (
    SELECT *, lead(sec) OVER ({_BOOK_WINDOW_SPEC}) AS next_sec, lead(spread) OVER ({_BOOK_WINDOW_SPEC}) AS spread_after
    FROM series
) WHERE next_sec > sec + 1"""

FILL_MISSING_SECONDS = f"""WITH {SERIES_CTE}
SELECT book, {to_timestamp("sec + age")} AS ts, bid, ask, spread, age::INT AS age_s
FROM (
    SELECT *, unnest(range(least(coalesce(next_sec - sec, 1), 61))) AS age
    FROM (SELECT *, lead(sec) OVER ({_BOOK_WINDOW_SPEC}) AS next_sec FROM series)
)"""

QUOTE_CHANGE_LOG = f"""WITH {SERIES_CTE},
marked AS (
    SELECT *, (sec - lag(sec) OVER w <= 10 AND bid = lag(bid) OVER w AND ask = lag(ask) OVER w)
        IS NOT TRUE AS opens
    FROM series WINDOW w AS ({_BOOK_WINDOW_SPEC})
),
runs AS (
    SELECT book, run, bid, ask, min(sec) AS first_s, max(sec) AS last_s, count(*) AS n_rows
    FROM (SELECT *, sum(opens::INT) OVER ({_BOOK_WINDOW_SPEC}) AS run FROM marked) GROUP BY ALL
)
SELECT book, {to_timestamp("first_s")} AS first_ts, {to_timestamp("last_s")} AS last_ts,
    {to_timestamp("lead(first_s) OVER (PARTITION BY book ORDER BY run)")} AS next_ts, bid, ask, n_rows,
    last_s - first_s >= 60 AS frozen
FROM runs"""

CROSSED_BOOK_EPISODES = f"""WITH {SERIES_CTE}
SELECT book, {to_timestamp("min(sec)")} AS first_ts, {to_timestamp("max(sec)")} AS last_ts, count(*) AS n_rows,
    min(spread) AS min_spread, CASE WHEN bool_or(ask < bid) THEN 'crossed' ELSE 'locked' END AS kind
FROM (SELECT *, sec - row_number() OVER ({_BOOK_WINDOW_SPEC}) AS run FROM series WHERE ask <= bid)
GROUP BY book, run"""

PRICE_SPIKES = f"""WITH {SERIES_CTE}
SELECT book, {to_timestamp("sec")} AS ts, mid, median_mid, n_near::INT AS n_near
FROM (
    SELECT *, quantile_disc(mid, 0.5) OVER w AS median_mid, count(*) OVER w AS n_near
    FROM series WINDOW w AS ({_BOOK_WINDOW_SPEC} RANGE BETWEEN 30 PRECEDING AND 30 FOLLOWING)
) WHERE n_near >= 5 AND median_mid > 0 AND abs(mid - median_mid) > 0.05 * median_mid"""

SPREAD_BARS = f"""WITH {SERIES_CTE}
SELECT book, bar_s, {to_timestamp("sec - ((sec % bar_s) + bar_s) % bar_s")} AS bar_start, count(*) AS n_rows,
    arg_min(spread, sec) AS open_spread, max(spread) AS high_spread, min(spread) AS low_spread,
    arg_max(spread, sec) AS close_spread, arg_min(mid, sec) AS open_mid, max(mid) AS high_mid,
    min(mid) AS low_mid, arg_max(mid, sec) AS close_mid
FROM (SELECT *, unnest([60, 600, 3600]) AS bar_s FROM series) GROUP BY ALL"""

TIME_WEIGHTED_SPREAD = f"""WITH {SERIES_CTE}
SELECT book, {to_timestamp(floor_to("standing", 3600))} AS hour_start, count(*) AS covered_s,
    avg(spread) AS weighted_spread
FROM (
    SELECT *, unnest(range(sec, least(coalesce(next_sec, sec + 1), sec + 60))) AS standing
    FROM (SELECT *, lead(sec) OVER ({_BOOK_WINDOW_SPEC}) AS next_sec FROM series)
) GROUP BY ALL"""

SPREAD_VOLATILITY = f"""WITH {SERIES_CTE}
SELECT s.book, {to_timestamp(floor_to("s.sec", 600))} AS window_start, count(p.sec) AS n_returns,
    count(*) FILTER (s.bid <> p.bid OR s.ask <> p.ask) AS n_moves,
    100 * sqrt(sum(ln(s.mid / p.mid) ** 2)) AS volatility_pct, avg(s.spread) AS mean_spread
FROM series s LEFT JOIN series p ON p.book = s.book AND p.sec = s.sec - 1 AND s.mid > 0 AND p.mid > 0
GROUP BY ALL"""

ROLLING_SPREAD_STATS = f"""WITH {SERIES_CTE}
SELECT book, {to_timestamp("sec")} AS ts, spread, n_past, mean_past, max_past,
    CASE WHEN n_past >= 2 AND min_past = max_past THEN 0 ELSE deviation END AS std_past,
    (n_past >= 30 AND std_past > 0 AND spread - (mean_past + 4 * std_past) > 0.000001) IS TRUE AS unusual
FROM (
    SELECT *, count(*) OVER w AS n_past, avg(spread) OVER w AS mean_past, min(spread) OVER w AS min_past,
        max(spread) OVER w AS max_past, stddev_samp(spread) OVER w AS deviation
    FROM series WINDOW w AS ({_BOOK_WINDOW_SPEC} RANGE BETWEEN 600 PRECEDING AND 1 PRECEDING)
)"""

WIDEST_SPREADS = f"""WITH {SERIES_CTE}
SELECT book, {to_timestamp("sec")}::DATE AS day,
    (row_number() OVER (PARTITION BY book, day ORDER BY spread DESC, sec))::INT AS place,
    {to_timestamp("sec")} AS ts, bid, ask, spread
FROM series QUALIFY place <= 10"""

ANSWER_WINDOW_REQUESTS = f"""WITH {SERIES_CTE}
SELECT request_id, count(sec) AS n_rows, {SPREAD_AGGREGATES},
    {to_timestamp("first(sec ORDER BY spread DESC, sec)")} AS peak_ts
FROM window_requests r LEFT JOIN series s
    ON s.book = r.book AND sec * 1000000 BETWEEN epoch_us(from_ts) AND epoch_us(to_ts)
GROUP BY ALL"""

QUOTE_AS_OF = f"""WITH {SERIES_CTE}
SELECT request_id, {to_timestamp("sec")} AS quote_ts, bid, ask, spread, epoch_us(from_ts) - sec * 1000000 AS age_us
FROM window_requests r LEFT JOIN series s ON s.book = r.book AND sec * 1000000 <= epoch_us(from_ts)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sec DESC) = 1"""
