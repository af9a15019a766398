"""DuckDB reference SQL for the queries in `alerts`."""

from spreadlake.plans.common_sql import (
    OBSERVED_CTE,
    SERIES_CTE,
    THRESHOLDS_CTE,
    to_timestamp,
    with_episode_number,
    floor_to,
)

_ALERTS_CTE = f"""{SERIES_CTE}, {THRESHOLDS_CTE},
alerts AS (SELECT * FROM series JOIN thresholds USING (book) WHERE spread > threshold)"""

SPREAD_ALERTS = f"""WITH {OBSERVED_CTE}, {THRESHOLDS_CTE}
SELECT book, make_timestamp(us) AS ts, bid, ask, spread, threshold
FROM observed JOIN thresholds USING (book) WHERE spread > threshold"""

ALERTS_AS_OF_RULES = f"""WITH {SERIES_CTE}
SELECT * FROM (
    SELECT s.book, {to_timestamp("sec")} AS ts, spread, rule_id, threshold
    FROM series s JOIN alert_rules r ON r.book = s.book AND epoch_us(valid_from) <= sec * 1000000
    QUALIFY row_number() OVER (PARTITION BY s.book, sec ORDER BY valid_from DESC, rule_id DESC) = 1
) WHERE spread > threshold"""

ALERT_CONTEXT = f"""WITH {_ALERTS_CTE}
SELECT a.book, {to_timestamp("a.sec")} AS alert_ts, (s.sec - a.sec)::INT AS offset_s, a.spread AS alert_spread,
    s.bid, s.ask, s.spread
FROM alerts a JOIN series s ON s.book = a.book AND s.sec BETWEEN a.sec - 30 AND a.sec + 30"""

ALERT_EPISODES = f"""WITH {_ALERTS_CTE}
SELECT book, {to_timestamp("min(sec)")} AS first_ts, {to_timestamp("max(sec)")} AS last_ts, count(*) AS n_alerts,
    max(spread) AS peak_spread, {to_timestamp("first(sec ORDER BY spread DESC, sec)")} AS peak_ts
FROM {with_episode_number("alerts")} GROUP BY book, episode"""

ALERT_IMPACT = f"""WITH {_ALERTS_CTE},
incidents AS (
    SELECT book, min(sec) AS first_s, max(sec) AS last_s FROM {with_episode_number("alerts")} GROUP BY book, episode
)
SELECT i.book, {to_timestamp("first_s")} AS first_ts, {to_timestamp("last_s")} AS last_ts,
    count(*) FILTER (sec < first_s) AS n_before, count(*) FILTER (sec > last_s) AS n_after,
    avg(spread) FILTER (sec < first_s) AS mean_before, avg(spread) FILTER (sec > last_s) AS mean_after,
    arg_max(mid, sec) FILTER (sec < first_s) AS mid_before,
    arg_max(mid, sec) FILTER (sec > last_s) AS mid_after
FROM incidents i JOIN series s ON s.book = i.book AND sec BETWEEN first_s - 300 AND last_s + 300
GROUP BY ALL"""

MARKET_WIDE_STRESS = f"""WITH {OBSERVED_CTE}, {THRESHOLDS_CTE}
SELECT {to_timestamp(floor_to("sec", 60))} AS minute_start, count(DISTINCT book) AS n_active,
    count(DISTINCT book) FILTER (spread > threshold) AS n_alerting,
    count(*) FILTER (spread > threshold) AS n_alerts,
    first(book ORDER BY spread DESC, book) FILTER (spread > threshold) AS worst_book,
    max(spread) FILTER (spread > threshold) AS worst_spread
FROM observed LEFT JOIN thresholds USING (book) GROUP BY ALL
HAVING n_alerting >= 3 AND n_alerting * 4 >= n_active"""

THRESHOLD_BACKTEST = f"""WITH {SERIES_CTE}, {THRESHOLDS_CTE},
trials AS (
    SELECT *, unnest([0.5, 0.75, 1, 1.5, 2]::DOUBLE[]) AS factor
    FROM series JOIN thresholds USING (book) WHERE threshold IS NOT NULL
),
alerts AS (SELECT * FROM trials WHERE spread > threshold * factor)
SELECT book, factor, count(*) AS n_rows, count(episode) AS n_alerts, count(DISTINCT episode) AS n_episodes,
    count(DISTINCT {floor_to("sec", 86400)}) FILTER (episode IS NOT NULL) AS n_days
FROM trials LEFT JOIN {with_episode_number("alerts", "book, factor")} USING (book, factor, sec) GROUP BY ALL"""

BUCKETED_ALERT_CONTEXT = ALERT_CONTEXT
