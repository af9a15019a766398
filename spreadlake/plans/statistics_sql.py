"""DuckDB SQL equivalents of the exact queries in `statistics`."""

from spreadlake.plans.common_sql import (
    LEVELS_CTE,
    OBSERVED_CTE,
    SPREAD_AGGREGATES,
    to_timestamp,
    floor_to,
    exact_quantile,
)

SPREAD_STATS = f"""WITH {OBSERVED_CTE}
SELECT book, {to_timestamp(floor_to("sec", 600))} AS window_start, count(*) AS n_rows, {SPREAD_AGGREGATES}
FROM observed GROUP BY ALL"""

SPREAD_CALENDAR_ROLLUP = f"""WITH {OBSERVED_CTE}
SELECT grain, period, book, count(*) AS n_rows, count(DISTINCT book) AS n_books, {SPREAD_AGGREGATES}
FROM (
    SELECT book, spread, unnest(['year', 'month', 'day', 'hour', 'all']) AS grain,
        unnest([stamp[:4], stamp[:7], stamp[:10], stamp, 'all']) AS period
    FROM (SELECT *, strftime({to_timestamp("sec")}, '%Y-%m-%d %H') AS stamp FROM observed)
) GROUP BY GROUPING SETS ((grain, period, book), (grain, period))"""

SPREAD_DISTRIBUTION = f"""WITH {OBSERVED_CTE},
shares AS (
    SELECT *, (sum(n_rows) OVER (PARTITION BY book, day ORDER BY spread))::BIGINT AS n_up_to,
        n_up_to / sum(n_rows) OVER (PARTITION BY book, day) AS share_up_to
    FROM (
        SELECT book, {to_timestamp("sec")}::DATE AS day, spread + 0.0 AS spread, count(*) AS n_rows
        FROM observed GROUP BY ALL
    )
)
SELECT *, spread = min(spread) FILTER (share_up_to >= 0.5) OVER (PARTITION BY book, day) AS is_median
FROM shares"""

INTRADAY_PROFILE = f"""WITH {OBSERVED_CTE},
overall AS (SELECT book, {exact_quantile("spread", 50)} AS book_median FROM observed GROUP BY ALL)
SELECT book, hour({to_timestamp("sec")})::INT AS hour_of_day, count(*) AS n_rows,
    count(DISTINCT {to_timestamp("sec")}::DATE) AS n_days, {exact_quantile("spread", 50)} AS median_spread,
    {exact_quantile("spread", 95)} AS p95_spread, median_spread / nullif(any_value(book_median), 0) AS relative_level
FROM observed JOIN overall USING (book) GROUP BY book, hour_of_day"""

DAILY_BOOK_RANKING = f"""WITH {OBSERVED_CTE},
places AS (
    SELECT *, (rank() OVER (PARTITION BY day ORDER BY median_spread))::INT AS place
    FROM (
        SELECT {to_timestamp("sec")}::DATE AS day, book, count(*) AS n_rows, {exact_quantile("spread", 50)} AS median_spread
        FROM observed GROUP BY ALL HAVING count(*) >= 60
    )
)
SELECT today.*, before.place AS previous_place, before.place - today.place AS places_gained
FROM places today LEFT JOIN places before ON before.book = today.book AND before.day = today.day - 1"""

SPREAD_MEAN_REVERSION = f"""WITH {LEVELS_CTE},
fits AS (
    SELECT x.book, count(*) AS n_pairs, regr_slope(y.level, x.level) AS slope,
        regr_intercept(y.level, x.level) AS intercept
    FROM levels x JOIN levels y ON y.book = x.book AND y.minute = x.minute + 60
    GROUP BY ALL HAVING count(*) >= 10 AND min(x.level) < max(x.level)
)
SELECT *,
    CASE WHEN round(slope, 9) > 0 AND round(slope, 9) < 1 THEN intercept / (1 - slope) END AS long_run_spread,
    CASE WHEN round(slope, 9) > 0 AND round(slope, 9) < 1 THEN ln(0.5) / ln(slope) END AS half_life_min
FROM fits"""
