"""DuckDB SQL equivalents of the non-iterative queries in `market`."""

from spreadlake.plans.common_sql import LEVELS_CTE, SERIES_CTE, to_timestamp

BOOK_CORRELATIONS = f"""WITH {LEVELS_CTE}
SELECT a.book AS book_a, b.book AS book_b, count(*) AS n_minutes, corr(a.level, b.level) AS correlation
FROM levels a JOIN levels b ON a.minute = b.minute AND a.book < b.book GROUP BY ALL
HAVING n_minutes >= 10 AND min(a.level) < max(a.level) AND min(b.level) < max(b.level)
    AND round(correlation, 9) >= 0.5"""

SPREAD_LEAD_LAG = f"""WITH {SERIES_CTE},
busiest AS (SELECT book FROM series GROUP BY book ORDER BY count(*) DESC, book LIMIT 1),
lead AS (SELECT *, unnest([-30, -10, -5, -1, 0, 1, 5, 10, 30]) AS lag_s FROM series JOIN busiest USING (book))
SELECT s.book, lag_s, l.book AS lead_book, count(*) AS n_pairs,
    CASE WHEN min(s.spread) < max(s.spread) AND min(l.spread) < max(l.spread)
        THEN corr(s.spread, l.spread) END AS correlation
FROM series s JOIN lead l ON l.sec + lag_s = s.sec GROUP BY s.book, lag_s, l.book HAVING n_pairs >= 30"""

CROSS_RATE_SPREADS = f"""WITH {SERIES_CTE},
pairs AS (
    SELECT *, split_part(book, '_', 1) AS base, split_part(book, '_', 2) AS quote FROM series
    WHERE bid > 0 AND ask > 0 AND regexp_full_match(book, '[^_]+_[^_]+') AND base <> quote
)
SELECT ab.book, ac.quote AS via, {to_timestamp("ab.sec")} AS ts, ab.spread AS direct_spread,
    ac.bid / bc.ask AS implied_bid, ac.ask / bc.bid AS implied_ask,
    (implied_ask - implied_bid) * 100 / implied_bid AS implied_spread,
    ab.bid > implied_ask OR ab.ask < implied_bid AS arbitrage
FROM pairs ab
JOIN pairs ac ON ac.sec = ab.sec AND ac.base = ab.base
JOIN pairs bc ON bc.sec = ab.sec AND bc.base = ab.quote AND bc.quote = ac.quote"""
