"""Test operators that partition a book's history into time blocks against sequential reference implementations."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spreadlake.operators import sequential, timeline, trends
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.ranges import aggregate_ranges
from spreadlake.operators.ranks import compute_exact_quantiles
from tests.support import (
    BASE_EPOCH_S,
    make_df,
    sort_rows,
    physical_plan,
    series,
    collect_sorted,
)


def generate_spread_history(seed: int, n_rows: int = 1_500) -> list[tuple]:
    """Generate dense runs, gaps of varying size, wide-spread periods and outliers, plus books with few rows."""
    rng = random.Random(seed)
    points = [("single", 5, 0.1), ("", -3, -0.2), ("", 10**7, 0.0)]
    for book in ("busy", "other"):
        second, level = -4_000, 0.1
        for _ in range(n_rows):
            second += rng.choice([1] * 40 + [2, 3, 29, 30, 31, 299, 300, 301, 4_000])
            second += 200_000 * (rng.random() < 0.002)
            level = rng.choice([0.1, 0.1, 0.16, 0.3]) if rng.random() < 0.03 else level
            points.append(
                (
                    book,
                    second,
                    rng.choice([level] * 30 + [0.0, -0.4, 0.125, 0.145, 9.0]),
                )
            )
    return points


def group_by_book(points: list[tuple]) -> dict[str, list[tuple]]:
    books = defaultdict(list)
    for book, *rest in sorted(points):
        books[book].append(tuple(rest))
    return books


@pytest.mark.parametrize("block_s", [1, 7, 3_600])
def test_next_row_is_found_across_block_boundaries(spark, block_s):
    points = generate_spread_history(1, 300)
    result_df = timeline.with_next_row(series(spark, points), block_s=block_s)
    expected = [
        (book, second, next_second)
        for book, book_points in group_by_book(points).items()
        for (second, _), (next_second, _) in zip(
            book_points, [*book_points[1:], (None, None)]
        )
    ]
    assert collect_sorted(
        result_df.select(
            "book", F.col("second") - BASE_EPOCH_S, F.col("next.second") - BASE_EPOCH_S
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("block_s", [7, 3_600])
def test_as_of_join_matches_latest_fact_with_unbounded_lookback(spark, block_s):
    facts = generate_spread_history(2, 200)
    probes = [*generate_spread_history(3, 200), ("unknown", 0, 0.0)]
    result_df = timeline.as_of_join(
        series(spark, probes).drop("spread"), series(spark, facts), block_s
    )
    facts_by_book = group_by_book(facts)
    expected = [
        (
            book,
            second,
            max(
                (
                    fact_second
                    for fact_second, _ in facts_by_book[book]
                    if fact_second <= second
                ),
                default=None,
            ),
        )
        for book, second, _ in probes
    ]
    assert collect_sorted(
        result_df.select(
            "book", F.col("second") - BASE_EPOCH_S, F.col("fact.second") - BASE_EPOCH_S
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("block_s", [1, 20, 3_600])
def test_sessionize_is_independent_of_block_size(spark, block_s):
    points = generate_spread_history(4, 500)
    expected = []
    for book, book_points in group_by_book(points).items():
        sessions = []
        for second, spread in book_points:
            if (
                sessions
                and second - sessions[-1][2] <= 30
                and spread == sessions[-1][0]
            ):
                sessions[-1][2:] = second, sessions[-1][3] + 1
            else:
                sessions.append([spread, second, second, 1])
        expected += [
            (book, *session, next_session and next_session[1])
            for session, next_session in zip(sessions, [*sessions[1:], None])
        ]
    points_df = series(spark, points).withColumn("n_rows", F.lit(1))
    result_df = timeline.sessionize(
        points_df, 30, {"n_rows": F.sum}, ["spread"], block_s
    )
    first, last, next_first = (
        F.col(name) - BASE_EPOCH_S for name in ("first", "last", "next_first")
    )
    assert collect_sorted(
        result_df.select("book", "spread", first, last, "n_rows", next_first)
    ) == sort_rows(expected)


def test_aggregate_ranges_counts_each_point_once(spark):
    rng = random.Random(5)
    points = generate_spread_history(5, 600)
    lengths = [-1, 0, 1, 62, 63, 64, 4_095, 4_096, 300_000, 10**13]
    ranges = {("busy", -(10**13), 10**13), ("unknown", 0, 100), (None, 0, 100)}
    for book, second, _ in rng.sample(points, 300):
        first = rng.choice([second, second - 1, second - (BASE_EPOCH_S + second) % 64])
        ranges.add((book, first, first + rng.choice(lengths)))
    rows = (
        (book, BASE_EPOCH_S + first, BASE_EPOCH_S + last)
        for book, first, last in ranges
    )
    ranges_df = make_df(spark, rows, "book STRING, first BIGINT, last BIGINT")
    points_df = series(spark, points).withColumn("n_rows", F.lit(1))
    result_df = aggregate_ranges(ranges_df, points_df, ["book"], {"n_rows": F.sum})
    expected = [
        (
            book,
            first,
            last,
            sum(b == book and first <= second <= last for b, second, _ in points)
            or None,
        )
        for book, first, last in ranges
    ]
    assert collect_sorted(
        result_df.select(
            "book",
            F.col("first") - BASE_EPOCH_S,
            F.col("last") - BASE_EPOCH_S,
            "n_rows",
        )
    ) == sort_rows(expected)


def test_quantiles_are_exact_for_values_of_any_magnitude(spark):
    rng = random.Random(6)
    values = [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)]
    values += [round(rng.gauss(0, 3), 1) for _ in range(2_000)] + [0.0, -0.0]
    points = [(rng.choice(["busy", "busy", "other"]), 0, value) for value in values] + [
        ("single", 0, 1.0)
    ]
    percentiles = {f"p{percentile}": percentile for percentile in (1, 10, 50, 95, 100)}
    expected = [
        (
            book,
            len(book_points),
            *(
                book_points[math.ceil(len(book_points) * percentile / 100) - 1][1]
                for percentile in percentiles.values()
            ),
        )
        for book, book_points in group_by_book(points).items()
    ]
    assert collect_sorted(
        compute_exact_quantiles(
            series(spark, points), ["book"], "spread", **percentiles
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_uses_salted_join_above_broadcast_limit(spark, how):
    points_df = series(spark, [*generate_spread_history(7, 200), (None, 0, 0.1)])
    lookup_df = make_df(
        spark, [("busy", 1), ("single", 2), ("absent", 3)], "book STRING, rank INT"
    )
    broadcast_df, salted_df = (
        lookup_join(points_df, lookup_df, ["book"], how, broadcast_limit)
        for broadcast_limit in (3, 2)
    )
    assert (
        collect_sorted(broadcast_df)
        == collect_sorted(salted_df)
        == collect_sorted(points_df.join(lookup_df, "book", how))
    )
    assert "Broadcast" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(salted_df)


@pytest.mark.parametrize(
    ("cooldown_s", "block_s"),
    [(300, 100), (300, 3_600), (300, 86_400), (1, 50), (5_000, 600)],
)
def test_alert_cooldown_matches_sequential_reference(spark, cooldown_s, block_s):
    points, expected = generate_spread_history(8), []
    for book, book_points in group_by_book(points).items():
        notifications = []
        for second, spread in book_points:
            if notifications and second - notifications[-1][1] < cooldown_s:
                notifications[-1][3] += 1
            else:
                notifications.append([book, second, spread, 0])
        expected += map(tuple, notifications)
    assert collect_sorted(
        sequential.apply_alert_cooldown(series(spark, points), cooldown_s, block_s)
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("limit", "block_s"), [(60, 40), (60, 3_600), (60, 86_400), (3, 100)]
)
def test_shift_detection_matches_sequential_reference(spark, limit, block_s):
    outliers = {
        "huge": [0.1, 1e9, -1e9, 2e13, -1e300, 0.1, 4e16],
        "vast": [2e13, 0, 5e13] * 4_000,
        "still": [1e25] * 3,
    }
    points = generate_spread_history(9) + [
        (book, *point)
        for book, spreads in outliers.items()
        for point in enumerate(spreads)
    ]
    expected = []
    for book, book_points in group_by_book(points).items():
        spreads_bp = [math.floor(spread * 100 + 0.5) for _, spread in book_points]
        baseline = max(sorted(spreads_bp)[(len(spreads_bp) - 1) // 2], 1)
        score = 0
        shift_start = None
        for (second, _), spread_bp in zip(book_points, spreads_bp):
            shift_start = second if score == 0 else shift_start
            score = max(0, score + 2 * spread_bp - 3 * baseline)
            if score > limit * baseline:
                expected.append((book, second, shift_start, baseline, score))
                score = 0
    assert len(expected) > 50
    assert collect_sorted(
        sequential.detect_spread_shifts(series(spark, points), limit, block_s)
    ) == sort_rows(expected)


@pytest.mark.parametrize("half_life_s", [1, 60, 5_000])
def test_ewma_matches_sequential_reference(spark, half_life_s):
    points, expected = generate_spread_history(10), []
    for book_points in group_by_book(points).values():
        prev_second, ewma = book_points[0]
        for second, spread in book_points:
            decay = 0.5 ** ((second - prev_second) / half_life_s)
            prev_second = second
            ewma = decay * ewma + (1 - decay) * spread
            expected.append(ewma)
    actual = collect_sorted(
        trends.compute_spread_ewma(series(spark, points), half_life_s)
    )
    assert [row[:3] for row in actual] == sorted(points)
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-9, abs=1e-12)
