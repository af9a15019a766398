"""Test order book changes against a dict-based reference diff, using synthetic valid and malformed snapshots."""

import random
import re
from collections import defaultdict

import pytest

from spreadlake.operators.book_changes import (
    reconstruct_books_as_of,
    compute_order_book_changes,
)
from spreadlake.plans import collection
from spreadlake.schemas import TABLE_SCHEMAS
from tests.support import (
    BASE_TIME,
    make_df,
    sort_rows,
    datetime_at,
    physical_plan,
    make_responses_df,
    make_snapshot_body,
    iso_timestamp_at,
    collect_sorted,
)


def make_response_body(time: str, bids: list[tuple], asks: list[tuple]) -> str:
    sides = {"bids": bids, "asks": asks}
    return make_snapshot_body(
        time=time,
        **{
            name: [{"price": p, "amount": a} for p, a in side]
            for name, side in sides.items()
        },
    )


def generate_snapshot_history() -> list[tuple]:
    """Generate (response id, book, time, bids, asks) with duplicate prices and times, and multi-day gaps."""
    rng = random.Random(6)
    times = [*range(-20, 20), 0.5, 0.25, 3_599, 3_600, 7_300, 900_000, 900_001]

    def generate_side() -> list[tuple]:
        prices = [1.5, 1.25, 2, 2.0, 3, 0, -1, None]
        amounts = [0.1, 0.2, 0.3, 0.3, 1e16, 0, None]
        return [
            (rng.choice(prices), rng.choice(amounts))
            for _ in range(rng.choice([0, 2, 4, 9]))
        ]

    books = ["dov_pel", "dov_pel", "DOV_PEL", ""]
    return [
        (
            response_id,
            rng.choice(books),
            rng.choice(times),
            generate_side(),
            generate_side(),
        )
        for response_id in rng.sample(range(999), 400)
    ]


def group_snapshots_by_book(responses: list[tuple]) -> dict[str, dict[float, dict]]:
    books = defaultdict(dict)
    for _, book, time, *sides in sorted(responses):
        levels = defaultdict(float)
        for name, side in zip(("bid", "ask"), sides):
            for price, amount in side:
                if (price or 0) > 0 and (amount or 0) > 0:
                    levels[name, price] += amount
        if {name for name, _ in levels} == {"bid", "ask"}:
            books[book].setdefault(time, dict(levels))
    return books


@pytest.fixture(scope="module")
def landed(spark):
    rows = (
        (
            response_id,
            1,
            book,
            BASE_TIME,
            None,
            500,
            make_response_body(datetime_at(time).isoformat(), *sides),
        )
        for response_id, book, time, *sides in generate_snapshot_history()
    )
    return make_df(spark, rows, TABLE_SCHEMAS["book_responses"]).repartition(3)


@pytest.mark.parametrize("block_s", [1, 7, 3_600])
def test_changes_match_diff_of_consecutive_snapshots(landed, block_s):
    expected = []
    for book, snapshots in group_snapshots_by_book(generate_snapshot_history()).items():
        old = {}
        for time, new in sorted(snapshots.items()):
            changed_levels = (
                level for level in old | new if old.get(level) != new.get(level)
            )
            expected += [
                (book, time, *level, old.get(level, 0), new.get(level, 0))
                for level in changed_levels
            ]
            old = new
    assert collect_sorted(compute_order_book_changes(landed, block_s)) == sort_rows(
        expected
    )


def test_replaying_changes_reconstructs_books_as_of_any_time(landed):
    changes_df = compute_order_book_changes(landed).checkpoint()
    books = group_snapshots_by_book(generate_snapshot_history())
    for as_of in (-21, -10, 0.25, 3_600, 10**7):
        expected = []
        for book, snapshots in books.items():
            latest_time = max(
                (time for time in snapshots if time <= as_of), default=None
            )
            expected += [
                (book, *level, amount)
                for level, amount in snapshots.get(latest_time, {}).items()
            ]
        assert collect_sorted(
            reconstruct_books_as_of(changes_df, datetime_at(as_of))
        ) == sort_rows(expected)


def test_changes_match_hand_computed_example(spark):
    bodies = [
        make_response_body(
            iso_timestamp_at(0), [("10", "1"), ("9.5", 2), ("10.0", 0.5)], [("11", "4")]
        ),
        make_response_body("2025-01-01T01:00:00+01:00", [("1", "1")], [("2", "2")]),
        make_response_body(
            iso_timestamp_at(1),
            [("9.5", 2), (10, "1.5"), ("n/a", 1)],
            [("1.1e1", 4), ("inf", 1)],
        ),
        make_response_body(iso_timestamp_at(2), [("10", "7")], []),
        make_response_body("None", [("10", "8")], [("11", "4")]),
        "{",
        make_response_body(
            iso_timestamp_at(90_000), [("10", "3")], [("11", "4"), ("12", "1")]
        ),
    ]
    assert collect_sorted(
        compute_order_book_changes(make_responses_df(spark, bodies)).drop(
            "requested_book"
        )
    ) == [
        (0, "ask", 11, 0, 4),
        (0, "bid", 9.5, 0, 2),
        (0, "bid", 10, 0, 1.5),
        (90_000, "ask", 12, 0, 1),
        (90_000, "bid", 9.5, 2, 0),
        (90_000, "bid", 10, 1.5, 3),
    ]


def test_plan_scans_once_and_shuffles_only_block_boundaries_by_book(spark, awkward_dir):
    plan = physical_plan(collection.order_book_changes(spark, awkward_dir))
    assert plan.count("FileScan") == 1 and "map_zip_with" in plan
    assert not re.search("Python|Pandas|InArrow|Join|SinglePartition", plan)
    (shuffle_input,) = re.findall(
        r"hashpartitioning\(requested_book#\d+, \d+\).*\n.*\n(.*)", plan
    )
    assert re.search(r"Filter \(isnull\(old#\d+\) OR ", shuffle_input)
