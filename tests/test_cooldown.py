"""Test streaming notification cooldowns against a sequential reference, using synthetic messages."""

import random
from functools import partial

import pytest

from spreadlake.schemas import TABLE_SCHEMAS
from spreadlake.sources.landing import replay
from spreadlake.streaming.cooldown import read_decisions, start_cooldown
from tests.feeds import StreamHarness, make_message_row
from tests.support import make_df, sort_rows, quote, collect_sorted, list_data_files

THRESHOLDS = {"dov_pel": 0.1, "eru_pel": 0.0, "": 0.1, "off": None}


@pytest.fixture
def job(spark, tmp_path):
    thresholds_df = make_df(spark, THRESHOLDS.items(), "book STRING, threshold DOUBLE")
    return partial(
        start_cooldown,
        thresholds=thresholds_df,
        output=f"{tmp_path}/out",
        progress=f"{tmp_path}/progress",
    )


def generate_messages() -> list[tuple]:
    """Generate unordered (id, arrival time, event time, book, spread) tuples. Ids exceed double precision."""
    rng = random.Random(11)
    ids = rng.sample(range(2**62, 2**62 + 10_000), 1_500)
    arrival_times = (rng.randrange(0, 4_000, 25) + rng.choice([0, 0, 0.5]) for _ in ids)
    books = [*THRESHOLDS, "dov_pel", "unknown", None]
    spreads = [None, 0.1, 0.2, 0.3]
    delays = [-5, 1, 1, 600, 601, None]
    return [
        (
            message_id,
            arrival_time,
            (delay := rng.choice(delays)) and int(arrival_time) - delay,
            rng.choice(books),
            rng.choice(spreads),
        )
        for message_id, arrival_time in zip(ids, arrival_times)
    ]


def to_message_row(
    message_id: int,
    arrival_time: float,
    event_time: int | None,
    book: str,
    spread: float,
) -> tuple:
    row = quote(event_time or 0, book, spread)
    return make_message_row(
        message_id, arrival_time, row if event_time is not None else ("None", *row[1:])
    )


def reference_decisions(messages: list[tuple]) -> list[tuple]:
    decisions, last_notified = [], {}
    for message_id, arrival_time, event_time, book, spread in sorted(
        messages, key=lambda message: (message[1], message[0])
    ):
        if spread is None or THRESHOLDS.get(book) is None or spread <= THRESHOLDS[book]:
            continue
        if event_time is not None and arrival_time - event_time > 600:
            outcome = "late", None
        elif book in last_notified and arrival_time - last_notified[book][0] < 300:
            outcome = "suppressed", last_notified[book][1]
        else:
            outcome, last_notified[book] = ("notified", None), (
                arrival_time,
                message_id,
            )
        decisions.append((message_id, book, arrival_time, spread, *outcome))
    return sort_rows(decisions)


@pytest.mark.parametrize(
    ("deliveries", "max_bytes"), [(1, 2**28), (2, 2**28), (7, 2**28), (1, 20_000)]
)
def test_decisions_match_reference_regardless_of_batch_boundaries(
    spark, tmp_path, job, deliveries, max_bytes
):
    messages_df = make_df(
        spark,
        (to_message_row(*message) for message in generate_messages()),
        TABLE_SCHEMAS["spread_messages"],
    )
    replay(
        messages_df,
        str(tmp_path),
        partial(job, interval=None),
        deliveries,
        ["received_at", "message_id"],
        max_bytes,
    )
    expected = reference_decisions(generate_messages())
    assert {row[4] for row in expected} == {"late", "notified", "suppressed"}
    assert collect_sorted(read_decisions(spark, f"{tmp_path}/out")) == expected
    assert len(list_data_files(tmp_path / "progress" / "commits")) >= deliveries + (
        max_bytes < 2**28
    )


def test_notification_is_immediate_and_immutable_and_cooldown_survives_crash(
    spark, tmp_path, job
):
    feed = StreamHarness(spark, tmp_path, "spread_messages", job)

    def collect_decisions() -> list[tuple]:
        return collect_sorted(
            read_decisions(spark, f"{tmp_path}/out").select(
                "message_id", "outcome", "silenced_by"
            )
        )

    feed.deliver(
        [
            to_message_row(1, 0, -601, "dov_pel", 0.5),
            to_message_row(2, 10, 10, "dov_pel", 0.5),
        ]
    )
    assert collect_decisions() == [(1, "late", None), (2, "notified", None)]
    notified_files = {
        file: file.read_bytes()
        for file in list_data_files(tmp_path / "out" / "outcome=notified")
    }
    feed.deliver(
        [
            to_message_row(3, 309.999999, 300, "dov_pel", 0.5),
            to_message_row(4, 310, 300, "dov_pel", 0.5),
        ]
    )
    feed.forget_last_commit(tmp_path / "progress")
    feed.resume()
    feed.deliver(
        [
            to_message_row(5, 5, 5, "dov_pel", 0.5),
            to_message_row(6, 609, 609, "dov_pel", 0.5),
        ]
    )
    assert collect_decisions()[2:] == [
        (3, "suppressed", 2),
        (4, "notified", None),
        (5, "suppressed", 4),
        (6, "suppressed", 4),
    ]
    assert notified_files and all(
        file.read_bytes() == content for file, content in notified_files.items()
    )


def test_alert_burst_for_one_book_keeps_single_state_row(spark, tmp_path, job):
    messages = [
        (message_id, message_id / 64, message_id // 64, "dov_pel", 0.5)
        for message_id in range(120_000)
    ]
    feed = StreamHarness(spark, tmp_path, "spread_messages")
    feed.land([to_message_row(*message) for message in reversed(messages)])
    query = job(feed.stream(), interval=None)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert collect_sorted(
        read_decisions(spark, f"{tmp_path}/out")
    ) == reference_decisions(messages)
