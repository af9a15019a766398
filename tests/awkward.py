"""Small edge-case tables that are messier than real data. All rows, including the corrupt ones, are synthetic.

The data is skewed (one book has a third of the rows) and crosses hour, day and year boundaries.
"""

import csv
import io
import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from spreadlake.functions.times import SECONDS_PER_DAY, batch_folder_name
from spreadlake.schemas import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    datetime_at,
    make_record_body,
    make_snapshot_body,
    iso_timestamp_at,
)

PRICES = {
    "dov_pel": 23.8,
    "eru_pel": 26.1,
    "dov_eru": 0.91,
    "zan_pel": 700_000.0,
    "zan_dov": 29_400.0,
}
REQUESTED_BOOKS = [*PRICES, "a,b", "unknown"]
EDGE_CASE_BOOKS = ["DOV_PEL", "dov_pel ", "a,b", 'say "x"', "ñú_é", "😀_pel", "", None]
INVALID_TIMESTAMPS = [
    *(None, "", "None", "1735689600"),
    *("2025-02-30T00:00:00", "2025-01-01 00:00:00", "2025-01-01T24:00:00"),
]
# Valid timestamps that other systems use as sentinels. Their windows overflow Python's datetime year range.
EXTREME_TIMESTAMPS = [
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59+00:00",
    "9999-12-31T23:59:59-06:00",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -0.5, 2.675, 1e6]
BAD_PRICES = [
    None,
    "n/a",
    "nan",
    "inf",
    "1_000",
    "12,50",
    "",
    "1e999",
    True,
    [1],
    "0.004",
    0,
    "-3.5",
    2.675,
]
SUB_CENT_RESPONSE = (
    10**6,
    1,
    "shi_pel",
    datetime_at(7),
    datetime_at(8),
    200,
    make_snapshot_body("0.004", "0.0041", "shi_pel", iso_timestamp_at(7)),
)
OFFSETS_S = [*range(-420, 300), *range(SECONDS_PER_DAY - 130, SECONDS_PER_DAY + 330)]
ARCHIVE_START_S = -2 * SECONDS_PER_DAY - 41_500


def _random_timestamp(rng: random.Random, offset_s: int) -> str | None:
    if rng.random() < 0.9:
        return iso_timestamp_at(offset_s)
    naive = iso_timestamp_at(offset_s)[:19]
    localized = datetime_at(offset_s).astimezone(
        timezone(timedelta(minutes=rng.choice([-360, 330, 1])))
    )
    variants = [
        naive,
        f"{naive}Z",
        f"{naive}.5+00:00",
        f"{naive}.1234567Z",
        localized.isoformat(),
    ]
    return rng.choice([*variants, rng.choice(INVALID_TIMESTAMPS)])


def _random_spread_row(rng: random.Random, book: str, offset_s: int) -> tuple:
    bid = round(
        PRICES[book] * (1 + rng.choice([0, 0, 0, 0.001]) + 0.2 * (rng.random() < 0.01)),
        2,
    )
    spread_multiplier = 1 + 3 * (offset_s // 60 % 5 == 0)
    spread = round(
        rng.choice([0.04, 0.08, 0.08, 0.13]) * spread_multiplier
        + 0.6 * (rng.random() < 0.02),
        2,
    )
    ask = round(bid * (1 + spread / 100 * rng.choice([1] * 20 + [0, -1])), 2)
    values = [
        rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.01 else value
        for value in (bid, ask, spread)
    ]
    return (
        _random_timestamp(rng, offset_s),
        rng.choice(EDGE_CASE_BOOKS) if rng.random() < 0.03 else book,
        *values,
    )


def _generate_spread_rows(rng: random.Random) -> list[tuple]:
    rows = [
        _random_spread_row(rng, book, offset_s)
        for offset_s in OFFSETS_S
        for book in ["dov_pel", *PRICES]
        if rng.random() < 0.85 and not (book == "eru_pel" and -100 < offset_s < 70)
    ]
    rows += [
        (iso_timestamp_at(offset_s), "ice_pel", 5.0, 5.01, 0.2)
        for offset_s in range(-70, 70)
    ]
    return [*rows, *rng.sample(rows, 200), (None,) * 5, (None,) * 5]


def _random_response_body(rng: random.Random, book: str, offset_s: int) -> str | None:
    def make_price_levels(sign: int) -> list[dict]:
        prices = [
            PRICES[book] * (1 + sign * rng.randint(0, 8) / 4_000)
            for _ in range(rng.randint(1, 8))
        ]
        return [
            {
                "book": book,
                "price": (
                    rng.choice(BAD_PRICES) if rng.random() < 0.04 else f"{price:.3f}"
                ),
                "amount": rng.choice(["0", "-1", None, "2.5", "130.25", 977, "4000.5"]),
            }
            for price in sorted(prices, reverse=(sign < 0) != (rng.random() < 0.1))
        ]

    body = make_snapshot_body(
        bids=make_price_levels(-1),
        asks=make_price_levels(1),
        time=_random_timestamp(rng, offset_s),
    )
    edge_case_bodies = [
        *(
            None,
            "",
            "<html>busy</html>",
            '{"payload":null}',
            '{"payload":[]}',
            "[]",
            "7",
        ),
        *(
            body[:-9],
            body + "}",
            body + body,
            f"[{body}]",
            json.dumps(json.loads(body), indent=1),
        ),
        *(
            make_snapshot_body(bids=[]),
            make_snapshot_body(asks=None),
            make_snapshot_body(bids="none"),
            make_snapshot_body(bids=[{"price": "1"}]),
        ),
        *(
            make_snapshot_body(bids=[7, {"book": book, "price": "1"}]),
            make_snapshot_body(asks=[{"price": 18}, "junk", None]),
        ),
        *(
            make_snapshot_body(book=name)
            for name in (*EDGE_CASE_BOOKS, "much_too_long")
        ),
        make_snapshot_body(time=f"{iso_timestamp_at(offset_s)[:19]}.{'0' * 40}Z"),
    ]
    return rng.choice(edge_case_bodies) if rng.random() < 0.25 else body


def _random_message_body(rng: random.Random, row: tuple) -> str | None:
    row = tuple(
        None if isinstance(value, float) and not math.isfinite(value) else value
        for value in row
    )
    body = make_record_body(row)
    edge_case_bodies = [
        *(
            None,
            "",
            "null",
            "{}",
            body[:-1],
            body + "x",
            f"[{body}]",
            body.replace("bids", "Bids"),
        ),
        *(
            make_record_body(row, bids=value)
            for value in ("17.5", "", "NaN", "12,50", True, [1], {}, 3)
        ),
        *(
            make_record_body(row, book=value)
            for value in ("elevenchars", "é" * 10, 7, ["x"])
        ),
        *(
            make_record_body(row, orderbook_timestamp="x" * length)
            for length in (50, 51)
        ),
        make_record_body(row, note={"book": "nested"}),
    ]
    return rng.choice(edge_case_bodies) if rng.random() < 0.15 else body


def _random_csv_line(rng: random.Random, row: tuple) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL] * 9 + [csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(row)
    line = buffer.getvalue()
    malformed_lines = [
        "",
        line[:15],
        line + ",extra",
        "orderbook_timestamp,book,bid,ask,spread",
        line + "x",
    ]
    return (
        rng.choice(malformed_lines) if rng.random() < 0.05 and '"' not in line else line
    )


def _generate_archives(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    batch_lines, lake_lines = [], []
    for offset_s in [*range(ARCHIVE_START_S, ARCHIVE_START_S + 150), *range(-30, 30)]:
        for book in ("dov_pel", "eru_pel"):
            line = _random_csv_line(rng, _random_spread_row(rng, book, offset_s))
            batch_end_s = offset_s // 600 * 600 + rng.choice([600] * 20 + [0])
            batch_path = f"{batch_folder_name(datetime_at(batch_end_s - 600), datetime_at(batch_end_s))}/part-0.csv"
            partition_time = datetime_at(offset_s - 6 * 3_600 * (rng.random() < 0.02))
            partition_dir = (
                f"{partition_time:year=%Y/month=%m/day=%d/hour=%H/minute=%M}"
            )
            lake_path = (
                f"spread_books_partitioned/{partition_dir}/part-{rng.randint(0, 2)}.csv"
            )
            for lines, path in ((batch_lines, batch_path), (lake_lines, lake_path)):
                for _ in range(rng.choice([1] * 12 + [0, 2])):
                    lines.append((path, len(lines) + 1, line))
    return batch_lines, lake_lines


def _generate_responses(rng: random.Random) -> list[tuple]:
    requests = [
        (book, offset_s)
        for offset_s in range(-150, 150)
        for book in ("dov_pel", "dov_eru")
    ]
    rows = []
    for response_id, (book, offset_s) in enumerate(
        [*requests, *rng.sample(requests, 20)]
    ):
        requested_at = datetime_at(offset_s + 0.5)
        received_at = datetime_at(offset_s + 0.5 + rng.random() * 9)
        status = rng.choice([200, 200, 429, 500, None])
        body = _random_response_body(rng, book, offset_s - response_id % 7)
        rows.append(
            (
                response_id,
                response_id % 4,
                book,
                requested_at,
                received_at,
                status,
                body,
            )
        )
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = [
        (offset_s, _random_message_body(rng, _random_spread_row(rng, book, offset_s)))
        for offset_s in OFFSETS_S[300:]
        for book in rng.sample([*PRICES], rng.randint(0, 2))
        if book != "zan_dov" or offset_s % 200 < 100
    ]
    delays_s = [0.25] * 12 + [-3, 600, 600.000001, 10_800, 10_800.5]
    return [
        (message_id, datetime_at(offset_s + rng.choice(delays_s)), body)
        for message_id, (offset_s, body) in enumerate(
            [*messages, *rng.sample(messages, 40)]
        )
    ]


def _generate_collector_runs() -> list[tuple]:
    base_url = "https://x.test"
    return [
        (
            0,
            "a",
            "table",
            base_url,
            "/b?n=",
            "dov_pel,eru_pel,",
            datetime_at(-400.25),
            datetime_at(100.75),
        ),
        (
            1,
            "a",
            "table",
            base_url,
            "/b?n=",
            "dov_pel, eru_pel,dov_pel,no_pel",
            datetime_at(50),
            datetime_at(4_000),
        ),
        (2, "b", "archive", None, "/b?n=", "dov_eru", datetime_at(0), datetime_at(2.5)),
        (4, "b", "table", base_url, None, "zan_pel", datetime_at(10), datetime_at(10)),
        (5, "b", "table", base_url, "", None, datetime_at(0), datetime_at(60)),
        (6, "c", "table", base_url, "", "zan_dov", datetime_at(0), None),
    ]


def _generate_export_runs() -> list[tuple]:
    starts = [
        -1_200,
        -599.5,
        -599.25,
        0,
        0,
        90.5,
        274,
        None,
        SECONDS_PER_DAY - 30.25,
        SECONDS_PER_DAY + 1_200,
    ]
    attempts = [
        *((start, "success") for start in starts),
        (700, "failed"),
        (1_300, "running"),
    ]
    return [
        (
            run_id,
            datetime_at((start or 0) // 600 * 600),
            1,
            None if start is None else datetime_at(start),
            state,
        )
        for run_id, (start, state) in enumerate(attempts)
    ]


def _generate_alert_rules(rng: random.Random) -> list[tuple]:
    older_rules = [
        (book, rng.choice([None, 0.08, 0.3]), rng.randint(-9, 6) * 50.5)
        for book in REQUESTED_BOOKS * 6
    ]
    latest_rules = zip(
        REQUESTED_BOOKS,
        [0.5, 0.32, 0.0, None, 0.6, -1.0, 0.1],
        [SECONDS_PER_DAY] * len(REQUESTED_BOOKS),
    )
    return [
        (rule_id, book, threshold, datetime_at(start))
        for rule_id, (book, threshold, start) in enumerate(
            [*older_rules, *latest_rules]
        )
    ]


def _random_window_request(rng: random.Random, request_id: int) -> tuple:
    start = rng.randint(-1_000, 700) / 2
    duration_s = rng.choice([-5, 0, 1, 63, 64.5, 700, 400 * SECONDS_PER_DAY])
    end = None if rng.random() < 0.1 else datetime_at(start + duration_s)
    return request_id, rng.choice([*REQUESTED_BOOKS, None]), datetime_at(start), end


def _generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    batch_lines, lake_lines = _generate_archives(rng)
    return {
        "spread_books": _generate_spread_rows(rng),
        "book_responses": [*_generate_responses(rng), SUB_CENT_RESPONSE],
        "spread_messages": _generate_messages(rng),
        "collector_runs": _generate_collector_runs(),
        "export_runs": _generate_export_runs(),
        "batch_lines": batch_lines,
        "lake_lines": lake_lines,
        "alert_rules": _generate_alert_rules(rng),
        "window_requests": [
            _random_window_request(rng, request_id) for request_id in range(150)
        ],
    }


def write_tables(output_dir: Path, empty: bool = False) -> str:
    for name, rows in _generate_tables().items():
        pq.write_table(
            make_arrow_table([] if empty else rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
