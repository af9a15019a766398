"""Test column expressions against their plain Python equivalents."""

import math
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spreadlake.functions import numbers, times
from spreadlake.functions.requests import split_book_names, request_url
from tests.support import BASE_EPOCH_S, make_df, datetime_at


def evaluate(spark, expression, values, kind: str) -> list:
    df = make_df(spark, ((value,) for value in values), f"value {kind}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("places", [0, 2, 3])
def test_rounding_matches_python_on_ties(spark, places):
    rng = random.Random(1)
    values = [step / 2_000 for step in range(-20_000, 80_000)]
    values += [rng.randrange(10**12) / 1_000 for _ in range(20_000)]
    rounded = evaluate(spark, numbers.round_price("value", places), values, "DOUBLE")
    assert rounded == [round(value, places) for value in values]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=200, max_size=200))
def test_rounding_matches_python_on_arbitrary_doubles(spark, values):
    assert evaluate(spark, numbers.round_price("value"), values, "DOUBLE") == [
        round(v, 2) for v in values
    ]


def test_rounding_normalizes_negative_zero(spark):
    (rounded,) = evaluate(spark, numbers.round_price("value"), [-0.001], "DOUBLE")
    assert math.copysign(1, rounded) == 1


def test_parse_price_accepts_only_finite_decimal_strings(spark):
    valid = {"17.5": 17.5, "-3": -3.0, "+.5": 0.5, "5.": 5.0, "1e3": 1_000.0, "0": 0.0}
    invalid = [
        None,
        "",
        " 1",
        "1\n",
        "n/a",
        "nan",
        "inf",
        "Infinity",
        "1_000",
        "12,50",
        "1e999",
        "0x10",
        "1d",
        "٣",
    ]
    parsed = evaluate(spark, numbers.parse_price("value"), [*valid, *invalid], "STRING")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_basis_points_round_half_up_and_overflow_only_on_bigint_cast(spark):
    values = [0.125, -0.125, 0.06, 1e13, 2e13, -1e308]
    bps_col = numbers.basis_points("value")
    assert evaluate(spark, bps_col, values, "DOUBLE") == [
        13,
        -12,
        6,
        10**15,
        2 * 10**15,
        -(10**30),
    ]
    with pytest.raises(PySparkException, match="Too large"):
        evaluate(spark, numbers.as_bigint(bps_col), [1e300], "DOUBLE")


def test_event_time_parsing_matches_python(spark):
    rng = random.Random(2)
    timestamps = [
        datetime.fromtimestamp(
            rng.randrange(-60 * 10**9, 250 * 10**9), UTC
        ).isoformat()[:19]
        + rng.choice(["", ".5", ".000001", ".1234569"])
        + rng.choice(["", "Z", "+00:00", "-00:00", "+05:30", "-06:00", "+23:59"])
        for _ in range(5_000)
    ]
    timestamps += [
        "2024-02-29T23:59:59",
        "1582-10-10T00:00:00Z",
        "1969-12-31T23:59:59.75Z",
    ]
    parsed_micros = evaluate(
        spark, F.unix_micros(times.event_time("value")), timestamps, "STRING"
    )
    assert parsed_micros == [
        times.epoch_micros(datetime.fromisoformat(timestamp))
        for timestamp in timestamps
    ]


def test_invalid_timestamps_parse_to_null(spark):
    timestamps = [
        *(
            None,
            "",
            "None",
            "1735689600",
            "2025-01-01",
            "2025-01-01 00:00:00",
            "2025-1-1T00:00:00",
        ),
        *(
            "2025-02-29T00:00:00",
            "2025-13-01T00:00:00",
            "2025-01-00T00:00:00",
            "0000-01-01T00:00:00",
        ),
        *(
            "2025-01-01T24:00:00",
            "2025-01-01T00:60:00",
            "2025-01-01T23:59:60",
            "2025-01-01t00:00:00",
        ),
        *("2025-01-01T00:00:00.", "2025-01-01T00:00:00z", "2025-01-01T00:00:00+0000"),
        *("2025-01-01T00:00:00+24:00", " 2025-01-01T00:00:00", "2025-01-01T00:00:00\n"),
        *(
            "2025-01-01 00:00:00+00:00",
            "2025-02-30T00:00:00+00:00",
            "2025-01-01T23:59:60+00:00",
        ),
        *(
            "2025-01-01T24:00:00+00:00",
            "2025-01-01T00:60:00+00:00",
            "2025-00-01T00:00:00+00:00",
        ),
        *(
            "2025-01-01T0:00:00 +00:00",
            " 2025-1-01T00:00:00+00:00",
            "2025-01-01T00:00:0.+00:00",
        ),
        *(
            "+2025-01-1T00:00:00+00:00",
            "20250-01-1T00:00:00+00:00",
            "0000-01-01T00:00:00+00:00",
        ),
    ]
    assert set(evaluate(spark, times.event_second("value"), timestamps, "STRING")) == {
        None
    }


def test_partition_keys_apply_utc_offset_but_wall_clock_ignores_it(spark):
    timestamps = ["2024-12-31T19:07:45-06:00"]
    partition_path = F.concat_ws(
        "/", *times.partition_keys(times.event_second("value")).values()
    )
    assert evaluate(spark, partition_path, timestamps, "STRING") == ["2025/01/01/01/07"]
    assert evaluate(
        spark,
        times.format_iso_time(times.wall_clock_second("value")),
        timestamps,
        "STRING",
    ) == ["2024-12-31T19:07:45+00:00"]


def test_batch_folder_name_puts_window_end_before_start(spark):
    name = "spread_book_20250101000433_20241231235433.csv"
    assert times.batch_folder_name(datetime_at(-326.5), datetime_at(273.5)) == name
    assert evaluate(
        spark,
        times.batch_folder(F.col("value") - 600, "value"),
        [BASE_EPOCH_S + 273],
        "BIGINT",
    ) == [name]
    assert evaluate(
        spark, F.array(*times.parse_batch_window("value")), [name], "STRING"
    ) == [[BASE_EPOCH_S - 327, BASE_EPOCH_S + 273]]


def test_floor_to_rounds_down_before_and_after_epoch(spark):
    assert evaluate(
        spark, times.floor_to("value", 600, 274), [273, 274, -327], "BIGINT"
    ) == [-326, 274, -926]


def test_book_lists_and_urls_are_not_normalized(spark):
    urls = F.transform(
        split_book_names("value"),
        lambda book: request_url(F.lit("h"), F.lit("/b="), book),
    )
    assert evaluate(spark, urls, ["a_b, c,a_b,"], "STRING") == [
        ["h/b=a_b", "h/b= c", "h/b=a_b", "h/b="]
    ]
