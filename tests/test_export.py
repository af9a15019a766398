"""Test export output and failure recovery."""

import hashlib
import math
from datetime import timedelta

import pytest
from spreadlake.operators.quotes import filter_trailing_window
from spreadlake.schemas import SPREAD_COLUMNS
from spreadlake.sinks import csv_files
from tests.support import (
    sort_rows,
    datetime_at,
    quote,
    make_spread_df,
    collect_sorted,
)

WINDOW = timedelta(minutes=10)


def collect_spread_rows(df) -> list[tuple]:
    return collect_sorted(df.select(*SPREAD_COLUMNS))


def test_trailing_window_is_inclusive_and_uses_wall_clock_time(spark):
    quotes_df = make_spread_df(spark, map(quote, range(-5, 606)))
    assert filter_trailing_window(quotes_df, datetime_at(600), WINDOW).count() == 601
    assert filter_trailing_window(quotes_df, datetime_at(600.5), WINDOW).count() == 600
    timestamps = [
        "2025-01-01T00:10:00.999-06:00",
        "2025-01-01T01:05:00+01:00",
        "2025-01-01T00:05:00 and more",
    ]
    edge_cases_df = make_spread_df(
        spark, ((timestamp, None, None, None, None) for timestamp in timestamps)
    )
    assert collect_sorted(
        filter_trailing_window(edge_cases_df, datetime_at(600), WINDOW).select(
            "orderbook_timestamp"
        )
    ) == [(timestamps[0],)]


@pytest.fixture
def csv_inputs(monkeypatch) -> list:
    """Capture the DataFrame passed to each CSV writer."""
    captured_dfs = []
    original_writer = csv_files._csv_writer
    monkeypatch.setattr(
        csv_files,
        "_csv_writer",
        lambda df: captured_dfs.append(df) or original_writer(df),
    )
    return captured_dfs
