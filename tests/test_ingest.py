"""Test ingestion from the exchange to the spread table. Exchanges, headers and malformed bodies are synthetic."""

import io
import json
import statistics
import threading
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from spreadlake.operators.collectors import compute_polling_funnel, build_request_plan
from spreadlake.schemas import TABLE_SCHEMAS
from spreadlake.sinks.spread_table import SpreadTable, read_recent_hours
from spreadlake.sources.exchange import HttpFetcher, Request, fetch_responses
from spreadlake.streaming.polling import poll_continuously
from tests.support import (
    BASE_EPOCH_S,
    make_df,
    sort_rows,
    datetime_at,
    quote,
    make_snapshot_body,
    make_spread_df,
    iso_timestamp_at,
    collect_sorted,
    list_data_files,
)


def make_collector_run_df(spark, books: str, start: float, stop: float | None):
    run = (
        1,
        "host",
        "archive",
        "https://x.test",
        "/book=",
        books,
        datetime_at(start),
        stop and datetime_at(stop),
    )
    return make_df(spark, [run], TABLE_SCHEMAS["collector_runs"])


def test_ticks_do_not_drift_and_adjacent_periods_do_not_overlap(spark):
    ticks = collect_sorted(
        build_request_plan(make_collector_run_df(spark, "a_b", 0.25, 7_300.25)).select(
            "tick_at"
        )
    )
    assert ticks == [(0.25 + step,) for step in range(7_300)]
    active_run_df = make_collector_run_df(spark, "a_b", 0.25, None)
    assert build_request_plan(active_run_df).isEmpty()
    periods = [
        (datetime_at(-5), datetime_at(2.25)),
        (datetime_at(2.25), datetime_at(4)),
    ]
    ticks_by_period = [
        collect_sorted(build_request_plan(active_run_df, period).select("tick_at"))
        for period in periods
    ]
    assert ticks_by_period == [[(0.25,), (1.25,)], [(2.25,), (3.25,)]]


def test_polling_funnel_counts_drop_off_at_each_stage(spark):
    bodies = {
        0: make_snapshot_body(),
        1: make_snapshot_body(),
        2: make_snapshot_body(time=iso_timestamp_at(2)),
        3: "<html>",
        4: None,
    }
    calls = [
        ("a_b", second, body) for second, body in [*bodies.items(), (0, bodies[0])]
    ]
    responses_df = make_df(
        spark,
        [
            (response_id, 1, book, datetime_at(second), None, None, body)
            for response_id, (book, second, body) in enumerate(
                [*calls, ("stray", 0, None)]
            )
        ],
        TABLE_SCHEMAS["book_responses"],
    )
    assert collect_sorted(
        compute_polling_funnel(
            responses_df, make_collector_run_df(spark, "a_b,idle,idle", 0, 5.5)
        )
    ) == [
        (1, "a_b", 6, 5, 4, 3, 2),
        (1, "idle", 12, 0, 0, 0, 0),
        (1, "stray", None, 1, 0, 0, 0),
    ]


def test_backlog_is_submitted_in_batches_and_each_request_sent_once(spark, monkeypatch):
    n_requests = 25_000
    submit_count = spark.sparkContext.accumulator(0)
    seen_requests = set()

    class CountingPool(ThreadPoolExecutor):
        def submit(self, *args):
            submit_count.add(1)
            return super().submit(*args)

    def fetch(request):
        status = 429 if request in seen_requests else 200
        seen_requests.add(request)
        return status, str(request.due_us // 10**6)

    monkeypatch.setattr("spreadlake.sources.exchange.ThreadPoolExecutor", CountingPool)
    backlog_df = build_request_plan(
        make_collector_run_df(spark, "a_b", -(10**9), n_requests - 10**9)
    ).coalesce(1)
    responses = collect_sorted(
        fetch_responses(backlog_df, fetch, threads=8).select(
            "due_at", "http_status", "body"
        )
    )
    assert responses == [
        (due_at, 200, str(BASE_EPOCH_S + due_at))
        for due_at in range(-(10**9), n_requests - 10**9)
    ]
    assert 0 < submit_count.value < n_requests / 100


def test_slow_responses_do_not_block_other_backlog_requests(spark):
    n_slow, n_fast, completed_requests = 3, 200, []

    def fetch(request):
        if request.due_us // 10**6 - BASE_EPOCH_S + 10**9 >= n_slow:
            completed_requests.append(request)
            return 200, None
        deadline = time.time() + 20
        while len(completed_requests) < n_fast and time.time() < deadline:
            time.sleep(0.01)
        return 200, str(len(completed_requests))

    backlog_df = build_request_plan(
        make_collector_run_df(spark, "a_b", -(10**9), n_slow + n_fast - 10**9)
    ).coalesce(1)
    responses = collect_sorted(
        fetch_responses(backlog_df, fetch, threads=n_slow + 1).select("due_at", "body")
    )
    assert [body for _, body in responses] == [str(n_fast)] * n_slow + [None] * n_fast


def test_continuous_polling_requests_each_book_every_second(spark, tmp_path):
    def fetch(request):
        call_time = time.time()
        time.sleep(2 * (request.book == "slow"))
        return 200, repr(call_time)

    runs_df = make_collector_run_df(spark, "a_b,c_d,slow", -(10**9), None)
    stop_event = threading.Event()
    threading.Timer(14, stop_event.set).start()
    poll_continuously(runs_df, fetch, str(tmp_path), stop_event, shift_s=6, lead_s=10)

    responses = collect_sorted(
        spark.read.parquet(str(tmp_path)).select(
            "due_at", "requested_book", "requested_at", "body"
        )
    )
    seconds = [responses[0][0] + step for step in range(18)]
    assert [row[:2] for row in responses] == [
        (second, book) for second in seconds for book in ("a_b", "c_d", "slow")
    ]
    for due_at, _, requested_at, called_at in responses:
        assert (
            due_at
            <= requested_at
            <= float(called_at) - BASE_EPOCH_S + 1e-5
            < due_at + 1
        )


def test_polling_continues_after_failed_period(spark, tmp_path, monkeypatch, caplog):
    polled_periods, stop_event = [], threading.Event()

    def flaky_poll(runs, fetch, landing, period, change_id, n_tasks):
        polled_periods.append(period)
        if len(polled_periods) == 1:
            raise OSError("storage is down")
        if len(polled_periods) == 5:
            stop_event.set()

    monkeypatch.setattr("spreadlake.streaming.polling.poll_order_books", flaky_poll)
    poll_continuously(
        make_collector_run_df(spark, "a_b", 0, None),
        None,
        str(tmp_path),
        stop_event,
        shift_s=1,
        lead_s=1,
    )
    assert (
        len(polled_periods) >= 5
        and "Outage" in caplog.text
        and "storage is down" in caplog.text
    )


def test_unsorted_rows_write_one_file_per_small_hour_partition(spark, tmp_path):
    rows = [quote(second) for second in range(0, 20 * 3_600, 60)] + [
        ("2025-01-01T00:00:00 junk", "b", 1.0, 1.0, 0.0)
    ]
    SpreadTable(spark, str(tmp_path)).append(
        make_spread_df(spark, rows).repartition(16)
    )
    hour_partitions = [f"hour=2025-01-01T{hour:02d}" for hour in range(20)]
    assert [file.parent.name for file in list_data_files(tmp_path)] == [
        *hour_partitions,
        "hour=invalid",
    ]


def test_http_fetcher_sends_custom_headers_and_returns_error_responses(monkeypatch):
    def raise_rate_limit_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO(request.headers["Stamp"].encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_rate_limit_error)
    fetch = HttpFetcher(
        headers=lambda request: {"Stamp": f"{request.book}@{request.due_us}"}
    )
    assert fetch(Request("https://x.test/book=a_b", "a_b", 7)) == (429, "a_b@7")


def test_table_enforces_varchar_length_limits(spark, tmp_path):
    table = SpreadTable(spark, str(tmp_path))
    column_types = dict(
        spark.sql(f"DESCRIBE {table.name}").select("col_name", "data_type").collect()
    )
    assert (column_types["orderbook_timestamp"], column_types["book"]) == (
        "varchar(50)",
        "varchar(10)",
    )
    with pytest.raises(PySparkException, match="longer than 10"):
        table.append(make_spread_df(spark, [quote(0), quote(0, "x" * 11)]))
    assert table.read().isEmpty()


def test_read_recent_hours_scans_only_overlapping_partitions(spark, tmp_path):
    rows = [
        *map(quote, [-3_601, -1, 0, 3_600, 90_000]),
        ("None", "b", 1.0, 1.0, 0.0),
        (None,) * 5,
    ]
    table = SpreadTable(spark, str(tmp_path))
    table.append(make_spread_df(spark, rows))
    assert collect_sorted(table.read()) == sort_rows(rows)
    recent_df = read_recent_hours(
        spark, table.location, datetime_at(300), timedelta(minutes=10)
    )
    assert {path.split("/")[-2] for path in recent_df.inputFiles()} == {
        "hour=2024-12-31T23",
        "hour=2025-01-01T00",
    }
    assert collect_sorted(recent_df) == [quote(-1), quote(0)]
    assert read_recent_hours(
        spark, table.location, datetime_at(50_000), timedelta(minutes=10)
    ).isEmpty()
