"""Test partition pruning and bucketing in the lake and the series table, using synthetic rows."""

import random
import re

import pytest

from spreadlake.functions.times import SECONDS_PER_DAY
from spreadlake.operators.alerts import get_alert_context, find_quotes_near_alerts
from spreadlake.operators.quotes import build_quote_series, filter_valid_times
from spreadlake.session import with_settings
from spreadlake.sinks.csv_files import append_to_lake
from spreadlake.sinks.series_table import SeriesTable
from spreadlake.sources import lake
from spreadlake.sources.tables import read_table
from tests.support import (
    BASE_EPOCH_S,
    assert_same_rows,
    make_df,
    sort_rows,
    datetime_at,
    physical_plan,
    quote,
    make_spread_df,
    collect_sorted,
    list_data_files,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def make_timestamps_df(spark, points):
    return make_df(
        spark,
        ((book, datetime_at(seconds)) for book, seconds in points),
        "book STRING, ts TIMESTAMP",
    )


@pytest.mark.parametrize("hours_per_scan", [1, 10_000])
def test_lake_scan_prunes_minute_partitions_outside_alert_windows(
    spark, tmp_path, monkeypatch, hours_per_scan
):
    monkeypatch.setattr(lake, "_HOURS_PER_SCAN", hours_per_scan)
    append_to_lake(
        filter_valid_times(
            make_spread_df(spark, map(quote, [*range(-300, 600, 20), SECONDS_PER_DAY]))
        ),
        str(tmp_path),
    )
    for file in list_data_files(tmp_path):
        if file.parent.name[-2:] not in ("59", "00", "05", "06") or "day=02" in str(
            file
        ):
            (file.parent / "trap.csv.gz").write_text(
                "no gzip, so whoever opens this minute fails"
            )
    alerts_df = make_timestamps_df(
        spark,
        [
            ("dov_pel", 10),
            ("dov_pel", 10),
            ("dov_pel", 350),
            ("dov_pel", 370),
            ("b", 9 * SECONDS_PER_DAY),
        ],
    )
    with with_settings(spark, NO_BROADCAST):
        result_df = lake.scan_lake_around(alerts_df, str(tmp_path)).select(
            "ts", "n_alerts", "nearest_alert_ts"
        )
        assert "dynamicpruning" in physical_plan(result_df)
        assert collect_sorted(result_df) == [
            *((second, 1, 10) for second in (-20, 0, 20, 40)),
            *(
                (320, 1, 350),
                (340, 2, 350),
                (360, 2, 350),
                (380, 2, 370),
                (400, 1, 370),
            ),
        ]
    with pytest.raises(Exception, match="trap.csv.gz"):
        lake.scan_lake_around(alerts_df, str(tmp_path), radius_s=51).collect()


@pytest.mark.parametrize("radius_s", [0, 30, 100])
def test_alert_counts_and_nearest_alerts_match_brute_force(spark, radius_s):
    rng = random.Random(radius_s)
    points = [
        (rng.choice(["a", "a", "b", None]), rng.randrange(-400, 400, 5) / 2)
        for _ in range(700)
    ]
    alerts, expected = set(points[:40]), []
    for book, time in points:
        nearby_alerts = [
            (abs(alert_time - time), alert_time)
            for alert_book, alert_time in alerts
            if book and alert_book == book and abs(alert_time - time) <= radius_s
        ]
        expected += (
            [(book, time, len(nearby_alerts), min(nearby_alerts)[1])]
            if nearby_alerts
            else []
        )
    assert collect_sorted(
        find_quotes_near_alerts(
            make_timestamps_df(spark, points),
            make_timestamps_df(spark, alerts),
            radius_s,
        )
    ) == sort_rows(expected)


def test_series_reads_and_joins_do_not_shuffle_bucketed_table(
    spark, tmp_path, awkward_dir
):
    quotes_df = read_table(spark, awkward_dir, "spread_books")
    table = SeriesTable(spark, str(tmp_path), n_buckets=5)
    thresholds_df = make_df(spark, [("dov_pel", 0.6)], "book STRING, threshold DOUBLE")
    for part in (0, 1, 1):
        table.append(quotes_df.filter(f"pmod(hash(spread), 2) = {part}"), f"part{part}")
    assert len(list_data_files(tmp_path)) <= 2 * 3 * 5

    reopened_table = SeriesTable(spark, str(tmp_path), name="reopened_series")
    assert "Exchange" not in physical_plan(reopened_table.series())
    assert_same_rows(reopened_table.series(), build_quote_series(quotes_df))
    with with_settings(spark, NO_BROADCAST):
        context_df = get_alert_context(reopened_table.series(), thresholds_df)
        (shuffle_input,) = re.findall(
            r"Exchange hashpartitioning.*\n(.*)", physical_plan(context_df)
        )
        assert "alert_ts" in shuffle_input
        assert_same_rows(
            context_df, get_alert_context(build_quote_series(quotes_df), thresholds_df)
        )
    with pytest.raises(ValueError, match="5 buckets"):
        SeriesTable(spark, str(tmp_path), n_buckets=8)


def test_single_book_is_balanced_across_buckets_and_period_prunes_day_partitions(
    spark, tmp_path
):
    table = SeriesTable(spark, str(tmp_path), n_buckets=4)
    table.append(make_spread_df(spark, map(quote, range(-2_000, 2_000))))
    file_sizes = [
        file.stat().st_size
        for file in list_data_files(tmp_path / f"day={BASE_EPOCH_S}")
    ]
    assert len(file_sizes) == 4 and max(file_sizes) < 1.2 * min(file_sizes)
    for file in list_data_files(tmp_path / f"day={BASE_EPOCH_S - SECONDS_PER_DAY}"):
        file.write_text("made unreadable for the test")
    assert collect_sorted(
        table.series((datetime_at(0.5), datetime_at(2))).select("second")
    ) == [(BASE_EPOCH_S + 1,), (BASE_EPOCH_S + 2,)]
