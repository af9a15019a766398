"""Test the lake and table maintenance jobs. The malformed lines are synthetic."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spreadlake.jobs import lake_care, table_care
from spreadlake.operators.quotes import filter_valid_times
from spreadlake.schemas import SPREAD_COLUMNS, TABLE_SCHEMAS
from spreadlake.sinks.csv_files import append_to_lake
from spreadlake.sinks.spread_table import SpreadTable
from spreadlake.sources.lake import read_lake, read_lake_lines, scan_lake_window
from tests.support import (
    BASE_TIME,
    make_df,
    read_data_lines,
    make_messages_df,
    datetime_at,
    quote,
    make_record_body,
    make_responses_df,
    make_snapshot_body,
    make_spread_df,
    iso_timestamp_at,
    collect_sorted,
    list_data_files,
)

FIRST_MINUTE_PARTITION = "year=2025/month=01/day=01/hour=00/minute=00"


@pytest.fixture
def lake(spark, tmp_path) -> str:
    """Create a lake with a duplicate row, a malformed line and a row in a partition two hours too early."""
    rows = map(quote, [-3_700, -61, -30, 0, 0, 59, 60, 3_600, 90_000])
    append_to_lake(filter_valid_times(make_spread_df(spark, rows)), f"{tmp_path}/lake")
    (tmp_path / "lake" / FIRST_MINUTE_PARTITION / "stray.csv").write_text(
        f"cut,off\n{iso_timestamp_at(7_200)},dov_pel,10.0,10.01,0.1\n"
    )
    return f"{tmp_path}/lake"


def test_scan_prunes_partitions_outside_window(spark, lake):
    result_df = scan_lake_window(spark, lake, datetime_at(-30), datetime_at(59.5))
    assert collect_sorted(result_df.select(*SPREAD_COLUMNS)) == [
        quote(second) for second in (-30, 0, 0, 59)
    ]
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "minute=59",
        "minute=00",
    }
    assert len(result_df.inputFiles()) == 3
    assert (
        scan_lake_window(spark, lake, datetime_at(-(10**6)), datetime_at(10**6)).count()
        == 10
    )
    assert scan_lake_window(
        spark, lake, datetime_at(7_000), datetime_at(8_000)
    ).isEmpty()


def test_load_preserves_partition_values_and_quarantines_malformed_lines(
    spark, lake, tmp_path
):
    loaded_df = lake_care.load_lake(spark, lake, f"{tmp_path}/quarantine")
    assert loaded_df.count() == 10
    assert collect_sorted(
        loaded_df.filter(F.col("ts") == datetime_at(7_200)).select("month", "hour")
    ) == [("01", "00")]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted(quarantined_df.select("line", "reject_reason")) == [
        ("cut,off", "not_five_fields")
    ]


def test_compaction_deduplicates_repartitions_and_is_idempotent(spark, lake, tmp_path):
    lines_before = read_data_lines(lake)
    for _ in range(2):
        lines_df = read_lake_lines(spark, lake)
        compacted_df = lake_care.compact_lake(
            lines_df, f"{tmp_path}/hourly", f"{tmp_path}/quarantine"
        )
    rows = collect_sorted(compacted_df.select("ts", "hour", "copies"))
    assert len(rows) == 9
    assert {(0, "00", 2), (7_200, "02", 1)} <= set(rows)
    assert len(list_data_files(tmp_path / "hourly")) == 6
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1
    assert read_data_lines(lake) == lines_before

    Path(lake, FIRST_MINUTE_PARTITION, "later.csv").write_text(
        f"cut,again\n{iso_timestamp_at(5)},dov_pel,10.0,10.01,0.1\n"
    )
    recompacted_df = lake_care.compact_lake(
        read_lake_lines(spark, lake), f"{tmp_path}/hourly", f"{tmp_path}/quarantine"
    )
    assert collect_sorted(recompacted_df.select("ts", "hour", "copies")) == sorted(
        [*rows, (5, "00", 1)]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line")
    ) == [("cut,again",), ("cut,off",)]


def test_repair_appends_missing_rows_once(spark, lake):
    table_df = make_spread_df(
        spark, [quote(0), quote(7_200), quote(1), quote(1, spread=0.2), quote(2, "")]
    )
    lines_before = read_data_lines(lake)
    assert collect_sorted(
        lake_care.repair_lake(table_df, lake).select("ts", "spread")
    ) == [(1, 0.2)]
    assert lake_care.repair_lake(table_df, lake).isEmpty()
    assert read_data_lines(lake) == sorted(
        [*lines_before, f"{iso_timestamp_at(1)},dov_pel,10.0,10.01,0.2"]
    )


def test_repair_creates_lake_if_missing(spark, tmp_path):
    lake_care.repair_lake(make_spread_df(spark, [quote(0)]), f"{tmp_path}/lake")
    assert collect_sorted(read_lake(spark, f"{tmp_path}/lake")) == [
        (*quote(0), "2025", "01", "01", "00", "00")
    ]


def test_backfill_inserts_only_missing_timestamps(spark, tmp_path):
    table = SpreadTable(spark, str(tmp_path))
    table.append(make_spread_df(spark, [quote(0, spread=None)]))
    archive_df = make_responses_df(
        spark,
        [
            make_snapshot_body(),
            make_snapshot_body(time=iso_timestamp_at(1)),
            make_snapshot_body("1", "2", time=iso_timestamp_at(1)),
        ],
    )
    assert collect_sorted(
        table_care.backfill_from_archive(archive_df, table).select("response_id")
    ) == [(1,)]
    assert table_care.backfill_from_archive(archive_df, table).isEmpty()
    assert collect_sorted(table.read()) == [
        quote(0, spread=None),
        (iso_timestamp_at(1), "dov_pel", 17.62, 17.63, 0.06),
    ]


def test_upserts_are_order_independent(spark, tmp_path):
    early_df = make_messages_df(
        spark,
        [
            make_record_body(quote(0, spread=0.2)),
            make_record_body(quote(90_000)),
            make_record_body(quote(5, None)),
        ],
    )
    late_df = make_messages_df(
        spark,
        [make_record_body(quote(0, spread=0.3)), make_record_body(quote(1))],
        first_id=10,
    )
    for name, batches in {
        "forward": [early_df, late_df, late_df],
        "backward": [late_df, early_df],
    }.items():
        table = table_care.QuoteTable(spark, f"{tmp_path}/{name}")
        table.load(make_spread_df(spark, [quote(0), quote(1), quote(-9)]))
        for i, messages_df in enumerate(batches):
            table.merge(messages_df, f"{tmp_path}/{name}-quarantine", f"change{i}")
        assert collect_sorted(table.read("change0").select("ts", "spread")) == [
            (-9, 0.1),
            (0, 0.3),
            (1, 0.1),
            (90_000, 0.1),
        ]
    assert collect_sorted(table.read("change1").select("ts", "outcome")) == [
        (-9, "kept"),
        (0, "kept"),
        (1, "kept"),
        (90_000, "inserted"),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/backward-quarantine").select("reject_reason")
    ) == [("null_value",)]


def test_incremental_stats_update_is_idempotent(spark, tmp_path):
    stats = table_care.MinuteStats(spark, str(tmp_path))
    stats.load(
        make_spread_df(spark, [quote(0, spread=1.0), quote(-90_000, spread=2.0)])
    )
    for change_id, spread in [("a", 3.0), ("a", 3.0), ("b", 8.0)]:
        stats.add(
            make_messages_df(spark, [make_record_body(quote(59, spread=spread))]),
            change_id,
        )
    assert collect_sorted(stats.read()) == [
        ("dov_pel", -90_000, 1, 0, 2.0, 2.0, 2.0),
        ("dov_pel", 0, 3, 2, 1.0, 8.0, 4.0),
    ]


def test_threshold_calibration_is_idempotent(spark, tmp_path):
    rules_df = make_df(
        spark,
        [(1, "dov_pel", 9.0, BASE_TIME), (2, "rare", 0.5, BASE_TIME)],
        TABLE_SCHEMAS["alert_rules"],
    )
    rows = [
        quote(step, book, float(step))
        for book in ("dov_pel", "new")
        for step in range(1, 201)
    ]
    table = table_care.ThresholdTable(spark, str(tmp_path))
    table.load(rules_df)
    for change_id in ("first", "second"):
        table.calibrate(
            make_spread_df(spark, [*rows, quote(0, "rare"), quote(0, "unknown")]),
            change_id,
        )
        assert collect_sorted(table.read().select("book", "threshold", "source")) == [
            ("dov_pel", 198.0, "calibrated"),
            ("new", 198.0, "calibrated"),
            ("rare", 0.5, "rule"),
        ]


def test_append_rejects_path_traversal_in_change_id(spark, tmp_path):
    with pytest.raises(ValueError, match="change id"):
        SpreadTable(spark, str(tmp_path)).append(
            make_spread_df(spark, [quote(0)]), "../elsewhere"
        )
