"""Test expiring and restoring the spread table. All rows and malformed lines are synthetic."""

import math
from collections import Counter
from pathlib import Path

import pytest

from spreadlake.functions.columns import replicate_rows
from spreadlake.functions.times import SECONDS_PER_DAY
from spreadlake.jobs import retention
from spreadlake.jobs.retention import (
    expire_spread_table,
    restore_spread_table,
    with_retained_counts,
)
from spreadlake.schemas import SPREAD_COLUMNS
from spreadlake.sinks.spread_table import SpreadTable
from spreadlake.sources.lake import read_lake
from tests.awkward import INVALID_TIMESTAMPS, EDGE_CASE_BOOKS, EDGE_CASE_NUMBERS
from tests.support import (
    sort_rows,
    read_data_lines,
    datetime_at,
    quote,
    make_spread_df,
    iso_timestamp_at,
    collect_sorted,
    list_data_files,
)

CUTOFF = datetime_at(30)


def line(row: tuple) -> str:
    return ",".join("" if value is None else str(value) for value in row)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines))


def minute_partition_path(lake_dir: Path, offset_s: int) -> Path:
    return (
        lake_dir / f"{datetime_at(offset_s):year=%Y/month=%m/day=%d/hour=%H/minute=%M}"
    )


def read_all_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@pytest.fixture
def table_of(spark, tmp_path):
    def create_table(rows: list[tuple]) -> SpreadTable:
        table = SpreadTable(spark, f"{tmp_path}/the table")
        table.append(make_spread_df(spark, rows))
        return table

    return create_table


def test_expiry_archives_old_rows_and_is_idempotent(tmp_path, table_of):
    lake_dir = tmp_path / "lake"
    blank_row = (iso_timestamp_at(1), "", math.nan, None, -0.0)
    positive_offset_row = ("2025-01-01T05:30:29.999999+05:30", "b", 1.0, 2.0, 3.0)
    negative_offset_row = ("2024-12-31T18:00:30-06:00", *[None] * 4)
    retained_rows = [
        quote(30),
        negative_offset_row,
        quote(SECONDS_PER_DAY),
        *((timestamp, "b", 1.0, 1.0, 0.0) for timestamp in INVALID_TIMESTAMPS),
    ]
    table = table_of(
        [
            *[quote(0)] * 3,
            blank_row,
            quote(2),
            quote(3),
            quote(-60),
            positive_offset_row,
            *retained_rows,
        ]
    )
    old_lines = [
        f"{iso_timestamp_at(0)},dov_pel,1e1,10.010,.1",
        f'{iso_timestamp_at(1)},"",NaN,,0',
        f"{line(quote(2))},",
        "junk",
    ]
    write_lines(
        minute_partition_path(lake_dir, 0) / "old.csv",
        *old_lines,
        line(quote(3)),
        line(quote(3)),
        line(quote(-60)),
    )
    lines_before = read_data_lines(lake_dir)

    report_df = with_retained_counts(
        expire_spread_table(table, str(lake_dir), CUTOFF), table.read()
    )

    assert collect_sorted(report_df) == [
        (None, len(INVALID_TIMESTAMPS), 0, 0),
        (-60, 0, 1, 1),
        (0, 2, 7, 4),
        (SECONDS_PER_DAY, 1, 0, 0),
    ]
    assert collect_sorted(table.read()) == sort_rows(retained_rows)
    assert read_data_lines(lake_dir) == sorted(
        [
            *lines_before,
            *map(line, [quote(0), quote(0), quote(2), quote(-60), positive_offset_row]),
        ]
    )
    assert read_data_lines(minute_partition_path(lake_dir, -60)) == [line(quote(-60))]
    files_after_first_run = read_all_files(tmp_path)
    assert expire_spread_table(table, str(lake_dir), CUTOFF).isEmpty()
    assert read_all_files(tmp_path) == files_after_first_run


@pytest.mark.parametrize(
    "failing",
    [1, 2, 3, 4],
    ids=["staging", "first minute", "second minute", "deletion"],
)
def test_expiry_recovers_from_failure_without_data_loss_or_duplicates(
    tmp_path, table_of, fail_move, failing
):
    lake_dir = tmp_path / "lake"
    expired_rows = [quote(-1), quote(0), quote(0), quote(1)]
    table = table_of([*expired_rows, quote(40)])
    write_lines(minute_partition_path(lake_dir, 0) / "old.csv", line(quote(0)))
    fail_move(failing)
    with pytest.raises(OSError, match="storage is down"):
        expire_spread_table(table, str(lake_dir), CUTOFF)
    assert table.read().count() == 5
    expire_spread_table(table, str(lake_dir), CUTOFF)
    assert (collect_sorted(table.read()), read_data_lines(lake_dir)) == (
        [quote(40)],
        sorted(map(line, expired_rows)),
    )


def test_resumed_expiry_does_not_archive_edge_case_values_twice(
    spark, tmp_path, table_of, monkeypatch
):
    books = [*EDGE_CASE_BOOKS, "a\nb", "a\r\nb", '"', "#a", " a ", "a\\"]
    rows = [quote(0, book) for book in books] + [
        (iso_timestamp_at(1), "b", number, 1e300, 5e-324)
        for number in EDGE_CASE_NUMBERS
    ]
    table = table_of([*rows, ("0001-01-01T00:00:00+01:00", "b", 1.0, 1.0, 0.0)])
    lake_dir = f"{tmp_path}/lake"
    with monkeypatch.context() as patch:
        patch.setattr(SpreadTable, "delete_before", lambda *args: None)
        expire_spread_table(table, lake_dir, CUTOFF)
    assert expire_spread_table(table, lake_dir, CUTOFF).groupBy().sum().first() == (
        len(rows) + 1,
        0,
    )
    assert (
        read_lake(spark, lake_dir).count() == len(rows) + 1 and table.read().isEmpty()
    )


def test_late_row_arriving_during_expiry_is_deferred_to_next_run(
    spark, tmp_path, table_of, monkeypatch
):
    table = table_of([quote(0)])
    lake_dir = f"{tmp_path}/lake"
    original_append = retention.append_to_lake
    with monkeypatch.context() as patch:
        late_df = make_spread_df(spark, [quote(1)])
        patch.setattr(
            retention,
            "append_to_lake",
            lambda *args: original_append(*args) or table.append(late_df),
        )
        expire_spread_table(table, lake_dir, CUTOFF)
    assert collect_sorted(table.read()) == [quote(1)]
    expire_spread_table(table, lake_dir, CUTOFF)
    assert table.read().isEmpty() and read_data_lines(lake_dir) == [
        line(quote(0)),
        line(quote(1)),
    ]


@pytest.mark.parametrize("failing", [None, 2, 5])
def test_restore_uses_max_copy_count_across_exports_and_is_idempotent(
    spark, tmp_path, table_of, fail_move, failing
):
    batches_dir = tmp_path / "batches"
    lake_dir = tmp_path / "lake"
    quarantine_dir = f"{tmp_path}/quarantine"
    duplicate_row = quote(0)
    overlapping_row = quote(1)
    stored_row = (iso_timestamp_at(2), None, 1.0, None, 0.0)
    wrong_partition_row = quote(4_000, "b ")
    first_batch, retry_batch = (
        batches_dir / f"spread_book_2025010100{end}00_20250101000000.csv"
        for end in (10, 11)
    )
    write_lines(
        first_batch / "a.csv",
        line(duplicate_row),
        line(overlapping_row),
        "junk",
        line(quote(3, "elevenchars")),
    )
    write_lines(first_batch / "b.csv", line(duplicate_row))
    write_lines(
        retry_batch / "a.csv",
        line(duplicate_row),
        line(overlapping_row),
        line(stored_row),
    )
    write_lines(
        minute_partition_path(lake_dir, 0) / "a.csv",
        line(overlapping_row),
        line(wrong_partition_row),
        line(wrong_partition_row),
        "junk",
    )
    write_lines(
        minute_partition_path(lake_dir, 0) / "b.csv",
        line(overlapping_row),
        line(wrong_partition_row),
    )
    initial_rows = [
        duplicate_row,
        quote(9),
        *[(iso_timestamp_at(2), "", 1.0, None, -0.0)] * 2,
    ]
    table = table_of(initial_rows)
    exports_before = read_all_files(batches_dir) | read_all_files(lake_dir)

    def restore():
        return restore_spread_table(
            str(batches_dir), str(lake_dir), table, quarantine_dir
        )

    if failing:
        fail_move(failing)
        with pytest.raises(OSError, match="storage is down"):
            restore()
    else:
        expected = [
            (*duplicate_row, 2, 1, 2),
            (*overlapping_row, 1, 0, 1),
            (*stored_row, 1, 2, 2),
            (*wrong_partition_row, 2, 0, 2),
        ]
        assert collect_sorted(restore()) == expected
    files_after_first_run = list_data_files(table.location)
    restore()
    assert failing or list_data_files(table.location) == files_after_first_run
    assert collect_sorted(table.read().select(*SPREAD_COLUMNS)) == sort_rows(
        [
            *initial_rows,
            duplicate_row,
            overlapping_row,
            wrong_partition_row,
            wrong_partition_row,
        ]
    )
    reject_reasons = collect_sorted(
        spark.read.parquet(quarantine_dir).select("reject_reason")
    )
    assert reject_reasons == [("bad_text",), *[("not_five_fields",)] * 2]
    assert read_all_files(batches_dir) | read_all_files(lake_dir) == exports_before


def test_replicate_rows_handles_large_copy_counts(spark):
    copy_counts = {"a": 1, "b": 100_000, "c": 250_001}
    result_df = replicate_rows(
        spark.createDataFrame(list(copy_counts.items()), "name STRING, copies BIGINT"),
        "copies",
    )
    assert (
        result_df.columns == ["name"]
        and Counter(result_df.toArrow()["name"].to_pylist()) == copy_counts
    )
