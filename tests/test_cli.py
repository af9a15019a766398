"""End-to-end CLI tests, run in the shared test SparkSession."""

import pytest

from spreadlake import cli
from spreadlake.sinks.spread_table import SpreadTable
from tests.support import (
    read_data_lines,
    make_messages_df,
    quote,
    make_responses_df,
    make_snapshot_body,
    make_spread_df,
    collect_sorted,
)


@pytest.fixture
def run(spark, monkeypatch, tmp_path, awkward_dir, capsys):
    """Return a CLI runner that expands `@` to a temp directory and `%name` to a test table's path."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def expand_arg(arg: str) -> str:
        return (
            f"{awkward_dir}/{arg[1:]}.parquet"
            if arg[0] == "%"
            else arg.replace("@", str(tmp_path))
        )

    def run_command(command: str) -> str:
        cli.main([expand_arg(arg) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_responses_to_compacted_lake(spark, run, tmp_path):
    run(
        "store --responses %book_responses --table @/table --root @/out --quarantine @/bad"
    )
    lake = "@/out/spread_books_partitioned"
    n_rows = spark.read.parquet(f"{tmp_path}/table").count()
    run(
        f"--output @/found scan --lake {lake} --start 2024-12-31 --end 2025-01-02T00:00:00+01:00"
    )
    assert spark.read.parquet(f"{tmp_path}/found").count() == n_rows
    assert "dov_pel" not in run(f"repair --table @/table --lake {lake}")
    run(f"compact --lake {lake} --target @/hourly --quarantine @/damaged")
    compacted_df = spark.read.parquet(f"{tmp_path}/hourly", recursiveFileLookup=True)
    assert compacted_df.groupBy().sum("copies").first()[0] == n_rows
    reprocess_output = run(
        "reprocess --responses @/bad --table @/table --quarantine @/worse --places 4"
    )
    assert "0.0041" in reprocess_output and "dov_pel" not in reprocess_output
    assert (
        spark.read.parquet(f"{tmp_path}/worse")
        .filter("reject_reason = 'implausible_ask'")
        .count()
        > 0
    )
    assert "dov_pel" not in run(
        "backfill-table --responses %book_responses --table @/table"
    )


def test_collect_and_ingest_in_batch_and_streaming_modes(spark, run, tmp_path):
    run("collect --responses %book_responses --outbox @/outbox --quarantine @/bad")
    run("ingest --outbox @/outbox --table @/table --quarantine @/refused")
    make_responses_df(spark, [make_snapshot_body(), "{"]).write.parquet(
        f"{tmp_path}/landed"
    )
    run(
        "stream-collect --responses @/landed --outbox @/outbox --quarantine @/bad --progress @/p1"
    )
    run(
        "stream-ingest --outbox @/outbox --table @/live --quarantine @/refused --progress @/p2"
    )
    run(
        "stream-export --table @/live --lake @/lake --batches @/batches --quarantine @/untimed --progress @/p3"
    )
    assert (
        len(read_data_lines(tmp_path / "batches"))
        == spark.read.parquet(f"{tmp_path}/table").count() + 1
    )
    with pytest.raises(SystemExit, match="either"):
        run("ingest --table @/table --quarantine @/refused")


def test_pipeline_from_messages_to_exports(spark, run, tmp_path):
    run("ingest --messages %spread_messages --table @/table --quarantine @/bad")
    output = run(
        "export --table @/table --root @/recent --now 2025-01-01T00:04:33.5 --minutes 2"
    )
    assert output.splitlines()[-1] == "spread_book_20250101000433_20250101000233.csv"
    run("export-history --table @/table --root @/history --export-id all")
    run("backfill --table @/table --root @/batches")
    run(
        "stream-export --table @/table --lake @/lake --quarantine @/untimed --progress @/progress"
    )
    exported_lines = read_data_lines(tmp_path / "history" / "spread_books_partitioned")
    assert exported_lines
    assert (
        exported_lines
        == read_data_lines(tmp_path / "batches")
        == read_data_lines(tmp_path / "lake")
    )
    assert "dov_pel" in run(
        "monitor --view alert-episodes --source @/table --location @/view --rules %alert_rules"
    )


def test_expired_rows_are_archived_to_lake_and_restored(spark, run, tmp_path):
    table = SpreadTable(spark, f"{tmp_path}/table")
    rows = [quote(-1, spread=0.9), quote(-1, spread=0.9), quote(5)]
    table.append(make_spread_df(spark, rows))
    run(
        "stream-series --table @/table --series @/series --progress @/progress --buckets 2"
    )
    assert "|6 " in run(
        "context --series @/series --rules %alert_rules --start 2024-12-31 --end 2025-01-02"
    )
    run("expire --table @/table --lake @/lake --cutoff 2025-01-01")
    assert "hour=2024-12-31T23" in run("spent-files --table @/table")
    run("backfill --table @/table --root @/batches")
    assert len(read_data_lines(tmp_path / "batches")) == 1
    run("restore --batches @/batches --lake @/lake --table @/table --quarantine @/bad")
    assert collect_sorted(table.read()) == rows
    assert (
        run("scan-alerts --table @/table --rules %alert_rules --lake @/lake").count(
            "dov_pel"
        )
        == 2
    )


def test_alerts_notifications_sealed_batches_and_views_consume_outbox(
    spark, run, tmp_path
):
    make_responses_df(
        spark, [make_snapshot_body(ask="19"), make_snapshot_body(ask="20"), "{"]
    ).write.parquet(f"{tmp_path}/landed")
    run(
        "stream-collect --responses @/landed --outbox @/outbox --quarantine @/bad --progress @/p1 --counts @/counts"
    )
    assert "no_payload" in run("outcomes --counts @/counts")
    run(
        "stream-alerts --outbox @/outbox --rules %alert_rules --alerts @/alerts --progress @/p2"
    )
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == 2
    run(
        "stream-notify --outbox @/outbox --rules %alert_rules --decisions @/decisions --progress @/p3"
    )
    assert (
        collect_sorted(spark.read.parquet(f"{tmp_path}/decisions").select("outcome"))
        == [("late",)] * 2
    )
    assert "spread_book_20250101001000" in run(
        "stream-sealed --outbox @/outbox --batches @/batches --location @/seals"
    )
    assert "13.51" in run(
        "monitor --view alert-board --outbox @/outbox --location @/view --rules %alert_rules"
    )
    assert "19.0" in run("book-changes --responses @/landed --as-of 2025-01-02")
