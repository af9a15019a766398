"""Assign rows to export runs and audit the schedule for missed or duplicated rows.

A run exports the rows whose wall-clock time falls in the ten minutes up to its start time, both
bounds inclusive. Scheduler jitter and retries therefore cause gaps and overlaps between runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    SECONDS_PER_TEN_MINUTES,
    second_to_timestamp,
    batch_folder,
    ceil_second,
    event_time,
    floor_second,
    floor_to,
    partition_keys,
)
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.quotes import with_wall_and_utc_seconds
from spreadlake.operators.ranges import aggregate_ranges
from spreadlake.operators.timeline import with_next_row


def with_batch_window(
    df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES, offset_s: int = 0
) -> DataFrame:
    """Add the `start` and `batch_folder` of the half-open tumbling window containing each `second`."""
    start = F.col("start")
    return df.withColumn("start", floor_to("second", window_s, offset_s)).withColumn(
        "batch_folder", batch_folder(start, start + window_s)
    )


def compute_export_placement(
    df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Add wall-clock time, event time, batch folder and partition keys, dropping invalid timestamps."""
    return with_batch_window(with_wall_and_utc_seconds(df), window_s).select(
        *df.columns,
        second_to_timestamp("wall_second").alias("wall_clock"),
        event_time("orderbook_timestamp", "second").alias("ts"),
        "batch_folder",
        *(key.alias(name) for name, key in partition_keys("second").items()),
    )


def filter_successful_runs(runs_df: DataFrame) -> DataFrame:
    """Return the `export_id` and `started_at` of successful runs that have a start time."""
    is_successful = (F.col("state") == "success") & F.isnotnull("started_at")
    return runs_df.filter(is_successful).select("export_id", "started_at")


def _with_nearby_runs(df: DataFrame, runs_df: DataFrame, window_s: int) -> DataFrame:
    """Add `windows`, the run windows near each row's wall-clock time, dropping invalid timestamps.

    Runs with the same window share an entry. Windows are collected per time bucket they overlap,
    so each row joins to one short array instead of being cross joined with every run.
    """
    first, last = F.col("first"), F.col("last")
    buckets = F.sequence(
        floor_to(first, window_s), floor_to(last, window_s), F.lit(window_s)
    )
    schedule_df = (
        runs_df.groupBy(
            (ceil_second("started_at") - window_s).alias("first"),
            floor_second("started_at").alias("last"),
        )
        .agg(
            F.count("*").alias("n_runs"),
            F.min("export_id").alias("export_id"),
            F.max("started_at").alias("started_at"),
        )
        .select(F.explode(buckets).alias("bucket"), F.struct("*").alias("window"))
        .groupBy("bucket")
        .agg(F.collect_list("window").alias("windows"))
    )
    bucketed_df = with_wall_and_utc_seconds(df).withColumn(
        "bucket", floor_to("wall_second", window_s)
    )
    return lookup_join(
        bucketed_df, schedule_df, ["bucket"], "left", max_broadcast_rows=100_000
    ).drop("bucket")


def _run_covers_row(run: Column) -> Column:
    return F.col("wall_second").between(run.first, run.last)


def with_covering_runs(
    df: DataFrame, runs_df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Add `covering`, the array of run windows containing each row, dropping invalid timestamps."""
    covering_windows = F.coalesce(F.filter("windows", _run_covers_row), F.array())
    return (
        _with_nearby_runs(df, runs_df, window_s)
        .withColumn("covering", covering_windows)
        .drop("windows")
    )


def assign_rows_to_runs(
    df: DataFrame, runs_df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Return each row once per run that exports it, with the run's `export_id` and window `start`.

    Runs that start in the same second would write to the same folder, so they are deduplicated,
    keeping the lowest `export_id`.
    """
    deduplicated_runs_df = (
        filter_successful_runs(runs_df)
        .groupBy(floor_second("started_at"))
        .agg(
            F.min("export_id").alias("export_id"),
            F.min_by("started_at", "export_id").alias("started_at"),
        )
    )
    return (
        _with_nearby_runs(df, deduplicated_runs_df, window_s)
        .withColumn("run", F.explode("windows"))
        .filter(_run_covers_row(F.col("run")))
        .select(
            *df.columns,
            "second",
            "run.export_id",
            (F.col("run.last") - window_s).alias("start"),
        )
    )


def find_unexported_rows(
    df: DataFrame, runs_df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Return the rows up to the latest successful run that no run exported, with their `second`."""
    successful_runs_df = filter_successful_runs(runs_df)
    latest_run_second = successful_runs_df.agg(
        F.max(floor_second("started_at"))
    ).first()[0]
    return (
        with_covering_runs(df, successful_runs_df, window_s)
        .filter(
            (F.size("covering") == 0)
            & (F.col("wall_second") <= F.lit(latest_run_second))
        )
        .select(*df.columns, "second")
    )


def summarize_runs(
    exported_df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Return each run's batch folder and its counts of rows, books and minute partitions."""
    start = F.col("start")
    return (
        exported_df.groupBy(
            "export_id",
            start,
            "book",
            floor_to("second", SECONDS_PER_MINUTE).alias("minute"),
        )
        .count()
        .groupBy(
            "export_id", batch_folder(start, start + window_s).alias("batch_folder")
        )
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct("book").alias("n_books"),
            F.count_distinct("minute").alias("n_partitions"),
        )
    )


def compute_export_coverage(
    df: DataFrame, runs_df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Count the rows exported never, once and more than once, per book and wall-clock hour."""
    coverage_df = with_covering_runs(
        df.filter(F.isnotnull("book")), filter_successful_runs(runs_df), window_s
    )
    export_count = F.col("times")
    return (
        coverage_df.withColumn(
            "times",
            F.aggregate(
                "covering.n_runs", F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
        )
        .groupBy(
            "book",
            second_to_timestamp(floor_to("wall_second", SECONDS_PER_HOUR)).alias(
                "hour_start"
            ),
        )
        .agg(
            F.count_if(export_count == 0).alias("n_never"),
            F.count_if(export_count == 1).alias("n_once"),
            F.count_if(export_count > 1).alias("n_many"),
            F.sum(export_count).alias("n_exported"),
        )
    )


def find_schedule_gaps(
    df: DataFrame, runs_df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Return the gaps and overlaps between consecutive run windows, with the row count of each."""
    run_pairs_df = with_next_row(
        filter_successful_runs(runs_df).withColumn(
            "second", floor_second("started_at")
        ),
        ["export_id", "started_at"],
        keys=(),
        ties=["started_at", "export_id"],
    )
    previous_end = F.col("started_at")
    next_start = F.timestamp_micros(
        F.unix_micros("next.started_at") - window_s * MICROS_PER_SECOND
    )
    is_gap = F.col("kind") == "gap"
    gaps_and_overlaps_df = (
        run_pairs_df.filter(previous_end != next_start)
        .select(
            "next.export_id",
            F.when(previous_end < next_start, "gap").otherwise("overlap").alias("kind"),
            F.least(previous_end, next_start).alias("from_ts"),
            F.greatest(previous_end, next_start).alias("to_ts"),
        )
        .withColumn(
            "first",
            F.when(is_gap, floor_second("from_ts") + 1).otherwise(
                ceil_second("from_ts")
            ),
        )
        .withColumn(
            "last",
            F.when(is_gap, ceil_second("to_ts") - 1).otherwise(floor_second("to_ts")),
        )
    )
    return _with_row_count(gaps_and_overlaps_df, df).select(
        "export_id", "kind", "from_ts", "to_ts", "n_rows"
    )


def build_slot_report(
    df: DataFrame, runs_df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Report the outcome and row count of each schedule slot, including skipped slots.

    `delay_s` is the time from the slot to the start of its first successful run. `n_rows` counts
    the rows whose wall-clock time falls in the window ending at the slot.
    """
    is_successful = F.col("state") == "success"
    logged_slots_df = runs_df.groupBy(floor_second("scheduled_at").alias("second")).agg(
        F.count("*").alias("n_attempts"),
        F.count_if(is_successful).alias("n_successes"),
        F.count_if(F.col("state") == "running").alias("n_running"),
        F.min(F.when(is_successful, floor_second("started_at"))).alias("began"),
    )
    second = F.col("second")
    last = F.col("last")
    n_successes = F.col("n_successes")
    fill_end = F.greatest(F.col("next.second") - window_s, second)
    is_logged = last == second
    outcome = (
        F.when(~is_logged, "skipped")
        .when(n_successes > 1, "exported_twice")
        .when((n_successes == 1) & (F.col("n_attempts") > 1), "retried")
        .when(n_successes == 1, "exported")
        .when(F.col("n_running") > 0, "running")
        .otherwise("failed")
    )
    slots_df = (
        with_next_row(logged_slots_df, keys=())
        .withColumn("last", F.explode(F.sequence(second, fill_end, F.lit(window_s))))
        .select(
            (last - window_s + 1).alias("first"),
            last,
            outcome.alias("outcome"),
            F.when(is_logged, F.col("n_attempts")).otherwise(0).alias("n_attempts"),
            F.when(is_logged, F.col("began") - second).alias("delay_s"),
        )
    )
    return _with_row_count(slots_df, df).select(
        second_to_timestamp(last).alias("scheduled_at"),
        "outcome",
        "n_attempts",
        "delay_s",
        "n_rows",
    )


def _with_row_count(ranges_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add `n_rows`, the number of rows with a wall-clock second from `first` to `last`, inclusive."""
    counts_per_second_df = (
        with_wall_and_utc_seconds(df)
        .groupBy(F.col("wall_second").alias("second"))
        .agg(F.count("*").alias("n_rows"))
    )
    return aggregate_ranges(
        ranges_df, counts_per_second_df, (), {"n_rows": F.sum}
    ).fillna(0, "n_rows")


def find_records_missed_by_export(
    records_df: DataFrame, runs_df: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Return late records that missed the lake by arriving after every covering run had started."""
    return (
        with_covering_runs(records_df, filter_successful_runs(runs_df), window_s)
        .select(
            "message_id",
            "orderbook_timestamp",
            "book",
            "received_at",
            F.array_max("covering.started_at").alias("last_export_at"),
        )
        .filter(F.col("received_at") > F.col("last_export_at"))
    )
