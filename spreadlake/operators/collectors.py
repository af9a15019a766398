"""Collector request schedules, and health metrics for collection and ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.documents import with_parsed_document
from spreadlake.functions.requests import split_book_names, request_url
from spreadlake.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    SECONDS_PER_TEN_MINUTES,
    second_to_timestamp,
    epoch_micros,
    event_time,
    floor_second,
    floor_to,
)
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.quotes import filter_valid_times
from spreadlake.operators.ranks import with_cumulative_counts, quantile, value_counts
from spreadlake.operators.snapshots import validate_responses
from spreadlake.schemas import SNAPSHOT_TIME_SCHEMA
from spreadlake.session import pin

CALLS_PER_MINUTE = 60
TOO_MANY_REQUESTS = 429
LATE_THRESHOLD_S = 600

Period = tuple[datetime, datetime]


def explode_requested_books(runs: DataFrame) -> DataFrame:
    """Return one row per run and requested book entry, with its 1-based position `book_no` and its `url`."""
    return (
        runs.select(
            "*",
            F.posexplode(split_book_names("requested_books")).alias("place", "book"),
        )
        .withColumn("book_no", F.col("place") + 1)
        .withColumn("url", request_url("base_url", "request_path", "book"))
        .drop("place")
    )


def audit_collector_settings(
    runs: DataFrame, rows: DataFrame, call_limit: int = CALLS_PER_MINUTE
) -> DataFrame:
    """Validate each run's requested book entries, returning the URL and first `problem` (null if none).

    Book lists are used verbatim, so an extra comma or space wastes one call per second.
    """
    stored_counts = pin(rows.groupBy("book").agg(F.count("*").alias("n_stored")))
    book = F.col("book")
    books = split_book_names("requested_books")
    problem = (
        F.when(book == "", "empty")
        .when(book != F.trim(book), "padded")
        .when(F.array_position(books, book) < F.col("book_no"), "repeated")
        .when(F.isnull("url"), "no_url")
        .when((F.col("target") == "table") & F.isnull("n_stored"), "never_stored")
    )
    return lookup_join(
        explode_requested_books(runs), stored_counts, ["book"], "left"
    ).select(
        "run_id",
        "book_no",
        "book",
        "url",
        problem.alias("problem"),
        (F.size(books) * SECONDS_PER_MINUTE > call_limit).alias("over_limit"),
    )


def _build_tick_spans(runs: DataFrame, period: Period | None = None) -> DataFrame:
    """Split the polling ticks of each run and requested book into spans from `first_tick` to `last_tick`.

    Ticks are whole-second offsets from the start of the run, so they never drift. Each span covers at
    most an hour, and spans are repartitioned across the cluster before being exploded further.
    """
    started_us = F.unix_micros("started_at")
    begin_us = started_us
    end_us = F.unix_micros("stopped_at")
    if period:
        period_start, period_end = (F.lit(epoch_micros(bound)) for bound in period)
        begin_us = F.greatest(begin_us, period_start)
        end_us = F.least(end_us, period_end)
    first = F.ceil((begin_us - started_us) / MICROS_PER_SECOND)
    last = F.ceil((end_us - started_us) / MICROS_PER_SECOND) - 1
    n_partitions = runs.sparkSession.sparkContext.defaultParallelism
    return (
        explode_requested_books(runs.filter(first <= last))
        .withColumn(
            "first_tick", F.explode(F.sequence(first, last, F.lit(SECONDS_PER_HOUR)))
        )
        .withColumn(
            "last_tick", F.least(F.col("first_tick") + SECONDS_PER_HOUR - 1, last)
        )
        .repartition(n_partitions, "run_id", "book_no", "first_tick")
    )


def build_request_plan(runs: DataFrame, period: Period | None = None) -> DataFrame:
    """Return every scheduled request, one per requested book and second, until each run stopped.

    If a half-open `period` is given, only requests within it are returned, and a run with no stop
    time is treated as still running.
    """
    tick_at = F.timestamp_micros(
        F.unix_micros("started_at") + F.col("tick") * MICROS_PER_SECOND
    )
    return (
        _build_tick_spans(runs, period)
        .withColumn("tick", F.explode(F.sequence("first_tick", "last_tick")))
        .select("run_id", "book_no", tick_at.alias("tick_at"), "book", "url")
    )


def _build_expected_minutes(runs: DataFrame) -> DataFrame:
    """Build a bitmask `due` of the seconds in which any run polled the book, per book and `minute`."""
    first_second, last_second = (
        floor_second("started_at") + F.col(tick) for tick in ("first_tick", "last_tick")
    )
    minute = F.col("minute")
    minutes = F.sequence(
        floor_to(first_second, SECONDS_PER_MINUTE),
        floor_to(last_second, SECONDS_PER_MINUTE),
        F.lit(SECONDS_PER_MINUTE),
    )
    bitmask = F.expr("shiftleft(2L, last_bit) - shiftleft(1L, first_bit)")
    return (
        _build_tick_spans(runs)
        .filter(F.col("book") != "")
        .withColumn("minute", F.explode(minutes))
        .withColumn(
            "first_bit", F.greatest(first_second - minute, F.lit(0)).cast("int")
        )
        .withColumn(
            "last_bit",
            F.least(last_second - minute, F.lit(SECONDS_PER_MINUTE - 1)).cast("int"),
        )
        .groupBy("book", "minute")
        .agg(F.bit_or(bitmask).alias("due"))
    )


def audit_window_completeness(
    rows: DataFrame, runs: DataFrame, window_s: int = SECONDS_PER_TEN_MINUTES
) -> DataFrame:
    """Check that the table has one row for each book and second polled by the runs that write to it.

    Each second is expected once, even if several runs poll it. Windows with no rows are still reported.
    """
    if window_s % SECONDS_PER_MINUTE:
        raise ValueError("The window must be a whole number of minutes")
    stored_counts = (
        filter_valid_times(rows.filter(F.isnotnull("book")))
        .groupBy("book", "second")
        .agg(F.count("*").alias("copies"))
        .withColumn("minute", floor_to("second", SECONDS_PER_MINUTE))
    )
    is_expected = F.getbit("due", (F.col("second") - F.col("minute")).cast("int")) == 1
    return (
        _build_expected_minutes(runs.filter(F.col("target") == "table"))
        .join(stored_counts, ["book", "minute"], "left")
        .groupBy("book", "minute", "due")
        .agg(
            F.count_if(is_expected).alias("observed"),
            F.sum(F.when(is_expected, F.col("copies") - 1).otherwise(0)).alias(
                "duplicates"
            ),
        )
        .groupBy(
            "book",
            second_to_timestamp(floor_to("minute", window_s)).alias("window_start"),
        )
        .agg(
            F.sum(F.bit_count("due")).alias("expected"),
            F.sum("observed").alias("observed"),
            F.sum(F.bit_count("due") - F.col("observed")).alias("missing"),
            F.sum("duplicates").alias("duplicates"),
        )
    )


def compute_fetch_health(
    responses: DataFrame,
    runs: DataFrame,
    call_limit: int = CALLS_PER_MINUTE,
    stale_s: int = 5,
) -> DataFrame:
    """Summarize calls, failures, latency and stale snapshots per host and minute.

    Calls ingested more than once are deduplicated, keeping the first response.
    """
    requested_us = F.unix_micros("requested_at")
    age_us = requested_us - F.unix_micros(event_time("document.payload.updated_at"))
    metrics = {
        "failed": F.isnull("body"),
        "throttled": F.col("http_status") == TOO_MANY_REQUESTS,
        "stale": age_us > stale_s * MICROS_PER_SECOND,
        "latency": F.unix_micros("received_at") - requested_us,
    }
    run_metrics = (
        with_parsed_document(responses, SNAPSHOT_TIME_SCHEMA)
        .groupBy("run_id", "requested_book", "requested_at")
        .agg(
            *(
                F.min_by(metric, "response_id").alias(name)
                for name, metric in metrics.items()
            )
        )
        .groupBy(
            "run_id",
            floor_to(floor_second("requested_at"), SECONDS_PER_MINUTE).alias("minute"),
        )
        .agg(
            F.count("*").alias("n_calls"),
            *(
                F.count_if(flag).alias(f"n_{flag}")
                for flag in ("failed", "throttled", "stale")
            ),
            F.max("latency").alias("latency"),
        )
    )
    return (
        run_metrics.join(runs.select("run_id", "host"), "run_id")
        .groupBy("host", second_to_timestamp("minute").alias("minute_start"))
        .agg(
            F.sum("n_calls").alias("n_calls"),
            (F.sum("n_calls") > call_limit).alias("over_limit"),
            F.sum("n_failed").alias("n_failed"),
            F.sum("n_throttled").alias("n_throttled"),
            F.max("latency").alias("max_latency_us"),
            F.sum("n_stale").alias("n_stale"),
        )
    )


def compute_polling_funnel(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the calls that reach each stage of the polling funnel, per archive run and book.

    Of the `n_due` scheduled calls, `n_landed` were made, `n_answered` returned a body and `n_usable`
    produced a valid record. `n_seconds` counts those records' distinct seconds, which excludes stale
    snapshots. Calls ingested more than once are counted once. `n_due` is null if the run has no stop
    time or the book is not in its list.
    """
    keys = ["run_id", "requested_book"]
    actual_counts = (
        validate_responses(responses)
        .groupBy(*keys, "requested_at")
        .agg(
            F.bool_or(F.isnotnull("body")).alias("answered"),
            F.min(F.when(F.isnull("reject_reason"), F.col("second"))).alias("second"),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_landed"),
            F.count_if("answered").alias("n_answered"),
            F.count("second").alias("n_usable"),
            F.count_distinct("second").alias("n_seconds"),
        )
    )
    n_ticks = F.ceil(
        (F.unix_micros("stopped_at") - F.unix_micros("started_at")) / MICROS_PER_SECOND
    )
    expected_counts = (
        explode_requested_books(runs.filter(F.col("target") == "archive"))
        .groupBy("run_id", F.col("book").alias("requested_book"))
        .agg(F.sum(F.when(n_ticks < 0, 0).otherwise(n_ticks)).alias("n_due"))
    )
    return expected_counts.join(actual_counts, keys, "full").fillna(
        0, ["n_landed", "n_answered", "n_usable", "n_seconds"]
    )


def with_ingest_delay(records: DataFrame) -> DataFrame:
    """Keep records with a valid timestamp and add `second`, event time `ts` and ingest delay `delay_us`."""
    return (
        filter_valid_times(records)
        .withColumn("ts", event_time("orderbook_timestamp", "second"))
        .withColumn("delay_us", F.unix_micros("received_at") - F.unix_micros("ts"))
    )


def profile_ingest_delay(
    records: DataFrame, late_s: int = LATE_THRESHOLD_S
) -> DataFrame:
    """Compute exact percentiles of the ingest delay per book and arrival hour."""
    keys = ["book", "hour_start"]
    delays = with_ingest_delay(records.filter(F.isnotnull("book"))).withColumn(
        "hour_start",
        second_to_timestamp(floor_to(floor_second("received_at"), SECONDS_PER_HOUR)),
    )
    is_late = F.col("delay_us") > late_s * MICROS_PER_SECOND
    return (
        with_cumulative_counts(value_counts(delays, keys, "delay_us"), keys, "delay_us")
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_messages"),
            quantile("delay_us", 50).alias("p50_us"),
            quantile("delay_us", 99).alias("p99_us"),
            F.max("delay_us").alias("max_us"),
            F.sum(F.when(is_late, F.col("n_rows")).otherwise(0)).alias("n_late"),
        )
    )
