"""Idempotent maintenance jobs that keep stored tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.functions.columns import all_not_null
from spreadlake.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    second_to_timestamp,
    floor_to,
)
from spreadlake.operators.alerts import get_current_thresholds
from spreadlake.operators.quotes import (
    filter_valid_observations,
    build_quote_series,
    filter_valid_times,
    with_second,
)
from spreadlake.operators.ranks import compute_exact_quantiles
from spreadlake.operators.records import (
    filter_accepted,
    parse_valid_records,
    validate_messages,
    filter_rejected,
    clear_accepted_bodies,
)
from spreadlake.operators.snapshots import validate_responses, reject_long_texts
from spreadlake.operators.statistics import (
    SUMMARY_MEASURES,
    SUMMARY_SCHEMA,
    mean_spread,
    summarise,
)
from spreadlake.schemas import SPREAD_COLUMNS
from spreadlake.session import cached, pin
from spreadlake.sinks.keyed_table import KeyedTable
from spreadlake.sinks.spread_table import SpreadTable, read_hour_partitions
from spreadlake.sinks.storage import append_parquet

REPROCESS_PRICE_PLACES = 6

_KEY_COLUMNS = ["book", "second"]
_QUOTE_COLUMNS = ("bid", "ask", "spread")


def backfill_from_archive(responses_df: DataFrame, table: SpreadTable) -> DataFrame:
    """Insert the first archived quote for each book and second missing from the table; return those rows."""
    return _insert_missing_quotes(
        filter_accepted(reject_long_texts(validate_responses(responses_df))), table
    )


def reprocess_quarantine(
    responses_df: DataFrame,
    table: SpreadTable,
    quarantine: str,
    decimal_places: int = REPROCESS_PRICE_PLACES,
    change_id: str | None = None,
) -> DataFrame:
    """Revalidate rejected responses with more `decimal_places`, then insert and return the missing quotes.

    This recovers low-priced books whose bid had rounded to zero. A bad tick on a high-priced book can
    have such a bid too, so the ask must also be low: above zero and below twice the bid. Rows that
    still fail validation go to `quarantine`, with the reason `implausible_ask` for those bad ticks.
    """
    validated_df = reject_long_texts(validate_responses(responses_df, decimal_places))
    is_plausible = (F.col("ask") > 0) & (F.col("ask") < 2 * F.col("bid"))
    reject_reason = F.coalesce(
        "reject_reason", F.when(~is_plausible, "implausible_ask")
    )
    with cached(
        clear_accepted_bodies(validated_df.withColumn("reject_reason", reject_reason))
    ) as validated_df:
        append_parquet(filter_rejected(validated_df), quarantine, change_id)
        return _insert_missing_quotes(filter_accepted(validated_df), table)


def _insert_missing_quotes(quotes_df: DataFrame, table: SpreadTable) -> DataFrame:
    record = F.struct("response_id", "orderbook_timestamp", *_QUOTE_COLUMNS)
    first_quotes_df = (
        quotes_df.filter(F.isnotnull("book"))
        .groupBy(*_KEY_COLUMNS)
        .agg(F.min(record).alias("record"))
    )
    candidates_df = pin(first_quotes_df.select(*_KEY_COLUMNS, "record.*"))
    # The table is partitioned by wall-clock time, which a UTC offset can shift up to a day from the event time.
    hours = (
        candidates_df.select(F.floor(F.col("second") / SECONDS_PER_HOUR))
        .distinct()
        .collect()
    )
    partition_hours = {hour + offset for (hour,) in hours for offset in range(-24, 25)}
    existing_keys_df = (
        filter_valid_times(
            read_hour_partitions(table.spark, table.location, partition_hours)
        )
        .select(*_KEY_COLUMNS)
        .distinct()
    )
    missing_df = pin(candidates_df.join(existing_keys_df, _KEY_COLUMNS, "left_anti"))
    table.append(missing_df)
    return missing_df.select(
        "book",
        second_to_timestamp("second").alias("ts"),
        "response_id",
        "orderbook_timestamp",
        *_QUOTE_COLUMNS,
    )


class QuoteTable:
    """A time-partitioned table with one quote per book and second, into which posted records are upserted."""

    SCHEMA = (
        "book STRING, second BIGINT, bid DOUBLE, ask DOUBLE, spread DOUBLE, "
        "message_id BIGINT, inserted_by STRING, updated_by STRING"
    )

    def __init__(
        self, spark: SparkSession, location: str, partition_s: int = SECONDS_PER_HOUR
    ):
        self.table = KeyedTable(
            spark, location, self.SCHEMA, floor_to("second", partition_s)
        )

    def load(self, df: DataFrame) -> None:
        """Initialise the table with the quote series built from the stored rows."""
        series_df = build_quote_series(df).withColumn("inserted_by", F.lit("load"))
        self.table.replace(
            self.table.empty.unionByName(series_df, allowMissingColumns=True), "load"
        )

    def merge(self, messages_df: DataFrame, quarantine: str, change_id: str) -> None:
        """Upsert complete records, keeping the highest message id per key regardless of merge order."""
        reject_reason = F.coalesce(
            "reject_reason",
            F.when(~all_not_null(*SPREAD_COLUMNS), "null_value").when(
                F.isnull("second"), "bad_timestamp"
            ),
        )
        validated_df = with_second(validate_messages(messages_df)).withColumn(
            "reject_reason", reject_reason
        )

        def upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            is_new = F.isnull("inserted_by")
            is_latest = F.isnull("message_id") | (
                F.col("posted.message_id") >= F.col("message_id")
            )
            should_apply = F.isnotnull("posted") & is_latest
            has_changed = F.struct(*_QUOTE_COLUMNS) != F.struct(
                *(f"posted.{name}" for name in _QUOTE_COLUMNS)
            )
            return target_df.join(updates_df, _KEY_COLUMNS, "full").withColumns(
                {
                    "inserted_by": F.coalesce("inserted_by", F.lit(change_id)),
                    "updated_by": F.when(
                        ~is_new & should_apply & has_changed, change_id
                    ).otherwise(F.col("updated_by")),
                    **{
                        name: F.when(should_apply, F.col(f"posted.{name}")).otherwise(
                            F.col(name)
                        )
                        for name in ("message_id", *_QUOTE_COLUMNS)
                    },
                }
            )

        with cached(clear_accepted_bodies(validated_df)) as validated_df:
            append_parquet(filter_rejected(validated_df), quarantine, change_id)
            latest_record = F.max(F.struct("message_id", *_QUOTE_COLUMNS)).alias(
                "posted"
            )
            self.table.merge(
                filter_accepted(validated_df).groupBy(*_KEY_COLUMNS).agg(latest_record),
                upsert,
                change_id,
            )

    def read(self, change_id: str) -> DataFrame:
        """Return the quotes, with an `outcome` column showing how `change_id` affected each one."""
        outcome = (
            F.when(F.col("inserted_by") == change_id, "inserted")
            .when(F.col("updated_by") == change_id, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            "book",
            second_to_timestamp("second").alias("ts"),
            *_QUOTE_COLUMNS,
            outcome.alias("outcome"),
        )


class MinuteStats:
    """Spread statistics per book and minute, updated incrementally without rescanning source rows."""

    def __init__(
        self, spark: SparkSession, location: str, partition_s: int = SECONDS_PER_HOUR
    ):
        schema = f"book STRING, start BIGINT, {SUMMARY_SCHEMA}, n_new BIGINT"
        self.table = KeyedTable(spark, location, schema, floor_to("start", partition_s))

    def load(self, df: DataFrame) -> None:
        """Initialise the statistics from the stored rows."""
        summary_df = summarise(filter_valid_observations(df), SECONDS_PER_MINUTE)
        self.table.replace(
            summary_df.withColumn("n_new", F.lit(0).cast("long")), "load"
        )

    def add(self, messages_df: DataFrame, change_id: str) -> None:
        """Aggregate posted records into their event-time minute, however late they arrive."""
        increment_df = summarise(
            filter_valid_observations(parse_valid_records(messages_df)),
            SECONDS_PER_MINUTE,
        )
        self.table.fold(
            increment_df.withColumn("n_new", F.col("n_rows")),
            ["book", "start"],
            {**SUMMARY_MEASURES, "n_new": F.sum},
            change_id,
        )

    def read(self) -> DataFrame:
        """Return the statistics. `n_new` counts the rows added by incremental updates."""
        minute_start = second_to_timestamp("start").alias("minute_start")
        return self.table.read().select(
            "book",
            minute_start,
            "n_rows",
            "n_new",
            "min_spread",
            "max_spread",
            mean_spread(),
        )


class ThresholdTable:
    """The current alert threshold for each book, set by a rule or calibrated from historical spreads."""

    SCHEMA = "book STRING, threshold DOUBLE, old_threshold DOUBLE, n_rows BIGINT, source STRING"

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(spark, location, self.SCHEMA, F.lit(0))

    def load(self, rules: DataFrame) -> None:
        """Initialise the table from each book's latest rule."""
        thresholds_df = get_current_thresholds(rules).withColumns(
            {
                "old_threshold": F.col("threshold"),
                "n_rows": F.lit(0).cast("long"),
                "source": F.lit("rule"),
            }
        )
        self.table.replace(thresholds_df, "load")

    def calibrate(
        self, df: DataFrame, change_id: str, percentile: int = 99, min_rows: int = 100
    ) -> None:
        """Set the threshold of each book with at least `min_rows` rows to the given percentile of its spreads."""
        percentiles_df = compute_exact_quantiles(
            filter_valid_observations(df), ["book"], "spread", percentile=percentile
        )
        has_enough_rows = F.col("n_rows") >= min_rows

        def upsert(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return (
                target_df.drop("n_rows")
                .join(updates_df, "book", "full")
                .filter(F.isnotnull("source") | has_enough_rows)
                .select(
                    "book",
                    F.when(has_enough_rows, F.col("percentile"))
                    .otherwise(F.col("threshold"))
                    .alias("threshold"),
                    F.col("threshold").alias("old_threshold"),
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.when(has_enough_rows, "calibrated")
                    .otherwise(F.col("source"))
                    .alias("source"),
                )
            )

        self.table.merge(percentiles_df, upsert, change_id)

    def read(self) -> DataFrame:
        """Return the current thresholds along with their values before the last calibration."""
        return self.table.read()
