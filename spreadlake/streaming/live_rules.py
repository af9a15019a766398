"""Keep alerts correct as thresholds change by consuming both quotes and rules as streams.

A rule can be backdated arbitrarily far, so all quotes must be retained. They are partitioned by hour.
A micro-batch reads them only if it contains new rules, and then only for the hours those rules affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadlake.functions.columns import all_not_null, replicate_rows
from spreadlake.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    event_micros,
    floor_to,
)
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.quotes import filter_valid_observations
from spreadlake.operators.timeline import as_of_join
from spreadlake.session import cached, pin
from spreadlake.sinks.keyed_table import KeyedTable
from spreadlake.sinks.storage import Folder, append, append_parquet, read_parquet
from spreadlake.streaming.runner import (
    NO_TRIGGER_DELAY,
    TriggerInterval,
    start_foreach_batch,
)

# The `moment` column is in epoch microseconds.
_HOUR_US = SECONDS_PER_HOUR * MICROS_PER_SECOND
_MAX_TIMESTAMP_US = 2**62

_ALERT_KEY = ["book", "moment", "spread", "rule_id", "threshold"]


class RuleBasedAlerts:
    """Maintain alerts for rows above the threshold in effect at their event time, given the rules so far.

    The effective rule is the book's rule with the latest `valid_from` at or before the row, with ties
    broken by the highest `rule_id`. A late-arriving rule withdraws the alerts of the rule it
    supersedes and raises its own. The final set of active alerts does not depend on arrival order.
    """

    SCHEMA = (
        "book STRING, moment BIGINT, spread DOUBLE, rule_id BIGINT, threshold DOUBLE, copies BIGINT, "
        "withdrawn_by BIGINT, is_raised_again BOOLEAN"
    )
    MEASURES = {"copies": F.sum, "withdrawn_by": F.max, "is_raised_again": F.max}

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.quotes = f"{location}/quotes"
        self.rules = f"{location}/rules"
        self.alerts = KeyedTable(
            spark, f"{location}/alerts", self.SCHEMA, floor_to("moment", _HOUR_US)
        )
        for folder in (self.quotes, self.rules):
            Folder(spark, folder).create()

    def start(
        self,
        spreads_df: DataFrame,
        rules_df: DataFrame,
        interval: TriggerInterval = NO_TRIGGER_DELAY,
    ) -> StreamingQuery:
        """Start consuming the spread and alert rule streams, resuming from the last checkpoint."""
        quotes_df = filter_valid_observations(spreads_df).select(
            "book", event_micros().alias("moment"), "spread"
        )
        rule_versions_df = rules_df.filter(
            all_not_null("rule_id", "book", "valid_from")
        ).select(
            "book", F.unix_micros("valid_from").alias("moment"), "rule_id", "threshold"
        )
        combined_df = quotes_df.unionByName(rule_versions_df, allowMissingColumns=True)
        return start_foreach_batch(
            combined_df, self._update, f"{self.location}/progress", interval
        )

    def _update(self, batch_df: DataFrame, change_id: str) -> None:
        with cached(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("copies"))
        ) as deduplicated_df:
            rules_df = deduplicated_df.filter(F.isnotnull("rule_id")).select(
                "book", "moment", "rule_id", "threshold"
            )
            quotes_df = deduplicated_df.filter(F.isnull("rule_id")).select(
                "book",
                "moment",
                "spread",
                "copies",
                floor_to("moment", _HOUR_US).alias("hour"),
            )
            # Update the alerts first, so they are never computed from history that already includes this batch.
            if not self.alerts.has_applied(change_id):
                self.alerts.fold(
                    self._changes(quotes_df, rules_df),
                    _ALERT_KEY,
                    self.MEASURES,
                    change_id,
                )
            sorted_quotes_df = quotes_df.hint("rebalance", "hour").sortWithinPartitions(
                "hour", "book"
            )
            append(
                self.spark,
                self.quotes,
                sorted_quotes_df.write.partitionBy("hour").parquet,
                change_id,
            )
            if not rules_df.isEmpty():
                append_parquet(rules_df.hint("rebalance"), self.rules, change_id)

    def _changes(self, quotes_df: DataFrame, rules_df: DataFrame) -> DataFrame:
        """Return the alerts to raise and the alerts to withdraw. Withdrawals have `copies` set to 0."""
        timeline_df = pin(self._timeline(rules_df))
        bounds_df = pin(_get_rule_bounds(timeline_df))
        event_us = F.col("moment")
        is_alert = F.isnotnull("rule_id")
        needs_evaluation = ~F.col("is_stored") | (
            (event_us >= F.col("first")) & (event_us < F.col("until"))
        )
        candidates_df = (
            lookup_join(self._with_stored(quotes_df, bounds_df), bounds_df, ["book"])
            .filter(needs_evaluation & (is_alert | (F.col("spread") > F.col("lowest"))))
            .select(*_ALERT_KEY, "copies", "is_stored")
        )
        probes_df, facts_df = (
            df.withColumnRenamed("moment", "second")
            for df in (pin(candidates_df), timeline_df)
        )
        exceeds_threshold = (F.col("spread") > F.col("fact.threshold")).eqNullSafe(True)
        return (
            as_of_join(probes_df, facts_df, _HOUR_US)
            .filter(
                ~(F.col("is_stored") & F.col("fact.is_stored"))
                & (is_alert | exceeds_threshold)
            )
            .select(
                "book",
                F.col("second").alias("moment"),
                "spread",
                *(
                    F.coalesce(name, f"fact.{name}").alias(name)
                    for name in ("rule_id", "threshold")
                ),
                F.when(is_alert, 0).otherwise(F.col("copies")).alias("copies"),
                F.when(is_alert, F.col("fact.rule_id")).alias("withdrawn_by"),
                F.when(is_alert, exceeds_threshold).alias("is_raised_again"),
            )
        )

    def _timeline(self, rules_df: DataFrame) -> DataFrame:
        """Return the rule that takes effect at each book and time. A redelivered rule keeps `is_stored` true."""
        stored_df = read_parquet(self.spark, self.rules, rules_df).withColumn(
            "is_stored", F.lit(True)
        )
        return (
            stored_df.unionByName(rules_df.withColumn("is_stored", F.lit(False)))
            .groupBy("book", "moment")
            .agg(F.max(F.struct("rule_id", "is_stored", "threshold")).alias("rule"))
            .select("book", "moment", "rule.*")
        )

    def _with_stored(self, quotes_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
        """Union the new quotes with the stored quotes and active alerts in the hours affected by new rules."""
        start_us, end_us = bounds_df.agg(
            F.min("first"), F.max(F.when(F.isnotnull("first"), F.col("until")))
        ).first()
        affected_range = (
            range(0)
            if start_us is None
            else range(start_us - start_us % _HOUR_US, end_us)
        )
        stored_df = self.alerts.read(affected_range).filter(F.isnull("withdrawn_by"))
        if affected_range:
            stored_quotes_df = read_parquet(self.spark, self.quotes, quotes_df).filter(
                F.col("hour").between(affected_range[0], affected_range[-1])
            )
            stored_df = stored_df.unionByName(
                stored_quotes_df, allowMissingColumns=True
            )
        new_quotes_df = quotes_df.withColumn("is_stored", F.lit(False))
        return stored_df.withColumn("is_stored", F.lit(True)).unionByName(
            new_quotes_df, allowMissingColumns=True
        )

    def _each(self, alerts_df: DataFrame, *extra_cols: str) -> DataFrame:
        ts = F.timestamp_micros("moment").alias("ts")
        return replicate_rows(alerts_df, "copies").select(
            "book", ts, "spread", "rule_id", "threshold", *extra_cols
        )

    def read(self) -> DataFrame:
        """Return the active alerts, one per triggering input row."""
        return self._each(self.alerts.read().filter(F.isnull("withdrawn_by")))

    def withdrawn(self) -> DataFrame:
        """Return the alerts `withdrawn_by` a later rule, and whether that rule raised them again."""
        return self._each(
            self.alerts.read().filter(F.isnotnull("withdrawn_by")),
            "withdrawn_by",
            "is_raised_again",
        )


def _get_rule_bounds(timeline_df: DataFrame) -> DataFrame:
    """Return each book's `lowest` threshold and the time range [`first`, `until`) its new rules can affect."""
    valid_from = F.col("moment")
    new_valid_from = F.when(~F.col("is_stored"), valid_from)
    book_stats_df = timeline_df.groupBy("book").agg(
        F.min("threshold").alias("lowest"),
        F.min(new_valid_from).alias("first"),
        F.max(new_valid_from).alias("latest"),
    )
    next_valid_from = F.min(F.when(valid_from > F.col("latest"), valid_from))
    return (
        lookup_join(timeline_df, book_stats_df, ["book"])
        .groupBy("book", "lowest", "first")
        .agg(F.coalesce(next_valid_from, F.lit(_MAX_TIMESTAMP_US)).alias("until"))
    )
