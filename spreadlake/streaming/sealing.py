"""Stream records into batch folders and seal each folder once it is complete.

The watermark passes a timestamp when a message has both a later event time and a later arrival time,
so a sender whose clock runs ahead cannot seal a window early. Spark's built-in watermark advances only
between micro-batches, which would make lateness depend on batch boundaries. This one advances with
each message, so replaying the same messages produces the same folders.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    SECONDS_PER_TEN_MINUTES,
    batch_folder,
    floor_second,
    floor_to,
)
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.quotes import with_second
from spreadlake.operators.records import (
    MESSAGE_REJECT_REASONS,
    apply_reject_rules,
    validate_messages,
)
from spreadlake.schemas import SPREAD_COLUMNS
from spreadlake.session import cached
from spreadlake.sinks.csv_files import SEAL_MARKER, write_batches
from spreadlake.sinks.keyed_table import KeyedTable
from spreadlake.sinks.storage import Folder, append_parquet, write_once
from spreadlake.sinks.triage import Triage
from spreadlake.streaming.monitors import Monitor


def _seal_sort_key(is_new: bool, order: Column, message_id_col: str) -> Column:
    """Build a chronological sort key for seals: earlier micro-batches first, then by `order` and message id."""
    return F.struct(
        F.lit(is_new).alias("is_new"),
        order.alias("order"),
        F.col(message_id_col).alias("message_id"),
    )


def _message_sort_key() -> Column:
    return _seal_sort_key(True, F.unix_micros("received_at"), "message_id")


class SealedBatches(Monitor):
    """Write posted records to one CSV folder per window, sealed `grace_s` seconds after the window ends.

    Messages are ordered by `received_at`, then `message_id`. Sealing writes a `_SEALED` marker with the
    folder's `n_rows` and makes the folder immutable: later rows for that window go to `late`. Empty
    windows are also sealed, but have no folder. Rejected messages and those without a valid timestamp
    go to `quarantine`.
    """

    SCHEMA = (
        "start BIGINT, n_rows BIGINT, n_late BIGINT, sealed_by BIGINT, sealed_in STRING"
    )
    MEASURES = {
        "n_rows": F.sum,
        "n_late": F.sum,
        "sealed_by": F.max,
        "sealed_in": F.max,
    }

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        batches: str | None = None,
        window_s: int = SECONDS_PER_TEN_MINUTES,
        grace_s: int = SECONDS_PER_MINUTE,
    ):
        super().__init__(location)
        self.spark = spark
        self.window_s = window_s
        self.grace_s = grace_s
        self.batches = batches or f"{location}/batches"
        self.late = f"{location}/late"
        self.triage = Triage(
            "seal", (*MESSAGE_REJECT_REASONS, "bad_timestamp"), f"{location}/quarantine"
        )
        self.windows = KeyedTable(
            spark,
            f"{location}/windows",
            self.SCHEMA,
            floor_to("start", 7 * SECONDS_PER_DAY),
        )
        self._folder = batch_folder("start", F.col("start") + window_s).alias(
            "batch_folder"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return apply_reject_rules(
            with_second(validate_messages(stream_df)), bad_timestamp=F.isnull("second")
        )

    def update(self, batch_df: DataFrame, change_id: str) -> None:
        # Window state is updated after the rows are written, so a retried batch makes the same decisions.
        if not self.windows.has_applied(change_id):
            with self.triage.admit(batch_df, change_id) as valid_df:
                valid_df = valid_df.withColumn(
                    "start", floor_to("second", self.window_s)
                )
                with cached(self._seals(valid_df)) as seals_df:
                    self._file(valid_df, seals_df, change_id)
        sealed_df = self.windows.read().filter(
            (F.col("sealed_in") == change_id) & (F.col("n_rows") > 0)
        )
        for folder_name, n_rows, sealed_by in sealed_df.select(
            self._folder, "n_rows", "sealed_by"
        ).collect():
            self._mark(
                folder_name, json.dumps({"n_rows": n_rows, "sealed_by": sealed_by})
            )

    def _seals(self, df: DataFrame) -> DataFrame:
        """Return the `seal` of each window that has rows or is the latest one a message closes; null if open.

        A message seals every window that ends at or before its watermark, so a window's seal is the earliest
        among that window and all later ones. This running minimum processes one row per window, regardless
        of the number of messages.
        """
        stream_time = F.least("second", floor_second("received_at"))
        last_closed_start = (
            floor_to(stream_time - self.grace_s, self.window_s) - self.window_s
        )
        existing_seal = F.when(
            F.isnotnull("sealed_by"), _seal_sort_key(False, F.col("start"), "sealed_by")
        )
        return (
            df.select(
                last_closed_start.alias("start"), _message_sort_key().alias("seal")
            )
            .unionByName(
                self.windows.read().select("start", existing_seal.alias("seal"))
            )
            .unionByName(df.select("start"), allowMissingColumns=True)
            .groupBy("start")
            .agg(F.min("seal").alias("seal"))
            .withColumn("seal", F.min("seal").over(Window.orderBy(F.desc("start"))))
        )

    def _file(self, df: DataFrame, seals_df: DataFrame, change_id: str) -> None:
        joined_df = lookup_join(df, seals_df, ["start"])
        sealed_by = F.col("seal.message_id").alias("sealed_by")
        is_late = (_message_sort_key() > F.col("seal")).eqNullSafe(True)
        write_batches(
            joined_df.filter(~is_late),
            self.batches,
            change_id,
            self.window_s,
            extend=True,
        )
        late_df = joined_df.filter(is_late).select(
            "message_id", "received_at", *SPREAD_COLUMNS, self._folder, sealed_by
        )
        append_parquet(late_df.hint("rebalance"), self.late, change_id)
        counts_df = joined_df.groupBy("start").agg(
            F.count_if(~is_late).alias("n_rows"), F.count_if(is_late).alias("n_late")
        )
        changes_df = (
            seals_df.join(counts_df, "start", "left")
            .filter(F.col("seal.is_new") | F.isnotnull("n_rows"))
            .fillna(0, ["n_rows", "n_late"])
            .select(
                "start",
                "n_rows",
                "n_late",
                sealed_by,
                F.when(F.col("seal.is_new"), change_id).alias("sealed_in"),
            )
        )
        self.windows.fold(changes_df, ["start"], self.MEASURES, change_id)

    def _mark(self, folder_name: str, content: str) -> None:
        folder = Folder(self.spark, self.batches) / folder_name
        write_once(
            folder,
            SEAL_MARKER,
            lambda path: Folder(self.spark, path).write_text(content),
        )

    def read(self) -> DataFrame:
        """Return the batch folder, `n_rows`, `n_late` and `sealed_by` message id of each non-empty window."""
        non_empty_df = self.windows.read().filter(F.col("n_rows") + F.col("n_late") > 0)
        return non_empty_df.select(self._folder, "n_rows", "n_late", "sealed_by")
