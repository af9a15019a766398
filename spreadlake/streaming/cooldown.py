"""Real-time alert notifications with a per-book cooldown.

The cooldown is measured in arrival time, so a decision is never revised. The only state is each
book's last notification, which Spark's state store persists across restarts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from spreadlake.functions.times import MICROS_PER_SECOND, event_time
from spreadlake.operators.alerts import filter_above_threshold
from spreadlake.operators.collectors import LATE_THRESHOLD_S
from spreadlake.operators.records import parse_valid_records
from spreadlake.operators.sequential import COOLDOWN_S
from spreadlake.streaming.runner import (
    NO_TRIGGER_DELAY,
    TriggerInterval,
    start_append_stream,
)

# One task holds all of a book's alerts in a micro-batch, at 25 bytes each, so cap sources at this size.
MAX_BATCH_BYTES = 256 * 2**20

DECISION_SCHEMA = "message_id BIGINT, book STRING, received_at TIMESTAMP, spread DOUBLE, outcome STRING, silenced_by BIGINT"

_COOLDOWN_OUTPUT_SCHEMA = (
    "book STRING, message_id BIGINT, received_us BIGINT, spread DOUBLE, is_late BOOLEAN, "
    "is_suppressed BOOLEAN, silenced_by BIGINT"
)
_COOLDOWN_STATE_SCHEMA = "received_us BIGINT, message_id BIGINT"
_INITIAL_STATE = (-(2**62), 0)
_ROWS_PER_FRAME = 100_000


def _apply_cooldown(
    cooldown_us: int, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply the cooldown to one book's alerts in a micro-batch. Iterates per notification, not per alert."""
    alerts = pd.concat(frame.drop(columns="book") for frame in frames)
    alerts = alerts.sort_values(
        ["is_late", "received_us", "message_id"], ignore_index=True
    )
    arrival_times = alerts["received_us"].to_numpy()[
        : np.count_nonzero(~alerts["is_late"])
    ]
    is_suppressed = np.zeros(len(alerts), bool)
    silenced_by = np.zeros(len(alerts), np.int64)

    (notified_us, notified_id), index = state.getOption or _INITIAL_STATE, 0
    while index < len(arrival_times):
        notify_index = max(
            int(np.searchsorted(arrival_times, notified_us + cooldown_us)), index
        )
        is_suppressed[index:notify_index], silenced_by[index:notify_index] = (
            True,
            notified_id,
        )
        if notify_index < len(arrival_times):
            notified_us = int(arrival_times[notify_index])
            notified_id = int(alerts["message_id"].iat[notify_index])
            state.update((notified_us, notified_id))
        index = notify_index + 1

    alerts["is_suppressed"], alerts["silenced_by"] = is_suppressed, silenced_by
    for start in range(0, len(alerts), _ROWS_PER_FRAME):
        yield alerts[start : start + _ROWS_PER_FRAME].assign(book=key[0])


def classify_alerts(
    messages: DataFrame,
    thresholds: DataFrame,
    cooldown_s: int = COOLDOWN_S,
    late_s: int = LATE_THRESHOLD_S,
) -> DataFrame:
    """Return a stream of the posted records that exceed their threshold, each with an `outcome`.

    An alert is `late` if it arrived more than `late_s` seconds after its event time; late alerts neither
    notify nor start a cooldown. It is `suppressed` if it arrived less than `cooldown_s` seconds after its
    book's last notification, which `silenced_by` identifies. Otherwise it is `notified`. An alert with an
    unparseable timestamp is never late.

    Each micro-batch is processed in order of `received_at`, then `message_id`, so results do not depend
    on batch boundaries as long as the batches also arrive in that order. An out-of-order message that
    predates a notification from an earlier batch is suppressed by that notification.
    """
    received_us = F.unix_micros("received_at")
    is_late = (
        received_us - F.unix_micros(event_time("orderbook_timestamp"))
        > late_s * MICROS_PER_SECOND
    ).eqNullSafe(True)
    outcome = (
        F.when(F.col("is_late"), "late")
        .when(F.col("is_suppressed"), "suppressed")
        .otherwise("notified")
    )
    silenced_by = F.when(F.col("is_suppressed"), F.col("silenced_by"))
    cooldown_fn = partial(_apply_cooldown, cooldown_s * MICROS_PER_SECOND)
    return (
        filter_above_threshold(parse_valid_records(messages), thresholds)
        .select(
            "book",
            "message_id",
            received_us.alias("received_us"),
            "spread",
            is_late.alias("is_late"),
        )
        .groupBy("book")
        .applyInPandasWithState(
            cooldown_fn,
            _COOLDOWN_OUTPUT_SCHEMA,
            _COOLDOWN_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {
                "received_at": F.timestamp_micros("received_us"),
                "outcome": outcome,
                "silenced_by": silenced_by,
            }
        )
        .select("message_id", "book", "received_at", "spread", "outcome", "silenced_by")
    )


def start_cooldown(
    messages: DataFrame,
    thresholds: DataFrame,
    output: str,
    progress: str,
    interval: TriggerInterval = NO_TRIGGER_DELAY,
    cooldown_s: int = COOLDOWN_S,
    late_s: int = LATE_THRESHOLD_S,
) -> StreamingQuery:
    """Append each decision once, in a folder per outcome. Whoever tells the team follows `outcome=notified`."""
    decisions_df = classify_alerts(messages, thresholds, cooldown_s, late_s)
    return start_append_stream(
        decisions_df, output, progress, interval, folders=["outcome"]
    )


def read_decisions(spark: SparkSession, output: str) -> DataFrame:
    """Read all decisions written so far."""
    return (
        spark.read.schema(DECISION_SCHEMA)
        .parquet(output)
        .to(StructType.fromDDL(DECISION_SCHEMA))
    )
