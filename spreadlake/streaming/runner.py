"""Helpers for starting streaming queries with exactly-once output."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spreadlake.sinks.storage import CommitMarkerTracker, micro_batch_id

# None selects the `availableNow` trigger, which processes all available data and stops. Use it for
# scheduled runs and backfills.
TriggerInterval = timedelta | None

NO_TRIGGER_DELAY = timedelta(0)


def _create_stream_writer(
    stream_df: DataFrame, progress: str, interval: TriggerInterval
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", progress)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


def start_append_stream(
    stream_df: DataFrame,
    output: str,
    progress: str,
    interval: TriggerInterval,
    folders: Sequence[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder, partitioned by the `folders` columns. It must be the only writer."""
    return _create_stream_writer(stream_df, progress, interval).start(
        output, "parquet", partitionBy=folders
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    progress: str,
    interval: TriggerInterval,
    mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch(batch_df, change_id)` for each micro-batch.

    After a crash Spark retries the unfinished batch with the same rows. The retry has the same change
    id, which the sinks use to make their writes idempotent. A batch is never retried once the next has
    started, so a run keeps only the commit markers of its last batch.
    """
    marker_tracker = CommitMarkerTracker()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        marker_tracker.drop()
        with marker_tracker.noting():
            process_batch(batch_df, micro_batch_id(query_id, batch_id))

    return (
        _create_stream_writer(stream_df, progress, interval)
        .outputMode(mode)
        .foreachBatch(on_batch)
        .start()
    )
