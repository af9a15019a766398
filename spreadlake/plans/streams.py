"""Streaming jobs run by replaying a stored table. Each job is stopped and restarted halfway through."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.operators.alerts import get_current_thresholds
from spreadlake.schemas import RECORD_SCHEMA, SPREAD_COLUMNS, SPREAD_ROW_SCHEMA
from spreadlake.session import new_workspace_path, pin
from spreadlake.sinks.spread_table import SpreadTable
from spreadlake.sinks.storage import coarse_listing
from spreadlake.sinks.triage import outcome_totals, read_batch_counts
from spreadlake.sources.lake import read_batches, read_lake
from spreadlake.sources.landing import TableReplayer, replay
from spreadlake.sources.tables import read_table
from spreadlake.streaming import cooldown, flows, ingest, monitors
from spreadlake.streaming.live_rules import RuleBasedAlerts
from spreadlake.streaming.sealing import SealedBatches

_ARRIVAL_ORDER = ("received_at", "message_id")
_TRIGGER_INTERVAL = timedelta(milliseconds=250)


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str, start_query, **query_kwargs
) -> None:
    workspace = new_workspace_path(spark, "replay")
    job = partial(
        start_query, **query_kwargs, progress=f"{workspace}/progress", interval=None
    )
    replay(read_table(spark, data_dir, table_name), workspace, job)


def _replay_flow(
    spark: SparkSession, data_dir: str, start_flow: Callable[..., flows.Flow]
) -> flows.Outputs:
    workspace = new_workspace_path(spark, "live")
    replayer = TableReplayer(read_table(spark, data_dir, "book_responses"), workspace)
    outputs = flows.Outputs(workspace)
    for delivery_index in range(replayer.count):
        replayer.land(delivery_index)
        with start_flow(
            replayer.stream(),
            outputs=outputs,
            progress=f"{workspace}/progress",
            interval=_TRIGGER_INTERVAL,
        ) as flow:
            flow.catch_up()
    return outputs


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    monitor: monitors.Monitor,
    **replay_kwargs,
) -> DataFrame:
    job = partial(monitor.start, interval=None)
    replay(
        read_table(spark, data_dir, table_name),
        new_workspace_path(spark, "replay"),
        job,
        **replay_kwargs,
    )
    return monitor.read()


def _read_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_thresholds(read_table(spark, data_dir, "alert_rules"))


def stream_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streaming responses into spread records, skipping invalid responses."""
    output_path = new_workspace_path(spark, "records")
    _replay_table(
        spark, data_dir, "book_responses", ingest.start_spreads, output=output_path
    )
    return spark.read.schema(f"response_id BIGINT, {SPREAD_ROW_SCHEMA}").parquet(
        output_path
    )


def stream_ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest posted records as they arrive, and return the resulting table."""
    table = SpreadTable(spark, new_workspace_path(spark, "table"))
    quarantine_path = new_workspace_path(spark, "quarantine")
    _replay_table(
        spark,
        data_dir,
        "spread_messages",
        ingest.start_ingest,
        table=table,
        quarantine=quarantine_path,
    )
    return table.read()


def stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream spread rows to the lake and return its contents."""
    lake_path = new_workspace_path(spark, "lake")
    quarantine_path = new_workspace_path(spark, "quarantine")
    _replay_table(
        spark,
        data_dir,
        "spread_books",
        ingest.start_lake_export,
        lake=lake_path,
        quarantine=quarantine_path,
    )
    return read_lake(spark, lake_path)


def stream_snapshots_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses to both the spread table and the lake, and return the lake's contents."""
    lake_path = new_workspace_path(spark, "lake")
    _replay_table(
        spark,
        data_dir,
        "book_responses",
        ingest.start_storing_responses,
        table=SpreadTable(spark, new_workspace_path(spark, "table")),
        lake=lake_path,
        quarantine=new_workspace_path(spark, "quarantine"),
    )
    return read_lake(spark, lake_path)


def stream_collect_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector, ingest and export concurrently; return each record's batch folder and row count per sink."""
    outputs = _replay_flow(spark, data_dir, flows.start_recording)
    sink_dfs = {
        "n_messages": spark.read.schema(RECORD_SCHEMA)
        .json(outputs.outbox)
        .toDF(*SPREAD_COLUMNS),
        "n_table": SpreadTable(spark, outputs.table).read(),
        "n_batches": read_batches(spark, outputs.batches),
        "n_lake": read_lake(spark, outputs.lake),
    }
    tagged_dfs = (df.withColumn("output", F.lit(name)) for name, df in sink_dfs.items())
    count_exprs = (F.count_if(F.col("output") == name).alias(name) for name in sink_dfs)
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
        .withColumn("book", F.nullif("book", F.lit("")))
        .groupBy(*SPREAD_COLUMNS)
        .agg(F.max("batch_folder").alias("batch_folder"), *count_exprs)
    )


def stream_live_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector, ingest and export; count how many times each quote was published, stored and exported."""
    counts_df = stream_collect_ingest_export(spark, data_dir).drop("batch_folder")
    return counts_df.toDF(
        *SPREAD_COLUMNS, "n_published", "n_stored", "n_in_batches", "n_in_lake"
    )


def stream_collect_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector with alerting and a dashboard consuming its messages, and return the dashboard table."""
    thresholds_df = pin(_read_thresholds(spark, data_dir))
    outputs = _replay_flow(
        spark, data_dir, partial(flows.start_monitoring, thresholds=thresholds_df)
    )
    return monitors.SpreadBoard(thresholds_df, outputs.monitor).read()


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted rows and reject reasons per micro-batch for the collector and ingest, and return the totals."""
    outputs = flows.Outputs(new_workspace_path(spark, "counted"))
    start_collector = partial(ingest.start_publishing, outbox=outputs.outbox)
    start_ingest = partial(ingest.start_ingest, table=SpreadTable(spark, outputs.table))
    for table_name, start_query in (
        ("book_responses", start_collector),
        ("spread_messages", start_ingest),
    ):
        _replay_table(
            spark,
            data_dir,
            table_name,
            start_query,
            quarantine=f"{outputs.quarantine}/{table_name}",
            counts=outputs.counts,
        )
    return outcome_totals(read_batch_counts(spark, outputs.counts))


def stream_sealed_batches(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Stream rows into ten-minute batch folders, sealing each once the watermark passes it and recording late rows."""
    monitor = SealedBatches(spark, new_workspace_path(spark, "sealed"))
    return _run_monitor(
        spark,
        data_dir,
        "spread_messages",
        monitor,
        deliveries=num_deliveries,
        order=_ARRIVAL_ORDER,
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posted quotes so that each distinct quote is emitted once."""
    output_path = new_workspace_path(spark, "distinct")
    _replay_table(
        spark, data_dir, "spread_messages", ingest.start_dedupe, output=output_path
    )
    with coarse_listing(spark):
        return spark.read.schema(ingest.DISTINCT_QUOTE).parquet(
            output_path, recursiveFileLookup=True
        )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise threshold alerts on posted records as they arrive."""
    output_path = new_workspace_path(spark, "alerts")
    thresholds_df = _read_thresholds(spark, data_dir)
    _replay_table(
        spark,
        data_dir,
        "spread_messages",
        monitors.start_alerts,
        thresholds=thresholds_df,
        output=output_path,
    )
    return spark.read.schema(monitors.ALERT).parquet(output_path)


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Apply a five-minute notification cooldown per book; late alerts neither notify nor start a cooldown."""
    workspace = new_workspace_path(spark, "cooldown")
    thresholds_df = _read_thresholds(spark, data_dir)
    paths = {"output": f"{workspace}/decisions", "progress": f"{workspace}/progress"}
    job = partial(
        cooldown.start_cooldown, thresholds=thresholds_df, interval=None, **paths
    )
    messages_df = read_table(spark, data_dir, "spread_messages")
    replay(
        messages_df,
        workspace,
        job,
        num_deliveries,
        _ARRIVAL_ORDER,
        cooldown.MAX_BATCH_BYTES,
    )
    return cooldown.read_decisions(spark, paths["output"])


def stream_alerts_live_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update alerts as rules arrive before or after the rows they apply to, and return the alerts still valid."""
    workspace = new_workspace_path(spark, "ruled")
    row_replayer = TableReplayer(
        read_table(spark, data_dir, "spread_books"), f"{workspace}/rows"
    )
    rule_replayer = TableReplayer(
        read_table(spark, data_dir, "alert_rules"),
        f"{workspace}/rules",
        order=["valid_from"],
    )
    rule_replayer.land(0)
    row_replayer.land(0)
    RuleBasedAlerts(spark, f"{workspace}/view").start(
        row_replayer.stream(), rule_replayer.stream(), interval=None
    ).awaitTermination()
    row_replayer.land(1)
    alerts = RuleBasedAlerts(spark, f"{workspace}/view")
    with flows.Flow(
        partial(
            alerts.start,
            row_replayer.stream(),
            rule_replayer.stream(),
            _TRIGGER_INTERVAL,
        )
    ) as flow:
        flow.catch_up()
        rule_replayer.land(1)
        flow.catch_up()
    return alerts.read()


def stream_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain ten-minute window statistics of posted records, excluding records more than ten minutes late."""
    monitor = monitors.PostedStats(spark, new_workspace_path(spark, "stats"))
    return _run_monitor(spark, data_dir, "spread_messages", monitor)


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-book statistics over a ten-minute window that slides every minute."""
    monitor = monitors.SlidingStats(spark, new_workspace_path(spark, "sliding"))
    return _run_monitor(spark, data_dir, "spread_books", monitor)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest posted quote for each book."""
    monitor = monitors.LatestQuotes(spark, new_workspace_path(spark, "latest"))
    return _run_monitor(spark, data_dir, "spread_messages", monitor)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts into episodes, merging episodes when a late alert closes the gap between them."""
    monitor = monitors.AlertEpisodes(
        _read_thresholds(spark, data_dir), new_workspace_path(spark, "episodes")
    )
    return _run_monitor(spark, data_dir, "spread_books", monitor)


def stream_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the minimum and maximum spread within 30 seconds of each alert."""
    monitor = monitors.AlertContext(
        _read_thresholds(spark, data_dir), new_workspace_path(spark, "context")
    )
    return _run_monitor(spark, data_dir, "spread_books", monitor)


def stream_silent_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect books that received no messages for more than 30 seconds, and report when each feed resumed."""
    monitor = monitors.SilentBooks(spark, new_workspace_path(spark, "silence"))
    return _run_monitor(spark, data_dir, "spread_messages", monitor)
