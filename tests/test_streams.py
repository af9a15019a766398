"""Test streaming jobs: mid-batch failures, late data, and micro-batch boundaries."""

import os
import random
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from spreadlake.operators.alerts import get_current_thresholds, detect_series_alerts
from spreadlake.operators.sequential import apply_alert_cooldown
from spreadlake.plans import collection, streams
from spreadlake.schemas import SPREAD_COLUMNS
from spreadlake.sources.tables import read_table
from tests.support import (
    sort_rows,
    collect_sorted,
)


@pytest.fixture
def places(tmp_path) -> dict[str, str]:
    return {name: f"{tmp_path}/{name}" for name in ("quarantine", "progress")}


def test_live_flow_writes_consistent_rows_to_outbox_table_batches_and_lake(
    spark, awkward_dir
):
    records_df = collection.spread_records(spark, awkward_dir).select(*SPREAD_COLUMNS)
    row_counts = Counter(
        collect_sorted(records_df.withColumn("book", F.nullif("book", F.lit(""))))
    )
    within_length_limits = {
        row: len(row[0]) <= 50 and len(row[1] or "") <= 10 for row in row_counts
    }
    assert collect_sorted(streams.stream_live_flow(spark, awkward_dir)) == sort_rows(
        (*row, count, *[count * within_length_limits[row]] * 3)
        for row, count in row_counts.items()
    )
