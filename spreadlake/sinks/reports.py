"""Write run metrics, such as model error, to a table alongside the job's output."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spreadlake.session import get_shared_dir
from spreadlake.sinks.storage import append_parquet

log = logging.getLogger(__name__)


def write_report(
    spark: SparkSession,
    job_name: str,
    metrics: Mapping[str, float | None],
    reports_path: str | None = None,
) -> None:
    """Log the metrics and append one (`job`, `metric`, `value`, `reported_at`) row for each.

    `reports_path` defaults to `reports` under the shared directory.
    """
    log.info("%s: %s", job_name, dict(metrics))
    metrics_map = F.create_map(
        *(F.lit(item) for pair in metrics.items() for item in pair)
    ).cast("map<string,double>")
    metrics_df = spark.range(1, numPartitions=1).select(
        F.lit(job_name).alias("job"),
        F.explode(metrics_map).alias("metric", "value"),
        F.current_timestamp().alias("reported_at"),
    )
    append_parquet(
        metrics_df, reports_path or f"{get_shared_dir(spark)}/reports", uuid.uuid4().hex
    )
