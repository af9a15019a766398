"""Spark session helpers and the shared directory for checkpoints and intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Maps (session, config key) to the original value and the overrides that are still active.
_active_conf_overrides: dict[tuple[SparkSession, str], tuple[str, list]] = {}
_conf_lock = threading.Lock()


def build_session(
    app_name: str = "spreadlake", master: str | None = None, **settings: str
):
    """Get or create a Spark session. If `master` is omitted, it is left to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return builder.config(map=defaults | settings).getOrCreate()


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override the session's SQL configuration.

    Contexts may overlap arbitrarily across threads; the last one to exit restores the original value.
    """
    with _conf_lock:
        for key, value in settings.items():
            previous_value = spark.conf.get(key)
            spark.conf.set(key, value)
            _active_conf_overrides.setdefault((spark, key), (previous_value, []))[
                1
            ].append(value)
    try:
        yield
    finally:
        with _conf_lock:
            for key, value in settings.items():
                original_value, overrides = _active_conf_overrides[spark, key]
                overrides.remove(value)
                spark.conf.set(key, overrides[-1] if overrides else original_value)
                if not overrides:
                    del _active_conf_overrides[spark, key]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="spreadlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context for reuse across outputs; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
