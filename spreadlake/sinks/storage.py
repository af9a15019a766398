"""Idempotent writes for any Hadoop file system that supports atomic rename.

Output is written to a hidden path and renamed on completion, so readers never see partial output
and retries can detect a completed write. Assumes a single writer per output at a time.
"""

import copy
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spreadlake.session import with_settings

WriteFn = Callable[[str], None]

# File system calls are I/O-bound, so they are run concurrently.
_MAX_CONCURRENT_CALLS = 8
_MINUTES_PER_HOUR = 60
_MICRO_BATCH_ID_PATTERN = re.compile(
    r"(?P<stream>[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})-(?P<number>\d+)"
)

_tracked_commit_markers: ContextVar[list["Folder"]] = ContextVar("noted_marks")


class Folder:
    """A path on a Hadoop file system, accessed through the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._path = self._path_class(child.path)
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        with closing(self._system.create(self._path, False)) as file:
            file.write(bytearray(text.encode()))

    def set_time(self, mtime_ms: int) -> None:
        """Set the file's modification time, in epoch milliseconds."""
        self._system.setTimes(self._path, mtime_ms, -1)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        entries = self._system.globStatus((self / pattern)._path)
        return [entry.getPath().toString() for entry in entries or []]

    def move_to(self, target: "Folder") -> None:
        """Rename this path to `target`. The target must not exist, but its parent must."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def move_content_to(self, target: "Folder") -> None:
        """Move all non-hidden files into the matching `key=value` partitions of `target`, keeping existing files."""

        def merge_directory(
            source_dir: Folder, target_dir: Folder
        ) -> list[tuple[Folder, Folder]]:
            """Move entries missing from `target_dir` and return the partition directories present in both."""
            names = source_dir.names()
            common_partitions = {
                name for name in names if "=" in name and (target_dir / name).exists()
            }
            for name in names:
                if name not in common_partitions:
                    (source_dir / name).move_to(target_dir / name)
            return [
                (source_dir / name, target_dir / name) for name in common_partitions
            ]

        pending_pairs = [(self, target)]
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            while pending_pairs:
                pending_pairs = [
                    pair
                    for child_pairs in pool.map(merge_directory, *zip(*pending_pairs))
                    for pair in child_pairs
                ]


@contextmanager
def coarse_listing(spark: SparkSession) -> Iterator[None]:
    """Configure partition discovery within the context to list directories in one job with one task per core.

    By default, Spark launches a listing job for each hour directory, with one task per minute partition.
    """
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    n_tasks = spark.sparkContext.defaultParallelism
    with with_settings(
        spark,
        {f"{prefix}.threshold": _MINUTES_PER_HOUR, f"{prefix}.parallelism": n_tasks},
    ):
        yield


@contextmanager
def task_per_file(spark: SparkSession) -> Iterator[None]:
    """Disable small-file packing for scans run within the context, so each file gets its own task."""
    prefix = "spark.sql.files"
    with with_settings(
        spark,
        {f"{prefix}.openCostInBytes": spark.conf.get(f"{prefix}.maxPartitionBytes")},
    ):
        yield


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the `file_path` of each non-hidden, non-empty file under `paths`, without opening any files."""
    with coarse_listing(spark):
        return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
            "_metadata.file_path"
        )


def to_sql_literal(value: str) -> str:
    """Quote and escape a string, such as a location, for SQL statements that cannot be parameterized."""
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))


def validate_change_id(change_id: str) -> str:
    """Validate that `change_id` is safe to use as a directory name and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", change_id):
        raise ValueError(f"Not usable as a change id: {change_id!r}")
    return change_id


def write_once(parent: Folder, name: str, write_fn: WriteFn) -> Folder:
    """Atomically create `parent/name` using `write_fn`, unless it already exists."""
    target = parent / name
    if not target.exists():
        attempt_dir = parent / f"_attempt-{uuid.uuid4().hex}"
        write_fn(attempt_dir.path)
        attempt_dir.move_to(target)
    return target


def stage_change(target: Folder, change_id: str, write_fn: WriteFn) -> Folder:
    """Write a change to the target's hidden staging directory, unless it is already staged."""
    staging_root = target / "_staging"

    def write_and_track(path: str) -> None:
        write_fn(path)
        _tracked_commit_markers.get([]).append(staging_root / change_id)

    return write_once(staging_root, validate_change_id(change_id), write_and_track)


class CommitMarkerTracker:
    """Track a running job's commit markers: the empty staging directories left by its changes.

    Each marker prevents its change from being applied twice. Markers accumulate in a long-running job,
    so it drops them once their changes can no longer be replayed. Markers from other runs are never tracked.
    """

    def __init__(self):
        self._marks: list[Folder] = []

    @contextmanager
    def noting(self) -> Iterator[None]:
        """Track the changes this thread stages within the context, provided it exits without an error."""
        token = _tracked_commit_markers.set([])
        try:
            yield
            self._marks += _tracked_commit_markers.get()
        finally:
            _tracked_commit_markers.reset(token)

    def drop(self) -> None:
        while self._marks:
            marker = self._marks.pop()
            marker._system.delete(marker._path, True)


def append(
    spark: SparkSession, root: str, write_fn: WriteFn, change_id: str | None = None
) -> None:
    """Append files under `root`, idempotently if `change_id` is given.

    The empty staging directory remains as a commit marker. Retrying an interrupted call moves only
    the remaining files.
    """
    if change_id is None:
        write_fn(root)
        return
    target = Folder(spark, root)
    stage_change(target, change_id, write_fn).move_content_to(target)


def publish_staged(target: Folder, change_id: str) -> None:
    """Publish a staged change by moving its remaining files into `target`."""
    (target / "_staging" / validate_change_id(change_id)).move_content_to(target)


def recover_staged_changes(spark: SparkSession, root: str, n_latest: int) -> None:
    """Publish the `n_latest` staged changes with the highest IDs, for jobs that do not replay them after a crash."""
    target = Folder(spark, root)
    for change_id in (target / "_staging").names()[-n_latest:]:
        publish_staged(target, change_id)


def micro_batch_id(stream_id: str, batch_id: int) -> str:
    """Return the change ID for a streaming micro-batch."""
    return f"{stream_id}-{batch_id}"


def recover_micro_batches(spark: SparkSession, root: str) -> None:
    """Publish the latest staged micro-batch of each stream that appends to `root`, as a restart would."""
    target, latest_batch_ids = Folder(spark, root), {}
    for match in filter(
        None, map(_MICRO_BATCH_ID_PATTERN.fullmatch, (target / "_staging").names())
    ):
        latest_batch_ids[match["stream"]] = max(
            int(match["number"]), latest_batch_ids.get(match["stream"], 0)
        )
    for stream_id, batch_id in latest_batch_ids.items():
        publish_staged(target, micro_batch_id(stream_id, batch_id))


def append_parquet(rows: DataFrame, root: str, change_id: str | None = None) -> None:
    """Append rows to a Parquet directory, such as a quarantine table."""
    append(
        rows.sparkSession,
        root,
        lambda path: rows.write.parquet(path, "append"),
        change_id,
    )


def read_parquet(spark: SparkSession, root: str, template_df: DataFrame) -> DataFrame:
    """Read a possibly empty Parquet directory using the schema of `template_df`."""
    with coarse_listing(spark):
        return spark.read.schema(template_df.schema).parquet(root)


def append_missing_rows(rows: DataFrame, root: str) -> None:
    """Append the rows missing from a Parquet directory, preserving duplicates (EXCEPT ALL semantics)."""
    Folder(rows.sparkSession, root).create()
    append_parquet(
        rows.exceptAll(read_parquet(rows.sparkSession, root, rows)),
        root,
        uuid.uuid4().hex,
    )
