"""Test that landing files consumed by every stream can be deleted without data loss."""

from functools import partial
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import StreamingQueryException

from spreadlake.schemas import SPREAD_ROW_SCHEMA
from spreadlake.sinks.storage import append_parquet
from spreadlake.sources.landing import read_landing_stream
from spreadlake.streaming.consumed import list_consumed_files
from spreadlake.streaming.runner import start_foreach_batch
from tests.feeds import StreamHarness
from tests.support import quote, collect_sorted


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path / "a feed", "spread_books")


def copy_rows(feed: StreamHarness, to: Path, max_bytes: int = 1) -> None:
    """Stream the available rows to Parquet under `to`, one file per micro-batch by default."""

    def append_batch(batch_df, change_id):
        append_parquet(batch_df, f"{to}/rows", change_id)

    stream_df = read_landing_stream(
        feed.spark, str(feed.folder), SPREAD_ROW_SCHEMA, max_bytes
    )
    start_foreach_batch(
        stream_df, append_batch, f"{to}/progress", interval=None
    ).awaitTermination()


def get_consumed_paths(feed: StreamHarness, *stream_dirs: Path) -> set[Path]:
    files_df = list_consumed_files(
        feed.spark,
        str(feed.folder),
        [f"{stream_dir}/progress" for stream_dir in stream_dirs],
    )
    return {Path(unquote(urlparse(path).path)) for (path,) in files_df.collect()}


def test_consumed_files_track_slowest_stream_and_exclude_failed_batch(
    spark, tmp_path, feed, fail_move
):
    fast_dir = tmp_path / "fast"
    slow_dir = tmp_path / "slow"
    run_copy = partial(copy_rows, feed, max_bytes=2**20)
    files = []
    for second in range(4):
        files.append(feed.land([quote(second)]))
        for stream_dir in (fast_dir, slow_dir) if second < 2 else (fast_dir,):
            run_copy(stream_dir)
    fail_move(1)
    with pytest.raises(StreamingQueryException, match="storage is down"):
        run_copy(slow_dir)

    assert get_consumed_paths(feed, fast_dir) == set(files[:3])
    assert get_consumed_paths(feed, fast_dir, slow_dir) == {files[0]}
    assert get_consumed_paths(feed, fast_dir, tmp_path / "not begun") == set()
    files[0].unlink()
    run_copy(slow_dir)
    assert collect_sorted(spark.read.parquet(f"{slow_dir}/rows")) == [
        *map(quote, range(4))
    ]


def test_consumed_files_are_listed_after_source_log_compaction(spark, tmp_path, feed):
    for start in (0, 6):
        for second in range(start, start + 6):
            feed.land([quote(second)])
        copy_rows(feed, tmp_path)
        for file in get_consumed_paths(feed, tmp_path):
            file.unlink()
        assert len(list(feed.folder.iterdir())) == 1
    assert (tmp_path / "progress/sources/0/9.compact").exists()
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/rows")) == [
        *map(quote, range(12))
    ]


def test_requires_at_least_one_checkpoint(feed):
    with pytest.raises(ValueError, match="Name the progress"):
        get_consumed_paths(feed)
