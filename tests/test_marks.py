"""Test that a running stream cleans up its staging directories and still writes each row exactly once."""

from functools import partial
from pathlib import Path

import pytest
from spreadlake.sinks.storage import CommitMarkerTracker, append_parquet
from tests.support import quote, make_spread_df, collect_sorted


def list_commit_markers(root: Path) -> list[str]:
    return sorted(
        path.name.rpartition("-")[2] for path in (root / "_staging").glob("[!_.]*")
    )


def test_cleanup_preserves_markers_of_preexisting_and_incomplete_commits(
    spark, tmp_path, fail_move
):
    tracker = CommitMarkerTracker()
    append = partial(
        append_parquet, make_spread_df(spark, [quote(0)]).coalesce(1), str(tmp_path)
    )
    append("earlier")
    with tracker.noting():
        append("earlier")
        append("own")
    fail_move(2)
    with pytest.raises(OSError, match="storage is down"), tracker.noting():
        append("unfinished")
    tracker.drop()
    assert list_commit_markers(tmp_path) == ["earlier", "unfinished"]
    append("unfinished")
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [quote(0)] * 3
