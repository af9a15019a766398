"""Test helpers for driving a streaming job one input file at a time."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spreadlake.schemas import TABLE_SCHEMAS
from spreadlake.sources.landing import read_landing_stream
from tests.support import make_arrow_table, datetime_at, make_record_body


class StreamHarness:
    """Writes input files to a landing directory and restarts the streaming job for each delivery."""

    def __init__(self, spark, folder: Path, table: str, start=None):
        self.spark = spark
        self.folder = folder / "landing"
        self.schema = TABLE_SCHEMAS[table]
        self.start = start
        self.numbers = itertools.count()
        self.folder.mkdir(parents=True)

    def land(self, rows) -> Path:
        table = make_arrow_table(rows, self.schema) if isinstance(rows, list) else rows
        pq.write_table(table, self.folder / "_arriving")
        return (self.folder / "_arriving").rename(
            self.folder / f"{next(self.numbers)}.parquet"
        )

    def stream(self):
        return read_landing_stream(self.spark, str(self.folder), self.schema)

    def deliver(self, rows) -> None:
        self.land(rows)
        self.resume()

    def resume(self) -> None:
        self.start(self.stream(), interval=None).awaitTermination()

    def deliver_and_crash(self, rows) -> None:
        with pytest.raises(StreamingQueryException, match="storage is down"):
            self.deliver(rows)

    def forget_last_commit(self, progress: Path) -> None:
        """Delete the last checkpoint commit so Spark replays the batch, simulating a crash after all its writes."""
        last_commit = max(
            (progress / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
        )
        for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            path.unlink(missing_ok=True)


def make_message_row(message_id: int, arrival_s: float, row: tuple) -> tuple:
    return message_id, datetime_at(arrival_s), make_record_body(row)
