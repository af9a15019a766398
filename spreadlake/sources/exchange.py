"""Fetching order books from the exchange, on the executors."""

import logging
import time
import urllib.error
import urllib.request
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from threading import Semaphore
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.times import MICROS_PER_SECOND


class Request(NamedTuple):
    """One call: its address, the book it asks for, and when it was due in epoch microseconds."""

    url: str | None
    book: str
    due_us: int


# Returns the HTTP status and the body, and raises if there is no answer.
FetchFn = Callable[[Request], tuple[int, str]]

_RESPONSE_ARROW_TYPES = {
    "requested_us": pa.int64(),
    "received_us": pa.int64(),
    "http_status": pa.int32(),
    "body": pa.string(),
}


@dataclass(frozen=True)
class HttpFetcher:
    """Fetch with a plain GET. `headers` can sign each request, where the exchange asks for that."""

    headers: Callable[[Request], Mapping[str, str]] | None = None
    timeout_s: float = 5.0

    def __call__(self, request: Request) -> tuple[int, str]:
        headers = dict(self.headers(request)) if self.headers else {}
        try:
            answer = urllib.request.urlopen(
                urllib.request.Request(request.url, headers=headers),
                timeout=self.timeout_s,
            )
        except urllib.error.HTTPError as refusal:
            answer = refusal
        with answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")


def fetch_responses(
    requests: DataFrame, fetch: FetchFn, threads: int = 64
) -> DataFrame:
    """Make each planned request once, when it is due, and keep every answer.

    A task waits for each request's time and has up to `threads` calls under way, so a slow answer
    delays no other call. `due_at` is the planned time and `requested_at` the time of the call; one
    that is overdue is made at once. A failed call is not retried and gives a row without
    `received_at`, status and body.
    """

    def call(request: Request) -> tuple:
        requested_us = time.time_ns() // 1_000
        try:
            status, body = fetch(request)
        except Exception as error:
            logging.getLogger(__name__).debug(
                "No answer for %s: %r", request.book, error
            )
            return requested_us, None, None, None
        return requested_us, time.time_ns() // 1_000, status, body

    def begin_calls(
        batch: pa.RecordBatch, pool: ThreadPoolExecutor
    ) -> tuple[list, list[Future]]:
        """Queue each request once it is due. The answers are complete when the workers have ended.

        A future costs more than a quick call, so all that is due shares one queue. Workers join it one by
        one, and since they contend for the interpreter, only while those before them leave requests waiting.
        """
        urls, books, dues = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in Request._fields
        )
        answers = [None] * len(batch)
        workers = []
        begun = Semaphore(0)

        def work_off(waiting: deque[int]) -> None:
            begun.release()
            while True:
                try:
                    place = waiting.popleft()
                except IndexError:
                    return
                answers[place] = call(Request(urls[place], books[place], dues[place]))

        start = 0
        while start < len(batch):
            if (wait_s := dues[start] / MICROS_PER_SECOND - time.time()) > 0:
                time.sleep(wait_s)
            end = bisect_right(dues, time.time_ns() // 1_000, start)
            waiting, most = deque(range(start, end)), len(workers) + threads
            while waiting and len(workers) < most:
                workers.append(pool.submit(work_off, waiting))
                begun.acquire()
            start = end
        return answers, workers

    def with_answers(
        batch: pa.RecordBatch, answers: list, workers: list[Future]
    ) -> pa.RecordBatch:
        for worker in workers:
            worker.result()
        for (name, kind), values in zip(_RESPONSE_ARROW_TYPES.items(), zip(*answers)):
            batch = batch.append_column(name, pa.array(values, kind))
        return batch.drop_columns("url")

    def call_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            under_way = []
            for batch in filter(len, batches):
                answers, workers = begin_calls(batch, pool)
                # A batch is collected only after the next has begun, so that no call waits for it.
                yield from (with_answers(*earlier) for earlier in under_way)
                under_way = [(batch, answers, workers)]
            yield from (with_answers(*earlier) for earlier in under_way)

    planned = requests.select(
        "run_id", "book_no", "book", F.unix_micros("tick_at").alias("due_us"), "url"
    )
    answered = planned.sortWithinPartitions("due_us").mapInArrow(
        call_all,
        "run_id BIGINT, book_no INT, book STRING, due_us BIGINT, "
        "requested_us BIGINT, received_us BIGINT, http_status INT, body STRING",
    )
    return answered.select(
        F.xxhash64("run_id", "book_no", "due_us").alias("response_id"),
        "run_id",
        F.col("book").alias("requested_book"),
        F.timestamp_micros("requested_us").alias("requested_at"),
        F.timestamp_micros("received_us").alias("received_at"),
        "http_status",
        "body",
        F.timestamp_micros("due_us").alias("due_at"),
    )
