"""Poll the exchange continuously, once per second for each book.

Spark takes a second or more to start a job, so a micro-batch that fetched the requests already due
would always be late. Instead, time is split into polling cycles. Each cycle is a job submitted ahead of
time, whose tasks wait until their requests are due while the previous cycle is still running.

A cycle's output is written as soon as its last request completes. One-second cycles minimize latency
at the cost of one job and one file per second; longer cycles produce fewer of both.
"""

import logging
import math
import time
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Event

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from spreadlake.functions.times import utc_datetime
from spreadlake.jobs.ingest import poll_order_books
from spreadlake.sinks.storage import CommitMarkerTracker, recover_staged_changes
from spreadlake.sources.exchange import FetchFn

log = logging.getLogger(__name__)

POLL_CYCLE_S = 10
LEAD_TIME_S = 8

# A waiting cycle occupies executor cores, so limit how many are submitted in advance.
_MAX_CYCLES_AHEAD = 3
# How long a cycle may overrun while it waits for a slow response and writes its output.
_LINGER_S = 6


def poll_continuously(
    runs: DataFrame,
    fetch: FetchFn,
    landing: str,
    stop: Event | None = None,
    shift_s: int = POLL_CYCLE_S,
    lead_s: int = LEAD_TIME_S,
) -> None:
    """Fetch every book of the running collectors once per second, until `stop` is set.

    Polling starts `lead_s` seconds from now, and responses are written at the end of each cycle of
    `shift_s` seconds. A failed request produces a row with a null response, while a second in which no
    poller ran produces no row, so the two can be distinguished. A failed cycle is logged as an outage
    and polling continues.

    Cores are divided among the cycles that can overlap. The poller needs at least three cores; with
    one-second cycles it needs one per second of its slowest response time, plus two.
    """
    spark, stop = runs.sparkSession, stop or Event()
    lookahead_s = min(lead_s, _MAX_CYCLES_AHEAD * shift_s)
    n_concurrent_cycles = math.ceil((lookahead_s + _LINGER_S) / shift_s) + 1
    n_tasks = max(spark.sparkContext.defaultParallelism // n_concurrent_cycles, 1)
    is_spark_stopped = spark._jsc.sc().isStopped
    recover_staged_changes(spark, landing, n_latest=_MAX_CYCLES_AHEAD + _LINGER_S + 1)

    def run_cycle(start: int) -> None:
        period = (utc_datetime(start), utc_datetime(start + shift_s))
        marker_tracker = CommitMarkerTracker()
        try:
            with marker_tracker.noting():
                poll_order_books(
                    runs, fetch, landing, period, f"shift-{start}", n_tasks
                )
            marker_tracker.drop()
        except (PySparkException, Py4JJavaError, OSError):
            if is_spark_stopped():
                raise
            log.exception("Outage: the shift from %s to %s failed", *period)

    with ThreadPoolExecutor(n_concurrent_cycles) as pool:
        start = math.ceil(time.time()) + lead_s
        futures: list[Future] = []
        while not stop.is_set():
            if len(futures) == n_concurrent_cycles:
                futures.pop(0).result()
            # Past order books cannot be backfilled, so seconds missed during a stall remain an outage.
            start = max(start, math.ceil(time.time()))
            futures.append(pool.submit(run_cycle, start))
            start += shift_s
            stop.wait(max(start - lookahead_s - time.time(), 0))
        for future in futures:
            future.result()
