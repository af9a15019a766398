"""Test that compaction keeps streaming alert contexts correct and their file count low."""

import random
import shutil

import pytest

from spreadlake.sinks.minute_log import LogGenerations
from tests.support import sort_rows

BOOKS, THRESHOLD = ("dov_pel", "eru_pel"), 0.5


def brute_force(points: list[tuple]) -> list[tuple]:
    contexts = []
    for second, book in {
        (second, book) for second, book, spread in points if spread > THRESHOLD
    }:
        seconds, _, spreads = zip(
            *(
                point
                for point in points
                if point[1] == book and abs(point[0] - second) <= 30
            )
        )
        contexts.append((book, second, len(set(seconds)), min(spreads), max(spreads)))
    return sort_rows(contexts)


def test_generation_change_limit_is_enforced_across_restarts(spark, tmp_path):
    admitted = []
    for _ in range(100):
        generations = LogGenerations(spark, str(tmp_path), max_changes=24)
        admitted.append(generations.admit())
        if not admitted[-1]:
            generations.open_next()
    assert admitted == ([True] * 24 + [False]) * 4
    assert (
        len(generations.superseded()) == 4
        and generations.current().path not in generations.superseded()
    )
