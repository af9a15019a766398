"""Exact, parallel evaluation of stateful rules in which each decision depends on the previous one.

Neither rule is a mergeable Spark aggregate, so both run as a three-phase prefix scan. First, each
time block of a book is summarised as a mapping from start state to end state. These small
summaries are then folded in order per book to find each block's actual start state. Finally, each
block is replayed from its start state. A task never holds more than one block of rows.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import as_non_nullable
from spreadlake.functions.numbers import MAX_BIGINT, as_bigint, basis_points
from spreadlake.functions.times import SECONDS_PER_DAY, second_to_timestamp, floor_to
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.ranks import compute_exact_quantiles
from spreadlake.session import pin

COOLDOWN_S = 300

# Sentinel epoch second, far earlier than any data, meaning "has not happened yet".
_NEVER = -(2**62)

# Columnar data with one array per column: either a block's rows in time order or a result's rows.
Arrays = dict[str, np.ndarray]


def _to_sorted_arrays(block: pa.Table) -> Arrays:
    columns = {
        name: block[name].to_numpy() for name in block.column_names if name != "book"
    }
    order = np.argsort(columns["second"], kind="stable")
    return {name: values[order] for name, values in columns.items()}


@dataclass(frozen=True)
class _BlockScan:
    """The three phases of a blockwise prefix scan and their Spark output schemas."""

    summarise: Callable[[Arrays], Arrays]
    summary_schema: str
    initial_state: dict
    advance: Callable[[dict, dict], dict]
    replay: Callable[[Arrays], Arrays]
    result_schema: str

    def run(self, df: DataFrame, block_s: int) -> DataFrame:
        def summarise_block(block: pa.Table) -> pa.Table:
            summary = {
                name: [values]
                for name, values in self.summarise(_to_sorted_arrays(block)).items()
            }
            return pa.table(
                {"book": block["book"][:1], "block": block["block"][:1], **summary}
            )

        def compute_start_states(summaries: pa.Table) -> pa.Table:
            state, start_states = self.initial_state, []
            for summary in summaries.sort_by("block").to_pylist():
                start_states.append(
                    {"book": summary["book"], "block": summary["block"], **state}
                )
                state = self.advance(state, summary)
            return pa.Table.from_pylist(start_states)

        def replay_block(block: pa.Table) -> pa.Table:
            result = self.replay(_to_sorted_arrays(block))
            return pa.table(
                {"book": pa.repeat(block["book"][0], len(result["second"])), **result}
            )

        key_schema = "book STRING, block BIGINT"
        state_schema = ", ".join(f"{name} BIGINT" for name in self.initial_state)
        blocks_df = df.withColumn("block", as_non_nullable(floor_to("second", block_s)))
        start_states_df = (
            blocks_df.groupBy("book", "block")
            .applyInArrow(summarise_block, f"{key_schema}, {self.summary_schema}")
            .groupBy("book")
            .applyInArrow(compute_start_states, f"{key_schema}, {state_schema}")
        )
        return (
            blocks_df.join(start_states_df, ["book", "block"])
            .groupBy("book", "block")
            .applyInArrow(replay_block, f"book STRING, {self.result_schema}")
        )


def _find_chain_ends(next_indices: np.ndarray) -> np.ndarray:
    """Return the last index reachable from each index by pointer jumping; `len(next_indices)` ends a chain."""
    ends = np.where(
        next_indices < len(next_indices), next_indices, np.arange(len(next_indices))
    )
    while not np.array_equal(next_ends := ends[ends], ends):
        ends = next_ends
    return ends


def _follow_chain(next_indices: np.ndarray, position: int) -> np.ndarray:
    """Return the indices visited by following `next_indices` from `position`."""
    pointers, visited = next_indices.tolist(), []
    while position < len(pointers):
        visited.append(position)
        position = pointers[position]
    return np.array(visited, dtype=np.int64)


def _summarise_alerts(cooldown_s: int, block: Arrays) -> Arrays:
    seconds = block["second"]
    next_indices = np.searchsorted(seconds, seconds + cooldown_s)
    # A cooldown carried over from an earlier block expires before one started by this block's first
    # alert would, so only these alerts can be the block's first notification.
    candidates = slice(next_indices[0] + 1)
    return {
        "openers": seconds[candidates],
        "closers": seconds[_find_chain_ends(next_indices)[candidates]],
    }


def _advance_cooldown(cooldown_s: int, state: dict, summary: dict) -> dict:
    first_idx = bisect_left(summary["openers"], state["notified"] + cooldown_s)
    return (
        {"notified": summary["closers"][first_idx]}
        if first_idx < len(summary["openers"])
        else state
    )


def _replay_alerts(cooldown_s: int, block: Arrays) -> Arrays:
    seconds = block["second"]
    last_notified = block["notified"][0]
    first_idx = np.searchsorted(seconds, last_notified + cooldown_s)
    notified_indices = _follow_chain(
        np.searchsorted(seconds, seconds + cooldown_s), first_idx
    )
    # The first row attributes the alerts before `first_idx` to the notification from an earlier block.
    counts = {
        "second": np.append(last_notified, seconds[notified_indices]),
        "spread": np.append(-np.inf, block["spread"][notified_indices]),
        "n_alerts": np.diff(notified_indices, prepend=0, append=len(seconds)),
    }
    return {name: values[counts["n_alerts"] > 0] for name, values in counts.items()}


def apply_alert_cooldown(
    alerts_df: DataFrame, cooldown_s: int = COOLDOWN_S, block_s: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return the alerts that trigger a notification, given a per-book cooldown of `cooldown_s` seconds.

    `alerts_df` has one row per book and second. Suppressed alerts do not extend the cooldown.
    """
    if cooldown_s < 1:
        raise ValueError("cooldown_s must be at least 1")
    scan = _BlockScan(
        summarise=partial(_summarise_alerts, cooldown_s),
        summary_schema="openers ARRAY<BIGINT>, closers ARRAY<BIGINT>",
        initial_state={"notified": _NEVER},
        advance=partial(_advance_cooldown, cooldown_s),
        replay=partial(_replay_alerts, cooldown_s),
        result_schema="second BIGINT, spread DOUBLE, n_alerts BIGINT",
    )
    return (
        scan.run(alerts_df.select("book", "second", "spread"), block_s)
        .groupBy("book", second_to_timestamp("second").alias("ts"))
        .agg(
            F.max("spread").alias("spread"),
            (F.sum("n_alerts") - 1).alias("n_suppressed"),
        )
    )


class _CusumBlock:
    """CUSUM prefix sums for one block. Position `p` is after `p` rows; a "rest" is a reset to zero."""

    def __init__(self, block: Arrays):
        self.limit = int(block["limit"][0])
        self.seconds = block["second"]
        self.steps = block["step"]
        if (self.limit + 1) * (len(self.steps) + 1) + int(
            self.steps.max()
        ) > MAX_BIGINT:
            self.steps = self.steps.astype(object)
        # All steps beyond the limit have the same effect, so clip them to keep the prefix sums small.
        self.total = np.append(
            0, np.cumsum(np.clip(self.steps, -self.limit, self.limit + 1))
        )
        self.lowest = np.minimum.accumulate(self.total[1:])
        self.highest = np.maximum.accumulate(self.total[1:])

    def first_rest(self, initial_score: np.ndarray | int) -> np.ndarray:
        """Return the first reset position for `initial_score`, or a position past the end if there is none."""
        zero_idx = np.searchsorted(-self.lowest, initial_score)
        signal_idx = np.searchsorted(
            self.highest, self.limit - initial_score, side="right"
        )
        return np.minimum(zero_idx, signal_idx) + 1

    def next_rests(self) -> np.ndarray:
        """Return the next reset after a reset at each position, using range min/max sparse tables."""
        size = len(self.total)
        sparse_tables = [(1, self.total, self.total)]
        while (width := sparse_tables[-1][0]) * 2 <= size:
            _, mins, maxs = sparse_tables[-1]
            next_mins = np.minimum(mins[:-width], mins[width:])
            sparse_tables.append(
                (2 * width, next_mins, np.maximum(maxs[:-width], maxs[width:]))
            )
        resets = np.arange(1, size + 1)
        positive_indices = np.flatnonzero(self.steps > 0)
        position = positive_indices + 1
        start_total = self.total[positive_indices]
        for width, mins, maxs in reversed(sparse_tables):
            clamped = np.minimum(position, len(mins) - 1)
            no_reset = (mins[clamped] > start_total) & (
                maxs[clamped] <= start_total + self.limit
            )
            position += width * (no_reset & (position == clamped))
        resets[positive_indices] = position
        return resets


def _summarise_cusum(block: Arrays) -> Arrays:
    cusum = _CusumBlock(block)
    # All initial scores between two adjacent bounds have the same first reset position.
    bounds = np.concatenate([[0], 1 - cusum.lowest, cusum.limit + 1 - cusum.highest])
    initial_scores = np.unique(np.clip(bounds, 0, cusum.limit))
    last_resets = np.append(_find_chain_ends(cusum.next_rests()), 0)[
        cusum.first_rest(initial_scores)
    ]
    changed = np.diff(last_resets, prepend=-1) != 0
    initial_scores = initial_scores[changed]
    last_resets = last_resets[changed]
    return {
        "entries": initial_scores.astype(np.int64),
        "rested": last_resets > 0,
        "gains": (cusum.total[-1] - cusum.total[last_resets]).astype(np.int64),
        "sinces": np.append(cusum.seconds, _NEVER)[last_resets],
    }


def _advance_cusum(state: dict, summary: dict) -> dict:
    idx = bisect_right(summary["entries"], state["score"]) - 1
    if summary["rested"][idx] or state["score"] == 0:
        return {"score": summary["gains"][idx], "since": summary["sinces"][idx]}
    return {"score": state["score"] + summary["gains"][idx], "since": state["since"]}


def _replay_cusum(block: Arrays) -> Arrays:
    cusum = _CusumBlock(block)
    initial_score = int(block["score"][0])
    resets = _follow_chain(cusum.next_rests(), cusum.first_rest(initial_score))
    starts = np.append(0, resets)[:-1]
    scores = cusum.total[resets - 1] - cusum.total[starts] + cusum.steps[resets - 1]
    start_seconds = cusum.seconds[starts]
    if initial_score > 0:
        scores[:1] += initial_score
        start_seconds[:1] = block["since"][0]
    segments = {
        "second": cusum.seconds[resets - 1],
        "since": start_seconds,
        "baseline_bp": block["baseline_bp"][starts],
        "score": scores,
    }
    return {
        name: values[scores > cusum.limit].astype(np.int64)
        for name, values in segments.items()
    }


def detect_spread_shifts(
    series_df: DataFrame, limit_multiplier: int = 60, block_s: int = SECONDS_PER_DAY
) -> DataFrame:
    """Detect sustained spread widening with a one-sided CUSUM that resets after each signal.

    The baseline is the book's median spread in basis points. Each row adds
    `2 * (spread - 1.5 * baseline)` to the score, which is floored at zero and signals when it exceeds
    `limit_multiplier * baseline`. `since_ts` is when the score started rising from zero. Spreads may be
    arbitrarily large, but a score that overflows 64 bits fails the job.
    """
    points_df = pin(
        series_df.select("book", "second", basis_points("spread").alias("points"))
    )
    baselines_df = compute_exact_quantiles(
        points_df, ["book"], "points", median=50
    ).select("book", F.greatest("median", F.lit(1)).alias("baseline_bp"))
    baseline = F.col("baseline_bp")
    limit = F.least(limit_multiplier * baseline, F.lit(MAX_BIGINT))
    steps_df = lookup_join(points_df, pin(baselines_df), ["book"]).select(
        "book",
        "second",
        as_bigint(F.least(baseline, F.lit(MAX_BIGINT))).alias("baseline_bp"),
        as_bigint(F.greatest(2 * F.col("points") - 3 * baseline, -limit)).alias("step"),
        as_bigint(limit).alias("limit"),
    )
    scan = _BlockScan(
        summarise=_summarise_cusum,
        summary_schema=(
            "entries ARRAY<BIGINT>, rested ARRAY<BOOLEAN>, gains ARRAY<BIGINT>, sinces ARRAY<BIGINT>"
        ),
        initial_state={"score": 0, "since": _NEVER},
        advance=_advance_cusum,
        replay=_replay_cusum,
        result_schema="second BIGINT, since BIGINT, baseline_bp BIGINT, score BIGINT",
    )
    return scan.run(steps_df, block_s).select(
        "book",
        second_to_timestamp("second").alias("ts"),
        second_to_timestamp("since").alias("since_ts"),
        "baseline_bp",
        "score",
    )
