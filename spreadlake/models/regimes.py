"""Detect calm, wide and stressed regimes with a hidden Markov model shared by all books.

Each observation is the log ratio of a minute's level to the book's median. Training uses
Baum-Welch: tasks run forward-backward over runs of consecutive minutes and Spark sums their
expected counts. A chain restarts only after a missing minute.

Work is partitioned by book and day, but chains can span days. Each day is reduced to the transfer
matrices of its first and last run, and a pass over these small summaries propagates the forward
and backward state across day boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    second_to_timestamp,
    floor_to,
)
from spreadlake.models.history import clip
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.ranks import compute_exact_quantiles
from spreadlake.session import cached, pin

REGIMES = ("calm", "wide", "stressed")

_MIN_LEVEL = 0.01
_MIN_VARIANCE = 0.01
_DAYS_PER_BATCH = 512
_N_SUFFICIENT_STATS = 1 + 3 + 9 + 3 * 3
_TRANSFER_SCHEMA = "book STRING, day BIGINT, first BIGINT, last BIGINT, n_runs BIGINT, head ARRAY<DOUBLE>, tail ARRAY<DOUBLE>"
_BOUNDARY_STATE_SCHEMA = (
    "book STRING, day BIGINT, before ARRAY<DOUBLE>, after ARRAY<DOUBLE>"
)


def build_daily_sequences(levels: DataFrame) -> DataFrame:
    """Collect sorted `minutes` per book and `day`; `excess` is the clipped log ratio to the median."""
    medians_df = pin(
        compute_exact_quantiles(levels, ["book"], "level", median=50).drop("n_rows")
    )
    level, median = (
        F.greatest(name, F.lit(_MIN_LEVEL)) for name in ("level", "median")
    )
    observation = F.struct(
        "minute", "level", clip(F.log(level / median), -0.5, 2.5).alias("excess")
    )
    return (
        lookup_join(levels, medians_df, ["book"])
        .groupBy("book", floor_to("minute", SECONDS_PER_DAY).alias("day"))
        .agg(F.sort_array(F.collect_list(observation)).alias("minutes"))
    )


class _SequenceBatch:
    """Flattened daily sequences, indexed by each minute's position in its run of consecutive minutes."""

    def __init__(self, days: pa.RecordBatch):
        self.rows = days["minutes"].flatten()
        self.day = days["minutes"].value_parent_indices().to_numpy()
        self.excess = self.rows.field("excess").to_numpy()
        self.minute = minute = self.rows.field("minute").to_numpy()
        bounds = np.searchsorted(self.day, np.arange(len(days) + 1))
        self.day_firsts = bounds[:-1]
        self.day_lasts = bounds[1:] - 1
        self.opens = np.append(
            True, (np.diff(minute) != SECONDS_PER_MINUTE) | (np.diff(self.day) != 0)
        )
        index = np.arange(len(minute))
        position = index - np.maximum.accumulate(np.where(self.opens, index, 0))
        self.by_place = np.split(
            np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))[:-1]
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _DAYS_PER_BATCH)
            for start in range(0, len(batch), _DAYS_PER_BATCH)
        )


@dataclass(frozen=True)
class RegimeModel:
    """Gaussian HMM with initial and transition probabilities and per-regime `excess` mean and variance."""

    initial: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    n_passes: int = 0

    @classmethod
    def prior(cls) -> "RegimeModel":
        """Return the initial parameters for training, which a regime without data retains."""
        transitions = np.full((3, 3), 0.1) + 0.7 * np.eye(3)
        return cls(
            np.array([0.7, 0.2, 0.1]),
            transitions,
            np.array([0.0, 0.4, 1.2]),
            np.array([0.02, 0.05, 0.3]),
        )

    @classmethod
    def fit(cls, sequences_df: DataFrame, tolerance: float = 1e-3) -> "RegimeModel":
        """Train on pinned daily sequences until log-likelihood per minute improves by less than `tolerance`."""
        model = cls.prior()
        prev_loglik = None
        loglik = -np.inf
        count_aggs = [
            F.coalesce(F.sum(F.col("counts")[i]), F.lit(0.0))
            for i in range(_N_SUFFICIENT_STATS)
        ]
        # Repartition by the join keys once to avoid shuffling the sequences in every iteration.
        with cached(sequences_df.repartition("book", "day")) as sequences_df:
            while prev_loglik is None or loglik - prev_loglik >= tolerance:
                counts_df = model._with_carried(sequences_df).mapInArrow(
                    model._expected_counts, "counts ARRAY<DOUBLE>"
                )
                total_loglik, start_counts, transition_counts, moments = np.split(
                    np.array(counts_df.agg(*count_aggs).first()), [1, 4, 13]
                )
                updated_model = cls._from_counts(
                    start_counts, transition_counts.reshape(3, 3), moments.reshape(3, 3)
                )
                model = replace(updated_model, n_passes=model.n_passes + 1)
                prev_loglik, loglik = loglik, total_loglik[0] / max(
                    moments[:3].sum(), 1
                )
        return model

    @classmethod
    def _from_counts(
        cls,
        start_counts: np.ndarray,
        transition_counts: np.ndarray,
        moments: np.ndarray,
    ) -> "RegimeModel":
        prior = cls.prior()
        start_counts = start_counts + prior.initial
        transition_counts = transition_counts + prior.transitions
        weight, total, sum_squares = moments + [
            np.ones(3),
            prior.means,
            prior.means**2 + prior.variances,
        ]
        means = total / weight
        order = np.argsort(means)
        parameters = (
            (start_counts / start_counts.sum())[order],
            (transition_counts / transition_counts.sum(axis=1, keepdims=True))[
                np.ix_(order, order)
            ],
            means[order],
            np.maximum(sum_squares / weight - means**2, _MIN_VARIANCE)[order],
        )
        # Round so that refits are reproducible despite Spark's nondeterministic summation order.
        return cls(*(values.round(8) for values in parameters))

    def _densities(self, sequences: _SequenceBatch) -> np.ndarray:
        # Clip low values so the stressed regime's high variance does not attract unusually tight spreads.
        excess = np.maximum(
            sequences.excess, self.means[0] - 2 * np.sqrt(self.variances[0])
        )
        squared_z = (excess[:, None] - self.means) ** 2 / self.variances
        return np.exp(-squared_z / 2) / np.sqrt(2 * np.pi * self.variances) + 1e-100

    def _transfers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield transfer matrices of each day's first and last run: scaled likelihood by start and end regime."""
        for days in _split_batches(batches):
            sequences = _SequenceBatch(days)
            density = self._densities(sequences)
            run_ids = np.cumsum(sequences.opens) - 1
            matrices = density[sequences.opens][:, None] * np.eye(3)
            for rows in sequences.by_place[1:]:
                product = (
                    matrices[run_ids[rows]] @ self.transitions * density[rows, None]
                )
                matrices[run_ids[rows]] = product / product.sum(
                    axis=(1, 2), keepdims=True
                )
            first_runs = run_ids[sequences.day_firsts]
            last_runs = run_ids[sequences.day_lasts]
            bound_cols = {
                "first": sequences.minute[sequences.day_firsts],
                "last": sequences.minute[sequences.day_lasts],
            }
            matrix_cols = {
                "head": list(matrices[first_runs].reshape(-1, 9)),
                "tail": list(matrices[last_runs].reshape(-1, 9)),
            }
            keys = {"book": days["book"], "day": days["day"]}
            yield pa.record_batch(
                keys | bound_cols | {"n_runs": last_runs - first_runs + 1} | matrix_cols
            )

    def _carry(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each day's boundary state: `before`, the forward probabilities of the preceding minute
        (zero if it is missing), and `after`, the backward probabilities of the day's last minute.
        """
        for books in filter(len, batches):
            book_indices, days = (
                books["days"].value_parent_indices().to_numpy(),
                books["days"].flatten(),
            )
            first, last, n_runs = (
                days.field(name).to_numpy() for name in ("first", "last", "n_runs")
            )
            head, tail = (
                days.field(name).flatten().to_numpy().reshape(-1, 3, 3)
                for name in ("head", "tail")
            )
            contiguous_days = 1 + np.flatnonzero(
                (first[1:] == last[:-1] + SECONDS_PER_MINUTE)
                & (np.diff(book_indices) == 0)
            )
            before = np.zeros((len(days), 3))
            after = np.ones((len(days), 3))
            for day in contiguous_days:
                continues_chain = n_runs[day - 1] == 1 and before[day - 1].any()
                forward = (
                    before[day - 1] @ self.transitions
                    if continues_chain
                    else self.initial
                ) @ tail[day - 1]
                before[day] = forward / forward.sum()
            for day in contiguous_days[::-1]:
                backward = (
                    self.transitions
                    @ head[day]
                    @ (after[day] if n_runs[day] == 1 else np.ones(3))
                )
                after[day - 1] = backward / backward.sum()
            keys = {"book": books["book"].take(book_indices), "day": days.field("day")}
            yield pa.record_batch(keys | {"before": list(before), "after": list(after)})

    def _with_carried(self, sequences_df: DataFrame) -> DataFrame:
        transfers_df = sequences_df.mapInArrow(self._transfers, _TRANSFER_SCHEMA)
        sorted_days = F.sort_array(F.collect_list(F.struct(*transfers_df.columns[1:])))
        by_book_df = transfers_df.groupBy("book").agg(sorted_days.alias("days"))
        return sequences_df.join(
            by_book_df.mapInArrow(self._carry, _BOUNDARY_STATE_SCHEMA), ["book", "day"]
        )

    def _smooth(
        self, sequences: _SequenceBatch, days: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Run forward-backward; return posteriors, expected start and transition counts, and log-likelihood."""
        before, after = (
            days[name].flatten().to_numpy().reshape(-1, 3)
            for name in ("before", "after")
        )
        density = self._densities(sequences)
        prev_forward = np.zeros_like(density)
        backward = np.ones_like(density)
        prev_forward[sequences.day_firsts], backward[sequences.day_lasts] = (
            before,
            after,
        )
        forward = np.empty_like(density)
        scale = np.empty(len(density))
        for position, rows in enumerate(sequences.by_place):
            if position:
                prev_forward[rows] = forward[rows - 1]
            is_start = ~prev_forward[rows].any(axis=1, keepdims=True)
            joint = density[rows] * np.where(
                is_start, self.initial, prev_forward[rows] @ self.transitions
            )
            scale[rows] = joint.sum(axis=1)
            forward[rows] = joint / scale[rows, None]
        for rows in reversed(sequences.by_place[1:]):
            backward[rows - 1] = (
                density[rows] * backward[rows] / scale[rows, None]
            ) @ self.transitions.T
        backward /= (forward * backward).sum(axis=1, keepdims=True)
        posteriors = forward * backward
        transition_counts = self.transitions * (
            prev_forward.T @ (density * backward / scale[:, None])
        )
        return (
            posteriors,
            posteriors[~prev_forward.any(axis=1)].sum(axis=0),
            transition_counts,
            np.log(scale).sum(),
        )

    def _expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for days in _split_batches(batches):
            sequences = _SequenceBatch(days)
            posteriors, start_counts, transition_counts, loglik = self._smooth(
                sequences, days
            )
            moments = np.vander(sequences.excess, 3, increasing=True).T @ posteriors
            yield pa.record_batch(
                {
                    "counts": [
                        np.concatenate(
                            [
                                [loglik],
                                start_counts,
                                transition_counts.ravel(),
                                moments.ravel(),
                            ]
                        )
                    ]
                }
            )

    def _labels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for days in _split_batches(batches):
            sequences = _SequenceBatch(days)
            posteriors = self._smooth(sequences, days)[0]
            next_probs = posteriors @ self.transitions
            yield pa.record_batch(
                {
                    "book": days["book"].take(sequences.day),
                    "minute": sequences.rows.field("minute"),
                    "level": sequences.rows.field("level"),
                    "regime": np.array(REGIMES)[posteriors.argmax(axis=1)],
                    "probability": posteriors.max(axis=1).round(6),
                    **{
                        f"next_{name}": next_probs[:, state].round(6)
                        for state, name in enumerate(REGIMES)
                    },
                }
            )

    def label(self, sequences_df: DataFrame) -> DataFrame:
        """Return each minute's most likely `regime` after smoothing, with next-minute regime probabilities."""
        next_prob_cols = [f"next_{name}" for name in REGIMES]
        schema = "book STRING, minute BIGINT, level DOUBLE, regime STRING, probability DOUBLE, "
        schema += ", ".join(f"{name} DOUBLE" for name in next_prob_cols)
        labels_df = self._with_carried(sequences_df).mapInArrow(self._labels, schema)
        return labels_df.select(
            "book",
            second_to_timestamp("minute").alias("minute_start"),
            "level",
            "regime",
            "probability",
            *next_prob_cols,
        )
