"""Forecast each book's median spread one minute ahead.

The forecast is the previous level plus a learned adjustment towards the closing spread, the lower
quartile and the trailing hourly median. Features are relative to the previous level, so one model
covers all books, including unseen ones. Median regression is used to minimize the absolute error.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.numbers import is_finite
from spreadlake.functions.times import second_to_timestamp
from spreadlake.models.history import clip, weighted_sum

BASELINE_FEATURES = ("closing", "low_quartile", "usual")
_MIN_SCALE = 0.01
_MIN_ERROR = 0.02


def _scale() -> Column:
    return F.greatest(F.abs("level"), F.lit(_MIN_SCALE))


def _relative_to_level(name: str) -> Column:
    return clip((F.col(name) - F.col("level")) / _scale(), -3.0, 3.0)


@dataclass(frozen=True)
class SpreadForecaster:
    """Median regression weights for the level's move towards each of the `BASELINE_FEATURES`."""

    weights: tuple[float, ...]
    n_passes: int = 0

    @classmethod
    def fit(cls, examples: DataFrame, tolerance: float = 1e-3) -> "SpreadForecaster":
        """Fit by iteratively reweighted least squares, until no weight changes by more than `tolerance`.

        Each iteration runs one small aggregation. The loss is convex and decreases monotonically.
        """
        train_df = examples.select(
            *(
                _relative_to_level(name).alias(name)
                for name in (*BASELINE_FEATURES, "next_level")
            )
        )
        *features, target = columns = [F.col(name) for name in train_df.columns]
        pairs = list(combinations_with_replacement(range(len(columns)), 2))
        gram_aggs = [
            F.sum(F.col("emphasis") * columns[i] * columns[j]) for i, j in pairs
        ]
        weights = np.zeros(len(features))
        max_delta = np.inf
        n_passes = 0
        while max_delta > tolerance:
            abs_error = F.greatest(
                F.abs(target - weighted_sum(weights, features)), F.lit(_MIN_ERROR)
            )
            gram = np.zeros((len(columns), len(columns)))
            for (i, j), total in zip(
                pairs,
                train_df.withColumn("emphasis", 1 / abs_error).agg(*gram_aggs).first(),
            ):
                gram[i, j] = gram[j, i] = total or 0.0
            regularized_gram = gram[:-1, :-1] + np.eye(len(features))
            # Round so that refits are reproducible despite Spark's nondeterministic summation order.
            new_weights = np.linalg.solve(regularized_gram, gram[:-1, -1]).round(6)
            weights, max_delta, n_passes = (
                new_weights,
                np.abs(new_weights - weights).max(),
                n_passes + 1,
            )
        return cls(tuple(weights.tolist()), n_passes)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the `forecast`, `actual` and `previous` level for each example."""
        level = F.col("level")
        forecast = level + _scale() * weighted_sum(
            self.weights, [_relative_to_level(name) for name in BASELINE_FEATURES]
        )
        return examples.select(
            "book",
            second_to_timestamp("minute").alias("minute_start"),
            F.col("next_level").alias("actual"),
            level.alias("previous"),
            F.when(is_finite(forecast), forecast).otherwise(level).alias("forecast"),
        )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the `forecast` and of the naive `previous` baseline."""
    mae_aggs = (
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name)
        for name in ("forecast", "previous")
    )
    return forecasts.agg(*mae_aggs).first().asDict()
