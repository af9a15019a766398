"""Logistic regression for the probability that a book alerts in the next minute."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.times import second_to_timestamp
from spreadlake.models.history import clip, weighted_sum
from spreadlake.operators.alerts import with_threshold

# Features are normalized by the book's threshold, so one model covers all books.
FEATURE_COLUMNS = ("highest", "closing", "usual")
# Training normally converges well before this limit; the model's `converged` flag reports if not.
MAX_ITERATIONS = 1_000


def with_alert_label(examples: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the `alerted` label, keeping only examples of books with a positive threshold."""
    return with_threshold(
        examples, thresholds.filter(F.col("threshold") > 0)
    ).withColumn("alerted", F.col("next_highest") > F.col("threshold"))


def _features() -> list[Column]:
    return [
        F.log(clip(F.col(name) / F.col("threshold"), 0.05, 4.0))
        for name in FEATURE_COLUMNS
    ]


@dataclass(frozen=True)
class AlertRiskModel:
    """Linear model of alert log odds. The defaults rank by the last minute's peak-to-threshold ratio."""

    weights: tuple[float, ...] = (1.0, 0.0, 0.0)
    intercept: float = 0.0
    converged: bool = True

    @classmethod
    def fit(cls, examples: DataFrame) -> "AlertRiskModel":
        """Fit the model, falling back to the defaults unless both classes are present."""
        if examples.select("alerted").distinct().count() < 2:
            return cls()
        train_df = examples.select(
            array_to_vector(F.array(*_features())).alias("features"),
            F.col("alerted").cast("double").alias("label"),
        )
        lr_model = LogisticRegression(
            regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-8
        ).fit(train_df)
        # Round so that refits are reproducible despite Spark's nondeterministic summation order.
        weights = tuple(lr_model.coefficients.toArray().round(4).tolist())
        return cls(
            weights,
            round(lr_model.intercept, 4),
            lr_model.summary.totalIterations < MAX_ITERATIONS,
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return the predicted `probability` and the `alerted` label for each example."""
        log_odds = weighted_sum(self.weights, _features()) + self.intercept
        return examples.select(
            "book",
            second_to_timestamp("minute").alias("minute_start"),
            "alerted",
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that an alerting minute outranks a non-alerting one."""
    scored_df = predictions.select(
        "probability", F.col("alerted").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored_df)
