"""Detect anomalous minutes by their Mahalanobis distance from each book's baseline.

The features of a minute are its mean spread, price move size and quote update rate. Covariance is
estimated per book, so a combination of individually common values can still be anomalous.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.times import SECONDS_PER_MINUTE, second_to_timestamp
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.trends import with_returns
from spreadlake.session import pin

# Standard deviation floor per feature, which keeps the covariance invertible for constant data.
MEASURES = {"mean_spread": 0.05, "move_bp": 0.1, "update_rate": 0.05}

# Chi-squared quantiles for three degrees of freedom, at 97.5% and 99.99%.
_INLIER_THRESHOLD = 9.35
ANOMALY_THRESHOLD = 21.11


def compute_minute_features(series: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute features per book and minute. Move size and rate need `min_returns` one-second returns."""
    has_enough_returns = F.count("moved") >= min_returns
    squared_return = F.col("log_return") * F.col("log_return")
    return (
        with_returns(series, SECONDS_PER_MINUTE)
        .groupBy("book", "block")
        .agg(
            F.avg("spread").alias("mean_spread"),
            F.when(has_enough_returns, 10_000 * F.sqrt(F.avg(squared_return))).alias(
                "move_bp"
            ),
            F.when(has_enough_returns, F.avg(F.col("moved").cast("double"))).alias(
                "update_rate"
            ),
        )
        .withColumnRenamed("block", "minute")
    )


def _features() -> list[Column]:
    return [
        F.asinh(F.col("mean_spread") * 100),
        F.log1p("move_bp"),
        F.col("update_rate"),
    ]


def _fit_book_profiles(features_df: DataFrame, min_minutes: int) -> DataFrame:
    features = _features()
    stddev_floors = list(MEASURES.values())
    covariances = (
        (
            F.covar_pop(features[i], features[j])
            + (stddev_floors[i] ** 2 if i == j else 0.0)
        ).alias(f"c{i}{j}")
        for i, j in combinations_with_replacement(range(len(features)), 2)
    )
    means = (F.avg(feature).alias(f"m{i}") for i, feature in enumerate(features))
    profiles_df = features_df.groupBy("book").agg(
        F.count("*").alias("n_minutes"), *means, *covariances
    )
    return pin(profiles_df.filter(F.col("n_minutes") >= min_minutes))


def _with_anomaly_score(features_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance as `score`, by regressing each feature on the earlier ones."""
    x, y, z = (feature - F.col(f"m{i}") for i, feature in enumerate(_features()))
    xx, xy, xz, yy, yz, zz = map(F.col, ("c00", "c01", "c02", "c11", "c12", "c22"))
    y_residual = y - x * xy / xx
    y_variance = yy - xy * xy / xx
    partial_cov = yz - xy * xz / xx
    z_residual = z - x * xz / xx - y_residual * partial_cov / y_variance
    z_variance = zz - xz * xz / xx - partial_cov * partial_cov / y_variance
    score = (
        x * x / xx
        + y_residual * y_residual / y_variance
        + z_residual * z_residual / z_variance
    )
    univariate_scores = [
        F.struct((value * value / variance).alias("size"), F.lit(name).alias("name"))
        for name, value, variance in zip(MEASURES, (x, y, z), (xx, yy, zz))
    ]
    return lookup_join(features_df, profiles_df, ["book"], "left").select(
        *features_df.columns,
        score.alias("score"),
        F.when(score.isNotNull(), F.greatest(*univariate_scores)["name"]).alias(
            "most_unusual"
        ),
    )


def score_minutes(
    features_df: DataFrame, min_minutes: int = 10, refits: int = 2
) -> DataFrame:
    """Score every minute; the score is null if the minute or its book has too little data.

    Outliers inflate the covariance used to detect them, so each refit uses only the inliers of the
    previous fit. Pin `features_df` first, as it is read several times.
    """
    complete_df = features_df.filter(F.isnotnull("move_bp"))
    profiles_df = _fit_book_profiles(complete_df, min_minutes)
    for _ in range(refits):
        inliers_df = _with_anomaly_score(complete_df, profiles_df).filter(
            F.col("score") <= _INLIER_THRESHOLD
        )
        profiles_df = _fit_book_profiles(inliers_df, min_minutes=1)
    return _with_anomaly_score(features_df, profiles_df).select(
        "book",
        second_to_timestamp("minute").alias("minute_start"),
        *MEASURES,
        F.round("score", 6).alias("score"),
        F.coalesce(F.col("score") > ANOMALY_THRESHOLD, F.lit(False)).alias(
            "is_anomaly"
        ),
        "most_unusual",
    )
