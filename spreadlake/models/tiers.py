"""Cluster books into liquidity tiers with k-means on their median and 95th-percentile spread.

A single k-means run often ends in a poor local optimum, so many restarts run in parallel. Each
initialization step and Lloyd iteration is one aggregation over all points and all runs; only
centroids are collected to the driver.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.operators.ranks import compute_exact_quantiles
from spreadlake.session import pin

N_RESTARTS = 48

_FEATURE_COLUMNS = ("log_median", "log_p95")
_TOLERANCE = 1e-3

# Centroids of each active run, keyed by run ID.
CentroidsByRun = dict[int, list[list[float]]]


def _nearest_centroid(centroids: Column, n_centroids: int) -> Column:
    x, y = map(F.col, _FEATURE_COLUMNS)
    sq_distances = (
        (x - centroids[i][0]) ** 2 + (y - centroids[i][1]) ** 2
        for i in range(n_centroids)
    )
    candidates = (
        F.struct(sq_dist.alias("square"), F.lit(i).alias("tier"))
        for i, sq_dist in enumerate(sq_distances)
    )
    return F.array_min(F.array(*candidates))


def _assign_clusters_per_run(points: DataFrame, runs: CentroidsByRun) -> DataFrame:
    """Return one row per point and `run`, with the nearest centroid (`tier`) and squared distance (`square`)."""
    runs_json = F.lit(
        json.dumps(
            [{"run": run, "centres": centroids} for run, centroids in runs.items()]
        )
    )
    exploded_runs = F.inline(
        F.from_json(runs_json, "ARRAY<STRUCT<run: INT, centres: ARRAY<ARRAY<DOUBLE>>>>")
    )
    n_centroids = len(next(iter(runs.values())))
    nearest = (
        _nearest_centroid(F.col("centres"), n_centroids)
        if n_centroids
        else F.struct(F.lit(1.0).alias("square"))
    )
    return (
        points.select("*", exploded_runs)
        .withColumn("nearest", nearest)
        .select(*points.columns, "run", "nearest.*")
    )


def _init_centroids(points: DataFrame, n_tiers: int, seed: int) -> CentroidsByRun:
    """Initialize with k-means++, sampling by squared distance via the minimum of exponential keys."""
    runs: CentroidsByRun = {run: [] for run in range(N_RESTARTS)}
    for step in range(n_tiers):
        uniform = (
            F.pmod(
                F.xxhash64(*_FEATURE_COLUMNS, "run", F.lit(seed), F.lit(step)),
                F.lit(2**52),
            )
            + 0.5
        ) / 2**52
        sample_key = F.try_divide(-F.log(uniform), F.col("n_books") * F.col("square"))
        candidates_df = _assign_clusters_per_run(points, runs).filter(
            F.col("square") > 0
        )
        for run, centroid in (
            candidates_df.groupBy("run")
            .agg(F.min_by(F.array(*_FEATURE_COLUMNS), sample_key))
            .collect()
        ):
            runs[run].append(centroid)
    return runs


def _fit_centroids(points: DataFrame, runs: CentroidsByRun) -> list[list[float]]:
    """Run Lloyd's algorithm until no run improves; return the best centroids, sorted by cluster mean."""
    weight, n_tiers = F.col("n_books"), len(runs[0])
    # Round so that refits are reproducible despite Spark's nondeterministic summation order.
    mean = F.array(
        *(
            F.round(F.sum(weight * F.col(name)) / F.sum(weight), 10)
            for name in _FEATURE_COLUMNS
        )
    )
    aggs = [
        mean.alias("mean"),
        F.round(F.sum(weight * F.col("square")), 9).alias("cost"),
    ]
    costs = dict.fromkeys(runs, math.inf)
    best = (math.inf, [])
    while runs:
        cluster_stats = sorted(
            _assign_clusters_per_run(points, runs)
            .groupBy("run", "tier")
            .agg(*aggs)
            .collect()
        )
        active_runs = {}
        for run, centroids in runs.items():
            clusters = [row for row in cluster_stats if row.run == run]
            if len(clusters) == n_tiers:
                prev_cost, costs[run] = costs[run], sum(
                    cluster.cost for cluster in clusters
                )
                sorted_centroids = [
                    centroids[cluster.tier]
                    for cluster in sorted(clusters, key=lambda row: row.mean)
                ]
                best = min(best, (costs[run], sorted_centroids))
                if 0 < costs[run] < prev_cost * (1 - _TOLERANCE):
                    active_runs[run] = [cluster.mean for cluster in clusters]
        runs = active_runs
    return best[1]


def assign_tiers(points: DataFrame, n_tiers: int = 4, seed: int = 0) -> DataFrame:
    """Add the `tier` of each point, numbered from 0 in ascending order of mean `log_median`."""
    weighted_points = pin(
        points.groupBy(*_FEATURE_COLUMNS).agg(F.count("*").alias("n_books"))
    )
    runs = _init_centroids(weighted_points, n_tiers, seed)
    if not runs[0]:
        return points.withColumn("tier", F.lit(0))
    centroids = _fit_centroids(weighted_points, runs)
    return points.withColumn(
        "tier", _nearest_centroid(F.lit(centroids), len(centroids)).tier
    )


def compute_liquidity_tiers(
    observations: DataFrame, n_tiers: int = 4, min_rows: int = 60
) -> DataFrame:
    """Cluster the books by the logarithms of their median and 95th-percentile spread."""
    points = (
        compute_exact_quantiles(observations, ["book"], "spread", median=50, p95=95)
        .filter(F.col("n_rows") >= min_rows)
        .select(
            "book",
            *(
                F.log(F.greatest(name, F.lit(0.01))).alias(f"log_{name}")
                for name in ("median", "p95")
            ),
        )
    )
    return assign_tiers(pin(points), n_tiers)
