"""K-nearest-neighbour search for earlier alert episodes with a similar initial shape.

The search is exact but avoids a cross join. A k-d tree built from a bounded sample partitions the
shape vectors into cells of similar size, and oversized cells are split further by hash. An
episode's neighbours within its own cell set its search radius. The earliest episodes of a cell lack
such neighbours, so their radius comes from the earliest episodes of the surrounding cells. Each
episode then probes only the cells that intersect its radius and contain an earlier episode.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.functions.times import second_to_timestamp
from spreadlake.operators.alerts import EPISODE_GAP_S, filter_above_threshold
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.timeline import sessionize
from spreadlake.session import pin

CELL_ROWS = 1_024
# Cap the depth because the tree is shipped to every task; cells far larger than `cell_rows` are split.
_MAX_DEPTH = 14
_OVERSIZE_FACTOR = 4
_LEVELS_PER_STEP = 4
_NEIGHBOUR_SCHEMA = "book STRING, second BIGINT, other_book STRING, other_second BIGINT, distance DOUBLE"
_SAMPLES_PER_CELL = 16
_DISTANCES_PER_BATCH = 2_000_000


def compute_episode_shapes(
    series_df: DataFrame, thresholds: DataFrame, n_slices: int = 6, slice_s: int = 10
) -> DataFrame:
    """Return each episode's start `second` and `shape`, the peak spread-to-threshold ratio per time slice.

    Books without a positive threshold and episodes with an empty slice are excluded.
    """
    quotes_df = series_df.select("book", "second", "spread")
    alerts_df = filter_above_threshold(
        quotes_df, thresholds.where(F.col("threshold") > 0)
    )
    offset = F.col("offset")
    peaks = (
        F.max(
            F.when(
                offset.between(start, start + slice_s - 1),
                F.col("spread") / F.col("threshold"),
            )
        )
        for start in range(0, n_slices * slice_s, slice_s)
    )
    return (
        sessionize(alerts_df, EPISODE_GAP_S, {"threshold": F.max})
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(n_slices * slice_s - 1)))
        )
        .withColumn("second", F.col("first") + offset)
        .join(quotes_df, ["book", "second"])
        .groupBy("book", F.col("first").alias("second"))
        .agg(F.array(*peaks).alias("shape"))
        .where(F.forall("shape", lambda peak: peak.isNotNull()))
    )


@dataclass(frozen=True)
class _Tree:
    """Array-backed k-d tree in which node `i` has children `2i` and `2i + 1`.

    The last axis is time, which is used to split identical shapes.
    """

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int) -> "_Tree":
        tree = cls(np.full(2**depth, -1), np.full(2**depth, np.inf))
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if node >= 2 ** depth or not len(points):
                continue
            q1, median, q3 = np.quantile(
                points, [0.25, 0.5, 0.75], axis=0, method="lower"
            )
            is_balanced = (points > median).mean(axis=0) >= 0.25
            iqr = np.where(is_balanced, q3 - q1, 0)[:-1]
            axis = tree.axes[node] = iqr.argmax() if iqr.max() > 0 else -1
            tree.cuts[node] = median[axis]
            right_mask = points[:, axis] > median[axis]
            stack += [
                (2 * node, points[~right_mask]),
                (2 * node + 1, points[right_mask]),
            ]
        return tree

    def earliest_below(self, earliest_by_cell: list[tuple[int, int]]) -> np.ndarray:
        """Return the earliest second in each node's subtree, given the earliest second of each cell."""
        earliest = np.full(2 * len(self.cuts), np.inf)
        for cell, second in earliest_by_cell:
            earliest[cell] = second
        for node in range(len(self.cuts) - 1, 0, -1):
            earliest[node] = min(earliest[2 * node], earliest[2 * node + 1])
        return earliest

    def cells(
        self, points: np.ndarray, radius: np.ndarray, earliest: np.ndarray
    ) -> list[np.ndarray]:
        """Return each point's own cell and the cells that may contain earlier points within `radius`."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=np.int64)
        offsets = np.zeros_like(points)
        while node[0] < len(self.cuts):
            axis = self.axes[node]
            split_diff = points[point_idx, axis] - self.cuts[node]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(node)), axis] = np.where(
                axis >= 0, split_diff, np.where(split_diff > 0, 0, np.inf)
            )
            near_child = 2 * node + (split_diff > 0)
            has_earlier = earliest[near_child ^ 1] < np.floor(points[point_idx, -1])
            visit_far = has_earlier & (
                np.linalg.norm(far_offsets, axis=1) < radius[point_idx]
            )
            point_idx = np.append(point_idx, point_idx[visit_far])
            node = np.append(near_child, near_child[visit_far] ^ 1)
            offsets = np.vstack([offsets, far_offsets[visit_far]])
        return np.split(
            node[np.argsort(point_idx, kind="stable")],
            np.cumsum(np.bincount(point_idx))[:-1],
        )


def _search_knn(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of each query's `k` nearest earlier candidates.

    Slots for which there is no earlier candidate have an infinite distance.
    """
    query_vectors, candidate_vectors = (
        np.stack(pdf["point"])[:, :-1] for pdf in (queries, candidates)
    )
    k = min(k, len(candidates))
    batch_size = max(_DISTANCES_PER_BATCH // len(candidates), 1)
    indices, distances = [], []
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(query_vectors), batch_size)
    ):
        sq_distances = sum(
            (query_vectors[batch, axis, None] - candidate_vectors[:, axis]) ** 2
            for axis in range(query_vectors.shape[1])
        )
        sq_distances[
            queries["second"].to_numpy()[batch, None] <= candidates["second"].to_numpy()
        ] = np.inf
        indices.append(np.argpartition(sq_distances, k - 1, axis=1)[:, :k])
        distances.append(np.sqrt(np.take_along_axis(sq_distances, indices[-1], axis=1)))
    return np.vstack(indices), np.vstack(distances)


def _find_group_neighbours(
    queries_df: DataFrame, candidates_df: DataFrame, group_keys: list[str], k: int
) -> DataFrame:
    """Return each query's `k` nearest earlier candidates with the same `group_keys`."""

    def search_group(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        candidates = candidates.sort_values(["second", "book"])
        indices, distances = _search_knn(queries, candidates, k)
        query_idx, neighbour_idx = np.nonzero(np.isfinite(distances))
        neighbours = candidates.iloc[indices[query_idx, neighbour_idx]]
        return queries.iloc[query_idx][["book", "second"]].assign(
            other_book=neighbours["book"].to_numpy(),
            other_second=neighbours["second"].to_numpy(),
            distance=distances[query_idx, neighbour_idx],
        )

    columns = [*group_keys, "book", "second", "point"]
    left, right = (
        df.select(columns).toDF(*columns).groupBy(*group_keys)
        for df in (queries_df, candidates_df)
    )
    return left.cogroup(right).applyInPandas(search_group, _NEIGHBOUR_SCHEMA)


def _keep_top_k(neighbours_df: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("book", "second").orderBy(
        "distance", "other_second", "other_book"
    )
    ranked_df = (
        neighbours_df.repartition("book", "second")
        .distinct()
        .withColumn("place", F.row_number().over(distance_window))
    )
    return ranked_df.where(F.col("place") <= k)


class EpisodeIndex:
    """Spatial index of episodes.

    `homes` assigns each episode to a k-d tree `cell` and a hash bucket (`part`) within that cell.
    `nearby` holds each episode's initial candidates for its nearest earlier neighbours.
    """

    def __init__(self, shapes_df: DataFrame, k: int, cell_rows: int):
        row_hash = F.xxhash64("book", "second")
        # Add sub-second jitter so that episodes starting in the same second can still be split.
        jittered_time = F.col("second") + F.pmod(row_hash, F.lit(2**20)) / 2**20
        points_df = pin(
            shapes_df.select(
                "book", "second", F.array_append("shape", jittered_time).alias("point")
            )
        )
        depth = min(
            math.ceil(math.log2(max(points_df.count() / cell_rows, 1))), _MAX_DEPTH
        )
        sample = (
            points_df.orderBy(row_hash)
            .limit(_SAMPLES_PER_CELL << depth)
            .select("point")
            .collect()
        )
        self._k = k
        self._tree = _Tree.grow(np.array([row.point for row in sample]), depth)

        assigned_df = pin(points_df.withColumn("cell", self._cells([], F.lit(0.0))[0]))
        n_parts = F.ceil(F.count("*") / (_OVERSIZE_FACTOR * cell_rows))
        cell_stats_df = pin(
            assigned_df.groupBy("cell").agg(
                F.min("second").alias("earliest"), n_parts.alias("n_parts")
            )
        )
        self._earliest = cell_stats_df.select("cell", "earliest").collect()
        self._parts = cell_stats_df.drop("earliest")
        self.homes = lookup_join(assigned_df, self._parts, ["cell"]).withColumn(
            "part", F.pmod(F.hash(row_hash), "n_parts")
        )

        # Episodes with fewer than k earlier ones in their group are searched again at a coarser tree level.
        level_df = self.homes
        neighbour_dfs = [
            _find_group_neighbours(self.homes, self.homes, ["cell", "part"], k)
        ]
        for _ in range(0, depth + 1, _LEVELS_PER_STEP):
            rank = F.rank().over(Window.partitionBy("cell", "part").orderBy("second"))
            level_df = level_df.withColumn("rank", rank).where(F.col("rank") <= k)
            level_df = level_df.withColumns(
                {"cell": F.shiftright("cell", _LEVELS_PER_STEP), "part": F.lit(0)}
            )
            neighbour_dfs.append(
                _find_group_neighbours(level_df, level_df, ["cell", "part"], k)
            )
        self.nearby = pin(_keep_top_k(reduce(DataFrame.union, neighbour_dfs), k))

    def _cells(self, earliest_by_cell: list[tuple[int, int]], radius: Column) -> Column:
        tree = self._tree
        earliest = tree.earliest_below(earliest_by_cell)

        @F.pandas_udf("ARRAY<BIGINT>")
        def find_cells(points: pd.Series, radii: pd.Series) -> pd.Series:
            return pd.Series(tree.cells(np.stack(points), radii.to_numpy(), earliest))

        return find_cells("point", radius)

    def visits(self, slack: float = 0.0) -> DataFrame:
        """Replicate each episode to every other bucket that may contain a closer neighbour.

        The search radius is the current k-th neighbour distance divided by `1 + slack`. An episode
        with fewer than k neighbours has already been compared with all earlier ones and is omitted.
        """
        radius_df = self.nearby.where(F.col("place") == self._k).select(
            "book", "second", "distance"
        )
        queries_df = self.homes.join(radius_df, ["book", "second"]).select(
            "book",
            "second",
            "point",
            F.struct("cell", "part").alias("home"),
            F.explode(
                self._cells(self._earliest, F.col("distance") / (1 + slack))
            ).alias("cell"),
        )
        part_ids = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        probes_df = lookup_join(queries_df, self._parts, ["cell"]).withColumn(
            "part", part_ids
        )
        return probes_df.where(F.struct("cell", "part") != F.col("home"))


def find_nearest_earlier_episodes(
    shapes_df: DataFrame, k: int = 3, cell_rows: int = CELL_ROWS, slack: float = 0.0
) -> DataFrame:
    """Return each episode's `k` nearest strictly earlier episodes by shape, across all books.

    A positive `slack` probes fewer cells; each distance is then at most `1 + slack` times the exact one.
    """
    index = EpisodeIndex(shapes_df, k, cell_rows)
    probed_neighbours_df = _find_group_neighbours(
        index.visits(slack), index.homes, ["cell", "part"], k
    )
    return _keep_top_k(
        index.nearby.drop("place").union(probed_neighbours_df), k
    ).select(
        "book",
        second_to_timestamp("second").alias("first_ts"),
        "place",
        "other_book",
        second_to_timestamp("other_second").alias("other_ts"),
        "distance",
    )
