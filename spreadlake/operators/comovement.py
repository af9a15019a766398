"""Correlation and lead-lag analysis of spreads across books."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.functions.times import SECONDS_PER_MINUTE, floor_to
from spreadlake.operators.graphs import symmetrize_edges, connected_components
from spreadlake.operators.lookup import lookup_join, with_group_aggregates
from spreadlake.session import pin

# Each task correlates two tiles of books; this size keeps its matrices at around 100 MB.
BOOKS_PER_TILE = 500
_MINUTES_PER_BLOCK = 240
_PAIRS_PER_BATCH = 4_096
_PAIR_SCHEMA = "left STRING, right STRING, n_minutes BIGINT, correlation DOUBLE"


def _compute_block_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the count, means, and sums of squared deviations and cross products for each pair of
    rows from `x` and `y`, over the minutes present in both. NaN marks a missing level.
    """
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    x_median, y_median = (
        np.nanmedian(matrix, axis=1, keepdims=True) for matrix in (x, y)
    )
    dx = np.where(has_x, x - x_median, 0)
    dy = np.where(has_y, y - y_median, 0)
    x_mask = has_x * 1.0
    y_mask = has_y * 1.0
    factors = [
        (x_mask, y_mask),
        (dx, y_mask),
        (x_mask, dy),
        (dx * dx, y_mask),
        (x_mask, dy * dy),
        (dx, dy),
    ]
    n, sx, sy, xx, yy, xy = (a @ b.T for a, b in factors)
    mx = sx / np.maximum(n, 1)
    my = sy / np.maximum(n, 1)
    moments = np.stack(
        [n, x_median + mx, y_median.T + my, xx - sx * mx, yy - sy * my, xy - sx * my]
    )

    # A level that is nearly constant over the common minutes causes catastrophic cancellation. Recompute
    # those pairs shifted by their first common value, so that a constant level has exactly zero variance.
    unstable_pairs = np.argwhere((moments[3] < 1e-4 * xx) | (moments[4] < 1e-4 * yy))
    for start in range(0, len(unstable_pairs), _PAIRS_PER_BATCH):
        rows, columns = unstable_pairs[start : start + _PAIRS_PER_BATCH].T
        common = has_x[rows] & has_y[columns]
        count = n[rows, columns]
        x0 = x[rows, common.argmax(axis=1)]
        y0 = y[columns, common.argmax(axis=1)]
        a, b = np.where(common, x[rows] - x0[:, None], 0), np.where(
            common, y[columns] - y0[:, None], 0
        )
        ma = a.sum(axis=1) / count
        mb = b.sum(axis=1) / count
        centred_sums = np.sum([a * a, b * b, a * b], axis=2) - count * np.array(
            [ma * ma, mb * mb, ma * mb]
        )
        moments[1:, rows, columns] = [x0 + ma, y0 + mb, *centred_sums]
    return moments


def _merge_moments(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Combine the moments of two time ranges using the parallel variance algorithm (Chan et al., 1979)."""
    n = old[0] + new[0]
    weight = new[0] / np.maximum(n, 1)
    dx, dy = new[1:3] - old[1:3]
    correction = old[0] * weight * np.stack([dx * dx, dy * dy, dx * dy])
    return np.stack(
        [
            n,
            old[1] + weight * dx,
            old[2] + weight * dy,
            *(old[3:] + new[3:] + correction),
        ]
    )


def _iter_packed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (tile pair, block, tile, code, book, levels) per row, with levels indexed by minute of the block."""
    for batch in batches:
        row_indices, (minute_offsets, values) = (
            batch["levels"].value_parent_indices(),
            batch["levels"].flatten().flatten(),
        )
        levels = np.full((len(batch), _MINUTES_PER_BLOCK), np.nan)
        levels[row_indices.to_numpy(), minute_offsets.to_numpy()] = values
        low, high, *other_columns = (
            batch[name].to_pylist()
            for name in ("low", "high", "block", "tile", "code", "book")
        )
        yield from zip(zip(low, high), *other_columns, levels)


def _correlate_tiles(
    size: int, min_minutes: int, at_least: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_pair, rows in groupby(_iter_packed_rows(batches), itemgetter(0)):
        moments, books = np.zeros((6, size, size)), np.empty((2, size), object)
        for _, block_rows in groupby(rows, itemgetter(1)):
            _, _, tile, code, book, levels = zip(*block_rows)
            code = np.array(code)
            book = np.array(book, object)
            levels = np.array(levels)
            left, right = (np.array(tile) == tile_id for tile_id in tile_pair)
            if left.any() and right.any():
                books[0, code[left]], books[1, code[right]] = book[left], book[right]
                cells = np.s_[:, code[left, None], code[right]]
                moments[cells] = _merge_moments(
                    moments[cells], _compute_block_moments(levels[left], levels[right])
                )
        n, _, _, xx, yy, xy = moments
        is_eligible = (n >= min_minutes) & (xx > 0) & (yy > 0)
        pairs = np.nonzero(
            np.triu(is_eligible, 1) if tile_pair[0] == tile_pair[1] else is_eligible
        )
        correlation = np.clip(xy[pairs] / np.sqrt(xx[pairs] * yy[pairs]), -1, 1)
        book_columns = {
            name: pa.array(books[side, pairs[side]], pa.string())
            for side, name in enumerate(["left", "right"])
        }
        result = pa.record_batch(
            book_columns
            | {"n_minutes": n[pairs].astype(np.int64), "correlation": correlation}
        )
        yield result.filter(correlation.round(9) >= at_least)


def compute_book_correlations(
    levels: DataFrame,
    at_least: float = 0.5,
    min_minutes: int = 10,
    books_per_tile: int = BOOKS_PER_TILE,
) -> DataFrame:
    """Return the pairs of books whose minute levels have a Pearson correlation of `at_least` or more.

    Every pair is evaluated over its common minutes, without a row-level self-join. Books with enough
    data and non-constant levels are hashed into tiles. Each task takes two tiles, streams their levels
    in time blocks, accumulates their moments with matrix products and emits only the pairs that meet
    the threshold. Tiling depends only on the books, so the shuffle grows linearly with the history.
    `levels` is read twice, so callers should `pin` it.
    """
    is_eligible = (F.count("*") >= min_minutes) & (F.min("level") < F.max("level"))
    books = pin(
        levels.groupBy("book")
        .agg(is_eligible.alias("varies"))
        .filter("varies")
        .select("book")
    )
    min_tiles_for_parallelism = math.sqrt(
        2 * levels.sparkSession.sparkContext.defaultParallelism
    )
    n_tiles = math.ceil(max(books.count() / books_per_tile, min_tiles_for_parallelism))
    tiled_books = books.withColumn("tile", F.pmod(F.xxhash64("book"), F.lit(n_tiles)))
    indexed_books = pin(
        tiled_books.withColumn(
            "code", F.row_number().over(Window.partitionBy("tile").orderBy("book")) - 1
        )
    )
    max_tile_size = (indexed_books.agg(F.max("code")).first()[0] or 0) + 1

    block = floor_to("minute", _MINUTES_PER_BLOCK * SECONDS_PER_MINUTE)
    level = F.struct(
        ((F.col("minute") - block) / SECONDS_PER_MINUTE).cast("int").alias("place"),
        "level",
    )
    packed_levels = levels.groupBy("book", block.alias("block")).agg(
        F.collect_list(level).alias("levels")
    )
    pairs = (
        lookup_join(packed_levels, indexed_books, ["book"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .repartition(n_tiles * (n_tiles + 1) // 2, "low", "high")
        .sortWithinPartitions("low", "high", "block")
        .mapInArrow(
            partial(_correlate_tiles, max_tile_size, min_minutes, at_least),
            _PAIR_SCHEMA,
        )
    )
    return pairs.select(
        F.least("left", "right").alias("book_a"),
        F.greatest("left", "right").alias("book_b"),
        "n_minutes",
        "correlation",
    )


def find_comoving_groups(levels: DataFrame, at_least: float = 0.8) -> DataFrame:
    """Group books into connected components of the correlation graph, each named after its first book by name."""
    edges = pin(
        compute_book_correlations(levels, at_least)
        .select("book_a", "book_b")
        .toDF("source", "target")
    )
    degrees = symmetrize_edges(edges).groupBy(F.col("source").alias("book")).count()
    members = pin(
        levels.select("book")
        .distinct()
        .join(connected_components(edges).toDF("book", "component"), "book", "left")
        .join(degrees, "book", "left")
        .select(
            "book",
            F.coalesce("component", "book").alias("group_name"),
            F.coalesce("count", F.lit(0)).alias("n_links"),
        )
    )
    members_with_size = with_group_aggregates(
        members, "group_name", "book", group_size=F.count("*")
    )
    return members_with_size.select("book", "group_name", "group_size", "n_links")


def compute_lead_lag(
    series: DataFrame,
    lags_s: Sequence[int] = (-30, -10, -5, -1, 0, 1, 5, 10, 30),
    min_pairs: int = 30,
) -> DataFrame:
    """Correlate each book's spread with the lead book's spread `lag_s` seconds earlier.

    The lead book is the one with the most rows. Its spreads for all lags are collected per second
    first, so the series is joined only once.
    """
    series = pin(series.select("book", "second", "spread"))
    top_book_row = (
        series.groupBy("book").count().orderBy(F.desc("count"), "book").first()
    )
    lead_book = F.lit(top_book_row and top_book_row.book).cast("string")
    lead_spreads = (
        series.filter(F.col("book") == lead_book)
        .withColumn("lag_s", F.explode(F.lit(list(lags_s))))
        .groupBy((F.col("second") + F.col("lag_s")).alias("second"))
        .agg(
            F.collect_list(F.struct("lag_s", F.col("spread").alias("lead"))).alias(
                "leads"
            )
        )
    )
    has_variance = (F.min("spread") < F.max("spread")) & (F.min("lead") < F.max("lead"))
    stddev_product = F.stddev_pop("spread") * F.stddev_pop("lead")
    return (
        series.join(lead_spreads, "second")
        .select("book", "spread", F.inline("leads"))
        .groupBy("book", "lag_s")
        .agg(
            lead_book.alias("lead_book"),
            F.count("*").alias("n_pairs"),
            F.when(
                has_variance,
                F.try_divide(F.covar_pop("spread", "lead"), stddev_product),
            ).alias("correlation"),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )
