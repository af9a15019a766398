"""Aggregate over arbitrary time ranges at a cost that does not grow with range length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import as_non_nullable
from spreadlake.functions.times import floor_to
from spreadlake.operators.timeline import Measures, build_merge_aggregates

FAN_OUT = 64
# Cell widths in seconds. The parent of the widest cell is longer than any timestamp range.
CELL_WIDTHS = tuple(FAN_OUT**level for level in range(8))


def _explode_widths(widths: Sequence[int]) -> Column:
    return F.explode(F.array(*(F.lit(width).cast("long") for width in widths)))


def _cell_start(second_col: str, width: Column) -> Column:
    return F.col(second_col) - F.pmod(F.col(second_col), width)


def _cells(points_df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    leaf_cells_df = points_df.select(
        *keys, F.lit(1).cast("long").alias("width"), "second", *measures
    )
    rollup_cells_df = (
        points_df.groupBy(*keys, floor_to("second", FAN_OUT).alias("second"))
        .agg(*build_merge_aggregates(measures))
        .withColumn("width", _explode_widths(CELL_WIDTHS[1:]))
        .groupBy(*keys, "width", _cell_start("second", F.col("width")).alias("second"))
        .agg(*build_merge_aggregates(measures))
    )
    return leaf_cells_df.unionByName(rollup_cells_df).withColumn(
        "parent", as_non_nullable(_cell_start("second", F.col("width") * FAN_OUT))
    )


def aggregate_ranges(
    ranges_df: DataFrame, points_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Add to each range the `measures` of its key's points from second `first` to `last`, inclusive.

    Points must be unique per key and `second`, and ranges must be distinct rows. Measures are null
    when no points match. Points are pre-aggregated into a segment tree of increasingly wide cells.
    Each range decomposes into the cells it fully contains without containing their parent. The
    parent of any such cell includes one of the range's endpoints.
    """
    first = F.col("first")
    last = F.col("last")
    width = F.col("width")
    parent_width = width * FAN_OUT
    endpoint_parents = F.array(
        _cell_start("first", parent_width), _cell_start("last", parent_width)
    )
    probes_df = (
        ranges_df.withColumn("width", _explode_widths(CELL_WIDTHS))
        .filter((width == 1) | (width <= last - first + 1))
        .withColumn("parent", F.explode(F.array_distinct(endpoint_parents)))
    )
    parent_in_range = (F.col("parent") >= first) & (
        F.col("parent") + parent_width - 1 <= last
    )
    cell_in_range = (F.col("second") >= first) & (F.col("second") + width - 1 <= last)
    include_cell = cell_in_range & ~parent_in_range
    return (
        probes_df.join(
            _cells(points_df, keys, measures), [*keys, "width", "parent"], "left"
        )
        .withColumns({name: F.when(include_cell, F.col(name)) for name in measures})
        .groupBy(*ranges_df.columns)
        .agg(*build_merge_aggregates(measures))
    )
