"""Ordered time-series operations that avoid shuffling a book's entire history into one task.

Rows are partitioned into time blocks, each holding at most one row per second, and most work is
done within a block. To link the blocks, only the first and last row of each are shuffled into a
per-book boundary partition, identified by a null `lane`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.functions.columns import as_non_nullable
from spreadlake.functions.times import SECONDS_PER_HOUR, floor_to

# Maps each column to the function that merges its partial aggregates, e.g. {"n_rows": F.sum, "peak": F.max}.
Measures = Mapping[str, Callable[[str], Column]]

BOOK_KEYS = ("book",)


def build_merge_aggregates(measures: Measures) -> list[Column]:
    """Build the aggregate expressions that merge each measure into a column of the same name."""
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def with_block_overlap(
    series_df: DataFrame,
    lookback_s: int,
    lookahead_s: int,
    block_s: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add `block`, replicating rows into the neighbouring blocks whose window frames need them.

    `own` is true for a row in its original block. A window partitioned by book and block then
    covers `lookback_s` seconds before and `lookahead_s` seconds after each such row.
    """
    second = F.col("second")
    blocks = F.sequence(
        floor_to(second - lookahead_s, block_s),
        floor_to(second + lookback_s, block_s),
        F.lit(block_s),
    )
    return series_df.withColumn("block", F.explode(blocks)).withColumn(
        "own", F.col("block") == floor_to(second, block_s)
    )


def with_next_row(
    df: DataFrame,
    columns: Sequence[str] = (),
    keys: Sequence[str] = BOOK_KEYS,
    ties: Sequence[str] = (),
    keep: Column | None = None,
    block_s: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add `next`, a struct of the following row's `second` and `columns`, regardless of the time gap.

    `next` is null for the last row of each key. `ties` lists tie-breaker columns for rows with the
    same second. `keep` filters the result and is pushed down so that most rows can be dropped
    before the blocks are linked.
    """
    row_struct = F.struct("second", *columns)
    block_window = Window.partitionBy(*keys, "block").orderBy("second", *ties)
    boundary_window = Window.partitionBy(*keys, "lane").orderBy("second", *ties)
    keep = F.lit(True) if keep is None else keep
    is_interior = (F.row_number().over(block_window) > 1) & F.isnotnull("next")
    return (
        df.withColumn("block", floor_to("second", block_s))
        .withColumn("next", F.lead(row_struct).over(block_window))
        .withColumn("lane", F.when(is_interior, F.col("block")))
        .filter(F.isnull("lane") | keep)
        .withColumn(
            "next", F.coalesce("next", F.lead(row_struct).over(boundary_window))
        )
        .filter(keep)
        .drop("block", "lane")
    )


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, block_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Join each left row to the latest right row of the same book at or before its `second`.

    Both inputs must have at most one row per book and second, and both are scanned twice. The match
    is added as `fact`, a struct of the right row's `second` and value columns, or null if there is none.
    """
    value_columns = [
        name for name in right_df.columns if name not in ("book", "second")
    ]
    timeline_df = (
        right_df.select(
            "book", "second", F.struct("second", *value_columns).alias("fact")
        )
        .unionByName(left_df.withColumn("probe", F.lit(True)), allowMissingColumns=True)
        .withColumn("block", as_non_nullable(floor_to("second", block_s)))
    )
    preceding_blocks_window = (
        Window.partitionBy("book")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        timeline_df.groupBy("book", "block")
        .agg(F.max("fact").alias("latest"), F.max("probe").alias("probed"))
        .withColumn(
            "inherited",
            F.last("latest", ignorenulls=True).over(preceding_blocks_window),
        )
        .filter("probed")
        .select("book", "block", "inherited")
    )
    running_window = (
        Window.partitionBy("book", "block")
        .orderBy("second", F.asc_nulls_first("probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_match = F.coalesce(
        F.last("fact", ignorenulls=True).over(running_window), "inherited"
    )
    return (
        timeline_df.join(carry_forward_df, ["book", "block"])
        .withColumn("fact", latest_match)
        .filter("probe")
        .select(*left_df.columns, "fact")
    )


def to_intervals(series_df: DataFrame) -> DataFrame:
    """Convert each row to an interval whose `first` and `last` both equal its `second`."""
    return series_df.withColumns(
        {"first": F.col("second"), "last": F.col("second")}
    ).drop("second")


def _merge_adjacent_intervals(
    intervals_df: DataFrame,
    partition_col: str,
    max_gap: int,
    measures: Measures,
    same: Sequence[str],
    can_merge: Callable[[Window], Column],
) -> DataFrame:
    window = Window.partitionBy("book", partition_col).orderBy("first", "last")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    extends_previous = (F.col("first") - previous_max_end <= max_gap) & can_merge(
        window
    )
    for name in same:
        extends_previous &= F.col(name) == F.lag(name).over(window)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        intervals_df.withColumn("opens", F.when(extends_previous, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(running_window))
        .groupBy("book", partition_col, "stretch", *same)
        .agg(*build_merge_aggregates({"first": F.min, "last": F.max, **measures}))
        .drop("stretch")
    )


def merge_intervals_within_blocks(
    intervals_df: DataFrame,
    max_gap: int,
    measures: Measures,
    same: Sequence[str] = (),
    block_size: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Merge intervals that overlap or are at most `max_gap` apart, within each book and block.

    Each interval spans `first` to `last` inside one block; `max_gap` and `block_size` use the same
    unit as those columns. Intervals that differ in any `same` column are not merged. The result can
    be merged again with additional intervals, in any order.
    """
    blocks_df = intervals_df.withColumn("block", floor_to("first", block_size))
    return _merge_adjacent_intervals(
        blocks_df, "block", max_gap, measures, same, lambda _: F.lit(True)
    )


def merge_intervals_across_blocks(
    block_intervals_df: DataFrame,
    max_gap: int,
    measures: Measures,
    same: Sequence[str] = (),
) -> DataFrame:
    """Merge intervals split by block boundaries and add `next_first`, the start of the next interval."""
    block_window = Window.partitionBy("book", "block").orderBy("first")
    is_interior = (F.row_number().over(block_window) > 1) & F.isnotnull("next_first")
    tagged_df = block_intervals_df.withColumn(
        "next_first", F.lead("first").over(block_window)
    ).withColumn("lane", F.when(is_interior, F.col("block")))
    merged_df = _merge_adjacent_intervals(
        tagged_df,
        "lane",
        max_gap,
        {**measures, "next_first": lambda name: F.max_by(name, "last")},
        same,
        lambda window: F.col("block") != F.lag("block").over(window),
    )
    boundary_window = Window.partitionBy("book", "lane").orderBy("first")
    return merged_df.withColumn(
        "next_first", F.coalesce("next_first", F.lead("first").over(boundary_window))
    ).drop("lane")


def sessionize(
    series_df: DataFrame,
    gap_s: int,
    measures: Measures,
    same: Sequence[str] = (),
    block_s: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Group each book's rows into sessions in which consecutive rows are at most `gap_s` seconds apart."""
    block_intervals_df = merge_intervals_within_blocks(
        to_intervals(series_df), gap_s, measures, same, block_s
    )
    return merge_intervals_across_blocks(block_intervals_df, gap_s, measures, same)
