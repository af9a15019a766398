"""Repair chat logs so that user and assistant turns alternate after an optional system turn.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. The data may be heavily skewed
towards one conversation, so a conversation's texts are never collected in one place. They are sorted
and edited in blocks of turns, and the minimum-cost edit search uses only two characters per row: its
role and its fault code.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.llm.corpus import (
    arrow_schema,
    settle,
    normalized_text,
    with_arrow_columns,
)
from spreadlake.llm.turn_search import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    find_min_cost_repair,
)
from spreadlake.operators.lookup import with_group_aggregates

BLOCK_TURNS = 1024

_WHITESPACE = " \t\n\v\f\r"
# Matches one row's edits: any preceding insertions, its own edit and, for the last row, any trailing insertions.
_EDIT_STEP_PATTERN = "I*[DKR](?:I+$)?"
_PLAN_SCHEMA = "cost BIGINT, audit STRING, shares ARRAY<STRUCT<edits: STRING, n_before: BIGINT>>, n_turns BIGINT"


@dataclass(frozen=True)
class RepairResult:
    """A `report` with one row per conversation, and the repaired `turns`.

    The report counts missing turn numbers (`gaps`), rows whose first fault is `blank`, `duplicate` or
    `truncated`, and `illegal` role transitions. It also has the repair's `cost`, its edit script
    (`audit`, using the initials of Keep, Rerole, Delete and Insert), and the resulting `n_turns`.

    Each repaired turn has a `conv_id`, a 0-based `position`, `role`, `text`, the `edit` that produced
    it and its original `turn`, which is null for inserted turns.
    """

    report: DataFrame
    turns: DataFrame


def _assign_blocks(turns_df: DataFrame, block_turns: int) -> DataFrame:
    """Assign each row a non-null `block` key and a 1-based row number (`place`) within that block."""
    turn = F.col("turn").cast("long")
    block_number = F.call_function("div", turn, F.lit(block_turns))
    keyed_df = turns_df.select(
        F.struct("conv_id", block_number.alias("number")).alias("block"),
        turn.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        normalized_text().alias("text"),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    is_new_turn = F.isnotnull("turn") & ~turn.eqNullSafe(
        F.lag("turn").over(block_window)
    )
    return keyed_df.withColumns(
        {"place": F.row_number().over(block_window), "is_new_turn": is_new_turn}
    )


def _with_fault(block_turns_df: DataFrame) -> DataFrame:
    """Add each row's role `initial` and first matching `fault`, and drop its text."""
    initial = F.left("role", F.lit(1))
    last_char = F.col("ending")
    features_df = block_turns_df.select(
        "block",
        "turn",
        "is_new_turn",
        F.struct("block.number", "place").alias("spot"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1)).alias("ending"),
        F.struct(
            "block.conv_id", "role", F.unhex(F.sha2("text", 256)).alias("digest")
        ).alias("wording"),
    )
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("spot") != F.col("first_spot"), DUPLICATE)
        .when(~last_char.isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    return with_group_aggregates(
        settle(features_df), "wording", "block", first_spot=F.min("spot")
    ).withColumn("fault", fault)


def _summarize_conversations(faults_df: DataFrame) -> DataFrame:
    """Aggregate each conversation into its `gaps`, ordered `roles` and `faults`, and `blocks` with their `sizes`."""

    def collect_sorted(*fields: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*fields))).alias("parts")

    def concat_field(field: str) -> Column:
        return F.array_join(f"parts.{field}", "").alias(field)

    blocks_df = faults_df.groupBy("block").agg(
        F.min("turn").alias("first"),
        F.max("turn").alias("last"),
        F.count_if("is_new_turn").alias("n_distinct"),
        collect_sorted("spot", "initial", "fault"),
    )
    n_missing = (
        F.max("last").cast("decimal(20)") - F.min("first") + 1 - F.sum("n_distinct")
    )
    gaps = F.coalesce(n_missing, F.lit(0)).try_cast("long")
    return (
        blocks_df.select(
            "*",
            concat_field("initial"),
            concat_field("fault"),
            F.size("parts").alias("size"),
        )
        .groupBy("block.conv_id")
        .agg(gaps.alias("gaps"), collect_sorted("block", "size", "initial", "fault"))
        .select(
            "conv_id",
            "gaps",
            concat_field("initial").alias("roles"),
            concat_field("fault").alias("faults"),
            F.col("parts.block").alias("blocks"),
            F.col("parts.size").alias("sizes"),
        )
    )


def _plan_repair(
    costs: EditCosts, roles: str, faults: str, sizes: tuple[int, ...]
) -> tuple:
    """Find the minimum-cost repair and split it into each block's edits and starting output position."""
    cost, edit_script = find_min_cost_repair(roles, faults, costs)
    steps = re.finditer(_EDIT_STEP_PATTERN, edit_script)
    block_plans = []
    n_turns = 0
    for size in sizes:
        edits = "".join(step[0] for step in islice(steps, size))
        block_plans.append((edits, n_turns))
        n_turns += len(edits) - edits.count("D")
    return cost, edit_script, block_plans, n_turns


def _with_repair_plan(summaries_df: DataFrame, costs: EditCosts) -> DataFrame:
    def compute_plans(roles: pa.Array, faults: pa.Array, sizes: pa.Array) -> dict:
        # Cache the plans, since most conversations share one of a few role and fault patterns.
        cached_plan_repair = cache(partial(_plan_repair, costs))
        plans = map(
            cached_plan_repair,
            roles.to_pylist(),
            faults.to_pylist(),
            map(tuple, sizes.to_pylist()),
        )
        return dict(zip(("cost", "audit", "shares", "n_turns"), zip(*plans)))

    return with_arrow_columns(
        summaries_df,
        compute_plans,
        _PLAN_SCHEMA,
        F.col("roles"),
        F.col("faults"),
        F.col("sizes"),
    )


def _apply_repair_plans(block_turns_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Apply the planned edits to each block of turns."""
    block_plans_df = plans_df.select(
        "n_turns", F.inline(F.arrays_zip("blocks", "shares"))
    ).select(
        F.col("blocks").alias("block"),
        "n_turns",
        "shares.n_before",
        F.regexp_extract_all("shares.edits", F.lit(_EDIT_STEP_PATTERN), 0).alias(
            "steps"
        ),
    )
    edit = F.col("edit")
    output_window = Window.partitionBy("block").orderBy("place", "nth")
    # A repaired conversation ends with an assistant turn, so the distance from the end determines the role.
    expected_role = F.when(
        (F.col("n_turns") - F.col("position")) % 2 == 1, "assistant"
    ).otherwise("user")
    return (
        block_turns_df.join(block_plans_df.hint("merge"), "block")
        .select(
            "*",
            F.posexplode(F.split(F.element_at("steps", F.col("place")), "")).alias(
                "nth", "edit"
            ),
        )
        .drop("steps")
        .filter(edit != "D")
        .withColumn(
            "position", F.col("n_before") + F.row_number().over(output_window) - 1
        )
        .select(
            "block.conv_id",
            "position",
            F.when(edit == "K", F.col("role")).otherwise(expected_role).alias("role"),
            F.when(edit == "I", "").otherwise(F.col("text")).alias("text"),
            "edit",
            F.when(edit != "I", F.col("turn")).alias("turn"),
        )
    )


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = BLOCK_TURNS
) -> RepairResult:
    """Detect each conversation's faults and apply its minimum-cost repair, breaking ties by smallest `audit`.

    A row is blank if it contains only whitespace, a duplicate if an earlier row in its conversation has
    the same role and text, and truncated if it does not end in `.`, `!` or `?`. Roles are identified by
    their first letter; anything other than `s`, `u` or `a` is illegal in every position. A repair may
    delete all turns of a conversation.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as an
    empty string, rows with a null `conv_id` form one conversation, and a repeated row is a duplicate.
    Texts of any length are compared in full by SHA-256. `gaps` is null if it overflows 64 bits. Extra
    columns are ignored, and empty input produces empty output.
    """
    block_turns_df = _assign_blocks(turns_df, block_turns)
    plans_df = settle(
        _with_repair_plan(_summarize_conversations(_with_fault(block_turns_df)), costs)
    )

    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern)).cast("long")

    report_df = plans_df.select(
        "conv_id",
        "gaps",
        count_matches("faults", BLANK).alias("blank"),
        count_matches("faults", DUPLICATE).alias("duplicate"),
        count_matches("faults", TRUNCATED).alias("truncated"),
        count_matches("roles", "(?!su|ua|au).(?=.)").alias("illegal"),
        "cost",
        "audit",
        "n_turns",
    )
    return RepairResult(report_df, _apply_repair_plans(block_turns_df, plans_df))


def transcript_digests(turns_df: DataFrame) -> DataFrame:
    """Compute the `sha256` of each repaired conversation, serialised as `role:text` lines.

    SHA-256 cannot be computed by partial aggregation. Spark sorts the turns, spilling to disk if
    needed, and they are streamed through the hash without buffering the whole conversation.
    """
    lines_df = turns_df.select(
        "conv_id",
        "position",
        F.concat("role", F.lit(":"), "text").cast("binary").alias("line"),
    )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_digest_batch(hashers: list[tuple]) -> pa.RecordBatch:
            rows = [
                {"conv_id": conv_id, "sha256": hasher.hexdigest()}
                for conv_id, hasher in hashers
            ]
            return pa.RecordBatch.from_pylist(rows, batch_schema)

        hashers = []
        for batch in batches:
            for conv_id, position, line in zip(*batch.to_pydict().values()):
                if position == 0:
                    hashers.append((conv_id, hashlib.sha256(line)))
                else:
                    hashers[-1][1].update(b"\n" + line)
            yield to_digest_batch(hashers[:-1])
            del hashers[:-1]
        yield to_digest_batch(hashers)

    schema = (
        f"conv_id {turns_df.schema['conv_id'].dataType.simpleString()}, sha256 STRING"
    )
    batch_schema = arrow_schema(schema)
    return (
        lines_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(hash_partition, schema)
    )
