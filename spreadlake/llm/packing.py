"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

Pieces of equal length are interchangeable, so the packing is planned from a length histogram, whose
size depends on the sequence length rather than the corpus size. Spark then ranks the pieces by
descending length and looks up each rank's placement. The result matches a single sequential pass of
best-fit decreasing over the whole corpus, with no loss of efficiency at partition boundaries.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.llm.arrays import (
    sizes_to_bounds,
    list_array,
    parent_indices,
    concat_ranges,
    struct_array,
)
from spreadlake.llm.corpus import map_slices, settle, normalized_text
from spreadlake.llm.tokenizer import ENCODE_BYTES, broadcast_encoder

# `monotonically_increasing_id` stores the row number within a partition in the lower 33 bits.
_ROW_BITS = 33


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split only those longer than `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and
    `token_ids`. A null or empty text yields one piece containing only `end_id`.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            token_ids, bounds = encoder().encode(batch["text"], end_id)
            n_pieces = -(-np.diff(bounds) // max_tokens)
            doc_idx = parent_indices(n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_bounds = np.append(
                bounds[doc_idx] + piece_idx * max_tokens, len(token_ids)
            )
            yield {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx,
                "start": piece_idx * max_tokens,
                "length": np.diff(piece_bounds),
                "token_ids": list_array(token_ids, piece_bounds),
            }

    schema = "doc_id long, piece int, start long, length long, token_ids array<int>"
    return map_slices(
        documents.select("doc_id", normalized_text().alias("text")),
        chunk_batches,
        schema,
        ENCODE_BYTES,
    )


class CapacityTree:
    """A segment tree over remaining capacities; each node stores the largest open capacity in its subtree."""

    def __init__(self, max_capacity: int):
        self._n_leaves = 1 << max_capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)

    def set_open(self, capacity: int, is_open: bool) -> None:
        node = self._n_leaves + capacity
        self._largest[node] = capacity if is_open else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest open capacity that fits `length`, or None, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._n_leaves


class PlacementRun(NamedTuple):
    """A run of equal-length pieces assigned to consecutive sequences, with `per_sequence` pieces in each."""

    n_pieces: int
    length: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_packing(histogram: Mapping[int, int], max_tokens: int) -> list[PlacementRun]:
    """Plan a best-fit decreasing packing of `histogram[length]` pieces of each length, longest first.

    Identically filled sequences are tracked as one range, and each step fills a whole range. Only the
    last pieces of a given length can split a range, so there are at most three ranges per distinct length.
    """
    tree = CapacityTree(max_tokens)
    open_ranges = defaultdict(list)
    runs = []
    n_sequences = 0

    def add_open_range(sequences: range, capacity: int) -> None:
        if sequences and capacity:
            open_ranges[capacity].append(sequences)
            tree.set_open(capacity, True)

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            capacity = tree.tightest(length) or max_tokens
            per_sequence = min(capacity // length, n_remaining)
            n_needed = n_remaining // per_sequence
            if capacity == max_tokens:
                filled = range(n_sequences, n_sequences := n_sequences + n_needed)
            else:
                sequences = open_ranges[capacity].pop()
                tree.set_open(capacity, bool(open_ranges[capacity]))
                filled = sequences[:n_needed]
                add_open_range(sequences[n_needed:], capacity)
            runs.append(
                PlacementRun(
                    len(filled) * per_sequence,
                    length,
                    per_sequence,
                    filled[0],
                    max_tokens - capacity,
                )
            )
            add_open_range(filled, capacity - per_sequence * length)
            n_remaining -= runs[-1].n_pieces
    return runs


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence; offsets start at 0 and leave no gaps.

    Requires `doc_id`, `piece` and a `length` from 1 to `max_tokens`. Ties on length are ordered by `doc_id`
    and `piece`, which also spreads a skewed length across many tasks. Pieces that tie on all three columns,
    such as those from duplicate rows, fill the same set of positions in arbitrary order.
    """
    # Materialize first, or sampling the range partition bounds would tokenize the corpus a second time.
    pieces = settle(pieces.drop("sequence_id", "offset"))
    sort_cols = [F.desc("length"), F.col("doc_id"), F.col("piece")]
    ordered = pieces.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered = settle(
        ordered.withColumn("sequence_id", F.monotonically_increasing_id())
    )

    # Lengths descend across partitions, so this collects at most one row per length plus one per partition.
    length_counts = (
        numbered.groupBy(F.shiftright("sequence_id", _ROW_BITS), "length")
        .count()
        .collect()
    )
    histogram = Counter()
    partition_sizes = np.zeros(
        max((row[0] for row in length_counts), default=0) + 1, np.int64
    )
    for partition, length, count in length_counts:
        if not 0 < (length or 0) <= max_tokens:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {max_tokens}"
            )
        histogram[length] += count
        partition_sizes[partition] += count
    runs = np.array(plan_packing(histogram, max_tokens), np.int64).reshape(
        -1, len(PlacementRun._fields)
    )
    run_starts = sizes_to_bounds(runs[:, 0])
    partition_starts = sizes_to_bounds(partition_sizes)

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_placement(row_ids: pa.Array) -> pa.Array:
        partitions, row_numbers = np.divmod(row_ids.to_numpy(), 1 << _ROW_BITS)
        ranks = partition_starts[partitions] + row_numbers
        run_idx = np.searchsorted(run_starts, ranks, "right") - 1
        run = PlacementRun(*runs[run_idx].T)
        sequence, slot = np.divmod(ranks - run_starts[run_idx], run.per_sequence)
        return struct_array(
            sequence_id=run.first_sequence + sequence,
            offset=run.first_offset + slot * run.length,
        )

    placed = numbered.withColumn("sequence_id", lookup_placement("sequence_id"))
    return placed.withColumns(
        {
            "offset": F.col("sequence_id.offset"),
            "sequence_id": F.col("sequence_id.sequence_id"),
        }
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and the `doc_ids` and `offsets` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.flatten("pieces.token_ids").alias("token_ids"),
        )
    )
