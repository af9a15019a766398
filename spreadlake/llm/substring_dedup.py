"""Exact substring deduplication of a corpus using a distributed sparse suffix array.

A *window* is any `min_bytes` consecutive bytes of one text. Each window has one *anchor*, a position
chosen from its content alone (a minimizer), so identical windows have the same anchor and adjacent
windows usually share one. Sorting only the suffixes at anchors therefore finds every duplicate window:

1. Scan the texts for anchors. Drop suffixes with a unique prefix, since they cannot match.
2. Range-partition the remaining suffixes by their bytes using sampled splitters. Ties are broken by
   document, so a passage shared by a third of the corpus is spread over many buckets, avoiding skew.
3. Sort each bucket with multikey quicksort, both forward and backward from the anchors. Two windows
   are equal if they share a longest-common-prefix (LCP) interval in both sort orders.
4. A window whose interval touches a bucket boundary is *open*: it may have a match in another bucket.
   Suffixes with open windows are mirrored, repartitioned and sorted again, this time by the preceding
   bytes. The few windows that are open in both directions are compared directly.

Hashes are used only to filter out candidates. Every match is verified by comparing bytes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlake.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
    merge_spans,
    mix64,
    is_duplicated,
    uint64_windows,
    is_run_start,
    struct_array,
)
from spreadlake.llm.corpus import (
    ROW_KEY,
    arrow_schema,
    map_slices,
    record_batch,
    row_key,
    settle,
    with_arrow_columns,
)
from spreadlake.llm.suffix_sort import (
    common_prefix_lengths,
    key_matrix,
    multikey_quicksort,
)
from spreadlake.llm.words import extract_spans

MIN_BYTES = 200
BUCKET_SUFFIXES = 100_000

_SCAN_BYTES = 1 << 16
_COMBINE_BYTES = 4 << 20
_ANCHOR_SCHEMA = "row_id long, text_hash long, lead long, is_shared boolean, start int, anchor int, end int"
_FORWARD_SCHEMA = "row_id long, text_hash long, start int, end int, anchor int, ahead binary, behind binary"
_MIRRORED_SCHEMA = "row_id long, text_hash long, start int, end int, window binary"
_REMOVAL_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary"

# Sentinel anchor for a span that is already known to be a duplicate and needs no sorting.
_REPEATED = -1


def _lead_bytes(min_bytes: int) -> int:
    """Return the prefix length every window has from its anchor: about a third of it, in whole 8-byte keys."""
    return max(min_bytes // 24, 1) * 8


def _find_anchor_runs(
    byte_grams: np.ndarray, bounds: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the starts, anchors and ends of the runs of consecutive windows that share an anchor."""
    n_candidates = min_bytes - _lead_bytes(min_bytes) + 1
    n_windows = len(byte_grams) - min_bytes + 1
    in_one_text = np.ones(len(byte_grams), bool)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        in_one_text[max(start, end - min_bytes + 1) : end] = False
    runs = [np.zeros((3, 0), np.int64)]
    for chunk_start in range(0, n_windows, _SCAN_BYTES):
        chunk_end = min(chunk_start + _SCAN_BYTES, n_windows)
        minimizers = (
            byte_grams[chunk_start : chunk_end + n_candidates - 1] * GOLDEN_GAMMA
        ) & np.uint64(0xFFFFFFFF00000000)
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        valid = in_one_text[chunk_start:chunk_end]
        starts = np.flatnonzero(is_run_start(minimizers) | is_run_start(valid))
        ends = np.append(starts[1:], chunk_end - chunk_start) + min_bytes - 1
        anchors = (minimizers[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        runs.append(chunk_start + np.stack([starts, anchors, ends])[:, valid[starts]])
    return np.concatenate(runs, axis=1)


def _merge_spans_within_texts(
    bounds: np.ndarray, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Return the text index, start and end of each merged span. A one-byte gap prevents merging across texts."""
    starts, ends = merge_spans(starts + text_indices, ends + text_indices)
    text_indices = np.searchsorted(bounds + np.arange(len(bounds)), starts, "right") - 1
    return text_indices, starts - text_indices, ends - text_indices


def _find_anchors(min_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one row per anchor with its prefix hash in `lead`, combining each batch before the shuffle.

    Among anchors that share a prefix, one keeps the hash and the rest get salted keys. Identical runs
    are deduplicated so that only one is sorted.
    """
    for batch in batches:
        data, bounds = flatten_bytes(batch["text"])
        byte_grams = uint64_windows(data)
        starts, anchors, ends = _find_anchor_runs(byte_grams, bounds, min_bytes)
        prefix_hashes = np.zeros(len(anchors), np.uint64)
        for offset in range(0, _lead_bytes(min_bytes), 8):
            prefix_hashes = mix64(prefix_hashes + byte_grams[anchors + offset])
        is_shared = is_duplicated(prefix_hashes)

        first_seen, shared = {}, np.flatnonzero(is_shared)
        spans = zip(shared.tolist(), starts[shared].tolist(), ends[shared].tolist())
        originals = np.array(
            [first_seen.setdefault(data[start:end], run) for run, start, end in spans],
            np.int64,
        )
        duplicates = shared[originals != shared]
        repeated = np.union1d(duplicates, originals[originals != shared])
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        known_text_indices, known_starts, known_ends = _merge_spans_within_texts(
            bounds, text_indices[repeated], starts[repeated], ends[repeated]
        )

        distinct_runs = np.delete(np.arange(len(anchors)), duplicates)
        representatives = np.unique(prefix_hashes[distinct_runs], return_index=True)[1]
        text_indices = np.append(text_indices[distinct_runs], known_text_indices)
        starts = np.append(starts[distinct_runs], known_starts) - bounds[text_indices]
        shuffle_keys = mix64(
            batch["text_hash"].to_numpy()[text_indices].view(np.uint64)
            + starts.view(np.uint64)
        )
        shuffle_keys += batch["row_id"].to_numpy()[text_indices].view(np.uint64)
        shuffle_keys[representatives] = prefix_hashes[distinct_runs][representatives]
        is_known = np.arange(len(text_indices)) >= len(distinct_runs)
        yield {name: batch[name].take(text_indices) for name in ROW_KEY} | {
            "lead": shuffle_keys.view(np.int64),
            "is_shared": np.append(
                is_shared[distinct_runs], is_known[len(distinct_runs) :]
            ),
            "start": starts,
            "anchor": np.where(
                is_known,
                _REPEATED,
                np.append(anchors[distinct_runs], known_starts) - bounds[text_indices],
            ),
            "end": np.append(ends[distinct_runs], known_ends) - bounds[text_indices],
        }


class _OpenWindows(NamedTuple):
    """One representative suffix per distinct open window that starts `before` bytes before its anchor."""

    before: int
    rows: np.ndarray
    is_matched: np.ndarray


def _match_windows(
    bucket: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, dict, list[_OpenWindows]]:
    """Return the suffixes with a duplicate window in the bucket, their repeated spans, and the open windows."""
    n = len(bucket)
    prefix_bytes = _lead_bytes(min_bytes)
    keys = key_matrix(bucket["ahead"], min_bytes)
    order = multikey_quicksort(keys, np.arange(n), np.arange(n) == 0)
    forward_lcp = common_prefix_lengths(keys, order)
    keys = key_matrix(bucket["behind"], min_bytes - prefix_bytes, reverse=True)
    backward_order = multikey_quicksort(keys, order, forward_lcp < prefix_bytes)
    backward_lcp = common_prefix_lengths(keys, backward_order)
    backward_ranks = np.argsort(backward_order)[order]

    # A window is identified by its suffix and the number of bytes it has before the anchor.
    min_before = min_bytes - pc.binary_length(bucket["ahead"]).to_numpy()[order]
    max_before = pc.binary_length(bucket["behind"]).to_numpy()[order]
    first_match = np.full(n, -1)
    last_match = np.full(n, -1)
    open_windows = []
    for before in range(min_bytes - prefix_bytes + 1):
        candidates = np.flatnonzero((min_before <= before) & (before <= max_before))
        intervals = np.cumsum(forward_lcp < min_bytes - before)
        group_ids = (
            intervals[candidates] * (n + 1)
            + np.cumsum(backward_lcp < before)[backward_ranks[candidates]]
        )
        matched = is_duplicated(group_ids)
        last_match[candidates[matched]] = before
        first_match[candidates[matched & (first_match[candidates] < 0)]] = before

        at_boundary = np.flatnonzero(np.isin(intervals[candidates], intervals[[0, -1]]))
        distinct = at_boundary[np.unique(group_ids[at_boundary], return_index=True)[1]]
        open_windows.append(
            _OpenWindows(before, order[candidates[distinct]], matched[distinct])
        )

    has_match = last_match >= 0
    anchors = bucket["anchor"].to_numpy()[order[has_match]]
    spans = {
        "start": anchors - last_match[has_match],
        "end": anchors - first_match[has_match] + min_bytes,
    }
    return order[has_match], spans, open_windows


def _mirror_suffixes(
    bucket: pa.RecordBatch, min_bytes: int, open_windows: list[_OpenWindows]
) -> Iterator[tuple]:
    """Yield the suffixes with open windows, trimmed to those windows, with bytes reversed and offsets negated."""
    prefix_bytes = _lead_bytes(min_bytes)
    min_open_before = np.full(len(bucket), -1)
    for windows in reversed(open_windows):
        min_open_before[windows.rows] = windows.before
    rows = np.flatnonzero(min_open_before >= 0)
    ahead_values, behind_values = (
        bucket[side].take(rows).to_pylist() for side in ("ahead", "behind")
    )
    yield rows, {
        "anchor": -bucket["anchor"].to_numpy()[rows] - prefix_bytes,
        "ahead": [
            (behind + ahead[:prefix_bytes])[::-1]
            for ahead, behind in zip(ahead_values, behind_values)
        ],
        "behind": [
            ahead[prefix_bytes : min_bytes - before][::-1]
            for ahead, before in zip(ahead_values, min_open_before[rows])
        ],
    }


def _expand_open_windows(
    bucket: pa.RecordBatch, min_bytes: int, open_windows: list[_OpenWindows]
) -> Iterator[tuple]:
    """Yield the bytes of each open window. `start` is null if the window already has a match."""
    for before, rows, is_matched in open_windows:
        head = pc.binary_slice(bucket["behind"].take(rows), -before) if before else b""
        tail = pc.binary_slice(bucket["ahead"].take(rows), 0, min_bytes - before)
        starts = bucket["anchor"].to_numpy()[rows] - before
        window = pc.binary_join_element_wise(head, tail, b"")
        yield rows, {
            "start": pa.array(starts, mask=is_matched),
            "end": starts + min_bytes,
            "window": window,
        }


def _sort_buckets(
    suffixes: DataFrame,
    n_buckets: int,
    min_bytes: int,
    emit_open_windows: Callable,
    columns: str,
) -> DataFrame:
    """Range-partition and sort suffixes, returning each bucket's repeated spans and `emit_open_windows` rows."""
    schema = arrow_schema(columns)

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if len(batch)]:
            bucket = pa.concat_batches(batches)
            batches.clear()
            matched_rows, spans, open_windows = _match_windows(bucket, min_bytes)
            outputs = [
                (matched_rows, spans),
                *emit_open_windows(bucket, min_bytes, open_windows),
            ]
            for rows, values in (output for output in outputs if len(output[0])):
                keys = {name: bucket[name].take(rows) for name in ROW_KEY}
                yield record_batch(
                    schema,
                    dict.fromkeys(schema.names, pa.nulls(len(rows))) | keys | values,
                )

    return suffixes.repartitionByRange(n_buckets, "ahead", *ROW_KEY).mapInArrow(
        sort_bucket, columns
    )


def _merge_batch_spans(
    bounds: np.ndarray, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each merged span, as offsets into the concatenated texts."""
    text_indices, spans = pc.list_parent_indices(spans).to_numpy(), spans.flatten()
    starts, ends = (
        spans.field(name).to_numpy() + bounds[text_indices] for name in ("start", "end")
    )
    return _merge_spans_within_texts(bounds, text_indices, starts, ends)


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> dict:
    data, bounds = flatten_bytes(texts)
    text_indices, starts, ends = _merge_batch_spans(bounds, spans)
    span_bounds = np.searchsorted(text_indices, np.arange(len(bounds)))
    cumulative_removed = sizes_to_bounds(ends - starts)[span_bounds]
    kept_bytes, _ = flatten_bytes(
        extract_spans(data, np.append(0, ends), np.append(starts, len(data)))
    )
    return {
        "n_bytes": np.diff(bounds),
        "n_removed": np.diff(cumulative_removed),
        "removed": list_array(
            struct_array(
                start=starts - bounds[text_indices], end=ends - bounds[text_indices]
            ),
            span_bounds,
        ),
        "kept": binary_array(kept_bytes, bounds - cumulative_removed),
    }


def _remove_text_spans(texts: pa.Array, spans: pa.Array) -> dict:
    """Remove the spans, decoding each remaining segment separately so partial characters are never joined."""
    data, bounds = flatten_bytes(texts)
    offsets_by_text = defaultdict(list)
    for text_index, start, end in zip(
        *(values.tolist() for values in _merge_batch_spans(bounds, spans))
    ):
        offsets_by_text[text_index] += [start, end]
    remaining = [None] * len(texts)
    for text_index, offsets in offsets_by_text.items():
        segments = zip(
            [bounds[text_index], *offsets[1::2]],
            [*offsets[::2], bounds[text_index + 1]],
        )
        remaining[text_index] = "".join(
            data[start:end].decode(errors="ignore") for start, end in segments
        )
    return {"remaining": remaining}


def _find_repeated_spans(
    texts: DataFrame, anchors: DataFrame, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover the duplicate windows in the anchor runs."""
    n_buckets = (
        anchors.agg(F.sum(F.size("runs"))).first()[0] or 0
    ) // bucket_suffixes + 1
    start = F.col("start")
    anchor = F.col("anchor")
    end = F.col("end")
    suffixes = (
        texts.join(anchors.hint("shuffle_hash"), ROW_KEY)
        .select(*ROW_KEY, "text", F.inline("runs"))
        .filter(anchor != _REPEATED)
        .select(
            *ROW_KEY,
            anchor,
            F.substring("text", anchor + 1, end - anchor).alias("ahead"),
            F.substring("text", start + 1, anchor - start).alias("behind"),
        )
    )
    forward = settle(
        _sort_buckets(suffixes, n_buckets, min_bytes, _mirror_suffixes, _FORWARD_SCHEMA)
    )

    open_suffixes = forward.filter(F.isnotnull(anchor)).drop("start", "end")
    n_buckets = open_suffixes.count() // bucket_suffixes + 1
    mirrored = _sort_buckets(
        open_suffixes, n_buckets, min_bytes, _expand_open_windows, _MIRRORED_SCHEMA
    )
    is_open = F.col("window").isNotNull()
    by_window_bytes = Window.partitionBy(
        "window", F.when(~is_open, F.xxhash64(*ROW_KEY))
    )
    cross_bucket_spans = (
        mirrored.withColumn("n_buckets", F.count("*").over(by_window_bytes))
        .filter(start.isNotNull() & (~is_open | (F.col("n_buckets") > 1)))
        .select(*ROW_KEY, (-end).alias("start"), (-start).alias("end"))
    )
    return (
        forward.filter(F.isnull(anchor))
        .select(*ROW_KEY, start, end)
        .unionByName(cross_bucket_spans)
    )


def _text_bytes(name: str = "text") -> Column:
    return F.coalesce(name, F.lit("")).cast("binary")


def _rows_with_spans(
    documents: DataFrame, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return each document as a `row` struct with the `spans` covering its duplicate windows (null if none)."""
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    texts = documents.select(*row_key(), _text_bytes().alias("text"))
    candidate_anchors = map_slices(
        texts, partial(_find_anchors, min_bytes), _ANCHOR_SCHEMA, _COMBINE_BYTES
    )
    anchors = settle(
        candidate_anchors.withColumn(
            "n_alike", F.count("*").over(Window.partitionBy("lead"))
        )
        .filter(F.col("is_shared") | (F.col("n_alike") > 1))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "anchor", "end")).alias("runs"))
    )
    known_spans = (
        anchors.select(*ROW_KEY, F.inline("runs"))
        .filter(F.col("anchor") == _REPEATED)
        .drop("anchor")
    )
    spans = settle(
        _find_repeated_spans(texts, anchors, min_bytes, bucket_suffixes)
        .unionByName(known_spans)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    rows = documents.select(*row_key(), F.struct("*").alias("row"))
    return rows.join(spans.hint("shuffle_hash"), ROW_KEY, "left")


def find_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Annotate each row with its duplicate byte spans and the bytes left after removing them.

    A byte is removed if it lies in a window of `min_bytes` that also occurs at another position.
    Texts are compared as UTF-8 bytes and matches never cross document boundaries. Every occurrence is
    removed, including the first, whether the match is in another document or overlaps in the same one,
    so duplicate rows are all emptied.

    Adds `n_bytes`, `n_removed`, `removed` (the maximal byte spans) and `kept` (the remaining bytes).
    Nothing is removed from texts shorter than `min_bytes`, including null and empty ones. Each task
    sorts about `bucket_suffixes` suffixes, using a kilobyte of memory per suffix.
    """
    rows = _rows_with_spans(documents, min_bytes, bucket_suffixes)
    annotated = with_arrow_columns(
        rows,
        _remove_byte_spans,
        _REMOVAL_SCHEMA,
        _text_bytes("row.text"),
        F.col("spans"),
    )
    result_columns = arrow_schema(_REMOVAL_SCHEMA).names
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in result_columns
    ]
    return annotated.select(*passthrough_columns, *result_columns)


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove repeated passages from the documents and drop any document that becomes empty.

    A character split by a span boundary is removed with the passage. `n_chars` is recomputed if the
    column exists. Rows with no repeated passage, including those with null text, are unchanged.
    """
    rows = _rows_with_spans(documents, min_bytes, bucket_suffixes)
    remaining = F.col("remaining")
    text_to_dedup = F.when(F.isnotnull("spans"), _text_bytes("row.text")).otherwise(b"")
    deduplicated = with_arrow_columns(
        rows, _remove_text_spans, "remaining string", text_to_dedup, F.col("spans")
    )
    updated_row = F.col("row").withField("text", remaining)
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars",
            F.char_length(remaining).cast(documents.schema["n_chars"].dataType),
        )
    row = F.when(F.isnull(remaining), F.col("row")).otherwise(updated_row)
    return deduplicated.filter(~remaining.eqNullSafe("")).select(F.inline(F.array(row)))
