"""Benchmark contamination detection using SimHash over sliding windows.

For each benchmark item size, a window of that many shingles slides over every text, and its 64-bit
SimHash is computed from prefix sums of the weighted shingle bits. Multi-index hashing on the item
fingerprints (Norouzi et al., 2012) returns every item within the Hamming radius: by the pigeonhole
principle, at least one block differs in few bits. Candidates are then verified with the exact
weighted Jaccard similarity.

Shingles are weighted by the byte length of their words, which down-weights runs of short, common words.

Texts are scanned in a single pass using only the item fingerprints and a bitmap filter of the item
shingles. Only candidate windows are shuffled, to be joined with the shingles of their items.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
    mix64,
    parent_indices,
    concat_ranges,
    is_run_start,
    struct_array,
    segment_sums,
)
from spreadlake.llm.bags import Bags, weighted_jaccard
from spreadlake.llm.corpus import (
    ROW_KEY,
    broadcast_with_worker_cache,
    row_key,
    settle,
    normalized_text,
    with_arrow_columns,
)
from spreadlake.llm.words import ALPHANUMERIC, Words
from spreadlake.operators.lookup import fits_broadcast, salted_join

# Approximate item limit per pass. Each pass broadcasts 32 bytes per item plus a filter of up to 32 MB.
ITEMS_PER_PASS = 1_000_000

_MAX_FILTER_BITS = 28
_SHINGLES_PER_STEP = 1 << 16
_SHINGLE_DTYPE = np.dtype([("hash", "<u8"), ("weight", "<i8")])
_ITEM_SCHEMA = (
    "size long, weight long, fingerprint long, item_shingles binary, hashes array<long>"
)
_CANDIDATES_SCHEMA = "candidates array<struct<item:long,first:long,window_size:long,starts:array<long>,shingles:binary>>"

_NEEDS_NORMALIZATION_PATTERN = r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]"
_INVISIBLE_CHARS = regex.compile(r"(?!\u200b)\p{Cf}")
_SEPARATORS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
# Scripts written without spaces between words.
_UNSPACED_SCRIPTS = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. Verbatim items always match, regardless of case, whitespace and punctuation.

    Recall for edited items is probabilistic: a window falls within the default Hamming radius with
    probability 5/6 at a similarity of 0.7, and 199/200 at 0.85.
    """

    shingle_words: int = 3
    threshold: float = 0.7
    radius: int = 15
    block_bits: int = 8


def _normalize_text(text: str) -> str:
    """Apply NFKC normalization and case folding, and separate words with ASCII spaces."""
    folded = unicodedata.normalize("NFKC", _INVISIBLE_CHARS.sub("", text)).casefold()
    return _UNSPACED_SCRIPTS.sub(r" \g<0> ", _SEPARATORS.sub(" ", folded))


def _words(texts: pa.Array) -> Words:
    needs_normalization = pc.match_substring_regex(texts, _NEEDS_NORMALIZATION_PATTERN)
    normalized = pa.array(
        map(_normalize_text, texts.filter(needs_normalization).to_pylist()), texts.type
    )
    return Words.caseless(
        pc.replace_with_mask(texts, needs_normalization, normalized), ALPHANUMERIC
    )


class Shingles:
    """Ordered shingle hashes and weights for a batch of texts, with per-text offsets.

    A text with at least one word but fewer than `n_words` produces a single shingle.
    """

    def __init__(self, texts: pa.Array, n_words: int):
        words = _words(texts)
        self.counts = np.maximum(words.counts - n_words + 1, words.counts > 0)
        self.bounds = sizes_to_bounds(self.counts)
        starts = concat_ranges(words.bounds[:-1], self.counts)
        ends = np.minimum(starts + n_words, np.repeat(words.bounds[1:], self.counts))
        combined = np.zeros(len(starts), np.uint64)
        padded = np.append(words.hashes, np.zeros(n_words, np.uint64))
        for offset in range(n_words):
            combined = combined * GOLDEN_GAMMA + padded[starts + offset] * (
                starts + offset < ends
            )
        prefix_weights = sizes_to_bounds(words.ends - words.starts)
        self.hashes = mix64(combined)
        self.weights = prefix_weights[ends] - prefix_weights[starts]

    def packed(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Serialize the shingles of each span into one binary value."""
        indices = concat_ranges(starts, sizes)
        records = np.rec.fromarrays(
            [self.hashes[indices], self.weights[indices]], _SHINGLE_DTYPE
        )
        return binary_array(
            records.tobytes(), sizes_to_bounds(sizes) * _SHINGLE_DTYPE.itemsize
        ).cast(pa.binary())

    def simhashes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Compute each window's SimHash, skipping shingles outside all windows. `starts` must be ascending."""
        ends = starts + sizes
        n_new = ends - np.maximum(starts, np.append(0, ends[:-1]))
        indices = concat_ranges(ends - n_new, n_new)
        bits = (
            np.unpackbits(self.hashes[indices].view(np.uint8))
            .reshape(-1, 64)
            .view(np.int8)
        )
        prefix_sums = np.zeros((len(indices) + 1, 64), np.int64)
        np.cumsum(
            (2 * bits - 1) * self.weights[indices, None], axis=0, out=prefix_sums[1:]
        )
        end_offsets = np.cumsum(n_new)
        return np.packbits(
            prefix_sums[end_offsets] - prefix_sums[end_offsets - sizes] > 0
        ).view(np.uint64)


class HammingIndex:
    """Multi-index hash table that finds all fingerprints of a group within a Hamming radius.

    Any match has a block that differs in at most `radius // n_blocks` bits, so a query probes all
    values within that distance of each of its blocks.
    """

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int, block_bits: int
    ):
        if block_bits not in (8, 16):
            raise ValueError("block_bits must be 8 or 16")
        self._fingerprints = fingerprints
        self._radius = radius
        self._block_bits = block_bits
        values = np.arange(1 << block_bits)
        self._flips = values[np.bitwise_count(values) <= radius // (64 // block_bits)]
        keys = self._keys(fingerprints, groups)
        order = np.argsort(keys, axis=None)
        self._filed_keys = keys.ravel()[order]
        self._filed = order // keys.shape[1]

    def _keys(self, fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(f"u{self._block_bits // 8}").reshape(
            -1, 64 // self._block_bits
        )
        return (groups[:, None] * 8 + np.arange(blocks.shape[1])) << 16 | blocks

    def search(
        self, fingerprints: np.ndarray, group: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of all distinct (query, indexed fingerprint) pairs within the radius."""
        keys = (
            self._keys(fingerprints, np.full(len(fingerprints), group))[:, :, None]
            ^ self._flips
        )
        lo, hi = (
            np.searchsorted(self._filed_keys, keys.ravel(), side)
            for side in ("left", "right")
        )
        queries = parent_indices(hi - lo) // np.prod(keys.shape[1:])
        hits = self._filed[concat_ranges(lo, hi - lo)]
        in_radius = (
            np.bitwise_count(fingerprints[queries] ^ self._fingerprints[hits])
            <= self._radius
        )
        return np.divmod(
            np.unique(queries[in_radius] * len(self._fingerprints) + hits[in_radius]),
            len(self._fingerprints),
        )


class _BenchmarkIndex:
    """Index of one pass's items by size and fingerprint, with a shingle filter that has no false negatives."""

    def __init__(self, matching: MatchConfig, source: tuple[pa.Table, np.ndarray]):
        items, self._filter = source
        self._matching, (self._items, sizes, weights, fingerprints) = matching, map(
            np.array, items.columns
        )
        self._hamming = HammingIndex(
            fingerprints.view(np.uint64), sizes, matching.radius, matching.block_bits
        )
        order = np.lexsort((weights, sizes))
        run_starts = np.flatnonzero(is_run_start(sizes[order]))
        self._groups = list(
            zip(
                sizes[order[run_starts]],
                weights[order[run_starts]],
                np.diff(run_starts, append=len(order)),
            )
        )

    def _windows(
        self, shingles: Shingles
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of (item size, window starts, window sizes) for windows that could match an item.

        A window is pruned, regardless of its fingerprint, if too little of its weight comes from benchmark
        shingles. A text shorter than the item size is treated as a single window.
        """
        threshold = self._matching.threshold
        bounds = shingles.bounds
        bits = shingles.hashes & np.uint64(8 * len(self._filter) - 1)
        in_filter = (
            self._filter[bits >> np.uint64(3)] >> (bits & np.uint64(7)) & 1
        ).astype(bool)
        prefix_margin = sizes_to_bounds(
            shingles.weights * (1024 * in_filter - int(1024 * threshold))
        )
        suffix_max = np.maximum.accumulate(prefix_margin[::-1])[::-1]
        starts = np.arange(bounds[-1])
        text_ends = np.repeat(bounds[1:], shingles.counts)
        eligible_texts = np.flatnonzero(
            (shingles.counts > 0) & (np.diff(prefix_margin[bounds]) >= 0)
        )
        text_weights = segment_sums(shingles.weights, bounds)[eligible_texts]
        for size, min_weight, n_items in self._groups:
            starts = starts[starts + size <= text_ends[starts]]
            starts = starts[suffix_max[starts + size] >= prefix_margin[starts]]
            sliding = starts[prefix_margin[starts + size] >= prefix_margin[starts]]
            short_texts = eligible_texts[
                (shingles.counts[eligible_texts] < size)
                & (text_weights + 1 > threshold * min_weight)
            ]
            step = _SHINGLES_PER_STEP // max(size, n_items // 16) + 1
            for offsets, sizes in (
                (sliding, np.full(len(sliding), size)),
                (bounds[short_texts], shingles.counts[short_texts]),
            ):
                yield from (
                    (size, offsets[i : i + step], sizes[i : i + step])
                    for i in range(0, len(offsets), step)
                )

    def candidates(self, texts: pa.Array) -> pa.Array:
        """Return each text's candidate spans, merging overlapping windows within the radius of the same item."""
        shingles = Shingles(texts, self._matching.shingle_words)
        matches = [np.zeros((3, 0), np.int64)]
        for size, starts, sizes in self._windows(shingles):
            windows, items = self._hamming.search(
                shingles.simhashes(starts, sizes), size
            )
            matches.append(np.stack([starts[windows], sizes[windows], items]))
        starts, sizes, items = np.concatenate(matches, axis=1)
        text_ids = np.searchsorted(shingles.bounds, starts, "right") - 1
        starts, sizes, items, text_ids = np.stack([starts, sizes, items, text_ids])[
            :, np.lexsort((starts, items, text_ids))
        ]
        run_starts = np.flatnonzero(
            is_run_start(text_ids)
            | is_run_start(items)
            | (np.diff(starts, prepend=0) > sizes)
        )
        run_bounds = np.append(run_starts, len(starts))
        spans = struct_array(
            item=self._items[items[run_starts]],
            first=starts[run_starts] - shingles.bounds[text_ids[run_starts]],
            window_size=sizes[run_starts],
            starts=list_array(
                starts - np.repeat(starts[run_starts], np.diff(run_bounds)), run_bounds
            ),
            shingles=shingles.packed(
                starts[run_starts],
                starts[run_bounds[1:] - 1] + sizes[run_starts] - starts[run_starts],
            ),
        )
        return list_array(
            spans, np.searchsorted(text_ids[run_starts], np.arange(len(texts) + 1))
        )


def _fingerprint_items(n_words: int, texts: pa.Array) -> dict:
    shingles = Shingles(texts, n_words)
    starts = shingles.bounds[:-1]
    sizes = shingles.counts
    return {
        "size": sizes,
        "weight": segment_sums(shingles.weights, shingles.bounds),
        "fingerprint": shingles.simhashes(starts, sizes).view(np.int64),
        "item_shingles": shingles.packed(starts, sizes),
        "hashes": list_array(shingles.hashes.view(np.int64), shingles.bounds),
    }


def _build_shingle_filter(items: DataFrame, n_shingles: int) -> np.ndarray:
    """Build a bitmap filter indexed by the low bits of each shingle hash, sized for a low fill ratio."""
    n_bits = 1 << min(max(n_shingles.bit_length() + 7, 6), _MAX_FILTER_BITS)
    bit_index = F.pmod("hash", F.lit(n_bits))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    masks_df = (
        items.select(F.explode("hashes").alias("hash"))
        .groupBy(F.shiftright(bit_index, 6))
        .agg(F.bit_or(bit_mask))
    )
    indices, values = masks_df.toArrow().columns
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[indices.to_numpy()] = values.to_numpy()
    return bitmap.view(np.uint8)


def _search(texts: DataFrame, items: DataFrame, matching: MatchConfig) -> DataFrame:
    item_table = items.select("item", "size", "weight", "fingerprint").toArrow()
    source = item_table, _build_shingle_filter(
        items, pc.sum(item_table["size"], min_count=0).as_py()
    )
    get_index = broadcast_with_worker_cache(
        texts.sparkSession, source, partial(_BenchmarkIndex, matching)
    )
    candidates_df = with_arrow_columns(
        texts,
        lambda batch: {"candidates": get_index().candidates(batch)},
        _CANDIDATES_SCHEMA,
        normalized_text(),
    )
    return settle(candidates_df.select(*ROW_KEY, F.inline("candidates")))


def _build_bags(shingles: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Bags:
    records = shingles[concat_ranges(starts, sizes)]
    return Bags.of(
        len(starts), parent_indices(sizes), records["hash"], records["weight"]
    )


def _unpack_shingles(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(values)
    return np.frombuffer(data, _SHINGLE_DTYPE), bounds // _SHINGLE_DTYPE.itemsize


def _verify_candidates(
    stretches: pa.Array, starts: pa.Array, window_sizes: pa.Array, items: pa.Array
) -> dict:
    """Return the offset of each span's `best` window and its exact `similarity` to the item; ties go to the earliest."""
    (span_shingles, span_bounds), (item_shingles, item_bounds) = _unpack_shingles(
        stretches
    ), _unpack_shingles(items)
    rows = parent_indices(starts.value_lengths().to_numpy())
    offsets = starts.flatten().to_numpy()
    sizes = window_sizes.to_numpy()
    item_sizes = np.diff(item_bounds)
    similarities = np.zeros(len(rows))
    step = _SHINGLES_PER_STEP // item_sizes.max() + 1
    for chunk in (slice(i, i + step) for i in range(0, len(rows), step)):
        windows = _build_bags(
            span_shingles, span_bounds[rows[chunk]] + offsets[chunk], sizes[rows[chunk]]
        )
        similarities[chunk] = weighted_jaccard(
            windows,
            _build_bags(
                item_shingles, item_bounds[rows[chunk]], item_sizes[rows[chunk]]
            ),
        )
    ranked = np.lexsort((offsets, -similarities, rows))
    best = ranked[is_run_start(rows[ranked])]
    return {"similarity": similarities[best], "best": offsets[best]}


def _compute_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig,
    items_per_pass: int,
) -> DataFrame:
    """Return the row key and `leaks` of each contaminated document, with a broadcast hint if the result is small."""
    distinct_df = benchmark.select(
        F.col("item_id").cast("long"), normalized_text().alias("text")
    ).distinct()
    fingerprint_fn = partial(_fingerprint_items, matching.shingle_words)
    fingerprinted_df = with_arrow_columns(
        distinct_df,
        fingerprint_fn,
        _ITEM_SCHEMA,
        F.col("text"),
        slice_bytes=2 * _SHINGLES_PER_STEP,
    )
    items = settle(
        fingerprinted_df.filter("size > 0")
        .withColumn("item", F.monotonically_increasing_id())
        .drop("text")
    )
    texts = documents.select(*row_key(), "text")
    n_passes = items.count() // items_per_pass + 1
    shards = (
        items.filter(F.pmod(F.xxhash64("item"), F.lit(n_passes)) == shard_id)
        for shard_id in range(n_passes)
    )
    candidates_df = reduce(
        DataFrame.union, (_search(texts, shard, matching) for shard in shards)
    )

    joined_df = salted_join(
        candidates_df,
        items.select("item", "item_id", "item_shingles"),
        "item",
        "row_id",
    )
    input_cols = map(F.col, ("shingles", "starts", "window_size", "item_shingles"))
    first_word = F.col("first") + F.col("best")
    n_words = F.col("window_size") + matching.shingle_words - 1
    leak = F.struct(
        "item_id",
        "similarity",
        first_word.alias("first_word"),
        n_words.alias("n_words"),
    )
    leaks_df = settle(
        with_arrow_columns(
            joined_df, _verify_candidates, "similarity double, best long", *input_cols
        )
        .filter(F.col("similarity") >= matching.threshold)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )
    return F.broadcast(leaks_df) if fits_broadcast(leaks_df) else leaks_df


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """Match documents against a benchmark (`item_id`, `text`), adding `leaks` and `contaminated` columns.

    Each leak holds the `item_id` and the `similarity`, `first_word` and `n_words` of the best-matching
    window; ties go to the earliest. Words are case-insensitive, NFKC-normalized runs of letters and digits.
    In scripts without spaces, such as Chinese, each character is a word. An item shorter than a shingle is
    no evidence of contamination inside a longer text, so it only matches a text with exactly the same words,
    as a single-shingle window. Null or empty texts and items never match, and items are deduplicated.

    Documents are shuffled only if the contaminated row keys are too large to broadcast. A benchmark with
    more than `items_per_pass` items is split into shards, one pass each, which does not affect the result.
    """
    keyed_df = documents.select(*row_key(), F.struct("*").alias("row"))
    leaks = F.coalesce("leaks", F.array())
    row = (
        F.col("row")
        .withField("leaks", leaks)
        .withField("contaminated", F.size(leaks) > 0)
    )
    joined_df = keyed_df.join(
        _compute_leaks(documents, benchmark, matching, items_per_pass), ROW_KEY, "left"
    )
    return joined_df.select(row.alias("row")).select("row.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving all other rows unchanged."""
    keyed_df = documents.select(*row_key(), F.struct("*").alias("row"))
    return keyed_df.join(
        _compute_leaks(documents, benchmark, matching, ITEMS_PER_PASS),
        ROW_KEY,
        "left_anti",
    ).select("row.*")
