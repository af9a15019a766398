"""Repetition-based quality rules, computed from a word-level suffix array of each document.

Suffixes that share a prefix form an interval of the longest common prefix (LCP) array. The deepest
interval containing a suffix gives the longest repeat starting at that position. That repeat is
maximal unless it is contained in the one starting a word earlier. The rules limit the fraction of
a text covered by maximal repeats and the length of the longest repeat.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.llm.arrays import (
    sizes_to_bounds,
    list_array,
    merge_spans,
    is_run_start,
    struct_array,
    segment_sums,
)
from spreadlake.llm.corpus import normalized_text, with_arrow_columns
from spreadlake.llm.words import Words, extract_spans

_SYMBOL_TABLE = bytes(byte in b"#*$%&|<>" for byte in range(256))
_WINDOW_WORDS = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_maximal_repeats long, longest_repeat long, n_covered_words long, repeats array<struct<start:long,end:long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition rules. Lengths are measured in words."""

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 5
    max_covered_percent: int = 40
    max_repeat: int = 200


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array (each suffix against its predecessor) by prefix doubling.

    The last symbol must be unique. Each pass sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    order = np.arange(n)
    ranks = np.zeros(n, np.int64)
    rank_levels = []
    tied, keys = np.arange(n), symbols
    while len(tied):
        sort_idx = np.argsort(keys)
        order[tied] = order[tied][sort_idx]
        is_group_start = is_run_start(keys[sort_idx])
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        rank_levels.append(ranks.astype(np.int32))
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = ranks[order[tied]] * n + ranks[order[tied] + (1 << len(rank_levels) - 1)]

    # Equal ranks at level k imply 2**k matching symbols, so the LCP can be computed by binary lifting.
    lcp = np.zeros(n, np.int64)
    match_idx = 1 + np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]])
    left = order[match_idx - 1]
    right = order[match_idx]
    for level in reversed(range(len(rank_levels) - 1)):
        step = (rank_levels[level][left] == rank_levels[level][right]).astype(
            np.int64
        ) << level
        left, right = left + step, right + step
    lcp[match_idx] = right - order[match_idx]
    return order, lcp


def longest_repeats(words: Words) -> np.ndarray:
    """Return, for each word, the length of the longest sequence starting there that repeats within its text."""
    encoded = words.strings().dictionary_encode()
    alphabet_size = len(encoded.dictionary) + 1
    text_idx = np.arange(len(words.counts))
    # Give each text a disjoint alphabet and its own sentinel so matches cannot cross text boundaries.
    symbols = words.owners * alphabet_size + encoded.indices.to_numpy() + 1
    order, lcp = suffix_array(
        np.insert(symbols, words.bounds[1:], text_idx * alphabet_size)
    )
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    return np.delete(repeat_lengths, words.bounds[1:] + text_idx)


def _count_covered_words(
    repeat_lengths: np.ndarray, min_length: int, bounds: np.ndarray
) -> np.ndarray:
    positions = np.arange(len(repeat_lengths))
    max_end = np.maximum.accumulate(
        np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
    )
    return segment_sums(max_end > positions, bounds)


def _count_duplicate_lines(words: Words) -> np.ndarray:
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    line_ids = (
        extract_spans(words.data, starts[has_words], ends[has_words])
        .dictionary_encode()
        .indices.to_numpy()
    )
    row_idx = np.searchsorted(words.text_bounds, starts[has_words], "right") - 1
    keys = np.sort(row_idx << 32 | line_ids)
    return np.bincount(keys[~is_run_start(keys)] >> 32, minlength=len(words.counts))


def _compute_repetition_metrics(min_repeat: int, texts: pa.Array) -> dict:
    words = Words(texts)
    text_idx = np.arange(len(texts))
    repeat_lengths = longest_repeats(words)
    maximal_starts = np.flatnonzero(
        (repeat_lengths >= min_repeat)
        & (np.append(0, repeat_lengths[:-1]) <= repeat_lengths)
    )
    longest_per_text = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_per_text, words.owners, repeat_lengths)

    starts, ends = merge_spans(
        words.starts[maximal_starts],
        words.ends[maximal_starts + repeat_lengths[maximal_starts] - 1],
    )
    row_idx = np.searchsorted(words.text_bounds, starts, "right") - 1
    spans = struct_array(
        start=words.char_offsets(starts, row_idx), end=words.char_offsets(ends, row_idx)
    )

    n_spaces = np.diff(words.text_bounds) - segment_sums(
        words.ends - words.starts, words.bounds
    )
    symbol_offsets = np.flatnonzero(
        np.frombuffer(words.data.translate(_SYMBOL_TABLE), bool)
    )
    return {
        "n_words": words.counts,
        "word_chars": words.char_offsets(words.text_bounds[1:], text_idx) - n_spaces,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_bounds)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_covered_words(
            repeat_lengths, _WINDOW_WORDS, words.bounds
        ),
        "n_maximal_repeats": np.diff(np.searchsorted(maximal_starts, words.bounds)),
        "longest_repeat": longest_per_text,
        "n_covered_words": _count_covered_words(
            repeat_lengths, min_repeat, words.bounds
        ),
        "repeats": list_array(
            spans, sizes_to_bounds(np.bincount(row_idx, minlength=len(texts)))
        ),
    }


def apply_repetition_rules(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and a `kept` flag to each row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Occurrences of a repeat may overlap.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (any of `#*$%&|<>`).
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by trigrams that occur at least twice.
    - `n_maximal_repeats`, `n_covered_words`, `repeats`: the number of outermost occurrences of repeats
      of at least `min_repeat` words, the number of words they cover, and their merged character spans.
    - `longest_repeat`: length of the longest word sequence that occurs at least twice.
    - `base_failed`: the text has too few words, or too many are covered by repeated trigrams.

    Null and empty texts get zero for every metric and fail the minimum length rule.
    """
    metrics = with_arrow_columns(
        documents,
        partial(_compute_repetition_metrics, rules.min_repeat),
        _METRICS_SCHEMA,
        normalized_text(),
    )
    n_words = F.col("n_words")
    exceeds_window_limit = (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | exceeds_window_limit
    exceeds_coverage_limit = (
        100 * F.col("n_covered_words") > rules.max_covered_percent * n_words
    )
    exceeds_repeat_limit = F.col("longest_repeat") > rules.max_repeat
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_coverage_limit | exceeds_repeat_limit),
        }
    )
