"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spreadlake.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    mix64,
    uint64_windows,
    parent_indices,
    concat_ranges,
)

# Lookup tables that flag word bytes. Non-ASCII bytes always count as part of a word.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`; an oversized text gets its own slice.

    Each row adds 64 bytes of overhead for per-row intermediate results. List-typed texts, such as
    lists of word hashes, count as 8 bytes per element.
    """
    sizes = (
        pc.multiply(texts.value_lengths(), 8)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    bounds = sizes_to_bounds(sizes.fill_null(0).to_numpy().astype(np.int64) + 64)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


class Words:
    """Tokenized texts, stored as byte spans into `data`, a buffer of newline-terminated texts.

    Text `i` is `data[text_bounds[i]:text_bounds[i + 1] - 1]` and contains the words with indices
    from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        self.data, self.text_bounds = flatten_bytes(terminated)
        is_word_byte = np.frombuffer(b"\0" + self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def caseless(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Tokenize the lowercased texts, folding `ß` to `ss` to match its uppercase spelling."""
        return cls(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), word_bytes)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        windows = uint64_windows(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
        chunks = (
            windows[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(chunks) + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes + sizes.astype(np.uint64))

    def strings(self) -> pa.Array:
        """Return each word as a byte string."""
        return extract_spans(self.data, self.starts, self.ends)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of each n-gram. N-grams never span texts."""
        start_indices = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - n + 1, 0)
        )
        n_windows = max(len(self.hashes) - n + 1, 0)
        combined = self.hashes[:n_windows]
        for offset in range(1, n):
            combined = (
                combined * GOLDEN_GAMMA + self.hashes[offset : offset + n_windows]
            )
        return start_indices, mix64(combined[start_indices])

    def char_offsets(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets from the start of each text."""
        continuations = self._trailing_bytes
        text_starts = self.text_bounds[text_indices]
        n_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - n_continuations

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)


def extract_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract spans of `data` as byte strings. Spans must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data))
    return binary_array(data, offsets).take(np.arange(0, 2 * len(starts), 2))
