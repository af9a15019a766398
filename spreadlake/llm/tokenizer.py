"""Encode texts to token ids on the executors using a Hugging Face `tokenizers` file."""

import os
import string
import zlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from spreadlake.llm.arrays import binary_array, sizes_to_bounds, flatten_bytes
from spreadlake.llm.corpus import broadcast_with_worker_cache
from spreadlake.llm.words import Words, extract_spans

# Use larger slices than elsewhere, since each distinct word is looked up only once per slice.
ENCODE_BYTES = 4 << 20
MAX_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  3.14,\n\tnaïve ́a  ΣΑΣ 'll\r\n Yes, NO. Or; so: a! b?"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, normalized to reduce cardinality, and the bounds of each text.

    When adjacent to an ASCII letter, a leading capital is lowercased and a trailing punctuation mark
    is split into its own word.
    """
    words = Words(texts)
    data = np.frombuffer(words.data, np.uint8).copy()
    starts = words.starts
    ends = words.ends
    data[starts[_IS_LETTER[data[starts]] & _IS_LETTER[data[starts + 1]]]] |= ord(
        "a"
    ) - ord("A")
    punctuated = np.flatnonzero(
        _IS_PUNCTUATION[data[ends - 1]] & _IS_LETTER[data[ends - 2]]
    )
    split_points = ends[punctuated] - 1
    starts = np.insert(starts, punctuated + 1, split_points)
    ends = np.insert(ends, punctuated, split_points)
    return extract_spans(data, starts, ends), np.searchsorted(starts, words.text_bounds)


class Encoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A tokenizer that ignores whitespace and case encodes each word independently of its context, so ids
    are cached per word and only cache misses are sent to the library. Any other tokenizer is called on
    the full texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
        )
        full_text_ids, _ = self._encode_each([probe])
        per_word_ids, _ = self._encode_each(
            [
                word.decode()
                for word in _split_normalized_words(pa.array([probe]))[0].to_pylist()
            ]
        )
        self._by_word = np.array_equal(full_text_ids, per_word_ids)
        if self._by_word:
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
            self._separator = self._tokenizer.token_to_id("\n")
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the bounds of each text."""
        ids, bounds = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.int32,
            )
            for text in texts
        ]
        return np.concatenate(ids), sizes_to_bounds([len(text_ids) for text_ids in ids])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_bounds = _split_normalized_words(texts)
        dict_encoded = words.dictionary_encode()
        slots = self._slots_of(dict_encoded.dictionary)
        cached_ids = binary_array(self._ids, self._ids.itemsize * self._bounds)
        ids, bounds = flatten_bytes(cached_ids.take(slots).take(dict_encoded.indices))
        return np.frombuffer(ids, np.int32), bounds[text_bounds] // self._ids.itemsize

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching any misses."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            n_retained = MAX_REMEMBERED_WORDS // 2
            self._words, self._bounds = (
                self._words[:n_retained],
                self._bounds[: n_retained + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        slots = np.full(len(words), -1)
        slots[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._remember(words.take(misses))
        return slots

    def _remember(self, words: pa.Array) -> None:
        lines, bounds = flatten_bytes(
            pc.binary_join_element_wise(words.cast(pa.binary()), b"", b"\n")
        )
        chunk_bounds = [*bounds[:-1:_WORDS_PER_CALL], bounds[-1]]
        ids, _ = self._encode_each(
            [
                lines[start:end].decode()
                for start, end in zip(chunk_bounds, chunk_bounds[1:])
            ]
        )
        is_separator = ids == self._separator
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids[~is_separator]])


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their Python worker's cached encoder."""
    return broadcast_with_worker_cache(spark, Path(path).read_text("utf-8"), Encoder)


def token_ids_checksum(token_ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a list of token ids, serialized as little-endian uint32 values."""

    @F.arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().view("<u4")
        bounds = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])],
            pa.int64(),
        )

    return checksum(token_ids)
