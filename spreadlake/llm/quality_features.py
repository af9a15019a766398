"""Hashed feature extraction for the two co-training views: document content and page metadata."""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spreadlake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    list_array,
    is_run_start,
)
from spreadlake.llm.words import ALPHANUMERIC, Words

VIEWS = ("content", "page")

# Thermometer encoding: a metric emits one feature for each threshold it reaches.
_RATIO_THRESHOLDS = np.array(
    [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9]
)
_SIZE_THRESHOLDS = 2.0 ** np.arange(1, 18)

_CHARACTER_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".,;:",
    "marks": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_{|}~",
    "spaces": b" \t",
    "lines": b"\n",
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHARACTER_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


class FeatureSets(NamedTuple):
    """Distinct feature IDs for `n_rows` rows, sorted by row. `owners` holds each feature's row index."""

    n_rows: int
    owners: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls, n_rows: int, feature_groups: list[tuple[np.ndarray, np.ndarray]]
    ) -> "FeatureSets":
        packed = [
            row_idx.astype(np.int64) << 32 | (ids.astype(np.int64) & 0xFFFFFFFF)
            for row_idx, ids in feature_groups
        ]
        keys = np.sort(np.concatenate(packed))
        keys = keys[is_run_start(keys)]
        return cls(n_rows, keys >> 32, keys.astype(np.int32))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "FeatureSets":
        row_idx = np.repeat(
            np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy()
        )
        return cls(len(lists), row_idx, lists.flatten().to_numpy())

    def to_lists(self) -> pa.Array:
        return list_array(
            self.features,
            sizes_to_bounds(np.bincount(self.owners, minlength=self.n_rows)),
        )


def _threshold_features(
    name: str, values: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row_idx, threshold_idx = np.nonzero(values[:, None] >= thresholds)
    return row_idx, zlib.crc32(name.encode()) + threshold_idx


def content_features(texts: pa.Array) -> FeatureSets:
    """Extract case-insensitive word hashes and the ratios of short words, repeated words and repeated trigrams."""
    words = Words.caseless(texts, ALPHANUMERIC)
    row_idx = words.owners
    n_words = np.maximum(words.counts, 1)
    trigram_starts, trigram_hashes = words.ngrams(3)
    keys = trigram_hashes + row_idx[trigram_starts].astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    is_consecutive_repeat = ~is_run_start(words.hashes) & ~is_run_start(row_idx)
    rows_by_metric = {
        "short words": row_idx[words.ends - words.starts <= 3],
        "repeated words": row_idx[is_consecutive_repeat],
        "repeated phrases": row_idx[trigram_starts[order[~is_run_start(keys[order])]]],
    }
    ratio_features = [
        _threshold_features(
            name,
            np.bincount(match_rows, minlength=len(texts)) / n_words,
            _RATIO_THRESHOLDS,
        )
        for name, match_rows in rows_by_metric.items()
    ]
    return FeatureSets.of(len(texts), [(row_idx, words.hashes), *ratio_features])


def page_features(texts: pa.Array, metadata: pa.Array) -> FeatureSets:
    """Extract features from the hashed `metadata`, page size, mean line length and character class ratios."""
    words = Words(texts)
    sizes = np.diff(words.text_bounds)
    n_classes = len(_CHARACTER_CLASSES) + 1
    classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
    bin_idx = np.repeat(np.arange(len(texts)) * n_classes, sizes) + classes
    counts = (
        np.bincount(bin_idx, minlength=len(texts) * n_classes)
        .reshape(-1, n_classes)[:, 1:]
        .T
    )
    metadata_features = FeatureSets.from_lists(metadata)
    feature_groups = [
        (metadata_features.owners, metadata_features.features),
        _threshold_features("size", sizes, _SIZE_THRESHOLDS),
        _threshold_features("line length", sizes / counts[-1], _SIZE_THRESHOLDS),
        *(
            _threshold_features(name, count / sizes, _RATIO_THRESHOLDS)
            for name, count in zip(_CHARACTER_CLASSES, counts)
        ),
    ]
    return FeatureSets.of(len(texts), feature_groups)


def view_features(texts: pa.Array, metadata: pa.Array) -> dict[str, FeatureSets]:
    return {"content": content_features(texts), "page": page_features(texts, metadata)}
