"""Batched bags (multisets) of shingles and their exact weighted Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spreadlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from spreadlake.llm.words import Words

_ELEMENTS_PER_STEP = 4096


class Bags(NamedTuple):
    """A batch of bags with one entry per distinct (bag, element) pair, sorted by its hash in `keys`."""

    n_bags: int
    keys: np.ndarray
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        n_bags: int,
        bag_indices: np.ndarray,
        elements: np.ndarray,
        weights: np.ndarray,
    ) -> "Bags":
        """Build bags, summing the weights of duplicate elements within each bag."""
        keys = elements + bag_indices.astype(np.uint64) * GOLDEN_GAMMA
        order = np.argsort(keys)
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        unique_indices = order[run_starts]
        return cls(
            n_bags,
            keys[unique_indices],
            bag_indices[unique_indices],
            elements[unique_indices],
            np.add.reduceat(weights[order], run_starts),
        )

    def totals(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.n_bags)


def shingle_bags(texts: pa.Array, n_words: int) -> Bags:
    """Count each text's case-insensitive shingles of `n_words` words. A shorter text forms a single shingle."""
    words = Words.caseless(texts)
    shingle_starts, shingles = words.ngrams(n_words)
    short_text_indices = np.flatnonzero(words.counts < n_words)
    word_indices = concat_ranges(
        words.bounds[short_text_indices], words.counts[short_text_indices]
    )
    positions = (word_indices - words.bounds[words.owners[word_indices]]).astype(
        np.uint64
    )
    text_hashes = np.zeros(len(texts), np.uint64)
    np.add.at(
        text_hashes,
        words.owners[word_indices],
        mix64(words.hashes[word_indices] + positions * GOLDEN_GAMMA),
    )
    bag_indices = np.append(words.owners[shingle_starts], short_text_indices)
    elements = np.append(
        shingles, mix64(text_hashes[short_text_indices] + GOLDEN_GAMMA)
    )
    return Bags.of(
        len(texts), bag_indices, elements, np.ones(len(bag_indices), np.int64)
    )


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Return sum(min weights) / sum(max weights) for each pair of bags with the same index."""
    right_indices = np.minimum(
        np.searchsorted(right.keys, left.keys), len(right.keys) - 1
    )
    min_weights = np.where(
        right.keys[right_indices] == left.keys,
        np.minimum(left.weights, right.weights[right_indices]),
        0,
    )
    intersection = np.bincount(left.owners, min_weights, left.n_bags)
    return intersection / (left.totals() + right.totals() - intersection)


def jaccard_matrix(bags: Bags, is_left: np.ndarray) -> np.ndarray:
    """Compute the weighted Jaccard similarity between each `is_left` bag and each remaining bag.

    An element of weight `w` is expanded into `w` distinct elements, which reduces the weighted
    intersection to a set intersection that can be computed by matrix multiplication.
    """
    entry_indices = parent_indices(bags.weights)
    expanded_elements = mix64(
        bags.elements[entry_indices]
        + concat_ranges(np.zeros_like(bags.weights), bags.weights).astype(np.uint64)
    )
    bag_indices = bags.owners[entry_indices]
    element_ids = np.unique(expanded_elements, return_inverse=True)[1]
    n_left = np.bincount(element_ids, is_left[bag_indices])
    is_shared = (n_left > 0) & (n_left < np.bincount(element_ids))
    bag_indices = bag_indices[is_shared[element_ids]]
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]

    intersection = np.zeros((is_left.sum(), (~is_left).sum()))
    n_shared = is_shared.sum()
    for start in range(0, n_shared, _ELEMENTS_PER_STEP):
        incidence = np.zeros(
            (bags.n_bags, min(_ELEMENTS_PER_STEP, n_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _ELEMENTS_PER_STEP)
        incidence[bag_indices[in_chunk], columns[in_chunk] - start] = 1
        intersection += incidence[is_left] @ incidence[~is_left].T
    totals = bags.totals()
    return intersection / (totals[is_left, None] + totals[~is_left] - intersection)
