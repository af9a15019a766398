import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spreadlake.llm import queries
from spreadlake.llm.bag_minhash import compute_signatures
from spreadlake.llm.bags import Bags, jaccard_matrix, shingle_bags, weighted_jaccard
from spreadlake.llm.corpus import read_corpus_table
from spreadlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def count_shingles(text):
    words = (text or "").lower().replace("ß", "ss").encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similarity(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def brute_force(rows):
    bags, classes = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if classes[i] != classes[j] and similarity(bags[i], bags[j]) >= 0.8:
            classes = [
                classes[i] if label == classes[j] else label for label in classes
            ]
    for (doc_id, _), doc_label in zip(rows, classes):
        ids = [
            n
            for (n, _), label in zip(rows, classes)
            if label == doc_label and n is not None
        ]
        yield doc_id, min(ids, default=None), classes.count(doc_label)


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "left, right",
    [([1, 1, 1, 0], [1, 1, 0, 1]), ([3, 20, 0], [7, 13, 2]), ([1000], [801])],
)
def test_signatures_estimate_weighted_jaccard_similarity(left, right):
    weights = np.tile(left + right, 200)
    n_trials = 200
    bag_ids = np.repeat(np.arange(2 * n_trials), len(left))
    element_ids = bag_ids // 2 * 1000 + np.tile(np.arange(len(left)), 2 * n_trials)
    elements = element_ids.astype(np.uint64) * np.uint64(10**9 + 7)
    present = weights > 0
    signatures = compute_signatures(
        Bags.of(2 * n_trials, bag_ids[present], elements[present], weights[present]),
        125,
    )
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        expected, abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(n, 10 * n) for n in range(30)]
    batched = compute_signatures(shingle_bags(pa.array(texts), 5), 125)
    assert np.array_equal(
        batched,
        [
            compute_signatures(shingle_bags(pa.array([text]), 5), 125)[0]
            for text in texts
        ],
    )


def test_weighted_jaccard_counts_repeated_shingles():
    left = ["a b c d e " * 9, generate_text(1, 99), "", "Two words"]
    right = [
        "a b c d e " * 4,
        apply_random_edits(generate_text(1, 99), 3, 1),
        " ",
        "words two",
    ]
    actual = weighted_jaccard(
        shingle_bags(pa.array(left), 5), shingle_bags(pa.array(right), 5)
    )
    assert actual.tolist() == [
        similarity(count_shingles(a), count_shingles(b)) for a, b in zip(left, right)
    ]


def test_jaccard_matrix_is_exact_for_all_pairs_in_tile():
    texts = [
        "a b c d e " * 9,
        generate_text(1, 6_000),
        "",
        "a b c d e " * 4,
        apply_random_edits(generate_text(1, 6_000), 90, 1),
        " ",
        "apart",
    ]
    actual = jaccard_matrix(shingle_bags(pa.array(texts), 5), np.arange(7) < 3)
    assert actual.tolist() == [
        [similarity(count_shingles(a), count_shingles(b)) for b in texts[3:]]
        for a in texts[:3]
    ]


def test_classes_match_brute_force_on_chains_near_misses_and_edge_cases(spark):
    chain = [generate_text(1, 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 3, step))
    texts = [
        *chain,
        *(apply_random_edits(generate_text(2, 150), 1 + n % 4, n) for n in range(120)),
        *(f"{generate_text(3, 100)} {generate_text(n, 18)}" for n in range(100, 140)),
        *[generate_text(4, 60), generate_text(4, 60).upper()] * 30,
        *(generate_text(n, 80) for n in range(200, 240)),
    ]
    rows = [
        *enumerate(random.Random(0).sample(texts, len(texts))),
        (None, generate_text(4, 60)),
        *EDGE_CASE_ROWS,
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows), "node", "bag")
    expected = sort_rows(brute_force(rows))
    assert (
        sort_rows(
            near_duplicate_classes(documents, SimilarityConfig(tile_size=16)).collect()
        )
        == expected
    )

    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    n_classes = Counter()
    for _, class_id, size in expected:
        n_classes[class_id] += 1 / size
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        n: round(count) for n, count in n_classes.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    assert sort_rows(queries.near_duplicates(spark, sample_dir).collect()) == sort_rows(
        brute_force(rows)
    )
