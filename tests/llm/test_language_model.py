import math
from collections import Counter

import pytest

from spreadlake.llm.language_model import (
    LanguageModel,
    fit_language_model,
    score_documents,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *((n, generate_text(n % 25, 20 + n) + " a shared closing line") for n in range(40)),
    *EDGE_CASE_ROWS,
]


def ngram_counts(texts, order):
    """Count n-grams up to the given order. The empty tuple maps to the total word count."""
    counts = Counter()
    for words in (
        (text or "").encode().decode().lower().encode().split() for text in texts
    ):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def brute_force(text, counts, order):
    def backoff_score(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * backoff_score(ngram[1:])
        )

    words = (text or "").lower().encode().split()
    return sum(
        math.log10(backoff_score(tuple(words[max(0, i - order + 1) : i + 1])))
        for i in range(len(words))
    )


def assert_scores(scores_df, expected):
    def sort_by_doc_id(pairs):
        return sorted(
            (-1 if doc_id is None else doc_id, score) for doc_id, score in pairs
        )

    rows = scores_df.collect()
    actual = sort_by_doc_id((row.doc_id, row.log10_score) for row in rows)
    assert actual == [
        (doc_id, pytest.approx(score)) for doc_id, score in sort_by_doc_id(expected)
    ]
    assert all(
        sum(row.n_matched) == row.n_words
        and (row.perplexity is None) == (not row.n_words)
        for row in rows
    )


@pytest.mark.parametrize(
    "order, sizes", [(3, {}), (4, {"block_bytes": 2_000, "bucket_ngrams": 300})]
)
def test_leave_one_out_scores_match_brute_force(spark, order, sizes):
    corpus_counts = ngram_counts((text for _, text in ROWS), order)
    expected = [
        (doc_id, brute_force(text, corpus_counts - ngram_counts([text], order), order))
        for doc_id, text in ROWS
    ]
    assert_scores(
        score_documents(
            with_conflicting_columns(make_documents_df(spark, ROWS), "block"),
            order=order,
            **sizes,
        ),
        expected,
    )


@pytest.mark.parametrize(
    "corpus", [ROWS[::2], ROWS[:9], []], ids=["half", "smaller", "empty"]
)
def test_scores_documents_with_saved_model_from_another_corpus(spark, tmp_path, corpus):
    counts = ngram_counts((text for _, text in corpus), 2)
    fit_language_model(
        make_documents_df(spark, corpus),
        f"{tmp_path}/model",
        order=2,
        bucket_ngrams=2_000,
    )
    model = LanguageModel(spark, f"{tmp_path}/model")
    saved_counts = sorted(row["count"] for row in model.counts(2).collect())
    assert saved_counts == sorted(
        count for ngram, count in counts.items() if len(ngram) == 2
    )
    scores_df = model.score(make_documents_df(spark, ROWS), block_bytes=2_000)
    assert_scores(
        scores_df, [(doc_id, brute_force(text, counts, 2)) for doc_id, text in ROWS]
    )


def test_text_longer_than_a_block_is_scored_in_full(spark):
    rows = [(1, generate_text(1, 200_000)), (2, generate_text(2, 500))]
    expected = [
        (doc_id, brute_force(text, ngram_counts([other_text], 3), 3))
        for (doc_id, text), (_, other_text) in zip(rows, rows[::-1])
    ]
    assert_scores(
        score_documents(make_documents_df(spark, rows), block_bytes=1 << 20), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents_df(spark, [])).count() == 0
