import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadlake.llm import queries, substring_dedup
from spreadlake.llm.corpus import read_corpus_table
from spreadlake.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from spreadlake.llm.suffix_sort import (
    common_prefix_lengths,
    key_matrix,
    multikey_quicksort,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, size):
    """Yield the document ID, maximal removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_removed = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                is_removed[i + 1 : i + 1 + size] = True
        boundaries = np.flatnonzero(is_removed[1:] != is_removed[:-1]).tolist()
        remaining = np.frombuffer(text, np.uint8)[~is_removed[1:-1]].tobytes()
        yield doc_id, list(zip(boundaries[::2], boundaries[1::2])), remaining


def assert_matches_brute_force(documents, rows, size, **options):
    actual = find_repeated_passages(documents, size, **options).collect()
    assert sort_rows(
        (r.doc_id, [tuple(s) for s in r.removed], bytes(r.kept)) for r in actual
    ) == sort_rows(brute_force(rows, size))
    assert all(r.n_bytes == r.n_removed + len(r.kept) for r in actual)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00é", max_size=10), min_size=1, max_size=40), st.booleans()
)
def test_multikey_quicksort_matches_builtin_sort(texts, reverse):
    strings = [text.encode() for text in texts]
    keys = key_matrix(pa.array(strings), 20, reverse)
    order = multikey_quicksort(keys, np.arange(len(texts)), np.arange(len(texts)) == 0)
    padded = [string[:: -1 if reverse else 1].ljust(24, b"\0") for string in strings]
    ordered = [padded[i] for i in order]
    assert ordered == sorted(padded)
    prefix_lengths = [
        max(n for n in range(25) if a[:n] == b[:n])
        for a, b in zip(ordered, ordered[1:])
    ]
    assert common_prefix_lengths(keys, order).tolist() == [-1, *prefix_lengths]


def test_matches_brute_force_on_length_threshold_duplicates_and_edge_cases(spark):
    passage = generate_text(0, 80).encode().decode("ascii", "ignore")
    rows = [
        *((n, f"{generate_text(n, 50)}{n}{passage[:199]}{n}") for n in (1, 2)),
        *((n, f"{n}{passage[200:400]}{n}{generate_text(n, 50)}") for n in (3, 4)),
        *[(5, generate_text(5, 100))] * 2,
        *((doc_id, generate_text(6, 100)) for doc_id in (6, 7, None)),
        (8, generate_text(8, 60) + " and again " + generate_text(8, 60)),
        (9, generate_text(9, 30_000)),
        (10, generate_text(9, 30_000)[60_000:70_000]),
        *EDGE_CASE_ROWS,
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "spans", "N_BYTES"
    )
    assert_matches_brute_force(documents, rows, 200)


@pytest.mark.parametrize(
    "size, alphabet", [(8, "abc\x00"), (13, "ab"), (30, "aaaaaaaaaaab")]
)
def test_finds_duplicate_windows_across_small_buckets(spark, size, alphabet):
    rng = random.Random(size)
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 120)))) for n in range(60)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, size, bucket_suffixes=150
    )


def test_finds_frequent_passage_split_across_buckets(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {generate_text(0, 45 if n % 3 else 15)} {generate_text(1000 + n, 40)}",
        )
        for n in range(1, 150)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, 200, bucket_suffixes=60
    )


def test_suffix_sort_finds_all_repeats_without_combining_texts(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_COMBINE_BYTES", 1)
    rows = [
        (
            n,
            f"{generate_text(100 + n % 25, 40)} {generate_text(n % 4, 45)} {generate_text(1000 + n % 30, 40)}",
        )
        for n in range(40)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, 200, bucket_suffixes=60
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    passage = "p" + generate_text(1, 60) + "p"
    rows = [
        (1, f"left é{passage}é right"),
        (2, f"first è{passage}è last"),
        (3, passage),
        (4, None),
        (5, "short"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, rows).selectExpr("*", "7L AS n_chars"),
        "kept",
        "source_row",
    )
    result_df = remove_repeated_passages(documents)
    assert result_df.dtypes == documents.dtypes
    assert sort_rows(
        result_df.select("doc_id", "text", "n_chars", "kept").collect()
    ) == [
        (1, "left é right", 12, "extra"),
        (2, "first è last", 12, "extra"),
        (4, None, 7, "extra"),
        (5, "short", 7, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = (
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, spans, remaining), (_, text) in zip(brute_force(rows, 200), rows)
    )
    assert sort_rows(
        queries.repeated_passages(spark, sample_dir).collect()
    ) == sort_rows(expected)
