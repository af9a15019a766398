import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spreadlake.llm import decontamination, queries
from spreadlake.llm.corpus import read_corpus_table
from spreadlake.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    Shingles,
    drop_contaminated,
    find_leaks,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    *((n, generate_text(n, 14 + 3 * n)) for n in range(12)),
    (3, generate_text(3, 23)),
    (20, None),
    (21, "row"),
    (22, ""),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize_words(text):
    return re.findall(
        rb"[a-z0-9\x80-\xff]+", (text or "").lower().replace("ß", "ss").encode()
    )


def max_window_similarity(text, item_text):
    def shingle_weights(words):
        weights = Counter()
        for shingle in zip(words, words[1:], words[2:]):
            weights[shingle] += sum(map(len, shingle))
        return weights

    words = tokenize_words(text)
    window_size = len(tokenize_words(item_text))
    item_weights = shingle_weights(tokenize_words(item_text))
    if not item_weights.keys() & shingle_weights(words).keys():
        return 0
    windows = (
        shingle_weights(words[start : start + window_size])
        for start in range(max(len(words) - window_size, 0) + 1)
    )
    return max(
        (
            (window & item_weights).total() / (window | item_weights).total()
            for window in windows
        ),
        default=0,
    )


@pytest.mark.parametrize("radius, block_bits", [(0, 16), (7, 8), (15, 8), (11, 16)])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(
    radius, block_bits
):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 20, replace=False))
        for n in range(300)
    ]
    query_hashes = indexed_hashes ^ np.array(flip_masks, np.uint64)
    groups = np.arange(300) % 7 // 6
    expected = np.nonzero(
        (np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius)
        & (groups == 0)
    )
    assert np.array_equal(
        HammingIndex(indexed_hashes, groups, radius, block_bits).search(
            query_hashes, 0
        ),
        expected,
    )


def test_sliding_simhash_matches_standalone_window_simhash():
    words = generate_text(1, 90).split()
    starts = np.array([0, 1, 5, 40, 41, 70])
    window_shingles = Shingles(
        pa.array([" ".join(words[start : start + 20]) for start in starts]), 3
    )
    sliding_hashes = Shingles(pa.array([" ".join(words)]), 3).simhashes(starts, 18)
    assert np.array_equal(
        sliding_hashes,
        window_shingles.simhashes(window_shingles.bounds[:-1], window_shingles.counts),
    )


@pytest.mark.parametrize("items_per_pass", [1_000, 5])
def test_leaks_match_brute_force(spark, items_per_pass):
    item_texts = dict(BENCHMARK_ITEMS)
    words = item_texts[11].split()
    rows = [
        (1, item_texts[0]),
        (
            2,
            f"{generate_text(50, 300)} {item_texts[3].upper().replace(' ', '!! ')} {generate_text(51, 9)} {item_texts[5]} {item_texts[5]}",
        ),
        (
            3,
            " ".join(
                [
                    generate_text(52, 30),
                    *words[:20],
                    "changed",
                    *words[21:],
                    generate_text(53, 30),
                ]
            ),
        ),
        (4, " ".join([generate_text(54, 40), *words[:20]])),
        (5, " ".join([*words[20:], generate_text(55, 1)])),
        (6, " ".join(words[:-1])),
        (None, f"{generate_text(56, 20_000)} {item_texts[7]}"),
        *EDGE_CASE_ROWS,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "leaks", "contaminated"
    ).coalesce(1)
    results = find_leaks(
        documents_df, make_benchmark_df(spark), MatchConfig(), items_per_pass
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in results) == sort_rows(rows)
    for row in results:
        expected = {
            item_id: similarity
            for item_id, text in item_texts.items()
            if (similarity := max_window_similarity(row.text, text)) >= 0.7
        }
        assert [(leak.item_id, leak.similarity) for leak in row.leaks] == sorted(
            expected.items()
        )
        assert row.contaminated == bool(expected)
    leaks_by_doc = {row.doc_id: row.leaks for row in results}
    assert [
        [(leak.first_word, leak.n_words) for leak in leaks_by_doc[doc_id]]
        for doc_id in (1, 2, 3)
    ] == [
        [(0, 14)],
        [(300, 23), (332, 29)],
        [(30, 47)],
    ]


def test_duplicate_rows_keep_their_leaks_and_text_is_not_materialized(
    spark, monkeypatch
):
    materialized_columns = []
    original_settle = decontamination.settle
    monkeypatch.setattr(
        decontamination,
        "settle",
        lambda df: materialized_columns.append(df.columns) or original_settle(df),
    )
    all_items_text = " ".join(text for _, text in BENCHMARK_ITEMS[:12])
    documents_df = make_documents_df(
        spark,
        [(1, all_items_text), (1, all_items_text), (1, None), (None, all_items_text)],
    ).coalesce(1)
    results = find_leaks(
        documents_df, make_benchmark_df(spark), MatchConfig(), 7
    ).collect()
    assert sorted([leak.item_id for leak in row.leaks] for row in results) == [
        [],
        *[list(range(12))] * 3,
    ]
    assert materialized_columns and not any(
        "text" in columns for columns in materialized_columns
    )


def test_detects_verbatim_items_regardless_of_spacing_script_or_length(spark):
    latin = generate_text(1, 20)
    chinese = "下列哪一项是光合作用的主要产物，并说明理由。"
    items = [
        (1, latin),
        (2, chinese),
        (3, "Two words"),
        (4, f"{'long' * 10**5} tail end"),
    ]
    expected_by_text = {
        latin.replace(" ", "\N{NO-BREAK SPACE}"): [1],
        latin.replace(" ", "\N{EM DASH}")
        .replace("a", "a\N{SOFT HYPHEN}")
        .replace("é", "e\u0301"): [1],
        latin.upper().replace("K", "\N{FULLWIDTH LATIN CAPITAL LETTER K}"): [1],
        f"{generate_text(56, 300_000)} {latin}": [1],
        chinese: [2],
        f"请回答{chinese.replace('，', ' ')}谢谢": [2],
        chinese[::-1]: [],
        "two, WORDS!": [3],
        "just two words among others": [],
        f"the {'long' * 10**5} tail end": [4],
    }
    results = (
        find_leaks(
            make_documents_df(spark, list(enumerate(expected_by_text))),
            make_benchmark_df(spark, items),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in results] == list(
        expected_by_text.values()
    )


def test_edited_items_have_high_recall_and_no_false_positives(spark):
    rng = random.Random(3)
    items = [(n, generate_text(n, 30 + n % 70)) for n in range(400)]
    rows = []
    for item_id, item_text in items:
        words = item_text.split()
        for _ in range(rng.randint(1, 4)):
            idx = rng.randrange(len(words))
            words[idx : idx + 1] = rng.choice([[], ["edited"], [words[idx], "added"]])
        rows.append(
            (
                item_id,
                " ".join(
                    [
                        generate_text(1_000 + item_id, 20),
                        *words,
                        generate_text(2_000 + item_id, 20),
                    ]
                ),
            )
        )
    expected_ids = {
        doc_id
        for (doc_id, text), (_, item_text) in zip(rows, items)
        if max_window_similarity(text, item_text) >= 0.7
    }
    flagged_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).filter("contaminated")
    flagged_ids = {row.doc_id for row in flagged_df.collect()}
    assert (
        flagged_ids <= expected_ids
        and len(flagged_ids) >= 0.9 * len(expected_ids) > 200
    )


def test_50_mb_benchmark_is_searched_in_one_pass(spark, monkeypatch):
    search_calls = []
    original_search = decontamination._search
    monkeypatch.setattr(
        decontamination,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    words_expr = (
        "transform(sequence(0, 14 + id % 9), place -> md5(concat(id, ' ', place)))"
    )
    benchmark_df = spark.range(85_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    assert benchmark_df.selectExpr("sum(length(text))").first()[0] > 50_000_000
    documents_df = make_documents_df(
        spark,
        [
            (
                1,
                f"{generate_text(1, 50)} {benchmark_df.filter('item_id = 777').first().text}",
            ),
            (2, generate_text(2, 50)),
        ],
    )
    assert sort_rows(
        find_leaks(documents_df, benchmark_df)
        .select("doc_id", "leaks.item_id")
        .collect()
    ) == [(1, [777]), (2, [])]
    assert len(search_calls) == 1


def test_query_breaks_similarity_ties_by_highest_item_id(spark, tmp_path):
    make_documents_df(
        spark,
        [
            (
                1,
                f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[9][1]} {BENCHMARK_ITEMS[4][1]}",
            )
        ],
    ).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark_df(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert queries.benchmark_leaks(spark, str(tmp_path)).collect() == [
        (1, True, 3, 9, 1.0)
    ]


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_tables(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(1, BENCHMARK_ITEMS[2][1]), *EDGE_CASE_ROWS]), "leaks"
    )
    clean_df = documents_df.filter("doc_id IS DISTINCT FROM 1")
    assert sort_rows(
        drop_contaminated(documents_df, make_benchmark_df(spark)).collect()
    ) == sort_rows(clean_df.collect())
    for items in ([], BENCHMARK_ITEMS[-3:]):
        assert (
            drop_contaminated(documents_df, make_benchmark_df(spark, items)).count()
            == documents_df.count()
        )
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )


def test_query_flags_sample_documents_containing_a_benchmark_item(spark, sample_dir):
    items = [
        b" ".join(tokenize_words(row.text))
        for row in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    documents = read_corpus_table(spark, sample_dir).collect()
    expected_ids = {
        row.doc_id
        for row in documents
        if any(item in b" ".join(tokenize_words(row.text)) for item in items)
    }
    flagged_rows = (
        queries.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in flagged_rows} == expected_ids
