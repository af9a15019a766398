import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spreadlake.llm import queries, tokenizer
from spreadlake.llm.corpus import read_corpus_table
from spreadlake.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_packing,
)
from spreadlake.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from spreadlake.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

WORD_BPE_PATH = resolve_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(WORD_BPE_PATH)
ENCODER = Encoder(Path(WORD_BPE_PATH).read_text())
ROWS = [
    *((n, generate_text(n, n % 90)) for n in random.Random(0).sample(range(400), 400)),
    *EDGE_CASE_ROWS,
]


def reference_token_ids(text, hf_tokenizer=REFERENCE_TOKENIZER):
    return [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def checksum(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts), 1)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text(" \t\n\v\f\r\x1c\x85 ́'sSΣ1.e"), min_size=1, max_size=5
    )
)
def test_cached_words_match_reference_tokenizer(texts):
    assert encode_to_lists(ENCODER, texts) == [
        reference_token_ids(text) for text in texts
    ]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"IJsSdé.,!'1 \n\u0307\u030c", "<|endoftext|>", "<|Endoftext|>", "'Ll"]
        )
    ).map("".join)
)
def test_capitalization_and_trailing_punctuation_match_reference_tokenizer(text):
    assert (
        ENCODER._by_word
        and encode_to_lists(ENCODER, [text, text]) == [reference_token_ids(text)] * 2
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_correct_with_cache_eviction_or_whitespace_sensitive_tokenizer(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_WORDS", 50)
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text())
    hf_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for _, text in ROWS[-40:]:
        assert encode_to_lists(encoder, [text or ""]) == [
            reference_token_ids(text, hf_tokenizer)
        ]


@pytest.mark.parametrize(
    "encoding, expected",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_round_trip_in_order_with_requested_layout(
    spark, tmp_path, encoding, expected
):
    path = str(tmp_path / "corpus")
    layout = TokenFileLayout(encoding, row_group_bytes=16 << 10, page_rows=16)
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, ROWS)),
        path,
        WORD_BPE_PATH,
        1,
        ["score"],
        layout,
        n_shards=3,
    )
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert sort_rows((r.doc_id, r.token_ids, r.score) for r in rows) == sort_rows(
        (doc_id, reference_token_ids(text), "extra") for doc_id, text in ROWS
    )
    assert [r.start for r in rows] == [
        0,
        *(r.start + len(r.token_ids) for r in rows[:-1]),
    ]
    assert [r.doc_id for r in rows] == [
        None,
        None,
        *sorted(n for n, _ in ROWS if n is not None),
    ]

    files = [
        pq.ParquetFile(file) for file in sorted(Path(path, "tokens").glob("*.parquet"))
    ]
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == [
        r.doc_id for r in rows
    ]
    assert len(files) == 3 and files[1].num_row_groups > 1
    row_group = files[1].metadata.row_group(0)
    assert (
        row_group.column(0).has_column_index
        and row_group.column(row_group.num_columns - 1).has_offset_index
    )
    assert expected in row_group.column(row_group.num_columns - 1).encodings


def test_metadata_lookup_pushes_down_filter_and_prunes_token_ids(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, ROWS), str(tmp_path / "corpus"), WORD_BPE_PATH, 1
    )
    lookup_df = (
        read_token_files(spark, str(tmp_path / "corpus"))
        .filter("doc_id = 7")
        .select("n_tokens")
    )
    plan = lookup_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan
    assert lookup_df.first().n_tokens == len(reference_token_ids(generate_text(7, 7)))


def test_handles_empty_input_and_rejects_invalid_arguments(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    write_token_files(empty_df, str(tmp_path / "corpus"), WORD_BPE_PATH, 1)
    assert read_token_files(spark, str(tmp_path / "corpus")).count() == 0
    assert pack_pieces(chunk_documents(empty_df, WORD_BPE_PATH, 1, 64), 64).count() == 0
    with pytest.raises(ValueError, match="metadata"):
        write_token_files(
            with_conflicting_columns(empty_df),
            str(tmp_path / "other"),
            WORD_BPE_PATH,
            1,
            ["start"],
        )
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), 64)


def best_fit_decreasing(lengths, capacity):
    """Return the sorted bin loads produced by best-fit decreasing bin packing."""
    bins = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [i for i, load in enumerate(bins) if load + length <= capacity]
        if candidate_bins:
            bins[max(candidate_bins, key=bins.__getitem__)] += length
        else:
            bins.append(length)
    return sorted(bins)


@given(st.lists(st.integers(1, 32) | st.integers(1, 6), max_size=200))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    loads = defaultdict(int)
    for run in plan_packing(Counter(lengths), 32):
        for piece_index in range(run.n_pieces):
            sequence, slot = divmod(piece_index, run.per_sequence)
            assert (
                loads[run.first_sequence + sequence]
                == run.first_offset + slot * run.length
            )
            loads[run.first_sequence + sequence] += run.length
    assert sorted(loads.values()) == best_fit_decreasing(lengths, 32)


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(
            plan_packing(
                {length: rng.randint(1, 10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 40_000
    )


def test_packed_sequences_contain_every_token_exactly_once(spark):
    rows = [*ROWS, *((n, "one length for many") for n in range(1000, 1300))]
    pieces = chunk_documents(
        with_conflicting_columns(make_documents_df(spark, rows), "length"),
        WORD_BPE_PATH,
        1,
        128,
    )
    packed_df = pack_pieces(pieces, 128)
    expected = [
        (doc_id, start // 128, start, ids[start : start + 128])
        for doc_id, ids in (
            (doc_id, reference_token_ids(text)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 128)
    ]
    actual = packed_df.collect()
    assert sort_rows(
        (r.doc_id, r.piece, r.start, r.token_ids) for r in actual
    ) == sort_rows(expected)
    sequences = {
        r.sequence_id: r.token_ids for r in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[r.sequence_id][r.offset : r.offset + r.length] == r.token_ids
        for r in actual
    )
    assert sorted(map(len, sequences.values())) == best_fit_decreasing(
        [r.length for r in actual], 128
    )


def test_queries_match_reference_on_sample_corpus(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir).orderBy("doc_id").collect()
    tokens_by_doc = {row.doc_id: reference_token_ids(row.text) for row in documents}
    expected = []
    start = 0
    for doc_id, token_ids in tokens_by_doc.items():
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert sort_rows(queries.token_files(spark, sample_dir).collect()) == sort_rows(
        expected
    )

    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        r.ids_crc32 == checksum(tokens_by_doc[r.doc_id][r.start : r.start + 4096])
        for r in pieces
    )
    assert sum(r.length for r in pieces) == start
    assert len({r.sequence_id for r in pieces}) == len(
        best_fit_decreasing([r.length for r in pieces], 4096)
    )
