"""Test that texts longer than SLICE_BYTES are processed to the end. The texts and the toxic word are synthetic."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spreadlake.llm import queries
from spreadlake.llm.corpus import SLICE_BYTES
from spreadlake.llm.tokenizer import resolve_tokenizer_path
from tests.llm.texts import generate_text
from tests.support import make_arrow_table

N_WORDS = 180_000
OPENING = generate_text(1, N_WORDS)
PASSAGE = generate_text(2, 300)
LONG_TEXTS = {
    1: f"{OPENING} 1|{PASSAGE}|2 3|{PASSAGE}|4 all rights reserved grumpf",
    2: f"{OPENING} and a short ending",
    3: f"{OPENING} {generate_text(3, N_WORDS // 2)}",
}
SHORT_TEXTS = {
    n: generate_text(n, 80) + " grumpf" * (n % 4 == 0) for n in range(10, 210)
}


@pytest.fixture(scope="module")
def of_long_texts(spark, tmp_path_factory):
    assert len(OPENING) > SLICE_BYTES
    data_dir = tmp_path_factory.mktemp("long")
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in SHORT_TEXTS]
    pq.write_table(
        make_arrow_table(
            (LONG_TEXTS | SHORT_TEXTS).items(), "doc_id long, text string"
        ),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int, toxic int"),
        data_dir / "labels.parquet",
    )
    return lambda query: sorted(
        query(spark, str(data_dir)).filter("doc_id < 10").collect()
    )


def test_detects_repeats_license_notices_and_toxicity_at_end_of_text(of_long_texts):
    dedup_stats = of_long_texts(queries.repeated_passages)[0]
    assert (dedup_stats.n_spans, dedup_stats.n_removed) == (
        3,
        len(f"{OPENING} |{PASSAGE}||{PASSAGE}|".encode()),
    )
    assert of_long_texts(queries.repetition_rules)[0].n_words == len(
        LONG_TEXTS[1].split()
    )
    assert [
        row.longest_repeat > 200 for row in of_long_texts(queries.repetition_rules)
    ] == [True, False, False]
    assert [row.first_word for row in of_long_texts(queries.license_scan)] == [
        N_WORDS + 604,
        None,
        None,
    ]
    assert [row.kept for row in of_long_texts(queries.quality_scores)] == [
        False,
        True,
        True,
    ]


def test_texts_diverging_after_first_slice_are_not_near_duplicates(of_long_texts):
    assert [row.class_id for row in of_long_texts(queries.near_duplicates)] == [1, 1, 3]


def test_all_tokens_are_written_and_packed(of_long_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    token_ids = np.array(
        [*tokenizer.encode(LONG_TEXTS[1], add_special_tokens=False).ids, 1], "<u4"
    )
    assert of_long_texts(queries.token_files)[0] == (
        1,
        0,
        len(token_ids),
        zlib.crc32(token_ids),
    )
    checksums = [
        row.ids_crc32 for row in of_long_texts(queries.packed_pieces) if row.doc_id == 1
    ]
    assert checksums == [
        zlib.crc32(token_ids[start : start + 4096])
        for start in range(0, len(token_ids), 4096)
    ]
