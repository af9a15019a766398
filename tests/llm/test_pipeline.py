from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spreadlake.llm import corpus
from spreadlake.llm.corpus import read_corpus_table
from spreadlake.llm.tokenizer import resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(7001, 20)
PASSAGE = generate_text(7002, 70)
CLEAN_DOCS = {n: generate_text(n, 120) for n in range(200)}
# Synthetic documents for the stages to filter. "grumpf" is a made-up toxic word.
TOXIC_DOCS = {n: f"{generate_text(n, 90)} grumpf" for n in range(200, 260)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: CLEAN_DOCS[2] + " and one more line"}
SHARED_PASSAGE_DOCS = {
    n: f"{generate_text(n, 60)} {n}|{PASSAGE}|{n % 10} {generate_text(2 * n, 60)}"
    for n in (400, 401)
}
CONTAMINATED_DOCS = {
    500: f"{generate_text(500, 50)} {ITEM.upper()} {generate_text(501, 50)}"
}
ROWS = [
    *(
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    ).items(),
    *EDGE_CASE_ROWS,
]


def write_tables(spark, base_dir: Path, rows: list[tuple]) -> str:
    labels = [(n, 1, int(n in TOXIC_DOCS)) for n in [*CLEAN_DOCS, *TOXIC_DOCS] if n % 4]
    documents = make_documents_df(spark, rows).selectExpr(
        "*", "CAST(NULL AS STRING) AS lang", "'web' AS source", "0L AS n_chars"
    )
    tables = {
        "documents": with_conflicting_columns(
            documents, "kept", "leaks", "node", "length"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, ITEM), (None, None)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list[list]:
    """Return the input rows followed by the output rows of each pipeline stage."""
    base_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_tables(spark, base_dir, ROWS)
    tables = [read_corpus_table(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, tables[-1], data_dir).write.parquet(f"{base_dir}/{name}")
        tables.append(spark.read.parquet(f"{base_dir}/{name}"))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    return [table.collect() for table in tables]


def test_each_stage_drops_only_expected_documents(stages):
    ids = [{row.doc_id for row in rows} for rows in stages]
    blank_ids, repetitive_ids = {901, 902}, {907, 908}
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(TOXIC_DOCS),
        set(DUPLICATE_DOCS) | blank_ids,
        repetitive_ids,
        set(CONTAMINATED_DOCS),
        set(),
    ]
    assert sum(row.doc_id == 905 for row in stages[2]) == 1


def test_removes_shared_passage_and_preserves_clean_texts(stages):
    rows_by_id = {row.doc_id: row for row in stages[4]}
    assert all(rows_by_id[n].text == text for n, text in CLEAN_DOCS.items())
    for n, text in SHARED_PASSAGE_DOCS.items():
        assert (rows_by_id[n].text, rows_by_id[n].n_chars) == (
            text.replace(f"|{PASSAGE}|", ""),
            len(text) - len(PASSAGE) - 2,
        )


def test_last_stage_packs_tokens_of_all_remaining_documents(stages):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = [
        [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        for row in stages[4]
    ]
    assert sorted(piece.token_ids for piece in stages[5]) == sorted(expected)
    assert (
        len({piece.sequence_id for piece in stages[5]})
        <= sum(map(len, expected)) // 4096 + 2
    )
    assert max(piece.offset + piece.length for piece in stages[5]) <= 4096


def test_pipeline_tolerates_executor_loss_after_every_step(
    spark, stages, tmp_path, monkeypatch, lose_executor
):
    original_pin = corpus.pin

    def pin_and_lose_executor(df):
        pinned_df = original_pin(df)
        lose_executor()
        return pinned_df

    monkeypatch.setattr(corpus, "pin", pin_and_lose_executor)
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, ROWS))
    assert sort_rows(packed_df.collect()) == sort_rows(stages[-1])


def test_pipeline_handles_empty_corpus_and_resumes_after_failure(
    spark, tmp_path, monkeypatch, fail_move
):
    data_dir = write_tables(spark, tmp_path, [])
    workspace = f"{tmp_path}/work"
    fail_move(3)
    with pytest.raises(OSError, match="storage is down"):
        corpus_pipeline.run(spark, data_dir, workspace)
    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES[:2]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", completed_stages + corpus_pipeline.STAGES[2:]
    )
    packed_df = corpus_pipeline.run(spark, data_dir, workspace)
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
