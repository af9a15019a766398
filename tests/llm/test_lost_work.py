"""Test that operators spanning multiple Spark jobs return the same result if the executor is lost between jobs."""

import pytest

from spreadlake.llm import corpus, queries
from spreadlake.llm.conversations import repair_conversations
from spreadlake.llm.spelling import group_spellings, extract_words
from tests.llm.texts import sort_rows


def spellings(spark, data_dir):
    return group_spellings(
        extract_words(corpus.read_corpus_table(spark, data_dir)), min_count=2, ratio=2
    )


def repaired_turns(spark, data_dir):
    return repair_conversations(
        corpus.read_corpus_table(spark, data_dir, "conversations")
    ).turns


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.token_files,
        queries.quality_scores,
        queries.packed_pieces,
        queries.benchmark_leaks,
        queries.language_model_scores,
        queries.near_duplicates,
        spellings,
        repaired_turns,
    ],
)
def test_result_is_unchanged_by_executor_loss_after_each_step(
    spark, sample_dir, lose_executor, monkeypatch, query
):
    expected = sort_rows(query(spark, sample_dir).collect())
    original_pin = corpus.pin

    def pin_and_lose_executor(df):
        pinned_df = original_pin(df)
        lose_executor()
        return pinned_df

    monkeypatch.setattr(corpus, "pin", pin_and_lose_executor)
    result_df = query(spark, sample_dir)
    result_df.collect()
    lose_executor()
    assert sort_rows(result_df.collect()) == expected
