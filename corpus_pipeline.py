"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last return the columns of `documents`. For
edge cases (nulls, duplicates, empty texts, extra columns), see the operator that each stage calls.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spreadlake.llm.corpus import read_corpus_table
from spreadlake.llm.decontamination import drop_contaminated
from spreadlake.llm.near_duplicates import drop_near_duplicates
from spreadlake.llm.packing import chunk_documents, pack_pieces
from spreadlake.llm.quality_classifier import train_quality_model
from spreadlake.llm.queries import END_ID, SEQUENCE_TOKENS, TRAINING_TOKENIZER
from spreadlake.llm.substring_dedup import remove_repeated_passages
from spreadlake.llm.tokenizer import resolve_tokenizer_path
from spreadlake.session import new_workspace_path
from spreadlake.sinks.storage import Folder, write_once


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier labels as low quality or toxic."""
    return train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 200 bytes or more, and drop documents left empty."""
    return remove_repeated_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, `sequence_id` and `offset` in that sequence."""
    chunks_df = chunk_documents(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def _write_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, path: str
) -> None:
    stage(docs.sparkSession, docs, sf_dir).write.parquet(path)


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run the stages on `documents`, materializing each output as Parquet in the shared folder.

    Each stage's output is committed atomically. Pass the `workspace` of an interrupted run to resume
    after its last completed stage.
    """
    output_dir = Folder(
        spark, workspace or new_workspace_path(spark, "corpus-pipeline")
    )
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_output = write_once(
            output_dir, name, partial(_write_stage, stage, docs, sf_dir)
        )
        docs = spark.read.parquet(stage_output.path)
    return docs
