"""Queries that run each corpus operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.llm.corpus import read_corpus_table
from spreadlake.llm.decontamination import find_leaks
from spreadlake.llm.language_model import score_documents
from spreadlake.llm.licenses import scan_licenses
from spreadlake.llm.near_duplicates import near_duplicate_classes
from spreadlake.llm.packing import chunk_documents, pack_pieces
from spreadlake.llm.personal_data import KINDS, find_personal_data
from spreadlake.llm.quality_classifier import co_train, store_features
from spreadlake.llm.repetition import apply_repetition_rules
from spreadlake.llm.substring_dedup import find_repeated_passages
from spreadlake.llm.token_counts import count_tokens
from spreadlake.llm.token_files import read_token_files, write_token_files
from spreadlake.llm.tokenizer import token_ids_checksum, resolve_tokenizer_path
from spreadlake.session import new_workspace_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
END_ID = 1
SEQUENCE_TOKENS = 4096


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on duplicate 200-byte substrings and a hash of the deduplicated text."""
    deduplicated = find_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, token count and checksum."""
    path = new_workspace_path(spark, "token-files")
    documents = read_corpus_table(spark, data_dir)
    metadata = [name for name in ("lang", "source") if name in documents.columns]
    write_token_files(
        documents, path, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID, metadata
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        "n_tokens",
        token_ids_checksum("token_ids").alias("ids_crc32"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return each chunk's checksum and position."""
    documents = read_corpus_table(spark, data_dir)
    chunks = chunk_documents(
        documents, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    chunk_checksums = chunks.withColumn(
        "ids_crc32", token_ids_checksum("token_ids")
    ).drop("token_ids")
    return pack_pieces(chunk_checksums, SEQUENCE_TOKENS)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, repetition metrics and whether it passes the repetition rules."""
    metrics = apply_repetition_rules(read_corpus_table(spark, data_dir))
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(
        "doc_id",
        *base_columns,
        "n_maximal_repeats",
        "longest_repeat",
        "n_covered_words",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train on the labelled documents and return each document's predicted probabilities and `kept` flag."""
    features = store_features(read_corpus_table(spark, data_dir))
    model = co_train(features, read_corpus_table(spark, data_dir, "labels"))
    return model.score_features(features).select(
        "doc_id", "kept", "score", "p_quality", "p_toxic"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their location and a permissiveness score."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best match (highest ID breaks ties)."""
    matches = find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    best_match = F.array_max(
        F.transform("leaks", lambda leak: F.struct(leak.similarity, leak.item_id))
    )
    return matches.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        best_match.cast("struct<similarity:double,item_id:long>").alias("best"),
    ).select("doc_id", "contaminated", "n_items", "best.item_id", "best.similarity")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score under a leave-one-out trigram model and its match count per n-gram order."""
    scores = score_documents(read_corpus_table(spark, data_dir), order=3)
    column_names = ["n_unseen", "n_unigrams", "n_bigrams", "n_trigrams"]
    match_counts = {
        name: F.col("n_matched")[order] for order, name in enumerate(column_names)
    }
    return scores.withColumns(match_counts).drop("n_matched")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document line, with its span and its share of the full document's token count."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    lines = token_counts.select(
        "doc_id",
        F.col("n_tokens").alias("document_tokens"),
        F.posexplode("section_tokens").alias("line", "part"),
    )
    return lines.select("doc_id", "line", "part.*", "document_tokens").drop("name")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest ID and the size of each document's cluster of exact and near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of the unobfuscated PII matches, plus the spans of all matches."""

    def format_spans(matches: Column) -> Column:
        return F.array_join(
            F.transform(matches, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(unobfuscated, lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    all_matches = F.col("personal_data")
    unobfuscated = F.filter(all_matches, lambda x: ~x.disguised)
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, KINDS),
        F.sha2(format_spans(unobfuscated), 256).alias("base_sha256"),
        format_spans(all_matches).alias("spans"),
        (F.size(all_matches) - F.size(unobfuscated)).cast("long").alias("n_disguised"),
    )
