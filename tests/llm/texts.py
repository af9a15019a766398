"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi né ru sa tö ve wy zu ba de fi go ñu".split()

# Null and duplicate IDs, duplicate rows, and texts that are null, empty, blank, very long or not prose.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "one"),
    (None, "a row without an id"),
    (None, None),
    (904, "the same id"),
    (904, "but another text"),
    (905, "a repeated row, twice over"),
    (905, "a repeated row, twice over"),
    (
        906,
        "nul\x00byte, emoji 🙂, 漢字 and no ASCII space <|endoftext|> IT'S İ\r\n\r\nΣΑΣ é",
    ),
    (907, "x" * 30_000),
    (908, "ab " * 5_000),
]


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words with one to four syllables. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(documents: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' intermediate and output columns, plus one that needs quoting."""
    conflicting_names = (
        "row_id",
        "text_hash",
        "row",
        "start",
        "shard",
        "score",
        "an.odd name",
        *names,
    )
    return documents.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in conflicting_names)
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted((tuple(row) for row in rows), key=repr)
