"""Map rare spelling variants to their canonical forms using PartEnum signatures (Arasu et al., 2006).

Each word is encoded as a binary vector with one dimension for the first `a`, one for the second `a`,
and so on. A single edit changes at most two dimensions. PartEnum partitions the dimensions and enumerates
subsets of the parts so that vectors within that Hamming distance match exactly on at least one subset.
An equi-join on these signatures therefore finds every near pair, which is then verified by edit distance.

Anagrams share all their signatures, so bucket sizes are unbounded. Oversized buckets are split without
losing any pairs: an edit falls in one half of a word, so the other half must match. Splitting repeats
until the bucket is small enough, or its words differ at only one position and are all one edit apart.
"""

from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.columns import with_sequential_columns
from spreadlake.llm.corpus import settle, normalized_text
from spreadlake.operators.lookup import lookup_join, salted_join

LATIN_LETTER = "[A-Za-zÀ-ÿ]"

# Maximum Hamming distance of one edit: a substitution clears one dimension and sets another.
_MAX_DISTANCE = 2
# Spark's edit distance takes quadratic time, so longer segments are split even in a two-word bucket.
_MAX_SEGMENT_LENGTH = 1024


@dataclass(frozen=True)
class PartEnum:
    """Partitioning of the dimensions into `n_groups` groups of `n_parts` parts. Settings affect only performance.

    More parts give more signatures per word and fewer false positives. Buckets with more than
    `max_bucket` words are split before candidate pairs are generated.
    """

    n_groups: int = 1
    n_parts: int = 4
    max_bucket: int = 48

    def __post_init__(self):
        if (
            self.n_groups < 1
            or self.n_parts <= _MAX_DISTANCE // self.n_groups
            or self.max_bucket < 1
        ):
            raise ValueError(
                "A signature needs a part that no edit has touched, and a bucket room for a word"
            )

    def choices(self) -> list[tuple[int, ...]]:
        """Return the part indices that make up each signature.

        By the pigeonhole principle, some group has at most `_MAX_DISTANCE // n_groups` differing dimensions.
        Enumerating every way to omit that many of its parts gives a signature that excludes them all.
        """
        subset_size = self.n_parts - _MAX_DISTANCE // self.n_groups
        groups = (
            range(group * self.n_parts, (group + 1) * self.n_parts)
            for group in range(self.n_groups)
        )
        return [
            subset for parts in groups for subset in combinations(parts, subset_size)
        ]


def extract_words(
    documents: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return a (`doc_id`, `word`) row per maximal run of at least `min_length` letters, lowercasing only A-Z."""
    matches = F.regexp_extract_all(
        normalized_text(), F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    is_ascii = F.octet_length("run") == F.length("run")
    word = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", ascii_uppercase, ascii_lowercase)
    )
    return documents.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def with_signatures(words: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Add a `signatures` column. Words whose letter vectors are within Hamming distance 2 share a signature."""
    word = F.col("word")
    n_parts = scheme.n_groups * scheme.n_parts

    def hash_occurrences(letter: Column) -> Column:
        count = F.length(word) - F.length(F.replace(word, letter))
        return F.transform(
            F.sequence(F.lit(1), count),
            lambda occurrence: F.xxhash64(letter, occurrence),
        )

    def hash_projection(part: int) -> Column:
        dimensions = F.filter(
            "ones", lambda dimension: F.pmod(dimension, F.lit(n_parts)) == part
        )
        return F.aggregate(
            dimensions,
            F.lit(0).cast("long"),
            lambda acc, dimension: acc.bitwiseXOR(dimension),
        )

    signatures = (
        F.xxhash64(F.lit(subset_idx), *(F.col("projections")[part] for part in subset))
        for subset_idx, subset in enumerate(scheme.choices())
    )
    return with_sequential_columns(
        words,
        ones=F.flatten(
            F.transform(F.array_distinct(F.split(word, "")), hash_occurrences)
        ),
        projections=F.array(*map(hash_projection, range(n_parts))),
        signatures=F.array(*signatures),
    ).drop("ones", "projections")


def _assign_buckets(vocabulary: DataFrame, max_bucket_size: int) -> DataFrame:
    """Assign each word to the buckets for its own length and for words one character longer.

    Words in a bucket share a prefix of length `head` and a suffix of length `tail`, and differ only in the `stretch` between.
    """
    word, size, prefix_len, suffix_len = map(F.col, ("word", "size", "head", "tail"))
    segment_len = size - prefix_len - suffix_len
    midpoint = prefix_len + F.shiftright(segment_len, 1)

    def make_sub_bucket(new_prefix_len: Column, new_suffix_len: Column) -> Column:
        bucket = F.xxhash64(
            "bucket",
            new_prefix_len,
            F.left(word, new_prefix_len),
            F.right(word, new_suffix_len),
        )
        return F.struct(
            bucket.alias("bucket"),
            new_prefix_len.alias("head"),
            new_suffix_len.alias("tail"),
        )

    sub_buckets = F.array(
        make_sub_bucket(midpoint, suffix_len),
        make_sub_bucket(prefix_len, size - midpoint),
    )
    weight = F.when(segment_len > _MAX_SEGMENT_LENGTH, max_bucket_size).otherwise(1)
    entries = (
        vocabulary.withColumn(
            "size", F.explode(F.array(F.length(word), F.length(word) + 1))
        )
        .select("word", "n", "size", F.explode("signatures").alias("bucket"))
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", size),
                "head": F.lit(0),
                "tail": F.lit(0),
                "is_new": F.lit(True),
            }
        )
    )
    while True:
        bucket_loads = (
            entries.filter(F.col("is_new") & (segment_len > 1))
            .groupBy("bucket")
            .agg(F.sum(weight).alias("load"))
        )
        oversized_buckets = settle(bucket_loads.filter(F.col("load") > max_bucket_size))
        if oversized_buckets.isEmpty():
            segment = word.substr(
                prefix_len + 1, F.length(word) - prefix_len - suffix_len
            ).alias("stretch")
            return entries.select(
                "bucket",
                "word",
                "n",
                "head",
                segment,
                (size == F.length(word)).alias("has_size"),
            )
        should_split = F.isnotnull("load") & (segment_len > 1)
        assignments = F.when(should_split, sub_buckets).otherwise(
            F.array(F.struct("bucket", "head", "tail"))
        )
        entries = lookup_join(entries, oversized_buckets, ["bucket"], "left").select(
            "word", "n", "size", should_split.alias("is_new"), F.inline(assignments)
        )


def find_near_pairs(vocabulary: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return all pairs `word` < `other` at edit distance 1, with their counts `n` and `other_n`.

    `vocabulary` must contain distinct words with `n` and `signatures` columns. It is scanned multiple times.
    """
    entries = _assign_buckets(vocabulary, max_bucket_size)
    other_entries = entries.toDF(
        "bucket", "other", "other_n", "other_head", "other_stretch", "other_has_size"
    )
    is_candidate = (F.col("has_size") | F.col("other_has_size")) & (
        F.col("word") < F.col("other")
    )
    affixes = F.overlay("word", F.lit(""), F.col("head") + 1, F.length("stretch"))
    other_affixes = F.overlay(
        "other", F.lit(""), F.col("other_head") + 1, F.length("other_stretch")
    )
    is_one_edit = F.levenshtein("stretch", "other_stretch", 1) == 1
    return (
        entries.join(other_entries.hint("merge"), "bucket")
        .filter(
            is_candidate
            & is_one_edit
            & (F.col("head") == F.col("other_head"))
            & (affixes == other_affixes)
        )
        .select("word", "n", "other", "other_n")
        .distinct()
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a `form` by pointer jumping, doubling the hops on each pass."""
    roots = forms.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = roots.toDF("root", "further")
        joined = settle(salted_join(roots, next_hops, "root", "word", "left"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter(F.isnotnull("further")).isEmpty():
            return roots


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Return one row per `word` that has at least `min_length` code points and occurs `n` >= `min_count` times.

    `n_near` counts the word's neighbours: qualifying words one code point insertion, deletion or
    substitution away. The most frequent neighbour (first in code point order on ties) becomes the word's
    `form` if its count `form_n` is at least `ratio` times `n`; otherwise both are null. `root` is the
    end of the chain of forms, or the word itself if it has no form.

    Each row of `occurrences` is one occurrence of `word`, so duplicate rows are counted. Null and empty
    words and other columns are ignored. Word length is unbounded, and empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could go round in a circle"
        )
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    frequent_words = counts.filter(
        (F.col("n") >= min_count) & (F.length("word") >= max(min_length, 1))
    )
    vocabulary = settle(with_signatures(frequent_words, scheme))

    def make_edge(
        word_col: str, count_col: str, other_col: str, other_count_col: str
    ) -> Column:
        neighbour = F.struct(
            (-F.col(other_count_col)).alias("rarity"), F.col(other_col).alias("form")
        )
        return F.struct(
            F.col(word_col).alias("word"),
            F.col(count_col).alias("n"),
            neighbour.alias("neighbour"),
        )

    symmetric_edges = F.array(
        make_edge("word", "n", "other", "other_n"),
        make_edge("other", "other_n", "word", "n"),
    )
    form_n = -F.col("best.rarity")
    is_variant = form_n >= ratio * F.col("n")
    forms = settle(
        find_near_pairs(vocabulary, scheme.max_bucket)
        .select(F.inline(symmetric_edges))
        .unionByName(vocabulary.select("word", "n"), allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("neighbour").alias("n_near"), F.min("neighbour").alias("best"))
        .withColumns(
            {
                "form": F.when(is_variant, F.col("best.form")),
                "form_n": F.when(is_variant, form_n),
            }
        )
        .drop("best")
    )
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
