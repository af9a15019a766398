"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007), using joins on count tables.

Fitting writes one count table per order, bucketed by n-gram hash. Scoring explodes documents into
n-grams, buckets them the same way and joins them to the table bucket by bucket. The counts are then
regrouped with their documents, and word scores are summed per document. The model is never
collected or broadcast.

One row per n-gram would shuffle dozens of times the corpus size. Instead, documents are batched into
blocks, n-gram counts are pre-aggregated within each block, and each shuffled row holds all entries for
one (block, bucket) pair. This also mitigates skew: even the most frequent n-gram has one entry per block.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlake.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    flatten_bytes,
    list_array,
    concat_ranges,
    is_run_start,
)
from spreadlake.llm.corpus import (
    arrow_schema,
    shuffle_cleanup,
    map_slices,
    record_batch,
    settle,
    normalized_text,
)
from spreadlake.llm.words import Words
from spreadlake.session import new_workspace_path

BLOCK_BYTES = 4 << 20
BUCKET_NGRAMS = 2_000_000

_NGRAMS_PER_ROW = 512
_NGRAM_SCHEMA = "bucket long, block long, ngrams array<long>, counts binary"
_TABLE_SCHEMA = "bucket long, ngrams array<long>, counts array<long>"
_COUNT_SCHEMA = "block long, n int, bucket long, counts binary"
_SCORE_SCHEMA = "doc_id long, n_words long, log10_score double, perplexity double, n_matched array<long>"


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode lists of counts as varints (seven bits per byte), since most counts are small."""
    sizes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, "right")
    byte_indices = concat_ranges(np.zeros_like(sizes), sizes)
    offsets = sizes_to_bounds(sizes)
    encoded = ((np.repeat(values, sizes) >> 7 * byte_indices) & 0x7F).astype(np.uint8)
    encoded[offsets[1:] - 1] |= 0x80
    return binary_array(encoded, offsets[bounds])


def _decode_varints(lists: pa.ChunkedArray) -> np.ndarray:
    encoded = np.frombuffer(flatten_bytes(lists.combine_chunks())[0], np.uint8)
    sizes = np.diff(np.flatnonzero(encoded & 0x80), prepend=-1)
    parts = (encoded & 0x7F).astype(np.int64) << 7 * concat_ranges(
        np.zeros_like(sizes), sizes
    )
    return np.diff(sizes_to_bounds(parts)[sizes_to_bounds(sizes)])


def _build_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Batch documents into compressed, materialized blocks, each with its word count."""

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield {
                "n_words": [len(Words(batch["text"]).starts)],
                "documents": [sink.getvalue().to_pybytes()],
            }

    texts_df = documents.select(
        F.col("doc_id").cast("long"), normalized_text().alias("text")
    )
    blocks = map_slices(
        texts_df, serialize_batches, "n_words long, documents binary", block_bytes
    )
    return settle(blocks.withColumn("block", F.monotonically_increasing_id()))


def _count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _unpack_block(documents: pa.Scalar) -> tuple[pa.Array, Words]:
    batch = pa.ipc.open_stream(documents.as_buffer()).read_next_batch()
    return batch["doc_id"], Words.caseless(batch["text"])


def _explode_ngrams(blocks: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """Return each block's sorted distinct n-grams and their counts, bucketed by the high bits of the hash."""
    schema = arrow_schema(_NGRAM_SCHEMA)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, documents in zip(batch["block"], batch["documents"]):
                ngrams, counts = np.unique(
                    _unpack_block(documents)[1].ngrams(n)[1], return_counts=True
                )
                buckets = (ngrams >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(
                    32
                )
                bounds = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
                columns = {
                    "bucket": buckets[bounds[:-1]],
                    "block": pa.repeat(block, len(bounds) - 1),
                    "ngrams": list_array(ngrams.view(np.int64), bounds),
                    "counts": _encode_varints(counts, bounds),
                }
                yield record_batch(schema, columns)

    return blocks.mapInArrow(explode_batches, _NGRAM_SCHEMA)


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _sum_counts(min_count: int, schema: pa.Schema, bucket: pa.Table) -> pa.Table:
    """Sum one bucket's n-gram counts across all blocks, dropping totals below `min_count`."""
    ngrams = _flatten_lists(bucket["ngrams"])
    sort_order = np.argsort(ngrams)
    run_starts = np.flatnonzero(is_run_start(ngrams[sort_order]))
    counts = np.add.reduceat(_decode_varints(bucket["counts"])[sort_order], run_starts)
    frequent_indices = np.flatnonzero(counts >= min_count)
    bounds = np.append(
        np.arange(0, len(frequent_indices), _NGRAMS_PER_ROW), len(frequent_indices)
    )
    columns = {
        "bucket": pa.repeat(bucket["bucket"][0], len(bounds) - 1),
        "ngrams": list_array(ngrams[sort_order[run_starts[frequent_indices]]], bounds),
        "counts": list_array(counts[frequent_indices], bounds),
    }
    return pa.table(record_batch(schema, columns))


def _join_counts(
    n: int, schema: pa.Schema, asked: pa.Table, table: pa.Table
) -> pa.Table:
    """Left hash join one bucket's query n-grams to its count table rows, filling unmatched counts with 0."""
    indices = pc.index_in(
        _flatten_lists(asked["ngrams"]), pa.array(_flatten_lists(table["ngrams"]))
    )
    joined = (
        pa.array(_flatten_lists(table["counts"])).take(indices).fill_null(0).to_numpy()
    )
    counts = _encode_varints(
        joined, sizes_to_bounds(pc.list_value_length(asked["ngrams"]).to_numpy())
    )
    columns = {name: asked[name].combine_chunks() for name in ("block", "bucket")}
    return pa.table(
        record_batch(schema, columns | {"n": np.full(len(asked), n), "counts": counts})
    )


def _counts_by_word(
    words: Words, n: int, counts: np.ndarray, leave_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 if too few words precede it in its text."""
    starts, ngrams = words.ngrams(n)
    ngram_ids = np.unique(ngrams, return_inverse=True)[1]
    ngram_counts = counts[ngram_ids]
    if leave_out:
        _, inverse, in_doc_counts = np.unique(
            words.owners[starts] << 32 | ngram_ids,
            return_inverse=True,
            return_counts=True,
        )
        ngram_counts = np.maximum(ngram_counts - in_doc_counts[inverse], 0)
    by_word = np.zeros(len(words.starts), np.int64)
    by_word[starts + n - 1] = ngram_counts
    return by_word


def _score_block(
    order: int,
    backoff: float,
    n_corpus: int,
    leave_out: bool,
    schema: pa.Schema,
    block: pa.Table,
    counts: pa.Table,
) -> pa.Table:
    doc_ids, words = _unpack_block(block["documents"][0])
    doc_indices = words.owners
    counts = counts.sort_by("bucket")
    corpus_sizes = n_corpus - leave_out * words.counts[doc_indices]

    # Start from the out-of-vocabulary score, then overwrite it at each higher order whose n-gram was seen.
    ratios = 1 / (corpus_sizes + 1)
    matched_order = np.zeros(len(doc_indices), np.int64)
    context_counts = corpus_sizes
    for n in range(1, order + 1):
        order_rows = counts.filter(counts["n"].to_numpy() == n)
        ngram_counts = _counts_by_word(
            words, n, _decode_varints(order_rows["counts"]), leave_out
        )
        seen = np.flatnonzero(ngram_counts)
        ratios[seen], matched_order[seen] = (
            ngram_counts[seen] / np.maximum(context_counts[seen], ngram_counts[seen]),
            n,
        )
        context_counts = np.roll(ngram_counts, 1)

    max_order = np.minimum(
        concat_ranges(np.ones_like(words.counts), words.counts), order
    )
    scores = np.bincount(
        doc_indices,
        np.log10(ratios) + (max_order - matched_order) * np.log10(backoff),
        len(doc_ids),
    )
    n_matched = np.bincount(
        doc_indices * (order + 1) + matched_order, minlength=len(doc_ids) * (order + 1)
    )
    columns = {
        "doc_id": doc_ids,
        "n_words": words.counts,
        "log10_score": scores,
        "perplexity": pa.array(
            10 ** (-scores / np.maximum(words.counts, 1)), mask=words.counts == 0
        ),
        "n_matched": list_array(n_matched, np.arange(len(doc_ids) + 1) * (order + 1)),
    }
    return pa.table(record_batch(schema, columns))


class LanguageModel:
    """An n-gram model backed by the count tables that `fit_language_model` wrote to `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location
        self.order, self.n_words, self.n_buckets, self.bucket_ngrams = (
            spark.read.parquet(f"{location}/model").first()
        )

    def _table(self, n: int) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMA).parquet(
            f"{self.location}/order={n}"
        )

    def counts(self, n: int) -> DataFrame:
        """Return the count table for order `n` with one row per n-gram: `bucket`, `ngram` (a hash) and `count`."""
        return self._table(n).select(
            "bucket", F.inline(F.arrays_zip("ngrams", "counts")).alias("ngram", "count")
        )

    def score(
        self, documents: DataFrame, backoff: float = 0.4, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Score each document, returning `doc_id`, `n_words`, `log10_score`, `perplexity` and `n_matched`.

        `n_matched` holds the number of words matched at each order, starting from 0.

        A word's score is count(n-gram) / count(context) for the longest seen n-gram, multiplied by `backoff`
        for each order backed off. An out-of-vocabulary word backs off once more, to 1 / (corpus words + 1).
        Words at the start of a text use the available context. A text without words has a score of 0 and a
        null perplexity.
        """
        return self._score(
            _build_blocks(documents, block_bytes), backoff, leave_out=False
        )

    def _score(self, blocks: DataFrame, backoff: float, leave_out: bool) -> DataFrame:
        # If the input is larger than the training corpus, salt the join and replicate each bucket per salt.
        n_salts = _count_words(blocks) // (self.n_buckets * self.bucket_ngrams) + 1
        salt = F.pmod(F.hash("block"), F.lit(n_salts))

        def lookup_counts(n: int) -> DataFrame:
            join_fn = partial(_join_counts, n, arrow_schema(_COUNT_SCHEMA))
            query_df = (
                _explode_ngrams(blocks, n, self.n_buckets)
                .drop("counts")
                .withColumn("turn", salt)
            )
            table_df = self._table(n).withColumn(
                "turn", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
            )
            cogrouped = query_df.groupBy("bucket", "turn").cogroup(
                table_df.groupBy("bucket", "turn")
            )
            return cogrouped.applyInArrow(
                lambda left, right: join_fn(left, right), _COUNT_SCHEMA
            )

        # Materialize orders sequentially so that only one order's n-grams are on disk at a time.
        counts_df = reduce(
            DataFrame.unionByName,
            [settle(lookup_counts(n)) for n in range(self.order, 0, -1)],
        )
        score_fn = partial(
            _score_block,
            self.order,
            backoff,
            self.n_words,
            leave_out,
            arrow_schema(_SCORE_SCHEMA),
        )
        grouped = blocks.groupBy("block").cogroup(counts_df.groupBy("block"))
        return grouped.applyInArrow(
            lambda block, block_counts: score_fn(block, block_counts), _SCORE_SCHEMA
        )


def _fit_from_blocks(
    blocks: DataFrame, location: str, order: int, min_count: int, bucket_ngrams: int
) -> LanguageModel:
    spark = blocks.sparkSession
    n_words = _count_words(blocks)
    n_buckets = n_words // bucket_ngrams + 1
    aggregate_fn = partial(_sum_counts, min_count, arrow_schema(_TABLE_SCHEMA))
    for n in range(order, 0, -1):
        buckets = _explode_ngrams(blocks, n, n_buckets).groupBy("bucket")
        with shuffle_cleanup(spark):
            buckets.applyInArrow(
                lambda rows: aggregate_fn(rows), _TABLE_SCHEMA
            ).write.parquet(f"{location}/order={n}")
    metadata = {
        "order": order,
        "n_words": n_words,
        "n_buckets": n_buckets,
        "bucket_ngrams": bucket_ngrams,
    }
    metadata_df = spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in metadata.items())
    )
    metadata_df.write.parquet(f"{location}/model")
    return LanguageModel(spark, location)


def fit_language_model(
    corpus: DataFrame,
    location: str,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    bucket_ngrams: int = BUCKET_NGRAMS,
) -> LanguageModel:
    """Count the corpus n-grams up to `order` and write the count tables to a new `location`.

    Words are case-insensitive and split on ASCII whitespace, and n-grams are identified by 64-bit
    hashes. Each task holds one block, or about `bucket_ngrams` entries of 100 bytes each. Increase both
    sizes on executors with more memory, since one row is shuffled per (block, bucket) pair.
    """
    return _fit_from_blocks(
        _build_blocks(corpus, block_bytes), location, order, 1, bucket_ngrams
    )


def score_documents(
    documents: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    bucket_ngrams: int = BUCKET_NGRAMS,
) -> DataFrame:
    """Compute leave-one-out scores: like `LanguageModel.score`, using a model of all *other* rows.

    Duplicates of a row count as other rows. A single model is fitted on all rows, and each document's own
    n-grams are subtracted from the counts. An n-gram that occurs only once therefore never contributes to a
    score, so it is pruned from the tables.
    """
    blocks = _build_blocks(documents, block_bytes)
    location = new_workspace_path(documents.sparkSession, "language-model")
    return _fit_from_blocks(blocks, location, order, 2, bucket_ngrams)._score(
        blocks, backoff, leave_out=True
    )
