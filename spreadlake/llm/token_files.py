"""Token ids stored as Parquet list columns, laid out for predicate pushdown and column pruning.

A corpus is a directory with two tables. `tokens` has one row per document, sorted by ascending
`doc_id` within and across files. `shards` holds the global token offset of each file.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadlake.llm.arrays import list_array
from spreadlake.llm.corpus import map_slices, normalized_text
from spreadlake.llm.tokenizer import ENCODE_BYTES, broadcast_encoder
from spreadlake.operators.lookup import lookup_join

_TOKEN_SCHEMA = "shard int, shard_offset long, n_tokens long, token_ids array<int>"
_RESERVED_COLUMNS = {
    "doc_id",
    "text",
    "start",
    "shard",
    "shard_offset",
    "n_tokens",
    "token_ids",
}


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and size settings for token files.

    `dictionary` suits token ids in text order, which repeat but are not sorted; `delta` needs no
    dictionary page to decode a data page. Row groups and pages store min/max statistics for `doc_id`,
    so smaller ones make lookups by id cheaper at the cost of slightly larger files.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding!r}")
        delta_columns = ["doc_id", "shard_offset"] + ["token_ids.list.element"] * (
            self.encoding == "delta"
        )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        } | {f"parquet.enable.dictionary#{name}": False for name in delta_columns}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
    n_shards: int | None = None,
) -> None:
    """Tokenize each text, append `end_id` and write it with its `metadata` columns to a new directory.

    Rows are range-partitioned by `doc_id`, one file per partition; adaptive query execution sizes the
    partitions unless `n_shards` is given. A null or empty text encodes to just `end_id`. Null `doc_id`
    values sort first, and ties are broken by a hash of the text. Metadata columns must not use a
    reserved column name.
    """
    if conflicts := _RESERVED_COLUMNS.intersection(name.lower() for name in metadata):
        raise ValueError(f"Not usable as metadata columns: {sorted(conflicts)}")
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    passthrough_schema = documents.select("doc_id", *metadata).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        shard = TaskContext.get().partitionId()
        n_written = 0
        for batch in batches:
            ids, bounds = encoder().encode(batch["text"], end_id)
            yield {name: batch[name] for name in passthrough_schema.names} | {
                "shard": np.full(len(batch), shard),
                "shard_offset": n_written + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "token_ids": list_array(ids, bounds),
            }
            n_written += len(ids)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    df = documents.select("doc_id", *metadata, normalized_text().alias("text"))
    df = (
        df.repartitionByRange(n_shards, *sort_keys)
        if n_shards
        else df.repartitionByRange(*sort_keys)
    )
    output_schema = f"{passthrough_schema.toNullable().toDDL()}, {_TOKEN_SCHEMA}"
    tokens = map_slices(
        df.sortWithinPartitions(*sort_keys), encode, output_schema, ENCODE_BYTES
    )
    tokens.write.options(**layout.options()).parquet(f"{path}/tokens")
    _build_shard_index(spark.read.parquet(f"{path}/tokens")).write.parquet(
        f"{path}/shards"
    )


def _build_shard_index(tokens: DataFrame) -> DataFrame:
    """Return one row per file with its counts and start offset. Reads only `shard` and `n_tokens`."""
    shards = tokens.groupBy("shard").agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", running_total - F.col("n_tokens"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, metadata, `n_tokens`, `token_ids` and `start` (its global token offset).

    Filtering on `doc_id` skips files, row groups and pages. `token_ids` is not read unless selected.
    """
    shard_starts = spark.read.parquet(f"{path}/shards").select("shard", "start")
    tokens = lookup_join(spark.read.parquet(f"{path}/tokens"), shard_starts, ["shard"])
    return tokens.withColumn("start", F.col("start") + F.col("shard_offset")).drop(
        "shard", "shard_offset"
    )
