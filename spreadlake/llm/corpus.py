"""Helpers for reading document tables, processing them in Arrow batches and materialising intermediate results."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadlake.llm.arrays import release_memory
from spreadlake.llm.words import iter_batch_slices
from spreadlake.session import pin, with_settings

Built = TypeVar("Built")

ROW_KEY = ["row_id", "text_hash"]

# NumPy is fastest on arrays that fit in the CPU cache, and small slices keep its temporary arrays small.
SLICE_BYTES = 1 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def normalized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def row_key() -> list[Column]:
    """Return non-null join key columns that distinguish rows with the same id but different texts."""
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")), F.isnull("doc_id"))
    return [row_id.alias("row_id"), text_hash.alias("text_hash")]


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL column list to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def record_batch(schema: pa.Schema, values: Mapping[str, object]) -> pa.RecordBatch:
    """Build a record batch from arrays or lists keyed by column name, casting each to its type in `schema`."""
    arrays = [
        (
            value.cast(field.type)
            if isinstance(value := values[field.name], pa.Array)
            else pa.array(value, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_arrow_columns(
    rows: DataFrame,
    func: Callable[..., Mapping[str, object]],
    columns: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `columns` that `func` computes for each row from Arrow arrays of `inputs`.

    The first input must be a text column, and each call receives about `slice_bytes` of it. The UDF is
    wrapped in a single-row generator so that a downstream filter does not make Catalyst evaluate
    `func` twice.
    """
    schema = arrow_schema(columns)

    @F.arrow_udf(StructType.fromDDL(columns))
    def compute_columns(*arrays: pa.Array) -> pa.Array:
        outputs = (
            func(*(array[batch_slice] for array in arrays))
            for batch_slice in iter_batch_slices(arrays[0], slice_bytes)
        )
        result = pa.concat_arrays(
            [record_batch(schema, output).to_struct_array() for output in outputs]
        )
        release_memory()
        return result

    replaced_columns = [
        rows[name] for name in rows.columns if name.lower() in schema.names
    ]
    return rows.select("*", F.inline(F.array(compute_columns(*inputs)))).drop(
        *replaced_columns
    )


def map_slices(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, object]]],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run `func` once per partition over batches holding about `slice_bytes` of the `text` column."""
    schema = arrow_schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sliced_batches = (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"], slice_bytes)
        )
        yield from (record_batch(schema, values) for values in func(sliced_batches))
        release_memory()

    return rows.mapInArrow(process_partition, columns)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes each query's shuffle files when the query finishes."""
    return with_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in the shared directory and delete the shuffle files used to compute them."""
    with shuffle_cleanup(rows.sparkSession):
        return pin(rows.select("*"))


def broadcast_with_worker_cache(
    spark: SparkSession, source: object, build: Callable[[object], Built]
) -> Callable[[], Built]:
    """Broadcast `source` and return a getter that lazily computes and caches `build(source)` per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        worker_cache = broadcast_var.value
        if "built" not in worker_cache:
            worker_cache["built"] = build(worker_cache["source"])
        return worker_cache["built"]

    return get_or_build
