"""Helpers for reading a corpus and filtering out the rows that an operator rejects."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.llm import arrays
from logweir.operators.joins import fits_broadcast
from logweir.session import materialized, ship_package

# Join key that identifies a row even if its id is null or duplicated.
ROW_KEY = ("doc_id", "text_hash")

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, the standard input of every operator."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the texts along with their ``ROW_KEY`` columns."""
    return select_texts(docs).withColumn("text_hash", F.xxhash64("text"))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, making this package available on the executors."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shared allocator lets Arrow and NumPy reuse each other's freed memory.
        # Workers outlive tasks, so release unused memory afterwards.
        pa.set_memory_pool(pool := pa.system_memory_pool())
        yield from function(batches)
        pool.release_unused()

    _configure_python_workers(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def arrow_function(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Return an ``arrow_udf`` decorator, making this package available on the executors."""
    _configure_python_workers(SparkSession.active())
    return F.arrow_udf(return_type)


def _configure_python_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and limit the Arrow batch size unless already configured.

    Each task holds several batch-sized buffers off-heap, and Spark's default batch size is 64 MB.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def map_texts(
    function: Callable[[pa.Array], np.ndarray | pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``function`` to bounded chunks of whole, non-null texts as a ``return_type`` column."""

    @arrow_function(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(function(texts[row_slice]))
            for row_slice in arrays.text_slices(texts)
        ]
        return pa.concat_arrays(results)

    return apply_in_chunks(sanitize_text(text))


def priority_sort_key(*priorities: Column) -> Column:
    """Build a sort key of ``priorities``, then id with nulls last. ``row_no`` breaks any ties."""
    return F.struct(
        *priorities, F.isnull("doc_id").alias("lacks_id"), *ROW_KEY, "row_no"
    )


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``ROW_KEY``, preserving all columns of ``docs``."""
    return _join_on_row_key(
        docs, materialized(excluded.select(*ROW_KEY), "unwanted"), "left_anti"
    )


def filter_kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``decisions`` marks as not ``kept``, matching on ``ROW_KEY``.

    Duplicate rows that are marked as both kept and dropped are deduplicated to a single row.
    """
    decisions_by_key = decisions.groupBy(*ROW_KEY).agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    affected_keys = materialized(decisions_by_key.filter(~F.col("all_stay")), "dropped")
    unaffected_docs = _join_on_row_key(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("one_stays")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    key_column = f"key_{uuid.uuid4().hex}"
    duplicates = _join_on_row_key(docs, duplicate_keys, "left_semi").withColumn(
        key_column, _row_key(docs)
    )
    return unaffected_docs.union(
        duplicates.dropDuplicates([key_column]).drop(key_column)
    )


def _row_key(docs: DataFrame) -> Column:
    text_hash = F.xxhash64(sanitize_text(docs["text"]))
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def _join_on_row_key(
    docs: DataFrame, materialized_keys: DataFrame, how: str
) -> DataFrame:
    """Join on ``ROW_KEY``. The texts are shuffled only if the key set is too large to broadcast."""
    keys = materialized_keys.select(F.struct(*ROW_KEY).alias("row_key"))
    if fits_broadcast(materialized_keys):
        keys = F.broadcast(keys)
    return docs.join(keys, _row_key(docs) == keys["row_key"], how)
