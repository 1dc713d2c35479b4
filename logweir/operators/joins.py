"""Joins that attach one row per key to rows that are large, or whose keys are badly skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.records import byte_count
from logweir.session import shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 << 20
SALTS_PER_TASK = 4
# How much Parquet one task of a ``sized_lookup`` may take of both sides together.
JOIN_TASK_BYTES = 32 << 20

# What a field takes in a broadcast hash table, apart from the bytes of a text.
_FIELD_BYTES = 16


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table is small enough to broadcast. It is measured, so keep it at hand.

    Its columns are plain values, or arrays whose elements are a few numbers.
    """
    texts = [
        byte_count(name) for name, kind in table.dtypes if kind in ("string", "binary")
    ]
    lists = (
        F.array_size(name) for name, kind in table.dtypes if kind.startswith("array")
    )
    elements = [2 * _FIELD_BYTES * F.zeroifnull(size) for size in lists]
    row_bytes = sum(texts + elements, F.lit(_FIELD_BYTES * len(table.columns)))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def salted_left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``table``, which has one row per key, with every key spread over many tasks.

    Rows are salted by ``spread_by``. Only the combinations of key and salt that occur are looked
    up, so a rare key costs one row of ``table`` and not one per salt.
    """
    salts = SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)))
    answers = salted.select(*on, "_salt").distinct().join(table, list(on))
    return salted.join(answers, [*on, "_salt"], "left").drop("_salt")


def size_aware_left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], size: int
) -> DataFrame:
    """Left-join ``table`` in more tasks than the session's, if ``size`` bytes in all need them."""
    tasks = math.ceil(size / JOIN_TASK_BYTES)
    if tasks > shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(tasks, *on)
        table = table.repartition(tasks, *on)
    return rows.join(table, list(on), "left")


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``table`` by broadcast if it is small enough, else with salt."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), "left")
    return salted_left_join(rows, table, on, spread_by)
