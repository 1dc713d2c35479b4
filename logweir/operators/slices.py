"""Range-partitions the large groups of a DataFrame into ordered slices of roughly equal size.

Sampling identifies the large groups and their slice boundaries. Unlike the bounds of
``repartitionByRange``, these are literals in the query plan, so slice assignment is deterministic
across re-evaluations and task retries. Boundaries only affect load balancing: a group's slices
are correctly ordered for any choice of boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from logweir.session import shuffle_partitions

SLICES_PER_TASK = 16
MIN_SLICE_ROWS = 20_000
SAMPLED_PER_SLICE = 20
# Caps the sample size and the number of boundaries, regardless of input size.
MAX_SLICES = 32_768

_EXACT_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class SliceBoundary(NamedTuple):
    group_hash: int
    key_json: str


def group_hash(group: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *group)


def sample_slice_boundaries(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> list[SliceBoundary]:
    """Sample ``df`` for slice boundaries, in ascending order. Empty if no group is large."""
    row_count = df.count() if row_count is None else row_count
    target_slices = SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
    num_slices = min(target_slices, row_count // MIN_SLICE_ROWS, MAX_SLICES)
    if num_slices < 2:
        return []

    fraction = min(1.0, num_slices * SAMPLED_PER_SLICE / row_count)
    row_number = F.row_number().over(
        Window.partitionBy("key.group_hash").orderBy("key")
    )
    # The sample has about SAMPLED_PER_SLICE * MAX_SLICES rows at most, so one task can sort it.
    boundaries = (
        df.sample(fraction, seed=0)
        .select(_sort_key(group, order).alias("key"))
        .repartition(1)
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") % SAMPLED_PER_SLICE == 0)
        .sortWithinPartitions("key")
        .select("key.group_hash", F.to_json("key", _EXACT_TIMES))
    )
    return [SliceBoundary(*row) for row in boundaries.collect()]


def with_slice(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    boundaries: Sequence[SliceBoundary],
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below the row's key; null in unsliced groups.

    The index is computed by binary search, one bit per level.
    """
    is_sliced = group_hash(group).isin({boundary.group_hash for boundary in boundaries})
    df = df.withColumns(
        {"_key": _sort_key(group, order), "_slice": F.when(is_sliced, 0)}
    )
    key = F.col("_key")
    pivots_type = ArrayType(df.schema["_key"].dataType)
    index = F.col("_slice")
    for level in reversed(range(len(boundaries).bit_length())):
        step = 1 << level
        pivots = ",".join(
            boundary.key_json for boundary in boundaries[step - 1 :: 2 * step]
        )
        pivot = F.get(F.from_json(F.lit(f"[{pivots}]"), pivots_type), index)
        df = df.withColumn("_slice", 2 * index + F.when(pivot <= key, 1).otherwise(0))
    return df.drop("_key")


def _sort_key(group: Sequence[str], order: Sequence[str]) -> Column:
    """Build the sort key, hashing the group columns to keep boundaries small.

    Groups whose hashes collide share their boundaries.
    """
    return F.struct(group_hash(group).alias("group_hash"), *order)
