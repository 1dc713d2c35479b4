"""Offset bitmaps stored as 64-bit words, and counts of the records at or after an offset.

Adjacent offsets share a word, so packing deduplicates redeliveries and shrinks a partition up to
64 times before the shuffle. The bitmaps are sparse: only words containing an offset are stored.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.records import as_column
from logweir.operators import ordered
from logweir.operators.joins import broadcast_or_salted_join
from logweir.schemas import PARTITION, POSITION
from logweir.session import materialized


def bitmap_word_index(offset: Column | str) -> Column:
    return F.shiftright(offset, 6)


def _shift_to_offset(bits: int, offset: Column | str) -> Column:
    bit_index = as_column(offset).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), bit_index)


def offset_bit_mask(offset: Column | str) -> Column:
    return _shift_to_offset(1, offset)


def bitmap_agg_if(condition: Column, offset: Column | str = "record_offset") -> Column:
    """Aggregate the offsets of rows matching ``condition`` into one bitmap word."""
    return F.bit_or(F.when(condition, offset_bit_mask(offset)).otherwise(0))


def bitmap_and_not(bits: Column | str, excluded_bits: Column | str) -> Column:
    return as_column(bits).bitwiseAND(F.bitwise_not(excluded_bits))


def bits_at_or_above(word: str, bits: str, offset: str) -> Column:
    """Return a word's bits for offsets at or above ``offset``, or 0 if ``offset`` is null."""
    return (
        F.when(F.col(word) > bitmap_word_index(offset), F.col(bits))
        .when(
            F.col(word) == bitmap_word_index(offset),
            F.col(bits).bitwiseAND(_shift_to_offset(-1, offset)),
        )
        .otherwise(0)
    )


def count_bits(bits: Column | str) -> Column:
    """Return an aggregate that counts the set bits (offsets) across bitmap words."""
    return F.sum(F.bit_count(bits))


def lowest_offset(word: Column | str, bits: Column | str) -> Column:
    """Return the minimum offset in a bitmap word, or null if no bit is set."""
    bit_index = F.instr(F.reverse(F.bin(bits)), "1") - 1
    return F.when(as_column(bits) != 0, F.shiftleft(word, 6) + bit_index)


def build_offset_bitmaps(
    df: DataFrame, key_cols: Sequence[str] = POSITION, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and ``word``, with its ``bits``, min and max offset, and row count.

    The last of ``key_cols`` is the offset column; the others are the grouping columns.
    """
    *group_cols, offset = key_cols
    return df.groupBy(*group_cols, bitmap_word_index(offset).alias("word")).agg(
        F.bit_or(offset_bit_mask(offset)).alias("bits"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count("*").alias("rows_delivered"),
        *extra_aggs,
    )


def with_bitmap_membership(
    df: DataFrame, bitmaps: DataFrame, key_cols: Sequence[str] = POSITION
) -> DataFrame:
    """Add ``is_marked``: whether the row's offset is set in the materialized ``bitmaps``."""
    *group_cols, offset = key_cols
    lookup = bitmaps.select(
        *group_cols, F.col("word").alias("_word"), F.col("bits").alias("_bits")
    )
    joined = broadcast_or_salted_join(
        df.withColumn("_word", bitmap_word_index(offset)),
        lookup,
        [*group_cols, "_word"],
        [offset],
    )
    is_marked = F.zeroifnull("_bits").bitwiseAND(offset_bit_mask(offset)) != 0
    return joined.select(*df.columns, is_marked.alias("is_marked"))


def start_offset_filter(start_offsets: Mapping[tuple[str, int], int]) -> Column:
    """Build a filter for records at or after their partition's start offset, if it has one.

    Uses only simple comparisons so that predicate pushdown can skip earlier row groups.
    """
    partition_col = F.col("partition_no")
    condition = F.lit(True)
    for topic, partitions in groupby(
        sorted(start_offsets), key=lambda partition: partition[0]
    ):
        ids = [partition_no for _, partition_no in partitions]
        predicates = [
            (partition_col == n) & (F.col("record_offset") >= start_offsets[topic, n])
            for n in ids
        ]
        predicates += [
            (partition_col > a) & (partition_col < b)
            for a, b in pairwise(ids)
            if b > a + 1
        ]
        predicates += [
            partition_col < ids[0],
            partition_col > ids[-1],
            F.col("topic") != topic,
        ]
        condition &= _balanced_or(predicates)
    return condition


def _balanced_or(predicates: Sequence[Column]) -> Column:
    """OR predicates as a balanced tree, since chaining thousands would overflow Spark's stack."""
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )


def with_remaining_record_count(
    probes: DataFrame,
    offset: str,
    bitmaps: DataFrame,
    series: Sequence[str] = PARTITION,
) -> DataFrame:
    """Add ``records_from`` to each probe: the count of its group's offsets at or above ``offset``.

    ``bitmaps`` has the grouping columns in ``series``, plus ``word`` and ``bits``. Probes are
    unioned with the bitmaps and resolved by one running total, so the cost scales with the sum of
    the input sizes rather than their product, as it would with a range join.
    """
    indexed_probes = probes.withColumn("word", bitmap_word_index(offset))
    merged = (
        bitmaps.select(*series, "word", "bits")
        .unionByName(indexed_probes.select(*series, "word"), allowMissingColumns=True)
        .groupBy(*series, "word")
        .agg(
            F.coalesce(F.bit_or("bits"), F.lit(0)).alias("bits"),
            F.bool_or(F.isnull("bits")).alias("is_asked"),
        )
        .withColumn("from_end", -F.col("word"))
    )
    running_totals = ordered.with_running_measures(
        materialized(merged, "offset-words"),
        series,
        ["from_end"],
        {"from_word": ordered.total(F.bit_count("bits"))},
    ).filter("is_asked")
    count_below = F.bit_count(
        bitmap_and_not("bits", bits_at_or_above("word", "bits", offset))
    )
    return indexed_probes.join(running_totals, [*series, "word"]).select(
        *probes.columns, (F.col("from_word") - count_below).alias("records_from")
    )
