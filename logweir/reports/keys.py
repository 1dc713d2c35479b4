"""Message key distribution reports. Keys may be heavily skewed, with one dominating a topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.aggregates import sum_columns
from logweir.functions.records import byte_count, decode_utf8
from logweir.operators import offsets, ordered
from logweir.schemas import PARTITION, POSITION


def _select_keyed_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    keyed = records.filter(F.isnotnull("record_key"))
    return keyed.select(
        *POSITION, decode_utf8("record_key").alias("key_text"), *columns
    )


def running_counts(records: DataFrame) -> DataFrame:
    """Number each key's records by timestamp, with the time since its first and previous record."""
    numbered = ordered.with_running_measures(
        _select_keyed_records(records, "record_ts"),
        ["key_text"],
        ["record_ts", *POSITION],
        {
            "key_count": ordered.count(),
            "first_ts": ordered.running_min("record_ts"),
            "previous_ts": ordered.highest_before("record_ts"),
        },
        distinct=True,
    )
    return numbered.select(
        *POSITION,
        "key_text",
        "key_count",
        clock.micros_between("first_ts", "record_ts").alias("since_first_us"),
        clock.micros_between("previous_ts", "record_ts").alias("since_previous_us"),
    )


def hot_keys(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent keys per partition and their share of all its records."""
    key_stats = (
        _select_keyed_records(records, byte_count("record_value").alias("value_bytes"))
        .distinct()
        .groupBy(*PARTITION, "key_text")
        .agg(F.count("*").alias("records"), *sum_columns("value_bytes"))
    )
    # Spark applies the rank limit in each task before the shuffle, so the window input is small.
    rank_window = Window.partitionBy(*PARTITION).orderBy(F.desc("records"), "key_text")
    ranked = key_stats.withColumn("key_rank", F.row_number().over(rank_window))
    partition_size = offsets.count_bits("bits").alias("size")
    partition_sizes = (
        offsets.build_offset_bitmaps(records).groupBy(*PARTITION).agg(partition_size)
    )
    share = (F.col("records") / F.col("size")).alias("share")
    return (
        ranked.filter(F.col("key_rank") <= top_n)
        .join(partition_sizes, list(PARTITION))
        .select(*PARTITION, "key_rank", "key_text", "records", "value_bytes", share)
    )


def partition_drift(records: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions and therefore have no ordering guarantee.

    ``moves`` counts partition changes between a key's consecutive records in timestamp order.
    """
    key_cols = ["key_text", "topic"]
    transitions = ordered.with_running_measures(
        _select_keyed_records(records, "record_ts"),
        key_cols,
        ["record_ts", "partition_no", "record_offset"],
        {"came_from": ordered.previous_value("partition_no")},
        distinct=True,
    )
    partition_counts = transitions.groupBy(*key_cols, "partition_no").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("came_from") != F.col("partition_no")).alias("moves"),
    )
    by_count_desc = F.struct(-F.col("records"), "partition_no")
    return (
        partition_counts.groupBy("topic", "key_text")
        .agg(
            F.sort_array(F.collect_list("partition_no")).alias("partition_list"),
            *sum_columns("records"),
            F.min_by("partition_no", by_count_desc).alias("home_partition"),
            (F.sum("records") - F.max("records")).alias("stray_records"),
            *sum_columns("moves"),
        )
        .filter(F.array_size("partition_list") > 1)
    )
