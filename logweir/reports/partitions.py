"""Topic partition reports: completeness, load and activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.aggregates import sum_columns
from logweir.functions.records import byte_count, has_timestamp, lane_index
from logweir.operators import offsets, ordered
from logweir.schemas import PARTITION, POSITION


def offset_audit(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Audit offset ranges, redeliveries and missing offsets against the broker's partition list."""
    ranges = (
        offsets.build_offset_bitmaps(records)
        .groupBy(*PARTITION)
        .agg(
            *sum_columns("rows_delivered"),
            offsets.count_bits("bits").alias("records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )
    first_offset = F.col("first_offset")
    last_offset = F.col("last_offset")
    return (
        ranges.join(partitions, list(PARTITION), "full")
        .select(
            *PARTITION,
            F.isnotnull("log_start_offset").alias("listed"),
            "rows_delivered",
            "records",
            first_offset,
            last_offset,
            (last_offset - first_offset + 1 - F.col("records")).alias(
                "missing_offsets"
            ),
            (first_offset - F.col("log_start_offset")).alias("head_gap"),
        )
        .fillna(0, ["rows_delivered", "records", "missing_offsets"])
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find offset gaps within each partition, with the timestamps of the adjacent records."""
    with_previous = ordered.with_running_measures(
        records.select(*POSITION, "record_ts"),
        PARTITION,
        ["record_offset"],
        {
            "offset_before": ordered.highest_before("record_offset"),
            "ts_before": ordered.previous_value("record_ts"),
        },
        distinct=True,
    )
    gap_start = F.col("offset_before") + 1
    gap_end = F.col("record_offset") - 1
    return with_previous.filter(gap_start <= gap_end).select(
        *PARTITION,
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing_offsets"),
        "ts_before",
        F.col("record_ts").alias("ts_after"),
    )


def lane_load(
    records: DataFrame, lane_counts: Sequence[int] = (2, 16, 24)
) -> DataFrame:
    """Simulate the load on each lane (subtask) at several parallelism levels, including idle lanes.

    ``load_ratio`` is 1 for a lane with an even share of the records.
    """
    lane_count = F.explode(F.lit(list(lane_counts))).alias("lane_count")
    load_cols = ("partitions_read", "records", "value_bytes")
    partition_loads = (
        records.select(*POSITION, byte_count("record_value").alias("value_bytes"))
        .distinct()
        .groupBy(*PARTITION)
        .agg(
            F.lit(1).alias("partitions_read"),
            F.count("*").alias("records"),
            *sum_columns("value_bytes"),
        )
        .select("*", lane_count)
        .select("lane_count", lane_index(F.col("lane_count")).alias("lane"), *load_cols)
    )
    all_lanes = F.explode(F.sequence(F.lit(0), F.col("lane_count") - 1)).alias("lane")
    zero_loads = (
        records.sparkSession.range(1, numPartitions=1)
        .select(lane_count)
        .select("lane_count", all_lanes, *(F.lit(0).alias(name) for name in load_cols))
    )
    total_records = F.sum("records").over(Window.partitionBy("lane_count"))
    return (
        partition_loads.unionByName(zero_loads)
        .groupBy("lane_count", "lane")
        .agg(*sum_columns(*load_cols))
        .withColumn(
            "load_ratio",
            F.try_divide(F.col("records") * F.col("lane_count"), total_records),
        )
    )


def count_late_records_by_delay(
    records: DataFrame,
    delays_seconds: Sequence[int] = (0, 1, 10, 60, 600, 3_600, 86_400),
) -> DataFrame:
    """Count the records per topic whose lateness exceeds each delay threshold.

    Lateness is measured against the maximum timestamp at lower offsets in the same partition.
    """
    with_max_ts = ordered.with_running_measures(
        records.filter(has_timestamp()).select(*POSITION, "record_ts"),
        PARTITION,
        ["record_offset"],
        {"high_ts": ordered.highest_before("record_ts")},
        distinct=True,
    )
    lateness_us = clock.micros_between("record_ts", "high_ts")
    late_counts = (
        F.struct(F.lit(delay), F.count_if(lateness_us > delay * clock.SECOND))
        for delay in delays_seconds
    )
    return (
        with_max_ts.groupBy("topic")
        .agg(F.array(*late_counts).alias("counts"), F.count("*").alias("records"))
        .select(
            "topic",
            F.inline("counts").alias("delay_seconds", "late_records"),
            "records",
        )
        .withColumn("late_share", F.col("late_records") / F.col("records"))
    )


def find_idle_periods(records: DataFrame, threshold_minutes: int = 30) -> DataFrame:
    """Find periods in which a partition was idle for longer than ``threshold_minutes``.

    A period that lasts until the topic's latest record is ``ongoing``. No such period fits inside
    a threshold-sized time bucket, so only each bucket's first and last timestamps need sorting.
    """
    threshold_us = threshold_minutes * clock.MINUTE
    time_buckets = (
        records.filter(has_timestamp())
        .groupBy(*PARTITION, clock.floor_time("record_ts", threshold_us).alias("slot"))
        .agg(
            F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("idle_from")
        )
    )
    next_ts = F.lead("first_ts").over(Window.partitionBy(*PARTITION).orderBy("slot"))
    topic_max_ts = F.max("idle_from").over(Window.partitionBy("topic"))
    return (
        time_buckets.withColumn("next_ts", next_ts)
        .filter(
            F.isnull("next_ts")
            | (clock.micros_between("idle_from", "next_ts") > threshold_us)
        )
        .withColumn("idle_until", F.coalesce("next_ts", topic_max_ts))
        .withColumn("idle_us", clock.micros_between("idle_from", "idle_until"))
        .withColumn("ongoing", F.isnull("next_ts"))
        .filter(F.col("idle_us") > threshold_us)
        .select(*PARTITION, "idle_from", "idle_until", "idle_us", "ongoing")
    )
