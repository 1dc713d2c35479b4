"""Percentiles of value sizes and delivery delays, computed without sorting the records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.records import has_timestamp
from logweir.functions.statuses import succeeded
from logweir.schemas import PARTITION, POSITION

PERCENTS = (50, 95, 99)
# Approximate percentiles are observed values with a relative rank error of at most 1 / ACCURACY.
ACCURACY = 2_000


def value_size_quantiles(records: DataFrame) -> DataFrame:
    """Compute value size percentiles per partition. Redeliveries count because they are fetched.

    The number of distinct sizes is bounded by the largest value's byte length, so a histogram is
    as compact as a sketch. It is also exact, and its aggregation is distributed across all tasks.
    """
    size = F.octet_length("record_value").cast("bigint")
    histogram = (
        records.filter(size.isNotNull()).groupBy(*PARTITION, size.alias("size")).count()
    )
    window = Window.partitionBy(*PARTITION)
    cumulative_count = F.sum("count").over(window.orderBy("size"))
    percentiles = (
        F.min(F.when(F.col("percent") >= percent, F.col("size"))).alias(
            f"p{percent}_bytes"
        )
        for percent in PERCENTS
    )
    return (
        histogram.withColumn(
            "percent", 100 * cumulative_count / F.sum("count").over(window)
        )
        .groupBy(*PARTITION)
        .agg(
            F.sum("count").alias("value_count"),
            *percentiles,
            F.max("size").alias("max_bytes"),
        )
    )


def delivery_delay_quantiles(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Estimate daily percentiles of the delay from record timestamp to first successful call."""
    timestamped = records.filter(has_timestamp()).select(*POSITION, "record_ts")
    successful_calls = calls.filter(succeeded()).select(*POSITION, "called_at")
    # A single aggregation over the union avoids deduplicating each table and then joining them.
    delays = (
        timestamped.unionByName(successful_calls, allowMissingColumns=True)
        .groupBy(*POSITION)
        .agg(
            clock.utc_date(F.min("record_ts")).alias("record_day"),
            clock.micros_between(F.min("record_ts"), F.min("called_at")).alias("delay"),
        )
    )
    estimates = F.percentile_approx(
        "delay", [percent / 100 for percent in PERCENTS], ACCURACY
    )
    percentiles = (
        estimates[i].alias(f"p{percent}_us") for i, percent in enumerate(PERCENTS)
    )
    return (
        delays.filter(F.isnotnull("delay"))
        .groupBy("record_day")
        .agg(
            F.count("*").alias("delivered"),
            *percentiles,
            F.max("delay").alias("max_us"),
        )
    )
