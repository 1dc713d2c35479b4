"""Forecasts a day's hourly record volume for each partition."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.operators import offsets
from logweir.schemas import PARTITION, POSITION


def forecast_day(
    records: DataFrame, day_start: datetime, history_days: int = 6
) -> DataFrame:
    """Return 24 hourly forecasts and actual counts for each partition with records before the day.

    Each hour's baseline is a trimmed mean over the history, excluding the highest and lowest days
    so that spikes and outages are not projected forward. This is noisy for low-volume partitions,
    so it is shrunk toward the topic's daily profile to the extent that noise explains the gap.
    """
    if history_days < 3:
        raise ValueError("a forecast needs at least 3 days of history")

    def get_hourly_count(day_offset: int) -> Column:
        return F.coalesce(
            F.try_element_at("counts", 24 * day_offset + F.col("hour")), F.lit(0)
        )

    history = [get_hourly_count(day_offset) for day_offset in range(-history_days, 0)]
    mean = sum(history) / history_days
    variance = sum((count - mean) ** 2 for count in history) / (history_days - 1)
    trimmed_mean = (sum(history) - F.greatest(*history) - F.least(*history)) / (
        history_days - 2
    )
    hourly_stats = (
        _hourly_counts(records, day_start, history_days)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23).cast("bigint"))))
        .select(
            *PARTITION,
            clock.add_micros(
                clock.instant(day_start), F.col("hour") * clock.HOUR
            ).alias("hour_start"),
            trimmed_mean.alias("own"),
            (variance / history_days).alias("noise"),
            get_hourly_count(0).alias("actual_records"),
        )
    )

    def sum_over(value: Column | str, *partition_cols: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*partition_cols))

    share = F.try_divide(sum_over("own", *PARTITION), sum_over("own", "topic"))
    profile_gap = F.coalesce(
        share * sum_over("own", "topic", "hour_start") - F.col("own"), F.lit(0)
    )
    squared_distance = sum_over(F.col("to_profile") ** 2, *PARTITION)
    shrinkage = F.try_divide(sum_over("noise", *PARTITION), squared_distance)
    forecast = F.col("own") + F.least(shrinkage, F.lit(1.0)) * F.col("to_profile")
    return hourly_stats.withColumn("to_profile", profile_gap).select(
        *PARTITION,
        "hour_start",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_records"),
        "actual_records",
    )


def _hourly_counts(
    records: DataFrame, day_start: datetime, history_days: int
) -> DataFrame:
    """Count records per partition and hour relative to ``day_start``.

    Records older than the history window share a single bucket.
    """
    elapsed_us = clock.micros_between(clock.instant(day_start), "record_ts")
    hour_bucket = F.greatest(
        clock.floor_div(elapsed_us, clock.HOUR), F.lit(-24 * history_days - 1)
    )
    bucketed = records.filter(elapsed_us < clock.DAY).withColumn("slot", hour_bucket)
    return (
        offsets.build_offset_bitmaps(bucketed, ("slot", *POSITION))
        .groupBy(*PARTITION, "slot")
        .agg(offsets.count_bits("bits").alias("records"))
        .groupBy(*PARTITION)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "records"))).alias(
                "counts"
            )
        )
        .filter(F.array_min(F.map_keys("counts")) < 0)
    )
