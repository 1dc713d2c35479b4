"""Record delivery reports based on the endpoint's call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.aggregates import sum_columns
from logweir.functions.records import has_key_and_value
from logweir.functions.statuses import succeeded
from logweir.operators import offsets, ordered
from logweir.schemas import CALL_ORDER, PARTITION, POSITION, POSITION_KEY


def classify_delivery_outcomes(calls: DataFrame) -> DataFrame:
    """Classify each record in the call log as ``failed``, ``delivered``, or ``duplicated``."""
    running_counts = ordered.with_running_measures(
        calls.select(*POSITION, *CALL_ORDER, "http_status"),
        POSITION_KEY,
        CALL_ORDER,
        {
            "call_no": ordered.count(),
            "successes": ordered.total(succeeded().cast("int")),
        },
        distinct=True,
    )
    successes = F.col("successes")
    outcome = F.when(successes == 0, "failed").when(successes == 1, "delivered")
    return (
        running_counts.groupBy(*POSITION)
        .agg(
            F.count("*").alias("calls"),
            F.max(successes).alias("successes"),
            F.count_if(successes == 0).alias("failures_first"),
            F.min(F.when(succeeded(), F.col("called_at"))).alias("first_success_at"),
            F.max_by("http_status", "call_no").alias("last_status"),
        )
        .withColumn("outcome", outcome.otherwise("duplicated"))
    )


def reconcile(
    records: DataFrame, stored_records: DataFrame, calls: DataFrame
) -> DataFrame:
    """Reconcile expected, saved and sent records per partition and find the restart offset.

    The three offset sets are compared as bitmaps in a single aggregation, which avoids a join.
    """
    record_sets = {
        "due": records.filter(has_key_and_value()),
        "saved": stored_records,
        "sent": calls.filter(succeeded()),
    }
    expected, saved, sent = (
        df.select(*POSITION, F.lit(name).alias("set_name"))
        for name, df in record_sets.items()
    )
    bitmaps = (
        expected.union(saved)
        .union(sent)
        .groupBy(*PARTITION, offsets.bitmap_word_index("record_offset").alias("word"))
        .agg(
            *(
                offsets.bitmap_agg_if(F.col("set_name") == name).alias(name)
                for name in record_sets
            )
        )
    )

    def intersect_bitmaps(*include: str, exclude: tuple[str, ...] = ()) -> Column:
        mask = F.lit(-1).cast("bigint")
        for name in include:
            mask = mask.bitwiseAND(F.col(name))
        for name in exclude:
            mask = offsets.bitmap_and_not(mask, name)
        return mask

    categories = {
        "due": intersect_bitmaps("due"),
        "complete": intersect_bitmaps("due", "saved", "sent"),
        "saved_only": intersect_bitmaps("due", "saved", exclude=("sent",)),
        "sent_only": intersect_bitmaps("due", "sent", exclude=("saved",)),
        "untouched": intersect_bitmaps("due", exclude=("saved", "sent")),
        "stray_saved": intersect_bitmaps("saved", exclude=("due",)),
        "stray_sent": intersect_bitmaps("sent", exclude=("due",)),
    }
    incomplete = offsets.bitmap_and_not("due", categories["complete"])
    return bitmaps.groupBy(*PARTITION).agg(
        *(
            offsets.count_bits(bitmap).alias(name)
            for name, bitmap in categories.items()
        ),
        F.min(offsets.lowest_offset("word", incomplete)).alias("restart_offset"),
    )


def peak_in_flight(calls: DataFrame) -> DataFrame:
    """Return each hour's peak concurrency, measured at call start, and when it was reached."""
    start = F.unix_micros("called_at")
    end = start + F.col("latency_ms").cast("bigint") * clock.MILLISECOND
    start_end_events = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias(
        "moment", "change"
    )
    deltas = calls.filter(F.col("latency_ms") > 0).select(start_end_events, "call_id")
    # When calls start at the same timestamp, only the last one's running total includes them all.
    # That is sufficient, since only the peak is needed.
    concurrency = ordered.with_running_measures(
        deltas, [], deltas.columns, {"load": ordered.total("change")}, distinct=True
    )
    called_at = F.timestamp_micros("moment")
    return (
        concurrency.filter(F.col("change") > 0)
        .groupBy(clock.floor_time(called_at, clock.HOUR).alias("hour_start"), "load")
        .agg(F.count("*").alias("calls"), F.min(called_at).alias("first_at"))
        .groupBy("hour_start")
        .agg(
            *sum_columns("calls"),
            F.max("load").alias("peak_in_flight"),
            F.max_by("first_at", "load").alias("peak_at"),
        )
    )
