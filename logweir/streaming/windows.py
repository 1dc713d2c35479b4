"""Streaming jobs that maintain event-time window aggregates and update them for late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock, statuses
from logweir.functions.aggregates import sum_columns
from logweir.functions.records import (
    byte_count,
    has_timestamp,
    has_key_and_value,
    decode_utf8,
)
from logweir.operators import payloads
from logweir.schemas import NONE_LABEL, PARTITION
from logweir.streaming.job import MergingJob


class ThroughputJob(MergingJob):
    """Counts records, value bytes and active partitions per topic and minute."""

    name = "throughput"
    schema = (
        "topic string, minute_start timestamp, records bigint, value_bytes bigint, "
        "active_partitions bigint, partitions array<int>"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.narrow(
            stream.filter(has_timestamp()),
            *PARTITION,
            minute_start=clock.floor_time("record_ts", clock.MINUTE),
            value_bytes=byte_count("record_value"),
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("minute_start", *PARTITION).agg(
            F.count("*").alias("records"),
            *sum_columns("value_bytes"),
            F.array("partition_no").alias("partitions"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        partitions = F.array_distinct(F.flatten(F.collect_list("partitions")))
        return (
            df.groupBy("minute_start", "topic")
            .agg(
                *sum_columns("records", "value_bytes"),
                F.sort_array(partitions).alias("partitions"),
            )
            .withColumn("active_partitions", F.array_size("partitions").cast("bigint"))
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("partitions")


class RejectRateJob(MergingJob):
    """Computes the fraction of records missing a key or value.

    Uses 15-minute windows that slide every 5 minutes.
    """

    name = "reject-rate"
    schema = (
        "topic string, window_start timestamp, window_end timestamp, records bigint, "
        "rejected bigint, reject_rate double"
    )
    LENGTH_MINUTES = 15
    SLIDE_MINUTES = 5

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.narrow(
            stream.filter(has_timestamp()),
            "topic",
            pane=clock.floor_time("record_ts", self.SLIDE_MINUTES * clock.MINUTE),
            is_rejected=~has_key_and_value(),
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by pane so that overlapping windows replicate counts instead of records.
        pane_counts = batch_df.groupBy("topic", "pane").agg(
            F.count("*").alias("records"), F.count_if("is_rejected").alias("rejected")
        )
        window = F.window(
            "pane", f"{self.LENGTH_MINUTES} minutes", f"{self.SLIDE_MINUTES} minutes"
        )
        return pane_counts.withColumn("window", window).withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("topic", "window_start", "window_end")
            .agg(*sum_columns("records", "rejected"))
            .withColumn("reject_rate", F.col("rejected") / F.col("records"))
        )


class PayloadTotalsJob(MergingJob):
    """Aggregates JSON payload counts and amounts per message type and hour."""

    name = "payload-totals"
    schema = (
        "hour_start timestamp, payload_type string, records bigint, with_amount bigint, "
        "amount_total double"
    )
    sql_settings = payloads.JSON_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded_df = stream.filter(has_timestamp()).withColumn(
            "value_text", decode_utf8("record_value")
        )
        return self.narrow(
            payloads.filter_json_objects(decoded_df),
            hour_start=clock.floor_time("record_ts", clock.HOUR),
            payload_type=F.coalesce(payloads.string_field("type"), F.lit(NONE_LABEL)),
            amount=payloads.number_field("amount"),
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumnRenamed("amount", "amount_total").withColumns(
            {
                "records": F.lit(1),
                "with_amount": F.isnotnull("amount_total").cast("int"),
            }
        )

    def merge(self, df: DataFrame) -> DataFrame:
        totals = sum_columns("records", "with_amount", "amount_total")
        return df.groupBy("hour_start", "payload_type").agg(*totals)


class EndpointHealthJob(MergingJob):
    """Aggregates hourly call outcomes and latency from a call log."""

    name = "endpoint-health"
    schema = (
        "hour_start timestamp, calls bigint, succeeded bigint, throttled bigint, "
        "server_errors bigint, timeouts bigint, refused bigint, failure_rate double, "
        "mean_latency_ms double, max_latency_ms int, timed_calls bigint, total_latency_ms bigint"
    )
    _CLASSES = {
        "succeeded": statuses.succeeded,
        "throttled": statuses.throttled,
        "server_errors": statuses.server_error,
        "timeouts": statuses.timed_out,
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour_start = clock.floor_time("called_at", clock.HOUR)
        return self.narrow(stream, "http_status", "latency_ms", hour_start=hour_start)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("hour_start").agg(
            F.count("*").alias("calls"),
            *(
                F.count_if(predicate()).alias(name)
                for name, predicate in self._CLASSES.items()
            ),
            F.count("latency_ms").alias("timed_calls"),
            F.sum("latency_ms").alias("total_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        calls = F.col("calls")
        totals_df = df.groupBy("hour_start").agg(
            *sum_columns("calls", *self._CLASSES, "timed_calls", "total_latency_ms"),
            F.max("max_latency_ms").alias("max_latency_ms"),
        )
        return totals_df.withColumns(
            {
                "refused": calls - sum(map(F.col, self._CLASSES)),
                "failure_rate": (calls - F.col("succeeded")) / calls,
                "mean_latency_ms": F.try_divide("total_latency_ms", "timed_calls"),
            }
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("timed_calls", "total_latency_ms")
