"""Streaming jobs that track event-time progress per topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.records import byte_count, has_timestamp
from logweir.operators.joins import broadcast_or_salted_join
from logweir.schemas import PARTITION, PARTITION_FIELDS, POSITION
from logweir.sources.base import Source
from logweir.streaming.job import AppendingJob, Job, keyed_state_settings

# Spark's watermark starts at the Unix epoch, so shift timestamps past it by whole days.
_TIMESTAMP_SHIFT = 720_000 * clock.DAY


class WatermarkJob(Job):
    """Tracks each partition's watermark, defined as its latest timestamp minus one millisecond.

    A topic's watermark moves backward when a lagging partition first appears, so the job stores
    every record's timestamp in ``times`` to count the records still ahead of the watermark.
    """

    name = "watermarks"

    def __init__(self, source: Source, job_dir: str):
        super().__init__(source, job_dir)
        schema = f"{PARTITION_FIELDS}, record_ts timestamp"
        self.times = self.batch_table("times", schema)
        self.highs = self.merged_table(
            "highs",
            schema,
            lambda df: df.groupBy(*PARTITION).agg(
                F.max("record_ts").alias("record_ts")
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.narrow(stream.filter(has_timestamp()), *PARTITION, "record_ts")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.times.write(batch_df, batch_id)
        self.highs.write(self.times.read_batch(batch_id), batch_id)

    def result(self) -> DataFrame:
        """Return partition and topic watermarks, with per-partition counts of pending records.

        A record is pending if its timestamp is later than the topic watermark.
        """
        partition_wm = F.col("partition_watermark")
        topic_wm = F.col("topic_watermark")
        watermarks_df = (
            self.highs.read()
            .withColumn(
                "partition_watermark", clock.add_micros("record_ts", -clock.MILLISECOND)
            )
            .withColumn(
                "topic_watermark", F.min(partition_wm).over(Window.partitionBy("topic"))
            )
            .withColumn("holds_back", partition_wm == topic_wm)
            .drop("record_ts")
        )
        return (
            broadcast_or_salted_join(
                self.times.read(), watermarks_df, PARTITION, ["record_ts"]
            )
            .filter(F.col("record_ts") > topic_wm)
            .groupBy(*watermarks_df.columns)
            .agg(F.count("*").alias("records_pending"))
        )


class ClosedWindowsJob(AppendingJob):
    """Emits record and byte counts once per one-minute window, after the watermark passes it.

    Intended for consumers that cannot handle retractions. State is kept only for open windows.
    The trade-off is that late records for closed windows are dropped; ``ThroughputJob`` counts
    them all. The watermark is the latest timestamp of the batches so far minus ``delay_seconds``,
    and ``closed_after`` is the source batch number after which the window was emitted.
    """

    name = "closed-windows"
    schema = (
        "topic string, minute_start timestamp, records bigint, value_bytes bigint, "
        "closed_after bigint"
    )
    once_each = False

    def __init__(self, source: Source, job_dir: str, delay_seconds: int = 0):
        super().__init__(source, job_dir)
        self.delay_seconds = delay_seconds
        self.sql_settings = keyed_state_settings(self.spark)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_timestamp()).select(
            *POSITION, "record_ts", byte_count("record_value").alias("value_bytes")
        )

    def with_state(self, stream: DataFrame) -> DataFrame:
        """Aggregate twice: first to deduplicate records, then to compute per-minute totals."""
        return (
            stream.withColumn("time", clock.add_micros("record_ts", _TIMESTAMP_SHIFT))
            .withWatermark("time", f"{self.delay_seconds} seconds")
            .groupBy(F.window("time", "1 minute"), *POSITION)
            .agg(F.max("value_bytes").alias("value_bytes"))
            .groupBy("window", "topic")
            .agg(
                F.count("*").alias("records"), F.sum("value_bytes").alias("value_bytes")
            )
            .withColumn(
                "minute_start", clock.add_micros("window.start", -_TIMESTAMP_SHIFT)
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        closed_after = F.lit(self.source.batch_number(batch_id)).cast("bigint")
        self.table.write(batch_df.withColumn("closed_after", closed_after), batch_id)
