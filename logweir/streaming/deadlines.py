"""Matches a stream of records with a stream of calls, to flag records that weren't sent in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.records import has_timestamp, has_key_and_value
from logweir.functions.statuses import succeeded
from logweir.operators import ordered
from logweir.schemas import (
    PARTITION,
    PARTITION_FIELDS,
    POSITION,
    POSITION_FIELDS,
    POSITION_KEY,
)
from logweir.session import cached
from logweir.sources.base import UnionSource, Source
from logweir.streaming.job import Job

# The event index has one row per bucket of 2^20 offsets.
_OFFSET_BUCKET_BITS = 20
_OFFSET_BUCKET_KEY = (*PARTITION, "stretch")


class DeadlineJob(Job):
    """Tracks the earliest successful on-time call for each record that should reach the endpoint.

    A call is on time from ``early_minutes`` before the record's timestamp (to allow for clock
    skew) to ``deadline_minutes`` after it. Either stream may lag the other by any amount: a record
    is added to ``matches`` in its own batch and updated when its call arrives. A stream-stream join
    would require a watermark and drop late data.

    Past ``events`` are retained indefinitely, but each batch uses a small index to read only the
    batches whose offset ranges overlap its own.
    """

    name = "call-deadlines"
    once_each = False

    def __init__(
        self,
        records: Source,
        calls: Source,
        folder: str,
        early_minutes: int = 2,
        deadline_minutes: int = 10,
    ):
        super().__init__(UnionSource(records, calls), folder)
        self.early = early_minutes * clock.MINUTE
        self.deadline = deadline_minutes * clock.MINUTE
        schema = f"{POSITION_FIELDS}, record_ts timestamp, called_at timestamp, call_id bigint"
        self.events = self.batch_table("events", schema)
        spans_field = "spans array<struct<batch_id: bigint, low: bigint, high: bigint>>"
        self.index = self.merged_table(
            "index",
            f"{PARTITION_FIELDS}, stretch bigint, {spans_field}",
            _collect_offset_ranges,
        )
        self.matches = self.merged_table(
            "matches", f"{schema}, on_time boolean, delay_us bigint", _earliest_match
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requires_call = has_key_and_value() & has_timestamp()
        return stream.filter(requires_call | succeeded()).select(
            *POSITION, "record_ts", "called_at", "call_id"
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.events.write(rows, batch_id)
        new_events = self.events.read_batch(batch_id)
        positions = new_events.select(*POSITION).distinct()
        offset_ranges = _batch_offset_ranges(new_events, batch_id)
        prior_events = self.events.read_at_least(
            self._batches_overlapping(offset_ranges, batch_id)
        )
        with cached(
            prior_events.join(positions, list(POSITION_KEY), "semi")
        ) as related_events:
            self.matches.write(
                self._match(new_events.unionByName(related_events)), batch_id
            )
        self.index.write(offset_ranges, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().select(*POSITION, "on_time", "call_id", "delay_us")

    def _batches_overlapping(
        self, offset_ranges: DataFrame, batch_id: int
    ) -> list[int]:
        current_ranges = offset_ranges.select(
            *_OFFSET_BUCKET_KEY, F.col("spans")[0].alias("own")
        )
        joined = self.index.read(before=batch_id).join(
            current_ranges, list(_OFFSET_BUCKET_KEY)
        )
        range_pairs = joined.select("own", F.inline("spans"))
        overlapping = range_pairs.filter("low <= own.high AND high >= own.low").select(
            "batch_id"
        )
        return [row.batch_id for row in overlapping.distinct().collect()]

    def _match(self, events: DataFrame) -> DataFrame:
        """Match each record to its earliest on-time call, if any.

        Scans each position's calls in reverse time order, back to the start of the record's window.
        """
        sort_ts = F.coalesce("called_at", clock.add_micros("record_ts", -self.early))
        timeline = events.withColumns(
            {"from_end": -F.unix_micros(sort_ts), "is_record": F.isnull("call_id")}
        )
        call = F.when(~F.col("is_record"), F.struct("called_at", "call_id"))
        records = ordered.with_running_measures(
            timeline,
            POSITION_KEY,
            ["from_end", "is_record", "call_id"],
            {"next_call": ordered.running_min(call)},
            distinct=True,
        ).filter("is_record")
        is_on_time = (
            clock.micros_between("record_ts", "next_call.called_at") <= self.deadline
        )
        matched = records.withColumn("call", F.when(is_on_time, F.col("next_call")))
        return matched.select(*POSITION, "record_ts", "call.*")


def _batch_offset_ranges(events: DataFrame, batch_id: int) -> DataFrame:
    """Return the batch's minimum and maximum offset in each offset bucket."""
    offset_range = F.struct(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.min("record_offset").alias("low"),
        F.max("record_offset").alias("high"),
    )
    bucket = F.shiftright("record_offset", _OFFSET_BUCKET_BITS).alias("stretch")
    return events.groupBy(*PARTITION, bucket).agg(F.array(offset_range).alias("spans"))


def _collect_offset_ranges(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_OFFSET_BUCKET_KEY).agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )


def _earliest_match(rows: DataFrame) -> DataFrame:
    call = F.when(F.isnotnull("call_id"), F.struct("called_at", "call_id"))
    return (
        rows.groupBy(*POSITION_KEY)
        .agg(F.min("record_ts").alias("record_ts"), F.min(call).alias("call"))
        .select(*POSITION, "record_ts", F.isnotnull("call").alias("on_time"), "call.*")
        .withColumn("delay_us", clock.micros_between("record_ts", "called_at"))
    )
