"""Jobs in which a record's result depends on the preceding offsets in its partition.

Per-partition state is stored in a table, and each batch is processed with ordinary joins and
windows. A stateful operator keyed by partition would send a whole partition through one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.aggregates import sum_columns
from logweir.functions.records import byte_count, has_timestamp, id_header
from logweir.operators import offsets, ordered
from logweir.operators.joins import broadcast_or_salted_join
from logweir.schemas import (
    PARTITION,
    PARTITION_FIELDS,
    POSITION,
    POSITION_FIELDS,
    POSITION_KEY,
    RECORD_SCHEMA,
)
from logweir.session import cached, session_settings
from logweir.sources.base import Source
from logweir.streaming.job import NARROW_ROW_SETTINGS, Job, keyed_state_settings

_BY_OFFSET = ["record_offset"]
# A block groups a partition's offsets that differ only in these low bits, so it fits in one task.
_BLOCK_BITS = 14
_BLOCK = (*PARTITION, "block")
# A stateful query overrides these settings, limiting every shuffle to one task per state store.
_SHUFFLE_SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")


def _continue_running_measures(
    state: DataFrame,
    rows: DataFrame,
    measures: Mapping[str, ordered.RunningMeasure],
    count: int | None = None,
    group: Sequence[str] = PARTITION,
    order: Sequence[str] = _BY_OFFSET,
) -> DataFrame:
    """Compute running aggregates over ``rows``, seeded with one ``state`` row per group.

    State rows have null ``order`` columns, so they sort first and are dropped from the result.
    """
    seeded = rows.unionByName(state, allowMissingColumns=True)
    running = ordered.with_running_measures(
        seeded, group, order, measures, row_count=count
    )
    return running.dropna(subset=order)


class RunningCountJob(Job):
    """Writes each record's per-partition running count and total value bytes to ``numbered``."""

    name = "running-count"
    needs_offset_order = True
    sql_settings = NARROW_ROW_SETTINGS

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.numbered = self.batch_table(
            "numbered", f"{POSITION_FIELDS}, record_count bigint, bytes_so_far bigint"
        )
        self.totals = self.merged_table(
            "totals",
            f"{PARTITION_FIELDS}, records bigint, value_bytes bigint",
            lambda df: df.groupBy(*PARTITION).agg(
                *sum_columns("records", "value_bytes")
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.narrow(stream, *POSITION, value_bytes=byte_count("record_value"))

    def process(self, rows: DataFrame, batch_id: int) -> None:
        deltas = rows.withColumn("records", F.lit(1))
        measures = {
            "record_count": ordered.total("records"),
            "bytes_so_far": ordered.total("value_bytes"),
        }
        state = self.totals.read(before=batch_id)
        self.numbered.write(
            _continue_running_measures(state, deltas, measures, self.row_count),
            batch_id,
        )
        self.totals.write(deltas, batch_id)

    def result(self) -> DataFrame:
        return self.numbered.read()


class LateRecordsJob(Job):
    """Splits records into ``late`` and ``on_time`` using a watermark with no allowed lateness.

    A record is late if a lower offset in its partition has a later timestamp. A record without a
    timestamp is never late and does not advance the watermark.
    """

    name = "late-records"
    needs_offset_order = True

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.on_time = self.batch_table("on_time", RECORD_SCHEMA)
        lateness_fields = "high_ts timestamp, late_by_us bigint"
        self.late = self.batch_table("late", f"{RECORD_SCHEMA}, {lateness_fields}")
        self.highs = self.merged_table(
            "highs",
            f"{PARTITION_FIELDS}, time timestamp",
            lambda df: df.groupBy(*PARTITION).agg(F.max("time").alias("time")),
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Split the batch using positions and timestamps, so only late payloads are shuffled."""
        times = rows.select(
            *POSITION,
            F.shiftright("record_offset", _BLOCK_BITS).alias("block"),
            F.when(has_timestamp(), F.col("record_ts")).alias("time"),
        )
        with cached(
            times.groupBy(*_BLOCK).agg(F.max("time").alias("time"))
        ) as block_maxes:
            late = self._late_positions(times, block_maxes, batch_id)
            with cached(late), cached(
                offsets.build_offset_bitmaps(late)
            ) as late_bitmaps:
                marked = offsets.with_bitmap_membership(rows, late_bitmaps)
                self.late.write(
                    marked.filter("is_marked").join(late, list(POSITION_KEY)), batch_id
                )
                self.on_time.write(marked.filter("NOT is_marked"), batch_id)
            self.highs.write(block_maxes, batch_id)

    def result(self) -> DataFrame:
        return self.late.read()

    def _late_positions(
        self, times: DataFrame, block_maxes: DataFrame, batch_id: int
    ) -> DataFrame:
        """Find late positions using a running max timestamp across blocks, then within each one."""
        aggs = {"high_ts": ordered.highest_before("time")}
        state = self.highs.read(before=batch_id)
        blocks = _continue_running_measures(state, block_maxes, aggs, order=["block"])
        watermarks = blocks.select(*_BLOCK, F.col("high_ts").alias("time"))
        # Use the block size as the row count, since no group is larger than one block.
        return (
            _continue_running_measures(
                watermarks, times, aggs, count=1 << _BLOCK_BITS, group=_BLOCK
            )
            .withColumn("late_by_us", clock.micros_between("time", "high_ts"))
            .filter(F.col("late_by_us") > 0)
            .drop("block")
        )


class MessageDeduplicationJob(Job):
    """Deduplicates producer retries, writing each message to ``passed`` once.

    Records in a partition with the same ``message-id`` header are duplicates, however far apart
    they are, and the lowest offset is kept. Spark's keyed state retains each message's offsets
    indefinitely, and a batch looks up only its own messages. The first run fixes the number of
    state stores.
    """

    name = "drop-retries"
    needs_offset_order = True
    reads_rows_once = True
    output_mode = "update"
    _MESSAGE = ("message_id", *PARTITION)

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.sql_settings = keyed_state_settings(self.spark)
        self._batch_settings = {
            name: self.spark.conf.get(name) for name in _SHUFFLE_SETTINGS
        }
        self.passed = self.batch_table("passed", f"{RECORD_SCHEMA}, message_id string")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("message_id", id_header("message-id"))

    def with_state(self, stream: DataFrame) -> DataFrame:
        """Union the records with one row per retried message, holding its ``first_offset``."""
        min_offset = F.min("record_offset")
        retried = (
            stream.filter(F.isnotnull("message_id"))
            .groupBy(*self._MESSAGE)
            .agg(
                F.when(min_offset < F.max("record_offset"), min_offset).alias(
                    "first_offset"
                )
            )
            .filter(F.isnotnull("first_offset"))
        )
        return stream.unionByName(retried, allowMissingColumns=True)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # Retries are detected from IDs alone and are usually rare, so payloads are not shuffled.
        # If there are too many to broadcast, payloads are shuffled using the caller's settings.
        first_offset = F.col("first_offset")
        with session_settings(batch.sparkSession, self._batch_settings), cached(batch):
            records = batch.filter(first_offset.isNull()).drop("first_offset")
            retried = batch.filter(first_offset.isNotNull()).select(
                *self._MESSAGE, first_offset
            )
            is_first = first_offset.isNull() | (F.col("record_offset") == first_offset)
            with cached(retried):
                joined = broadcast_or_salted_join(
                    records, retried, self._MESSAGE, _BY_OFFSET
                )
                # Cache immediately, as even getting the join's partition count runs its exchanges.
                with cached(joined.filter(is_first).drop("first_offset")) as deduped:
                    super().handle(deduped, batch_id)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.passed.write(rows, batch_id)

    def result(self) -> DataFrame:
        return self.passed.read()
