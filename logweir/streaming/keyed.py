"""Jobs that maintain state per message key, or a sketch of the keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.aggregates import max_struct, sum_columns
from logweir.functions.records import byte_count, has_timestamp, decode_utf8
from logweir.schemas import POSITION, POSITION_FIELDS
from logweir.sources.base import Source
from logweir.streaming.job import BEFORE_FIRST_BATCH, MergingJob


def _drop_null_keys(stream: DataFrame) -> DataFrame:
    return stream.filter(F.isnotnull("record_key"))


class LatestValueJob(MergingJob):
    """Upserts the latest value of each key into a table. A null value deletes the key.

    ``initial`` seeds the table with ``record_key``, ``record_value`` and ``updated_at``; a record
    overwrites a seed row unless that row is newer. Deleted keys are retained as tombstones, so
    that an older, late-arriving record cannot restore them.
    """

    name = "latest-values"
    schema = (
        "record_key string, record_value string, updated_at timestamp, from_log boolean, "
        f"{POSITION_FIELDS}"
    )
    once_each = False

    def __init__(self, source: Source, folder: str, initial: DataFrame | None = None):
        super().__init__(source, folder)
        self._initial = initial

    def set_up(self) -> None:
        if self._initial is not None:
            seed_df = self._initial.withColumn("from_log", F.lit(False)).to(
                self.table.schema
            )
            self.table.write(seed_df, BEFORE_FIRST_BATCH)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _drop_null_keys(stream).select(
            decode_utf8("record_key").alias("record_key"),
            decode_utf8("record_value").alias("record_value"),
            F.col("record_ts").alias("updated_at"),
            *POSITION,
        )

    def changes(self, df: DataFrame) -> DataFrame:
        return df.withColumn("from_log", F.lit(True))

    def merge(self, df: DataFrame) -> DataFrame:
        latest = max_struct("updated_at", "from_log", *POSITION, "record_value")
        # This is a sort-based aggregate, and keys with a common prefix sort much faster by hash.
        by_key = df.groupBy(F.xxhash64("record_key"), "record_key")
        return by_key.agg(latest.alias("newest")).select("record_key", "newest.*")

    def result(self) -> DataFrame:
        """Return non-deleted keys with their value and its ``origin``: ``log`` or ``store``."""
        from_log = F.col("from_log")
        return (
            self.table.read()
            .filter(~from_log | F.isnotnull("record_value"))
            .withColumn("origin", F.when(from_log, "log").otherwise("store"))
            .select("record_key", "record_value", "updated_at", "origin")
        )


class SessionJob(MergingJob):
    """Sessionizes records by key. A late-arriving record can merge two sessions.

    Records in the same gap-sized time bucket always share a session. They are pre-aggregated, so
    even a hot key contributes at most one row per bucket to the sessionization window.
    """

    name = "key-sessions"
    schema = (
        "key_text string, session_start timestamp, session_end timestamp, records bigint, "
        "value_bytes bigint"
    )

    def __init__(self, source: Source, folder: str, gap_minutes: int = 30):
        super().__init__(source, folder)
        self.gap = gap_minutes * clock.MINUTE

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.narrow(
            _drop_null_keys(stream).filter(has_timestamp()),
            "record_ts",
            key_text=decode_utf8("record_key"),
            value_bytes=byte_count("record_value"),
        )

    def changes(self, df: DataFrame) -> DataFrame:
        return df.groupBy(
            "key_text", clock.floor_time("record_ts", self.gap).alias("slot")
        ).agg(
            F.min("record_ts").alias("session_start"),
            F.max("record_ts").alias("session_end"),
            F.count("*").alias("records"),
            *sum_columns("value_bytes"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy("key_text").orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = clock.micros_between(prev_max_end, "session_start") > self.gap
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            df.withColumn("follows_gap", exceeds_gap)
            .withColumn("session_no", F.count_if("follows_gap").over(running_window))
            .groupBy("key_text", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                *sum_columns("records", "value_bytes"),
            )
        )


class DistinctKeysJob(MergingJob):
    """Maintains a HyperLogLog sketch of the keys per topic and day.

    Each sketch has 2^14 registers, giving a standard error below 1%. Daily sketches can be merged
    to cover any longer period.
    """

    name = "distinct-keys"
    schema = "topic string, record_day date, keyed_rows bigint, sketch binary"
    once_each = False
    REGISTER_BITS = 14

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Hash the keys first, because the sketch would otherwise ignore empty keys.
        return _drop_null_keys(stream).select(
            "topic",
            clock.utc_date("record_ts").alias("record_day"),
            F.xxhash64("record_key").alias("key_hash"),
        )

    def changes(self, df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "record_day").agg(
            F.count("*").alias("keyed_rows"),
            F.hll_sketch_agg("key_hash", self.REGISTER_BITS).alias("sketch"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return self._combined(df, "record_day")

    def result(self) -> DataFrame:
        """Return each topic's estimated ``distinct_keys`` per day and for the period ``all``."""
        periods = F.array(F.col("record_day").cast("string"), F.lit("all"))
        periods_df = self.table.read().withColumn("period", F.explode(periods))
        return (
            self._combined(periods_df, "period")
            .withColumn("distinct_keys", F.hll_sketch_estimate("sketch"))
            .drop("sketch")
        )

    @staticmethod
    def _combined(sketches_df: DataFrame, period_col: str) -> DataFrame:
        return sketches_df.groupBy("topic", period_col).agg(
            *sum_columns("keyed_rows"), F.hll_union_agg("sketch").alias("sketch")
        )


class HeavyKeysJob(MergingJob):
    """Finds a stream's heavy-hitter keys using a fixed-size frequent-items sketch.

    With 10,000 counters, the estimation error is below 0.04% of the total row count.
    """

    name = "heavy-keys"
    schema = (
        "keyed_rows bigint, sketch struct<sketch: binary, maxItemsTracked: int, "
        "itemDataType: string, itemDataTypeDDL: string>"
    )
    once_each = False
    COUNTERS = 10_000
    # Per-task sketches are first merged in this many groups to avoid a single-task bottleneck.
    MERGE_GROUPS = 64

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _drop_null_keys(stream).select(
            decode_utf8("record_key").alias("key_text")
        )

    def changes(self, df: DataFrame) -> DataFrame:
        salted_df = df.withColumn(
            "merge_group", F.spark_partition_id() % self.MERGE_GROUPS
        )
        return salted_df.groupBy("merge_group").agg(
            F.count("*").alias("keyed_rows"),
            F.expr(f"approx_top_k_accumulate(key_text, {self.COUNTERS})").alias(
                "sketch"
            ),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        combined = F.expr(f"approx_top_k_combine(sketch, {self.COUNTERS})")
        return df.groupBy(F.lit(True)).agg(
            *sum_columns("keyed_rows"), combined.alias("sketch")
        )

    def result(self, min_share: float = 0.0045) -> DataFrame:
        """Return the keys whose estimated share of all keyed rows is at least ``min_share``."""
        estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {self.COUNTERS})"))
        return (
            self.table.read()
            .select(estimates.alias("key_text", "estimated_rows"), "keyed_rows")
            .filter(F.col("estimated_rows") >= min_share * F.col("keyed_rows"))
        )
