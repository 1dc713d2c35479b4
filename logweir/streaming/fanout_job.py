"""A job that fans one stream out to several sinks, with summaries of what each sink received."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.records import lane_index, decode_utf8
from logweir.operators.status import DEFAULT_LANES
from logweir.schemas import PARTITION, PARTITION_FIELDS, POSITION, POSITION_FIELDS
from logweir.sinks.fanout import Sink, fan_out
from logweir.sinks.tables import BatchTable
from logweir.sources.base import Source
from logweir.streaming.job import Job

VALUE_SCHEMA = f"{POSITION_FIELDS}, value_text string"


class FanOutJob(Job):
    """Sends each sink the position, ``lane`` and ``value_text`` of every row with a non-null value.

    The source is read once for all sinks. Redeliveries are not deduplicated, so a counting sink
    such as ``LaneMetrics.count`` measures the work actually done.
    """

    name = "fan-out"
    once_each = False

    def __init__(
        self,
        source: Source,
        folder: str,
        sinks: Sequence[Sink],
        lanes: int = DEFAULT_LANES,
    ):
        super().__init__(source, folder)
        self.lanes = lanes
        self._deliver = fan_out(*sinks)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.isnotnull("record_value")).select(
            *POSITION,
            lane_index(self.lanes).alias("lane"),
            decode_utf8("record_value").alias("value_text"),
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self._deliver(rows, batch_id)


def summarize_received(values: DataFrame) -> DataFrame:
    """Return the row count, character count and offset range of ``values`` per partition."""
    return values.groupBy(*PARTITION).agg(
        F.count("*").alias("rows_received"),
        F.sum(F.length("value_text")).alias("chars_received"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )


class MeasuredSink(Protocol):
    """A sink that reports what it received, based on its own output."""

    def __call__(self, values: DataFrame, batch_id: int) -> None: ...

    def received(self) -> DataFrame:
        """Return the ``summarize_received`` metrics aggregated across all batches."""


class StoringSink:
    """Writes the values to a directory and computes its summary by reading them back."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.table = BatchTable(spark, path, VALUE_SCHEMA, file_format)

    def __call__(self, values: DataFrame, batch_id: int) -> None:
        self.table.write(values, batch_id)

    def received(self) -> DataFrame:
        return summarize_received(self.table.read())


class DiscardingSink:
    """Reads and discards every value, recording a summary in the same Spark action."""

    def __init__(self, spark: SparkSession, path: str):
        self._receipts = BatchTable(
            spark,
            path,
            f"{PARTITION_FIELDS}, rows_received bigint, chars_received bigint, "
            "first_offset bigint, last_offset bigint",
        )

    def __call__(self, values: DataFrame, batch_id: int) -> None:
        self._receipts.write(summarize_received(values), batch_id)

    def received(self) -> DataFrame:
        batch_summaries = self._receipts.read()
        return batch_summaries.groupBy(*PARTITION).agg(
            F.sum("rows_received").alias("rows_received"),
            F.sum("chars_received").alias("chars_received"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
