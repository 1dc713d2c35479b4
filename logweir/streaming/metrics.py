"""Per-lane record counter and gauge metrics, published after every batch."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.errors import SettingsError
from logweir.schemas import COUNTER, GAUGE
from logweir.sinks.tables import BatchTable

log = logging.getLogger(__name__)


class MetricSample(NamedTuple):
    subtask: int
    metric_name: str
    metric_value: int


Reporter = Callable[[Sequence[MetricSample]], None]


def log_readings(readings: Sequence[MetricSample]) -> None:
    log.info(", ".join(f"{name}[{lane}]={value}" for lane, name, value in readings))


class LaneMetrics:
    """Running row counts per lane, sent to reporters and persisted in a samples table.

    Each batch's totals are the previous batch's samples plus its own row counts. Unlike
    accumulators, they survive restarts and don't double-count when a task or batch is retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lanes: int,
        reporters: Sequence[Reporter] = (log_readings,),
    ):
        schema = (
            "subtask int, metric_name string, sample_ts timestamp, metric_value bigint"
        )
        self.samples = BatchTable(spark, path, schema)
        self.lanes = lanes
        self.reporters = reporters
        # Cached starting totals of the latest batches, so the table is read only on startup.
        self._totals = {0: [0] * lanes}

    def totals_before(self, batch_id: int) -> list[int]:
        """Return each lane's cumulative row count at the start of a batch."""
        if batch_id not in self._totals:
            counts_df = self.samples.read_batch(batch_id - 1).filter(
                F.col("metric_name") == COUNTER
            )
            totals = dict(counts_df.select("subtask", "metric_value").collect())
            if len(totals) != self.lanes:
                found = len(totals)
                raise SettingsError(
                    f"the counts so far are of {found} lanes, not {self.lanes}"
                )
            self._totals[batch_id] = [totals[lane] for lane in range(self.lanes)]
        return self._totals[batch_id]

    def count(self, df: DataFrame, batch_id: int) -> int:
        """Update and publish the totals per ``lane``, and return the batch's row count."""
        batch_counts = Counter(dict(df.groupBy("lane").count().collect()))
        prev_totals = self.totals_before(batch_id)
        new_totals = [
            total + batch_counts[lane] for lane, total in enumerate(prev_totals)
        ]
        self._totals = {batch_id: prev_totals, batch_id + 1: new_totals}
        samples = [
            MetricSample(lane, name, total)
            for lane, total in enumerate(new_totals)
            for name in (COUNTER, GAUGE)
        ]
        arrow_table = pa.Table.from_pylist([sample._asdict() for sample in samples])
        samples_df = df.sparkSession.createDataFrame(arrow_table).withColumn(
            "sample_ts", F.now()
        )
        self.samples.write(samples_df.to(self.samples.schema).coalesce(1), batch_id)
        for reporter in self.reporters:
            reporter(samples)
        return batch_counts.total()

    def last_readings(self) -> DataFrame:
        """Return the latest ``my_counter`` and ``my_gauge`` per lane; neither ever decreases."""
        lanes_df = self.samples.spark.range(self.lanes, numPartitions=1)
        samples_df = self.samples.read().unionByName(
            lanes_df.select(F.col("id").cast("int").alias("subtask")),
            allowMissingColumns=True,
        )

        def max_value(name: str):
            return F.max(
                F.when(F.col("metric_name") == name, F.col("metric_value")).otherwise(0)
            )

        return samples_df.groupBy(F.col("subtask").alias("lane")).agg(
            max_value(COUNTER).alias("my_counter"), max_value(GAUGE).alias("my_gauge")
        )
