"""Labels job steps in Spark's event log and tracks their input and output row counts."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweir.sinks.tables import BatchTable

log = logging.getLogger(__name__)

_JOB_DESCRIPTION_KEY = "spark.job.description"


@contextmanager
def labelled(spark: SparkSession, label: str) -> Iterator[None]:
    """Set the description of Spark jobs started by this thread within the context."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty(_JOB_DESCRIPTION_KEY)
    sc.setJobDescription(label)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


class StepCounts:
    """Input and output row counts per step, logged and persisted after every batch."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "job_name string, step_name string, batch_no bigint, rows_in bigint, rows_out bigint"
        self.table = BatchTable(spark, path, schema)
        self._noted: dict[str, dict[str, int]] = {}

    def note(self, step: str, **row_counts: int) -> None:
        """Record a step's ``rows_in`` or ``rows_out``. Unrecorded counts default to zero."""
        self._noted.setdefault(step, {"rows_in": 0, "rows_out": 0}).update(row_counts)

    def publish(self, job_name: str, batch_no: int, batch_id: int) -> None:
        step_metrics = [
            {
                "job_name": job_name,
                "step_name": step,
                "batch_no": batch_no,
                **row_counts,
            }
            for step, row_counts in self._noted.items()
        ]
        metrics_df = self.table.spark.createDataFrame(
            pa.Table.from_pylist(step_metrics)
        )
        self.table.write(metrics_df.coalesce(1), batch_id)
        self._noted = {}
        for metrics in step_metrics:
            log.info("%s, step %s, batch %d: %d rows in, %d out", *metrics.values())


class CountedWrite:
    """Writes a batch to a table and records row counts in ``counts``, if provided.

    Spark counts each write task once, even if it is retried. This guarantee does not apply to
    tasks upstream of a shuffle, so there must be no shuffle between a count and the write.
    """

    def __init__(self, table: BatchTable, batch_id: int, counts: StepCounts | None):
        self._table = table
        self._batch_id = batch_id
        self._counts = counts
        # A replayed batch skips the write, so nothing is observed and counting requires a read.
        self._must_read = counts is not None and table.has_batch(batch_id)
        self._observed: list[tuple[Observation, str | None, str | None]] = []

    def count(
        self, df: DataFrame, out_of: str | None = None, into: str | None = None
    ) -> DataFrame:
        """Return the same rows, counted as output of step ``out_of`` or input of step ``into``."""
        if self._must_read:
            self._note(df.count(), out_of, into)
        elif self._counts:
            self._observed.append((observation := Observation(), out_of, into))
            return df.observe(observation, F.count("*").alias("rows"))
        return df

    def write(
        self, df: DataFrame, out_of: str | None = None, into: str | None = None
    ) -> None:
        """Write the batch unless it already exists, and record its row count in the table."""
        if self._must_read:
            df = self._table.read_batch(self._batch_id)
        self._table.write(self.count(df, out_of, into), self._batch_id)
        for observation, *steps in self._observed:
            self._note(observation.get["rows"], *steps)

    def _note(self, row_count: int, out_of: str | None, into: str | None) -> None:
        if out_of:
            self._counts.note(out_of, rows_out=row_count)
        if into:
            self._counts.note(into, rows_in=row_count)
