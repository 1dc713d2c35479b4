"""Base classes for streaming jobs, with checkpointing, output tables and bounded restarts."""

import logging
import threading
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir import folders
from logweir.errors import JobFailedError, SettingsError
from logweir.session import cached, session_settings
from logweir.sinks.tables import BatchTable, MergedTable
from logweir.sources.base import Source
from logweir.streaming.deliveries import first_deliveries
from logweir.streaming.steps import StepCounts, labelled

log = logging.getLogger(__name__)

# Trigger interval, and therefore checkpoint interval, of a continuously running job.
CHECKPOINT_SECONDS = 5.0

# Batch id used to write a job's initial state.
BEFORE_FIRST_BATCH = -1

# Record positions shuffle to a few bytes each, so AQE would otherwise coalesce a large batch into
# too few partitions.
NARROW_ROW_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# The job controls when a paced source releases batches, so Spark only needs to poll often enough
# to pick them up promptly.
_POLLS_PER_INTERVAL = 10


def keyed_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for on-disk RocksDB state stores, one per core, with changelog checkpoints."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@dataclass(frozen=True)
class RestartPolicy:
    """How many times a failed job restarts from its checkpoint, and the delay before each restart."""

    max_restarts: int = 3
    delay_seconds: float = 30.0


class Job(ABC):
    """Processes a source in micro-batches, storing its checkpoint and tables in ``folder``.

    A new job created on the same folder resumes from the existing checkpoint.
    """

    name: str
    # Name of the source read step in labels and step counts.
    source_step = "source"
    restart_policy = RestartPolicy()
    # Whether to deduplicate redelivered records so that ``process`` sees each record only once.
    # Also caches the rows, so the source is read once no matter how often they are used.
    once_each = True
    # Whether ``process`` scans its input only once, which can avoid a second cache.
    reads_rows_once = False
    # Whether offsets within a partition must increase from one batch to the next.
    needs_offset_order = False
    # SQL settings for the job's own session, which Spark clones from the caller's at query start.
    sql_settings: Mapping[str, str] = {}
    output_mode = "append"

    def __init__(self, source: Source, folder: str):
        if self.needs_offset_order:
            source = source.in_offset_order(f"{folder}/input")
        self.source = source
        self.spark = source.spark
        self.folder = folder
        self.restarts = 0
        self._checkpoint = f"{folder}/checkpoint/{type(self).name}"
        # The most recent streaming query, exposed for its status and progress.
        self.query: StreamingQuery | None = None
        self.step_counts: StepCounts | None = None
        # Approximate number of rows passed to ``process``, if known without running a count.
        self.row_count: int | None = None
        self._batch_failure: Exception | None = None
        self._stop_requested = threading.Event()

    def set_up(self) -> None:
        """Write the job's initial state. Instantiating a job just to read it writes nothing."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. Only these operations are pushed down to the source."""
        return stream

    def with_state(self, stream: DataFrame) -> DataFrame:
        """Apply any stateful streaming operators to the prepared stream."""
        return stream

    @abstractmethod
    def process(self, df: DataFrame, batch_id: int) -> None:
        """Write the results of one batch. A failed batch is replayed with the same id."""

    def result(self) -> DataFrame:
        """Return the job's main output so far. Safe to read while the job is running."""
        raise NotImplementedError(f"job {self.name!r} keeps no result of its own")

    def run(
        self,
        follow_every: float | None = None,
        restart_policy: RestartPolicy | None = None,
        max_batches: int | None = None,
    ) -> None:
        """Process all available data, then trigger a batch every ``follow_every`` seconds, if set.

        For a paced source, ``max_batches`` limits the number of batches processed per poll.
        Raises ``JobFailedError``, chained to the last failure, once restarts are exhausted.
        """
        self._require_own_folder()
        self.set_up()
        policy = restart_policy or self.restart_policy
        self.restarts = 0
        self._stop_requested.clear()
        while cause := self._attempt(follow_every, max_batches):
            if self._stop_requested.is_set():
                return
            if self.restarts >= policy.max_restarts:
                raise JobFailedError(self.name, self.restarts) from cause
            self.restarts += 1
            log.warning(
                "restart %d of job %s after: %s", self.restarts, self.name, cause
            )
            self.pause(policy.delay_seconds)

    def pause(self, seconds: float) -> None:
        """Wait before a restart, returning early if the job is stopped."""
        self._stop_requested.wait(seconds)

    def stop(self) -> None:
        """Stop a running job from another thread, causing ``run`` to return."""
        self._stop_requested.set()
        if self.query is not None:
            self.query.stop()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Pass a batch to ``process``, deduplicating redeliveries first if ``once_each`` is set."""
        with ExitStack() as stack:
            df, self.row_count = batch_df, None
            if self.once_each and self.source.identity:
                folder = f"{self.folder}/delivered"
                in_order = self.needs_offset_order
                dedup_context = first_deliveries(
                    batch_df,
                    batch_id,
                    self.source,
                    folder,
                    in_order,
                    self.reads_rows_once,
                )
                df, self.row_count = stack.enter_context(dedup_context)
            elif self.once_each:
                stack.enter_context(cached(batch_df))
            self.process(df, batch_id)
            if self.step_counts:
                self.step_counts.publish(
                    self.name, self.source.batch_number(batch_id), batch_id
                )

    def step(self, name: str, batch_id: int) -> AbstractContextManager[None]:
        """Label the Spark jobs run inside a block so the step is identifiable in the event log."""
        return labelled(self.spark, f"{self.name}: {name}, batch {batch_id}")

    def count_steps(self) -> StepCounts:
        """Enable per-step row counts, written to the ``step_counts`` table."""
        self.step_counts = StepCounts(self.spark, f"{self.folder}/step_counts")
        return self.step_counts

    def count(self, step: str, **row_counts: int) -> None:
        """Record a step's ``rows_in`` or ``rows_out``, if step counts are enabled."""
        if self.step_counts:
            self.step_counts.note(step, **row_counts)

    def last_committed(self) -> int:
        """Return the id of the last committed batch, which Spark will not replay."""
        commits = folders.glob_paths(
            self.spark, f"{self._checkpoint}/commits", "[0-9]*"
        )
        return max(map(int, filter(str.isdigit, commits)), default=BEFORE_FIRST_BATCH)

    def narrow(self, stream: DataFrame, *names: str, **derived: Column) -> DataFrame:
        """Select the named and derived columns, plus the source's deduplication key."""
        columns = dict.fromkeys((*self.source.identity, *names))
        return stream.select(
            *columns, *(column.alias(name) for name, column in derived.items())
        )

    def batch_table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def merged_table(
        self, name: str, schema: str, merge: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        return MergedTable(self.spark, f"{self.folder}/{name}", schema, merge)

    def _require_own_folder(self) -> None:
        """Raise if the folder contains tables but no checkpoint for this job.

        Without a checkpoint, batch ids restart at 0 and existing tables would treat new batches
        as replays.
        """
        if folders.exists(self.spark, self._checkpoint):
            return
        if folders.glob_paths(self.spark, self.folder, "*/batch=[0-9]*"):
            raise SettingsError(
                f"{self.folder} has tables, but no checkpoint of this job"
            )

    def _attempt(
        self, follow_every: float | None, max_batches: int | None
    ) -> Exception | None:
        """Run from the checkpoint and return the exception that ended the attempt, if any."""
        self._batch_failure = None
        try:
            self._consume(None, max_batches)
            if follow_every is not None:
                self._consume(follow_every, max_batches)
        except (StreamingQueryException, Py4JJavaError) as exc:
            return self._batch_failure or exc
        return None

    def _consume(self, follow_every: float | None, max_batches: int | None) -> None:
        """Run one query until it catches up or, if ``follow_every`` is set, until it is stopped."""
        if self._stop_requested.is_set():
            return
        self.query = self._start(follow_every)
        try:
            if self.source.is_paced:
                self._take_releases(max_batches)
                while follow_every is not None and self._is_still_running(
                    after=follow_every
                ):
                    self._take_releases(max_batches)
            elif not self._stop_requested.is_set():
                self.query.awaitTermination()
        finally:
            self.query.stop()

    def _start(self, follow_every: float | None) -> StreamingQuery:
        if self.source.is_paced:
            follow_every = (follow_every or 0) / _POLLS_PER_INTERVAL
        trigger = {"availableNow": True}
        if follow_every is not None:
            trigger = {"processingTime": f"{round(follow_every * 1000)} milliseconds"}
        # Active queries must have unique names, so include a hash of the job's folder.
        name = f"{self.name} from {self.source.name} #{zlib.crc32(self.folder.encode()):08x}"
        with session_settings(self.spark, self.sql_settings):
            return (
                self.with_state(self.source.stream(self.prepare))
                .writeStream.queryName(name)
                .outputMode(self.output_mode)
                .option("checkpointLocation", self._checkpoint)
                .trigger(**trigger)
                .foreachBatch(self._handle_and_keep_failure)
                .start()
            )

    def _take_releases(self, max_batches: int | None) -> None:
        """Process already released data, then release and process pending batches one at a time."""
        releases = islice(self.source.releases(self.prepare), max_batches)
        self.query.processAllAvailable()
        while self._is_still_running() and next(releases, None) is not None:
            self.query.processAllAvailable()

    def _is_still_running(self, after: float = 0) -> bool:
        if self._stop_requested.wait(after):
            return False
        if not self.query.isActive:
            # Raises the query's exception if it terminated with an error.
            self.query.awaitTermination()
        return self.query.isActive

    def _handle_and_keep_failure(self, batch_df: DataFrame, batch_id: int) -> None:
        """Handle a batch and store any Python exception, since Spark propagates only its text."""
        try:
            with self.step("bookkeeping", batch_id):
                self._handle_and_count(batch_df, batch_id)
            log.info("job %s has written batch %d", self.name, batch_id)
        except Exception as exc:
            self._batch_failure = exc
            # A long message would overflow Spark's stack if stopping the query caused the failure.
            raise RuntimeError(
                f"batch {batch_id} failed with {type(exc).__name__}"
            ) from None

    def _handle_and_count(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if self.step_counts else nullcontext():
            if self.step_counts:
                self.count(self.source_step, rows_in=batch_df.count())
            self.handle(batch_df, batch_id)


class AppendingJob(Job):
    """A job that appends the ``output`` of each batch to one table."""

    schema: str

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.table = self.batch_table("table", self.schema)

    def output(self, df: DataFrame) -> DataFrame:
        return df

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.table.write(self.output(df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class MergingJob(Job):
    """A job that merges the ``changes`` of each batch into one table.

    There is no watermark: late data is never dropped, and the result is independent of arrival
    order and batch boundaries. The table itself holds the state.
    """

    schema: str

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.table = self.merged_table("table", self.schema, self.merge)

    @abstractmethod
    def changes(self, df: DataFrame) -> DataFrame:
        """Return a batch's updates, with the columns that ``merge`` expects."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce updates and existing table rows to one table row per key."""

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.table.write(self.changes(df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
