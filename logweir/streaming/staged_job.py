"""The staged job: save each record, transform its value and send the result to a REST endpoint."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.errors import PoisonRecord, SettingsError
from logweir.functions.records import has_key_and_value
from logweir.operators.envelopes import (
    MISSING,
    decode,
    build_stage_lines,
    filter_defective_records,
)
from logweir.operators.offsets import start_offset_filter
from logweir.schemas import (
    COMMIT_SCHEMA,
    ENVELOPE_SCHEMA,
    PARTITION,
    PARTITION_FIELDS,
    POSITION,
    POSITION_FIELDS,
    REJECT_SCHEMA,
)
from logweir.session import cached
from logweir.sinks.endpoint import (
    OUTCOME_FIELDS,
    ClientFactory,
    EchoClient,
    RetryPolicy,
    call_endpoint,
)
from logweir.sinks.fanout import Sink
from logweir.sources.base import Offsets, Source
from logweir.streaming.job import BEFORE_FIRST_BATCH, Job
from logweir.streaming.steps import CountedWrite

# The last two columns let the responses table also serve as a call log for redrives.
RESPONSE_SCHEMA = (
    f"{POSITION_FIELDS}, record_ts timestamp, body string, {OUTCOME_FIELDS}, "
    "call_id bigint, called_at timestamp"
)
START_SCHEMA = f"{PARTITION_FIELDS}, start_from string, start_offset bigint"


def unchanged(value: Column) -> Column:
    return value


@dataclass(frozen=True)
class StageConfig:
    """Behavior and parallelism of the save, transform and call stages."""

    # Additional envelope sinks, such as a database. Written before the batch's endpoint calls.
    also_save: tuple[Sink, ...] = ()
    transform: Callable[[Column], Column] = unchanged
    client: ClientFactory = EchoClient
    retry: RetryPolicy = RetryPolicy()
    # Sinks for one audit line per record and stage. Written after the batch's endpoint calls.
    audit: tuple[Sink, ...] = ()
    # Number of tasks, and therefore clients, for an endpoint with a concurrency limit. If unset,
    # the stages use the existing partitioning.
    parallelism: int | None = None
    max_parallelism: int = 24
    # Whether a record with a null key or value fails the job instead of going to ``rejects``.
    strict: bool = False

    def __post_init__(self):
        if (
            self.parallelism is not None
            and not 1 <= self.parallelism <= self.max_parallelism
        ):
            raise SettingsError(
                f"parallelism must be from 1 to {self.max_parallelism}, not {self.parallelism}"
            )


class StagedJob(Job):
    """Writes each valid record once to ``saved``, then ``responses``; others go to ``rejects``.

    A replayed batch skips stages whose output is already written, so the endpoint receives
    duplicates only after a failure during the call stage. State is independent of parallelism,
    so the parallelism can change between runs.

    With a ``group_id``, each batch ends by appending the consumer group's new offsets to
    ``commits``. A commit implies that all lower offsets have been processed, so the job then
    consumes records in offset order.
    """

    name = "save-transform-call"
    source_step = "kafka-input"

    def __init__(
        self,
        source: Source,
        folder: str,
        stages: StageConfig = StageConfig(),
        group_id: str | None = None,
    ):
        self.needs_offset_order = bool(group_id)
        super().__init__(source, folder)
        if stages.parallelism:
            self.source.fit_batches_to(stages.parallelism)
        self.stages = stages
        self.group_id = group_id
        self.commits = self.batch_table(
            "commits",
            f"{COMMIT_SCHEMA}, batch_no bigint, records_saved bigint, records_rejected bigint",
        )
        self.rejects = self.batch_table("rejects", REJECT_SCHEMA)
        self.saved = self.batch_table("saved", ENVELOPE_SCHEMA)
        self.responses = self.batch_table("responses", RESPONSE_SCHEMA)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.stages.strict:
            bad_row = (
                filter_defective_records(batch_df, MISSING)
                .select("reasons", *POSITION)
                .first()
            )
            if bad_row:
                raise PoisonRecord("{} at {}/{}/{}".format(*bad_row))
        super().handle(batch_df, batch_id)

    def process(self, df: DataFrame, batch_id: int) -> None:
        stages = self.stages
        with self.step(self.source_step, batch_id):
            self.rejects.write(filter_defective_records(df, MISSING), batch_id)
        body = stages.transform(F.col("value_text")).cast("string")
        with self._in_tasks(decode(df, on_null="drop")) as envelopes_df:
            with self.step("save", batch_id):
                save_writer = CountedWrite(self.saved, batch_id, self.step_counts)
                save_df = save_writer.count(
                    envelopes_df, out_of=self.source_step, into="save"
                )
                save_writer.write(save_df, out_of="save")
                for sink in stages.also_save:
                    sink(envelopes_df, batch_id)
            # The transformation runs in the same tasks as the endpoint calls.
            with self.step("transform and call", batch_id):
                response_writer = CountedWrite(
                    self.responses, batch_id, self.step_counts
                )
                input_df = response_writer.count(envelopes_df, into="transform")
                requests_df = input_df.select(
                    *POSITION, "record_ts", body.alias("body")
                )
                requests_df = response_writer.count(
                    requests_df, out_of="transform", into="call"
                )
                response_writer.write(self._called(requests_df), out_of="call")
            for audit_sink in stages.audit:
                audit_sink(build_stage_lines(envelopes_df, sent=body), batch_id)
        if self.group_id:
            self._commit(df, batch_id)

    def result(self) -> DataFrame:
        return self.responses.read()

    def undelivered(self) -> DataFrame:
        """Return the responses for records that could not be delivered to the endpoint."""
        return self.responses.read().filter(~F.col("delivered"))

    def _called(self, requests_df: DataFrame) -> DataFrame:
        outcomes_df = call_endpoint(requests_df, self.stages.client, self.stages.retry)
        return outcomes_df.withColumns(
            {"call_id": F.xxhash64(*POSITION), "called_at": F.now()}
        )

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        commits_df = df.groupBy(*PARTITION).agg(
            F.lit(self.group_id).alias("group_id"),
            (F.max("record_offset") + 1).alias("committed_offset"),
            F.now().alias("commit_ts"),
            F.lit(self.source.batch_number(batch_id)).cast("bigint").alias("batch_no"),
            F.count_if(has_key_and_value()).alias("records_saved"),
            F.count_if(~has_key_and_value()).alias("records_rejected"),
        )
        self.commits.write(commits_df, batch_id)

    def _in_tasks(self, envelopes_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Repartition to ``parallelism``, if set, and cache so that all stages share one shuffle."""
        if self.stages.parallelism is None:
            return nullcontext(envelopes_df)
        return cached(envelopes_df.repartition(self.stages.parallelism, *POSITION))


class SeekingJob(StagedJob):
    """A staged job that starts from given offsets, skipping earlier records at the source.

    ``starts`` holds a ``start_offset`` per partition; unlisted partitions are read in full. The
    first run persists the offsets in the job's folder, and later runs reuse the stored offsets.
    """

    def __init__(
        self,
        source: Source,
        folder: str,
        starts: DataFrame,
        group_id: str,
        stages: StageConfig = StageConfig(),
    ):
        super().__init__(source, folder, stages, group_id)
        self.starts = self.batch_table("starts", START_SCHEMA)
        self._given_starts = starts
        self._offsets: Offsets = {}

    def set_up(self) -> None:
        self.starts.write(self._given_starts, BEFORE_FIRST_BATCH)
        offset_rows = self.starts.read().collect()
        self._offsets = {
            (row.topic, row.partition_no): row.start_offset for row in offset_rows
        }
        self.source.seek(self._offsets)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(start_offset_filter(self._offsets))
