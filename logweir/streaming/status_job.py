"""The status job: make an API call for each record and report a running count per lane."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.errors import SettingsError
from logweir.functions import clock, lines
from logweir.functions.records import lane_index
from logweir.operators import ordered
from logweir.operators.envelopes import decode, filter_defective_records
from logweir.operators.status import DEFAULT_LANES, with_status_line
from logweir.schemas import POSITION, POSITION_FIELDS, REJECT_SCHEMA
from logweir.sinks.endpoint import TIMED_FIELDS, ClientFactory, time_calls
from logweir.sinks.fanout import Sink, discard, fan_out
from logweir.sources.base import Source
from logweir.streaming.job import NARROW_ROW_SETTINGS, Job, RestartPolicy
from logweir.streaming.metrics import LaneMetrics, Reporter, log_readings
from logweir.streaming.steps import CountedWrite

LINE_SCHEMA = (
    f"{POSITION_FIELDS}, lane int, record_count bigint, response_bytes int, "
    "ended_at timestamp, end_time string, time_taken string, message string"
)
_CALL_COLUMNS = (*POSITION, "record_ts", "lane")


class StatusJob(Job):
    """Writes a status line for each record to a no-op sink, the ``lines`` table and ``sinks``.

    A lane is a group of partitions with its own record count; it does not limit task parallelism.
    Records with a null value go to ``rejects``. If ``start_time`` is set, the lines use each
    record's event time, which makes them deterministic. Otherwise they use wall-clock time.

    The API call is mocked unless a ``client`` is given, which receives each envelope with its
    value as ``body``. Non-deterministic calls (those using a client or the wall clock) are written
    to ``calls`` with their timings. A record still gets a status line if its call fails.
    """

    name = "status-report"
    source_step = "DataSource"
    restart_policy = RestartPolicy(delay_seconds=5.0)
    needs_offset_order = True
    sql_settings = NARROW_ROW_SETTINGS

    def __init__(
        self,
        source: Source,
        folder: str,
        start_time: datetime | None = None,
        lanes: int = DEFAULT_LANES,
        sinks: Sequence[Sink] = (),
        reporters: Sequence[Reporter] = (log_readings,),
        client: ClientFactory | None = None,
    ):
        if lanes < 1:
            raise SettingsError(f"the number of lanes must be at least 1, not {lanes}")
        super().__init__(source, folder)
        self.lanes = lanes
        self.start_time = start_time or datetime.now(UTC)
        self._clock = F.col("record_ts" if start_time else "ended_at")
        self._client = client
        self._is_repeatable = start_time is not None and client is None
        self.calls = self.batch_table(
            "calls",
            f"{POSITION_FIELDS}, record_ts timestamp, lane int, response_bytes int, {TIMED_FIELDS}",
        )
        self.lines = self.batch_table("lines", LINE_SCHEMA)
        self.rejects = self.batch_table("rejects", REJECT_SCHEMA)
        self.metrics = LaneMetrics(self.spark, f"{folder}/metrics", lanes, reporters)
        self._deliver = fan_out(discard, self._write_lines, *sinks)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Decode records. Deterministic calls run in the read stage to avoid shuffling values."""
        rejected = F.when(F.isnull("record_value"), F.struct("*")).alias("rejected")
        envelopes_df = decode(
            stream, rejected, lane_index(self.lanes).alias("lane"), keep_key=False
        )
        if self._is_repeatable:
            return envelopes_df.select(
                *_CALL_COLUMNS, "rejected", _mock_response_bytes()
            )
        return envelopes_df

    def process(self, df: DataFrame, batch_id: int) -> None:
        with self.step(self.source_step, batch_id):
            rejected_df = df.filter(F.isnotnull("rejected")).select("rejected.*")
            self.rejects.write(
                filter_defective_records(rejected_df, ["null_value"]), batch_id
            )
            valid_df = df.filter(F.isnull("rejected")).drop("rejected")
        with self.step("API Call", batch_id):
            calls_df = (
                valid_df if self._is_repeatable else self._call(valid_df, batch_id)
            )
            status_df = self._status_lines(calls_df, batch_id)
        with self.step("Sink", batch_id):
            self._deliver(status_df, batch_id)
        record_count = self.metrics.count(calls_df, batch_id)
        if self._is_repeatable:
            # Valid rows already include their responses, so the lane count applies to both steps.
            self.count(self.source_step, rows_out=record_count)
            self.count("API Call", rows_in=record_count, rows_out=record_count)

    def result(self) -> DataFrame:
        return self.lines.read().drop("response_bytes", "ended_at")

    def _call(self, envelopes_df: DataFrame, batch_id: int) -> DataFrame:
        writer = CountedWrite(self.calls, batch_id, self.step_counts)
        envelopes_df = writer.count(
            envelopes_df, out_of=self.source_step, into="API Call"
        )
        if self._client:
            requests_df = envelopes_df.withColumnRenamed("value_text", "body")
            calls_df = time_calls(requests_df, self._client, *_CALL_COLUMNS)
            calls_df = calls_df.withColumn("response_bytes", F.octet_length("response"))
        else:
            outcome_cols = F.lit(True).alias("succeeded"), clock.wall_clock().alias(
                "ended_at"
            )
            calls_df = envelopes_df.select(
                *_CALL_COLUMNS, _mock_response_bytes(), *outcome_cols
            )
        writer.write(calls_df.to(self.calls.schema), out_of="API Call")
        return self.calls.read_batch(batch_id).select(
            *_CALL_COLUMNS, "response_bytes", "ended_at"
        )

    def _write_lines(self, status_df: DataFrame, batch_id: int) -> None:
        CountedWrite(self.lines, batch_id, self.step_counts).write(
            status_df, into="Sink"
        )

    def _status_lines(self, calls_df: DataFrame, batch_id: int) -> DataFrame:
        prev_total = F.get(F.lit(self.metrics.totals_before(batch_id)), "lane")
        measures = {"place": ordered.count()}
        ranked_df = ordered.with_running_measures(
            calls_df, ["lane"], POSITION, measures, row_count=self.row_count
        )
        ranked_df = ranked_df.withColumn(
            "record_count", prev_total + F.col("place")
        ).drop("place")
        prefix = lines.format_template(lines.LANE_PREFIX, lane_number=F.col("lane") + 1)
        return with_status_line(ranked_df, self.start_time, self._clock).withColumn(
            "line", F.concat(prefix, "message")
        )

    def throughput(self) -> DataFrame:
        """Return each lane's records per second between its first and last timed calls.

        The time from job start to the first call is reported separately as ``startup_seconds``.
        """
        first_call_ts = F.min("ended_at")
        last_call_ts = F.max("ended_at")
        startup_micros = clock.micros_between(
            clock.instant(self.start_time), first_call_ts
        )
        # Mock call timestamps have millisecond resolution, so include the final millisecond.
        elapsed_micros = (
            clock.micros_between(first_call_ts, last_call_ts) + clock.MILLISECOND
        )
        return (
            self.calls.read()
            .groupBy("lane")
            .agg(
                F.count("*").alias("records"),
                (startup_micros / clock.SECOND).alias("startup_seconds"),
                (elapsed_micros / clock.SECOND).alias("elapsed_seconds"),
            )
            .withColumn(
                "records_per_second", F.col("records") / F.col("elapsed_seconds")
            )
        )


def _mock_response_bytes() -> Column:
    return F.octet_length(lines.mock_response()).alias("response_bytes")
