"""Queries that run the status job and its components on a data folder."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.batch.rebuilds import backfill_status_lines
from logweir.functions import lines
from logweir.operators.status import DEFAULT_LANES, mock_call
from logweir.plans import sql
from logweir.plans.running import (
    build_fetch_replay_source,
    build_batched_source,
    stage_and_get_middle_batch,
    run_job_on_tables,
)
from logweir.reports.records import elapsed_parts
from logweir.schemas import POSITION
from logweir.session import new_work_folder
from logweir.sinks.endpoint import ClientFactory, SummarizingClient
from logweir.sinks.fanout import discard
from logweir.sinks.printing import CapturingPrintSink, print_lines
from logweir.sinks.tables import BatchTable
from logweir.sources.exports import Export, read_table
from logweir.streaming.drills import (
    FailOnceSink,
    InjectedFailure,
    run_with_expected_failure,
)
from logweir.streaming.fanout_job import (
    VALUE_SCHEMA,
    DiscardingSink,
    FanOutJob,
    MeasuredSink,
    StoringSink,
)
from logweir.streaming.job import RestartPolicy
from logweir.streaming.metrics import LaneMetrics
from logweir.streaming.status_job import StatusJob

# Default start time shown in status lines, fixed so that the output is reproducible.
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
_START_SQL = "TIMESTAMP '2025-03-03'"
_BACK_SQL = sql.floor_seconds("record_ts", _START_SQL)
_MESSAGE_SQL = f"""concat(
    'Count : ', record_count, ' StartTime : 2025-03-03T00:00:00.000000, EndTime: ',
    strftime(record_ts, '%Y-%m-%dT%H:%M:%S.%f'), ' TimeTaken :', {_BACK_SQL} // 3600 % 24,
    ' hours, ', {_BACK_SQL} // 60 % 60, ' minutes, ', {_BACK_SQL} % 60, ' seconds.')"""


def status_report_job(
    spark: SparkSession, data_dir: str, start_time: datetime = START_TIME
) -> DataFrame:
    """Run the status job end to end on the test topic and return its status lines.

    Each record with a value produces one row: its ``lane`` (0 for even partitions, 1 for odd), the
    lane's running ``record_count``, and the printed ``message``. Event time is used instead of
    wall-clock time so that runs can be compared.
    """
    return run_job_on_tables(
        spark, data_dir, ["test_records"], StatusJob, start_time=start_time
    ).result()


def status_report_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the status job between a write and its commit, restart it, and summarize its lines.

    This recovery drill returns one row per lane. No records were lost, duplicated or miscounted if
    ``first_count`` is 1 and all other counts are equal.
    """
    work_dir = new_work_folder(spark, "status-report-drill")
    source = build_batched_source(spark, data_dir, "test_records", work_dir)
    failing_batch = stage_and_get_middle_batch(StatusJob(source, work_dir, START_TIME))
    failing_sink = FailOnceSink(failing_batch, "between its lines and its commit")
    failing_job = StatusJob(source, work_dir, START_TIME, sinks=[failing_sink])
    run_with_expected_failure(
        InjectedFailure, failing_job, RestartPolicy(max_restarts=0)
    )

    job = StatusJob(source, work_dir, START_TIME)
    job.run()
    return (
        job.lines.read()
        .groupBy("lane")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(*POSITION).alias("distinct_records"),
            F.min("record_count").alias("first_count"),
            F.max("record_count").alias("last_count"),
            F.count_distinct("record_count").alias("distinct_counts"),
        )
    )


STATUS_REPORT_RESTART_SQL = f"""
SELECT {sql.LANE} AS lane, count(*) AS line_count, count(*) AS distinct_records,
    1::BIGINT AS first_count, count(*) AS last_count, count(*) AS distinct_counts
FROM {sql.TEST_RECORDS} WHERE record_value IS NOT NULL GROUP BY lane
"""


def status_report_backfill(
    spark: SparkSession, data_dir: str, start_time: datetime = START_TIME
) -> DataFrame:
    """Backfill status lines for the entire input topic, counting records in event-time order.

    Unlike the streaming job, whose counts depend on how partitions interleave, this batch job is
    deterministic. It returns one row for each record with a value.
    """
    work_dir = new_work_folder(spark, "status-backfill")
    return backfill_status_lines(
        read_table(spark, data_dir, "input_records"), work_dir, start_time
    )


STATUS_REPORT_BACKFILL_SQL = f"""
SELECT {sql.POSITION}, {sql.LANE} AS lane,
    row_number() OVER (PARTITION BY lane ORDER BY record_ts, {sql.POSITION}) AS record_count,
    {_MESSAGE_SQL} AS message
FROM {sql.INPUT_RECORDS} WHERE record_value IS NOT NULL
"""


def status_print_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print status lines on the workers for the original fetch batches and capture the output.

    Each line is prefixed with its 1-based lane number. ``lane`` and ``record_count`` are parsed
    from ``line_text``, so corrupted or duplicate lines can be detected.
    """
    work_dir = new_work_folder(spark, "status-printed")
    source = build_fetch_replay_source(spark, data_dir, "test_records", work_dir)
    print_sink = CapturingPrintSink(spark, f"{work_dir}/printed")
    StatusJob(source, work_dir, START_TIME, sinks=[print_sink]).run()

    captured_fields = {"lane_number": r"(\d+)", "count": r"(\d+)"}
    ignored_fields = dict.fromkeys(("start", "end", "time_taken"), ".*")
    pattern = lines.template_to_regex(
        lines.LANE_PREFIX + lines.STATUS_TEMPLATE, **captured_fields, **ignored_fields
    )
    lane_number, count = (
        F.regexp_extract("line_text", pattern, group) for group in (1, 2)
    )
    return print_sink.table.read().select(
        (lane_number.try_cast("int") - 1).alias("lane"),
        count.try_cast("bigint").alias("record_count"),
        "line_text",
    )


STATUS_PRINT_SINK_SQL = f"""
SELECT {sql.LANE} AS lane,
    row_number() OVER (PARTITION BY lane ORDER BY batch_no, {sql.POSITION}) AS record_count,
    concat(lane + 1, '> ', {_MESSAGE_SQL}) AS line_text
FROM {sql.with_batch(sql.TEST_RECORDS)} WHERE record_value IS NOT NULL
"""


def wall_clock_throughput_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status job on wall-clock time, print its lines, and measure throughput per lane.

    The clock is read at each call. ``elapsed_seconds`` is the time from a lane's first call to its
    last, and ``startup_seconds`` is the time from job start to the first call.
    """
    return run_job_on_tables(
        spark, data_dir, ["test_records"], StatusJob, sinks=[print_lines]
    ).throughput()


def endpoint_load_test(
    spark: SparkSession, data_dir: str, client: ClientFactory = SummarizingClient
) -> DataFrame:
    """Load-test an endpoint with the status job and return each call's outcome and latency.

    Every record with a value is sent once through ``client``, without retries. If a call raises,
    ``succeeded`` is false and ``response`` is null.
    """
    job = run_job_on_tables(spark, data_dir, ["test_records"], StatusJob, client=client)
    return job.calls.read().select(
        *POSITION, "lane", "succeeded", "response", "latency_us"
    )


def mock_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mock API responses for the test topic, which the status job normally discards.

    The ``response`` contains the full envelope as the job receives it, i.e. without its key.
    Records with a null value are never sent.
    """
    records = (
        read_table(spark, data_dir, "test_records")
        .drop("record_key", "ts_type")
        .distinct()
    )
    return mock_call(records).select(*POSITION, "response")


MOCK_API_RESPONSES_SQL = f"""
SELECT {sql.POSITION}, 'Mock API Response for: ' || {sql.envelope(key="'null'")} AS response
FROM {sql.TEST_RECORDS} WHERE record_value IS NOT NULL
"""


def elapsed_time_parts(
    spark: SparkSession, data_dir: str, start_time: datetime = START_TIME
) -> DataFrame:
    """Split the time from job start to each test record into days, hours, minutes and seconds.

    The ``printed_`` columns hold the values shown in the record's status line. They are computed as
    start minus end and also floored, so 7.18 seconds gives 7 ``seconds`` but -8
    ``printed_seconds``.
    """
    return elapsed_parts(read_table(spark, data_dir, "test_records"), start_time)


ELAPSED_TIME_PARTS_SQL = f"""
SELECT {sql.POSITION}, t AS total_seconds, t // 86400 AS days, (t // 3600 % 24)::INT AS hours,
    (t // 60 % 60)::INT AS minutes, (t % 60)::INT AS seconds,
    (d // 3600 % 24)::INT AS printed_hours,
    (d // 60 % 60)::INT AS printed_minutes, (d % 60)::INT AS printed_seconds
FROM (
    SELECT *, {sql.floor_seconds(_START_SQL, "record_ts")} AS t,
        {sql.floor_seconds("record_ts", _START_SQL)} AS d
    FROM {sql.TEST_RECORDS}
)
"""


def lane_counter_and_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the test topic to two sinks in several batches and return the final lane metrics.

    Both metrics measure work done, so they count every delivered row with a value, including
    redeliveries. Each row is counted once, regardless of the number of sinks.
    """
    work_dir = new_work_folder(spark, "lane-metrics")
    source = build_batched_source(spark, data_dir, "test_records", work_dir)
    values_table = BatchTable(spark, f"{work_dir}/values", VALUE_SCHEMA)
    metrics = LaneMetrics(spark, f"{work_dir}/metrics", DEFAULT_LANES)
    FanOutJob(source, work_dir, [discard, values_table.write, metrics.count]).run()
    return metrics.last_readings()


LANE_COUNTER_AND_GAUGE_SQL = f"""
SELECT lane::INT AS lane, count(record_value) AS my_counter, count(record_value) AS my_gauge
FROM range(2) lanes(lane) LEFT JOIN test_records ON lane = {sql.LANE} GROUP BY lane
"""


def fanout_to_sinks(
    spark: SparkSession, data_dir: str, custom: MeasuredSink | None = None
) -> DataFrame:
    """Fan out the test topic to three sinks and return the delivery metrics reported by each.

    One sink discards rows, one writes JSON lines, and ``custom`` defaults to writing Parquet.
    There is one row per sink and partition, so data loss shows up as a mismatch between sinks.
    """
    work_dir = new_work_folder(spark, FanOutJob.name)
    sinks = {
        "discard": DiscardingSink(spark, f"{work_dir}/discard_receipts"),
        "lines": StoringSink(spark, f"{work_dir}/lines", file_format="json"),
        "custom": custom or StoringSink(spark, f"{work_dir}/custom"),
    }
    FanOutJob(
        Export.of_table(spark, data_dir, "test_records"), work_dir, [*sinks.values()]
    ).run()
    sink_metrics = (
        sink.received().select(F.lit(name).alias("sink_name"), "*")
        for name, sink in sinks.items()
    )
    return reduce(DataFrame.union, sink_metrics)


FANOUT_TO_SINKS_SQL = f"""
SELECT unnest(['discard', 'lines', 'custom']) AS sink_name, topic, partition_no,
    count(*) AS rows_received, sum(length({sql.VALUE}))::BIGINT AS chars_received,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM test_records WHERE record_value IS NOT NULL GROUP BY topic, partition_no
"""
