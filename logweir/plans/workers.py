"""Queries that analyze the worker stdout logs in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.batch.rebuilds import recover_saved_lines
from logweir.models.templates import count_templates_by_attempt
from logweir.plans import sql
from logweir.reports import stdout
from logweir.session import new_work_folder
from logweir.sources.exports import read_table


def status_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logged status lines into typed rows.

    Only complete lines with valid timestamps are kept. ``elapsed_us`` is computed from the two
    timestamps. ``printed_seconds`` is the logged duration, which is negative and omits whole days.
    """
    return stdout.parse_status_lines(read_table(spark, data_dir, "stdout_lines"))


_TIME = r"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)"
_STATUS_LINE = (
    rf"^(?:(\d{{1,9}})> )?Count : (\d{{1,18}}) StartTime : {_TIME}, EndTime: {_TIME} "
    r"TimeTaken :(-?\d\d?) hours, (-?\d\d?) minutes, (-?\d\d?) seconds\.$"
)
STATUS_LINE_PARSE_SQL = f"""
SELECT attempt_id, line_no, coalesce(try_cast(f.lane AS INT) - 1, 0) AS subtask,
    try_cast(f.n AS BIGINT) AS record_count, try_cast(f.since AS TIMESTAMP) AS start_time,
    try_cast(f.until AS TIMESTAMP) AS end_time,
    {sql.micros_between("start_time", "end_time")} AS elapsed_us,
    3600 * f.h::BIGINT + 60 * f.m::BIGINT + f.s::BIGINT AS printed_seconds
FROM (
    SELECT *, regexp_extract(
        line_text, '{_STATUS_LINE}', ['lane', 'n', 'since', 'until', 'h', 'm', 's']) AS f
    FROM {sql.LINES}
) WHERE elapsed_us IS NOT NULL
"""


def attempt_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records per second for each attempt and lane from its status lines.

    The rate is based on the logged counts and timestamps, so missing lines (``lines_lost``) do not
    invalidate it.
    """
    log_lines = read_table(spark, data_dir, "stdout_lines")
    return stdout.attempt_throughput(
        log_lines, read_table(spark, data_dir, "job_attempts")
    )


ATTEMPT_THROUGHPUT_SQL = f"""
SELECT attempt_id, subtask, run_id, count(*) AS lines_seen, min(record_count) AS first_count,
    max(record_count) AS last_count,
    last_count - first_count + 1 - count(DISTINCT record_count) AS lines_lost,
    (last_count - first_count) / nullif({sql.micros_between("min(end_time)", "max(end_time)")} / 1e6, 0)
        AS records_per_second
FROM ({STATUS_LINE_PARSE_SQL}) LEFT JOIN job_attempts USING (attempt_id)
GROUP BY attempt_id, subtask, run_id
"""


def saved_line_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover envelopes that earlier runs only logged as saved and load them into a table.

    The latest line is kept for each partition and offset. Truncated or malformed save lines go to
    a quarantine table.
    """
    log_lines = read_table(spark, data_dir, "stdout_lines")
    return recover_saved_lines(log_lines, new_work_folder(spark, "recovered-saves"))


_SAVE_LINE = (
    r"(?s)^Saving to database: KafkaInput\{headers=.*?, key=''(.*?)'', value=''(.*)'', "
    r"partition=(\d{1,9}), offset=(\d{1,18})\}\.$"
)
_SAVE_LINES_SQL = f"""(
    SELECT *, regexp_extract(line_text, '{_SAVE_LINE}', ['k', 'v', 'p', 'o']) AS f
    FROM {sql.LINES} WHERE f['p'] <> ''
)"""
SAVED_LINE_RECOVER_SQL = f"""
SELECT f.p::INT AS partition_no, f.o::BIGINT AS record_offset,
    last(f.k ORDER BY attempt_id, line_no) AS record_key,
    last(f.v ORDER BY attempt_id, line_no) AS record_value,
    max(attempt_id) AS attempt_id, count(*) AS times_printed
FROM {_SAVE_LINES_SQL} GROUP BY 1, 2
"""


def restart_repeated_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each run saved again after a restart, based on its logged save lines.

    These would be duplicates in a database without idempotent writes. Attempts with no known run
    are excluded.
    """
    log_lines = read_table(spark, data_dir, "stdout_lines")
    return stdout.count_duplicate_saves(
        log_lines, read_table(spark, data_dir, "job_attempts")
    )


RESTART_REPEATED_SAVES_SQL = f"""
SELECT run_id, count(*) AS records, {sql.count_if("attempts > 1")} AS repeated_records,
    sum(attempts - 1)::BIGINT AS extra_saves
FROM (
    SELECT run_id, count(DISTINCT attempt_id) AS attempts
    FROM {_SAVE_LINES_SQL} JOIN job_attempts USING (attempt_id)
    GROUP BY run_id, f.p::INT, f.o::BIGINT
) GROUP BY run_id
"""


def stage_line_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each attempt's log line counts across stages to detect work left in flight.

    ``unfinished`` is saves minus calls. If ``lines_missing`` is nonzero, the difference may be due
    to lost log lines rather than a failure.
    """
    log_lines = read_table(spark, data_dir, "stdout_lines")
    return stdout.stage_balance(log_lines, read_table(spark, data_dir, "job_attempts"))


STAGE_LINE_BALANCE_SQL = f"""
SELECT attempt_id, run_id, end_state,
    {sql.count_if("starts_with(line_text, 'Saving to database: ')")} AS saved,
    {sql.count_if("starts_with(line_text, 'Transformation: ')")} AS transformed,
    {sql.count_if("starts_with(line_text, 'REST call: ')")} AS called,
    saved - called AS unfinished, max(line_no) - min(line_no) + 1 - count(*) AS lines_missing
FROM {sql.LINES} LEFT JOIN job_attempts USING (attempt_id)
GROUP BY attempt_id, run_id, end_state HAVING saved + transformed + called > 0
"""


def stage_line_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records for which any of the three stage log lines is missing or out of order.

    Worker stdout and collected logs are checked separately and identified by ``source_table``.
    Lines are matched by the nth ``occurrence`` of a value within an attempt, as only the save line
    includes the partition and offset.
    """
    worker_lines, collected_lines = (
        read_table(spark, data_dir, name).withColumn("source_table", F.lit(name))
        for name in ("stdout_lines", "collected_lines")
    )
    return stdout.find_stage_order_violations(
        worker_lines.union(collected_lines), "source_table"
    )


STAGE_LINE_ORDER_SQL = rf"""
WITH matched AS (
    SELECT *, regexp_extract(line_text, '{_SAVE_LINE}', ['k', 'v', 'p', 'o']) AS saved,
        regexp_extract(line_text, '(?s)^(Transformation|REST call): (.*)\.$', ['s', 'v']) AS other,
        if(saved['p'] <> '', 'save', other['s']) AS stage,
        if(stage = 'save', saved['v'], other['v']) AS value_text
    FROM (
        SELECT 'stdout_lines' AS source_table, * FROM stdout_lines
        UNION SELECT 'collected_lines', * FROM collected_lines
    )
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_table, attempt_id, value_text, stage ORDER BY line_no) AS occurrence
    FROM matched WHERE stage <> ''
)
SELECT source_table, attempt_id, value_text, occurrence,
    max(try_cast(saved.p AS INT)) AS partition_no,
    max(try_cast(saved.o AS BIGINT)) AS record_offset,
    max(line_no) FILTER (stage = 'save') AS save_line,
    max(line_no) FILTER (stage = 'Transformation') AS transform_line,
    max(line_no) FILTER (stage = 'REST call') AS call_line,
    if(count(*) < 3, 'missing', 'out_of_order') AS fault
FROM numbered GROUP BY source_table, attempt_id, value_text, occurrence
HAVING count(*) < 3 OR save_line > transform_line OR transform_line > call_line
"""


def stdout_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates and count them per attempt to surface new patterns.

    A ``template`` uses ``<*>`` for its variable parts. ``is_new`` marks the first attempt that
    logged it, and ``first_line_no`` points to an example.
    """
    return count_templates_by_attempt(read_table(spark, data_dir, "stdout_lines"))
