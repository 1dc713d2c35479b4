"""Reports on job run settings, restarts and metrics over a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from logweir.plans import sql
from logweir.reports import runs
from logweir.sources.exports import read_table
from logweir.streaming.staged_job import StagedJob
from logweir.streaming.status_job import StatusJob


def source_settings_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective source settings for each run, with credentials masked.

    Shows the configuration a run actually started with. ``layer_name`` is the source of each value,
    in descending order of precedence: ``system``, ``file``, ``default``.
    """
    return runs.effective_settings(read_table(spark, data_dir, "run_properties"))


SOURCE_SETTINGS_RESOLVE_SQL = """
WITH given AS (
    SELECT run_id, layer_name, line_no,
        trim(regexp_extract(line_text, '^[^=:]*'), ' ' || chr(9)) AS setting_name,
        trim(regexp_extract(line_text, '(?s)[=:](.*)', 1), ' ' || chr(9)) AS value
    FROM run_properties
    WHERE layer_name IN ('file', 'system') AND setting_name[1] NOT IN ('', '#', '!')
    UNION ALL
    SELECT DISTINCT run_id, 'default', 0,
        unnest(['topic', 'group.id', 'security.protocol', 'sasl.mechanism']),
        unnest(['input-topic', 'my-group', 'SASL_PLAINTEXT', 'PLAIN'])
    FROM run_properties
)
SELECT run_id, setting_name,
    if(translate(setting_name, 'PASWORDJ', 'paswordj') ~ '(?s).*(password|jaas).*', '***', value)
        AS setting_value,
    layer_name
FROM given
QUALIFY row_number() OVER (PARTITION BY run_id, setting_name
    ORDER BY list_position(['system', 'file', 'default'], layer_name), line_no DESC) = 1
"""


def restart_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run against its job's restart policy, and report its downtime and last failure.

    ``verdict`` is ``over_limit`` if the run exceeded the restart limit, ``gave_up`` if it failed
    after exhausting its restarts, ``down`` if it failed with restarts remaining, ``unknown`` if no
    end state was recorded, and ``ok`` otherwise.
    """
    attempts = read_table(spark, data_dir, "job_attempts")
    policies = {StatusJob.name: StatusJob.restart_policy}
    return runs.restart_audit(
        attempts, policies, default_policy=StagedJob.restart_policy
    )


RESTART_POLICY_AUDIT_SQL = rf"""
WITH attempts AS (
    SELECT *, row_number() OVER in_order AS attempt_no, first(job_name) OVER in_order AS job,
        {sql.micros_between("lag(ended_at) OVER in_order", "started_at")} AS pause
    FROM job_attempts WINDOW in_order AS (PARTITION BY run_id ORDER BY started_at, attempt_id)
), runs AS (
    SELECT run_id, job AS job_name, count(*) - 1 AS restarts,
        {sql.count_if("pause < if(job = 'status-report', 5e6, 30e6)")} AS early_restarts,
        coalesce(sum(pause) FILTER (pause > 0), 0)::BIGINT AS downtime_us,
        last(end_state ORDER BY attempt_no) AS state,
        last(error_text ORDER BY attempt_no) FILTER (end_state = 'FAILED') AS trace
    FROM attempts GROUP BY run_id, job
)
SELECT run_id, job_name, restarts, early_restarts, downtime_us,
    CASE WHEN restarts > 3 THEN 'over_limit' WHEN restarts = 3 AND state = 'FAILED' THEN 'gave_up'
        WHEN state = 'FAILED' THEN 'down' WHEN state IS NULL THEN 'unknown'
        ELSE 'ok' END AS verdict,
    if(contains(trace, 'Caused by: '), regexp_extract(trace, '(?s).*Caused by: ([^\n]*)', 1), NULL)
        AS last_cause
FROM runs
"""


def failure_cause_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures by job and exception, counting those that recur after a restart.

    ``exception`` is the root cause in a failed attempt's stack trace. ``met_again`` counts failures
    where the previous attempt of the same run failed with the same exception.
    """
    return runs.failure_causes(read_table(spark, data_dir, "job_attempts"))


FAILURE_CAUSE_SUMMARY_SQL = rf"""
WITH named AS (
    SELECT *, if(contains(error_text, 'Caused by: '),
        regexp_extract(error_text, '(?s).*Caused by: ([^:\n]*)', 1), '(none)') AS exception
    FROM {sql.table("job_attempts", "ended_at")}
), compared AS (
    SELECT *, lag(end_state) OVER in_order = 'FAILED' AND lag(exception) OVER in_order = exception
        AS is_repeat
    FROM named WINDOW in_order AS (PARTITION BY run_id ORDER BY started_at, attempt_id)
)
SELECT job_name, exception, count(*) AS failures, {sql.count_if("is_repeat")} AS met_again,
    min(ended_at) AS first_failed_at, max(ended_at) AS last_failed_at
FROM compared WHERE end_state = 'FAILED' GROUP BY job_name, exception
"""


_COUNTER_STEPS_SQL = f"""(
    SELECT *, metric_value - lag(metric_value) OVER by_time AS change,
        if(change >= 0, change, metric_value) AS rise,
        {sql.micros_between("lag(sample_ts) OVER by_time", "sample_ts")} AS step_us
    FROM {sql.SAMPLES} WHERE metric_name = 'myCounter' AND metric_value IS NOT NULL
    WINDOW by_time AS (PARTITION BY run_id, subtask ORDER BY sample_ts)
)"""


def run_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total records processed per run and subtask, accounting for counter resets.

    A counter decrease is treated as a reset caused by a restart, and ``total_records`` accumulates
    across these ``resets``. The gauge wraps at 32 bits, so its unsigned value is also reported.
    """
    return runs.metric_totals(read_table(spark, data_dir, "metric_samples"))


RUN_METRIC_TOTALS_SQL = f"""
SELECT run_id, subtask, count(*) AS samples, {sql.count_if("change < 0")} AS resets,
    sum(rise)::BIGINT AS total_records, arg_max(metric_value, sample_ts) AS last_counter,
    last_gauge,
    last_gauge + if(last_gauge < 0, 4294967296, 0) AS last_gauge_unsigned
FROM {_COUNTER_STEPS_SQL} LEFT JOIN (
    SELECT run_id, subtask, arg_max(metric_value, sample_ts) AS last_gauge
    FROM metric_samples WHERE metric_name = 'MyGauge' AND metric_value IS NOT NULL GROUP BY ALL
) USING (run_id, subtask) GROUP BY run_id, subtask, last_gauge
"""


def counter_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subtask's records per second in five-minute windows, and flag stalls.

    Each scrape interval is assigned to the window in which it ends, so ``covered_us`` can exceed
    the window duration. A subtask is ``stalled`` if its counter didn't increase.
    """
    return runs.counter_rates(read_table(spark, data_dir, "metric_samples"))


COUNTER_RATE_WINDOWS_SQL = f"""
SELECT run_id, subtask, time_bucket(INTERVAL 5 MINUTE, sample_ts) AS window_start,
    sum(rise)::BIGINT AS increase, sum(step_us)::BIGINT AS covered_us,
    increase / (covered_us / 1e6) AS records_per_second, increase = 0 AS stalled
FROM {_COUNTER_STEPS_SQL} WHERE step_us IS NOT NULL GROUP BY run_id, subtask, window_start
"""
