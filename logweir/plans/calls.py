"""Named queries for REST endpoint calls, run over a directory of exported tables."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.batch import sending
from logweir.functions import clock
from logweir.models import failure_risk
from logweir.plans import sql
from logweir.plans.running import run_job_on_tables
from logweir.reports import calls, quantiles
from logweir.schemas import POSITION
from logweir.session import materialized, new_work_folder
from logweir.sinks.endpoint import RetryPolicy, ScriptedClient
from logweir.sources.exports import Export, read_table
from logweir.streaming.deadlines import DeadlineJob
from logweir.streaming.windows import EndpointHealthJob

TRAIN_UNTIL = datetime(2025, 3, 6, 12, tzinfo=UTC)


def _read_records_and_calls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "input_records"), read_table(
        spark, data_dir, "rest_calls"
    )


def rest_call_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the REST stage's retries against a mock endpoint that replays the call log.

    Timeouts, 429s and server errors are retried up to three times. Returns one row per record with
    a key and a value, with its number of ``calls`` and whether it was ``delivered``.
    """
    records, call_log = _read_records_and_calls(spark, data_dir)
    retry_policy = RetryPolicy(first_delay_seconds=0.0)
    requests = sending.with_logged_statuses(
        sending.build_requests(records), call_log, retry_policy
    )
    work_dir = new_work_folder(spark, "retry-rehearsal")
    return sending.send_new_requests(
        requests, work_dir, ScriptedClient, retry_policy
    ).select(
        *POSITION,
        "calls",
        F.col("http_status").alias("final_status"),
        "delivered",
        "response",
    )


REST_CALL_RETRIES_SQL = f"""
WITH scripts AS (
    SELECT {sql.POSITION}, list(http_status ORDER BY called_at, call_id) AS script
    FROM {sql.CALLS} GROUP BY ALL
), answered AS (
    SELECT *, coalesce(script, []) || [200] AS answers,
        [s IS NULL OR s = 429 OR s BETWEEN 500 AND 599 FOR s IN answers] AS retried
    FROM {sql.INPUT_RECORDS} LEFT JOIN scripts USING ({sql.POSITION}) WHERE {sql.IS_COMPLETE}
)
SELECT {sql.POSITION}, least(list_position(retried, false), 4) AS calls,
    answers[calls] AS final_status, coalesce(final_status BETWEEN 200 AND 299, false) AS delivered,
    if(delivered, {sql.VALUE}, NULL) AS response
FROM answered
"""


def rest_redrive_unsent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive the records that were never delivered and were not permanently rejected.

    This recovers from an outage without resending delivered records. The ``reason`` for sending is
    ``never_called``, or ``gave_up`` if all ``earlier_calls`` failed.
    """
    records, call_log = _read_records_and_calls(spark, data_dir)
    requests = sending.get_unsent_requests(sending.build_requests(records), call_log)
    outcomes = sending.send_new_requests(requests, new_work_folder(spark, "redrive"))
    return outcomes.select(*POSITION, "earlier_calls", "reason", "response")


REST_REDRIVE_UNSENT_SQL = f"""
SELECT {sql.POSITION}, count(call_id) AS earlier_calls,
    if(earlier_calls = 0, 'never_called', 'gave_up') AS reason, any_value({sql.VALUE}) AS response
FROM {sql.INPUT_RECORDS} LEFT JOIN {sql.CALLS} USING ({sql.POSITION})
WHERE {sql.IS_COMPLETE} GROUP BY {sql.POSITION}
HAVING NOT bool_or({sql.SUCCEEDED}) AND last(
    http_status BETWEEN 400 AND 499 AND http_status <> 429 ORDER BY called_at, call_id) IS NOT true
"""


def rest_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record in the call log to find failed and duplicate deliveries.

    The ``outcome`` is ``failed``, ``delivered`` or ``duplicated`` for zero, one or multiple
    successful calls. ``failures_first`` counts the calls before the first success.
    """
    return calls.classify_delivery_outcomes(read_table(spark, data_dir, "rest_calls"))


REST_CALL_OUTCOMES_SQL = f"""
SELECT {sql.POSITION}, count(*) AS calls, {sql.count_if(sql.SUCCEEDED)} AS successes,
    coalesce(list_position(list({sql.SUCCEEDED} ORDER BY called_at, call_id), true) - 1, calls)
        AS failures_first,
    min(called_at) FILTER ({sql.SUCCEEDED}) AS first_success_at,
    last(http_status ORDER BY called_at, call_id) AS last_status,
    CASE successes WHEN 0 THEN 'failed' WHEN 1 THEN 'delivered' ELSE 'duplicated' END AS outcome
FROM {sql.CALLS} GROUP BY {sql.POSITION}
"""


def delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the input topic, the stored records and the call log for each partition.

    Records with a key and a value are ``due``, and are broken down by whether they were saved and
    sent. The ``stray_*`` columns count records saved or sent without being due. ``restart_offset``
    is the offset of the first due record that isn't complete.
    """
    records, call_log = _read_records_and_calls(spark, data_dir)
    return calls.reconcile(
        records, read_table(spark, data_dir, "stored_records"), call_log
    )


DELIVERY_RECONCILE_SQL = f"""
SELECT topic, partition_no, {sql.count_if("is_due")} AS due,
    {sql.count_if("is_due AND is_saved AND is_sent")} AS complete,
    {sql.count_if("is_due AND is_saved AND NOT is_sent")} AS saved_only,
    {sql.count_if("is_due AND NOT is_saved AND is_sent")} AS sent_only,
    {sql.count_if("is_due AND NOT is_saved AND NOT is_sent")} AS untouched,
    {sql.count_if("is_saved AND NOT is_due")} AS stray_saved,
    {sql.count_if("is_sent AND NOT is_due")} AS stray_sent,
    min(record_offset) FILTER (is_due AND NOT (is_saved AND is_sent)) AS restart_offset
FROM (
    SELECT {sql.POSITION}, bool_or(kind = 'due') AS is_due, bool_or(kind = 'saved') AS is_saved,
        bool_or(kind = 'sent') AS is_sent
    FROM (
        SELECT {sql.POSITION}, 'due' AS kind FROM input_records WHERE {sql.IS_COMPLETE}
        UNION ALL SELECT {sql.POSITION}, 'saved' FROM stored_records
        UNION ALL SELECT {sql.POSITION}, 'sent' FROM rest_calls WHERE {sql.SUCCEEDED}
    ) GROUP BY ALL
) GROUP BY topic, partition_no
"""


def call_deadline_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the record stream with the call stream, flagging records not sent within ten minutes.

    Returns one row per record with a key, a value and a timestamp. If it was ``on_time``,
    ``call_id`` is its earliest successful call within the deadline.
    """
    job = DeadlineJob(
        Export.of_table(spark, data_dir, "input_records"),
        Export.of_table(spark, data_dir, "rest_calls"),
        new_work_folder(spark, DeadlineJob.name),
    )
    job.run()
    return job.result()


CALL_DEADLINE_MATCH_SQL = f"""
SELECT r.topic, r.partition_no, r.record_offset, count(call_id) > 0 AS on_time,
    first(call_id ORDER BY called_at, call_id) AS call_id,
    min({sql.micros_between("record_ts", "called_at")}) AS delay_us
FROM {sql.INPUT_RECORDS} r LEFT JOIN {sql.CALLS} c
    ON c.topic = r.topic AND c.partition_no = r.partition_no AND c.record_offset = r.record_offset
    AND {sql.SUCCEEDED}
    AND called_at BETWEEN record_ts - INTERVAL 2 MINUTE AND record_ts + INTERVAL 10 MINUTE
WHERE {sql.IS_COMPLETE} AND ts_type <> -1 GROUP BY r.topic, r.partition_no, r.record_offset
"""


def endpoint_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the endpoint's successes, failures and latency by hour.

    Each call counts toward one of ``succeeded``, ``throttled``, ``server_errors``, ``timeouts`` and
    ``refused``, which distinguishes an overloaded endpoint from bad records. Late-arriving rows
    update their event-time window.
    """
    return run_job_on_tables(
        spark, data_dir, ["rest_calls"], EndpointHealthJob
    ).result()


ENDPOINT_HEALTH_HOURLY_SQL = f"""
SELECT date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
    {sql.count_if(sql.SUCCEEDED)} AS succeeded, {sql.count_if("http_status = 429")} AS throttled,
    {sql.count_if("http_status BETWEEN 500 AND 599")} AS server_errors,
    {sql.count_if("http_status IS NULL")} AS timeouts,
    calls - succeeded - throttled - server_errors - timeouts AS refused,
    (calls - succeeded) / calls AS failure_rate, avg(latency_ms) AS mean_latency_ms,
    max(latency_ms) AS max_latency_ms
FROM {sql.CALLS} GROUP BY hour_start
"""


def peak_calls_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent calls per hour, to size the REST stage's parallelism.

    Concurrency is measured at the start of each call and includes calls still in flight from
    earlier hours. Calls without a positive latency are excluded.
    """
    return calls.peak_in_flight(read_table(spark, data_dir, "rest_calls"))


PEAK_CALLS_IN_FLIGHT_SQL = f"""
WITH changes AS (
    SELECT unnest([called_at, called_at + to_milliseconds(latency_ms)]) AS moment,
        unnest([1, -1]) AS change
    FROM {sql.CALLS} WHERE latency_ms > 0
), loads AS (
    SELECT *, (sum(change) OVER (ORDER BY moment))::BIGINT AS in_flight FROM changes
)
SELECT date_trunc('hour', moment) AS hour_start, count(*) AS calls,
    max(in_flight) AS peak_in_flight,
    first(moment ORDER BY in_flight DESC, moment) AS peak_at
FROM loads WHERE change = 1 GROUP BY hour_start
"""


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the delay between a record and its first successful call.

    This is the end-to-end delay in microseconds; clock skew can make it negative. Each percentile
    is an observed delay within 0.05% of its true rank.
    """
    return quantiles.delivery_delay_quantiles(*_read_records_and_calls(spark, data_dir))


def call_failure_risk(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = TRAIN_UNTIL,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a model that predicts first-call failures, then score the later records.

    Returns one row per record first called at or after ``train_until``. ``risk`` uses only record
    features available before sending, and ``failed`` is the actual outcome.
    """
    records, call_log = _read_records_and_calls(spark, data_dir)
    labeled = failure_risk.with_first_call(
        failure_risk.with_features(records), call_log
    )
    labeled = materialized(labeled, "first-calls")
    is_train = F.col("first_called_at") < clock.instant(train_until)
    model_path = model_path or new_work_folder(spark, "failure-model")
    failure_risk.fit(labeled.filter(is_train)).save(model_path)
    # Reload the model: a freshly fitted one references its session, which cannot be serialized
    # to tasks once it has been used to observe metrics.
    model = PipelineModel.load(model_path)
    return failure_risk.score(model, labeled.filter(~is_train)).select(
        *POSITION, "failed", "risk"
    )
