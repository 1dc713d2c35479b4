"""Partition offset, load and timing reports over a directory of exported tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.models.volume import forecast_day
from logweir.plans import sql
from logweir.plans.running import (
    SEVERAL_BATCHES,
    build_fetch_replay_source,
    run_job_on_tables,
)
from logweir.reports import partitions, quantiles
from logweir.schemas import POSITION, RECORD_TABLES
from logweir.session import new_work_folder
from logweir.sources.exports import read_all_records, read_table
from logweir.streaming import in_order, watermarks, windows

FORECAST_DAY = datetime(2025, 3, 9, tzinfo=UTC)

_TIMED_RECORDS_SQL = f"""(
    FROM (FROM {sql.INPUT_RECORDS} UNION ALL FROM {sql.TEST_RECORDS}) WHERE ts_type <> -1
)"""


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition's offset range, redeliveries and gaps against the broker metadata.

    Shows whether a read from the earliest offsets was complete. ``head_gap`` is the first record's
    offset minus the log start offset. Empty partitions listed by the broker are included.
    """
    topic_partitions = read_table(spark, data_dir, "topic_partitions")
    return partitions.offset_audit(read_all_records(spark, data_dir), topic_partitions)


PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, partition_no, log_start_offset IS NOT NULL AS listed,
    count(record_offset) AS rows_delivered, count(DISTINCT record_offset) AS records,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    coalesce(last_offset - first_offset + 1 - records, 0) AS missing_offsets,
    first_offset - log_start_offset AS head_gap
FROM (FROM input_records UNION ALL FROM test_records)
FULL JOIN topic_partitions USING (topic, partition_no)
GROUP BY topic, partition_no, log_start_offset
"""


def offset_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges within each partition of the input topic.

    Both bounds are inclusive. The timestamps of the adjacent records help distinguish data loss
    from harmless log compaction gaps.
    """
    return partitions.offset_gaps(read_table(spark, data_dir, "input_records"))


OFFSET_GAP_RANGES_SQL = f"""
SELECT topic, partition_no, lag(record_offset) OVER by_offset + 1 AS gap_start,
    record_offset - 1 AS gap_end, gap_end - gap_start + 1 AS missing_offsets,
    lag(record_ts) OVER by_offset AS ts_before, record_ts AS ts_after
FROM {sql.INPUT_RECORDS}
WINDOW by_offset AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing_offsets > 0
"""


def running_count_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running record and byte counts per partition across multiple micro-batches.

    Both accumulate in offset order and include the current record. Gaps and redeliveries are
    excluded, so the counts track progress more accurately than offsets do.
    """
    job = run_job_on_tables(
        spark, data_dir, ["input_records"], in_order.RunningCountJob, SEVERAL_BATCHES
    )
    return job.result()


RUNNING_COUNT_BY_PARTITION_SQL = f"""
SELECT {sql.POSITION}, row_number() OVER by_offset AS record_count,
    (sum(coalesce(octet_length(record_value), 0)) OVER by_offset)::BIGINT AS bytes_so_far
FROM {sql.INPUT_RECORDS}
WINDOW by_offset AS (PARTITION BY topic, partition_no ORDER BY record_offset)
"""


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late records under a watermark that assumes monotonic timestamps per partition.

    Such a watermark would drop these records. ``high_ts`` is the maximum timestamp at lower offsets
    in the partition, and ``late_by_us`` is how far the record lags behind it.
    """
    job = run_job_on_tables(spark, data_dir, ["input_records"], in_order.LateRecordsJob)
    return job.result().select(*POSITION, "record_ts", "high_ts", "late_by_us")


LATE_RECORDS_SQL = f"""
SELECT {sql.POSITION}, record_ts,
    max(record_ts) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS high_ts,
    {sql.micros_between("record_ts", "high_ts")} AS late_by_us
FROM {sql.INPUT_RECORDS} WHERE ts_type <> -1 QUALIFY late_by_us > 0
"""


def watermark_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final partition and topic watermarks, flagging each topic's slowest partition.

    The topic watermark is the minimum of its partition watermarks. ``records_pending`` counts the
    records past it, which an event-time operator would still be buffering.
    """
    return run_job_on_tables(
        spark, data_dir, RECORD_TABLES, watermarks.WatermarkJob
    ).result()


WATERMARK_BY_PARTITION_SQL = f"""
SELECT topic, partition_no, partition_watermark, topic_watermark,
    partition_watermark = topic_watermark AS holds_back,
    {sql.count_if("record_ts > topic_watermark")} AS records_pending
FROM {_TIMED_RECORDS_SQL} JOIN (
    SELECT topic, partition_no, max(record_ts) - INTERVAL 1 MILLISECOND AS partition_watermark,
        min(partition_watermark) OVER (PARTITION BY topic) AS topic_watermark
    FROM {_TIMED_RECORDS_SQL} GROUP BY topic, partition_no
) USING (topic, partition_no)
GROUP BY topic, partition_no, partition_watermark, topic_watermark
"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input records that would be late at each candidate watermark delay.

    A longer delay drops fewer records but increases output latency; this shows the point of
    diminishing returns. Lateness is measured within each partition.
    """
    return partitions.count_late_records_by_delay(
        read_table(spark, data_dir, "input_records")
    )


WATERMARK_DELAY_TRADEOFF_SQL = f"""
SELECT topic, delay_seconds,
    {sql.count_if("record_ts < high_ts - to_seconds(delay_seconds)")} AS late_records,
    count(*) AS records, late_records / records AS late_share
FROM (
    SELECT *,
        max(record_ts) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) AS high_ts,
        unnest([0, 1, 10, 60, 600, 3600, 86400]) AS delay_seconds
    FROM {sql.INPUT_RECORDS} WHERE ts_type <> -1
) GROUP BY topic, delay_seconds
"""


def throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both topic streams into per-minute record and byte counts.

    Late records update their event-time window. Records without a timestamp are excluded, and empty
    windows produce no row.
    """
    return run_job_on_tables(
        spark, data_dir, RECORD_TABLES, windows.ThroughputJob
    ).result()


THROUGHPUT_PER_MINUTE_SQL = f"""
SELECT topic, date_trunc('minute', record_ts) AS minute_start, count(*) AS records,
    {sql.VALUE_BYTES} AS value_bytes, count(DISTINCT partition_no) AS active_partitions
FROM {_TIMED_RECORDS_SQL} GROUP BY ALL
"""


def closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fetch batches and emit each one-minute window once, when the watermark passes it.

    A window closes after the first batch with a timestamp at or past the window end, reported as
    ``closed_after``. Its records in later batches are dropped, and open windows produce no row.
    """
    folder = new_work_folder(spark, watermarks.ClosedWindowsJob.name)
    job = watermarks.ClosedWindowsJob(
        build_fetch_replay_source(spark, data_dir, "input_records", folder), folder
    )
    job.run()
    return job.result()


CLOSED_WINDOW_COUNTS_SQL = f"""
WITH timed AS (
    SELECT *, date_trunc('minute', record_ts) AS minute_start
    FROM {sql.with_batch(sql.INPUT_RECORDS)} WHERE ts_type <> -1
), closings AS (
    SELECT minute_start, min(batch_no) AS closed_after
    FROM (SELECT DISTINCT minute_start FROM timed)
    JOIN (SELECT batch_no, max(record_ts) AS high FROM timed GROUP BY batch_no)
        ON high >= minute_start + INTERVAL 1 MINUTE
    GROUP BY minute_start
)
SELECT topic, minute_start, count(*) AS records, {sql.VALUE_BYTES} AS value_bytes, closed_after
FROM timed JOIN closings USING (minute_start) WHERE batch_no <= closed_after
GROUP BY topic, minute_start, closed_after
"""


def reject_rate_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of undecodable input records over 15-minute windows with a 5-minute slide.

    Alert on this metric to catch producers that start omitting keys or values. Each timestamped
    record falls into three windows.
    """
    return run_job_on_tables(
        spark, data_dir, ["input_records"], windows.RejectRateJob
    ).result()


REJECT_RATE_SLIDING_SQL = f"""
SELECT topic, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS records,
    {sql.count_if(f"NOT {sql.IS_COMPLETE}")} AS rejected, rejected / records AS reject_rate
FROM (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTE, record_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM {sql.INPUT_RECORDS} WHERE ts_type <> -1
) GROUP BY topic, window_start
"""


def idle_partition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an input topic partition was idle for more than 30 minutes.

    An idle partition suggests a stalled producer and stops the watermark from advancing. A period
    is ``ongoing`` if it lasts until the topic's latest record.
    """
    return partitions.find_idle_periods(read_table(spark, data_dir, "input_records"))


IDLE_PARTITION_SPELLS_SQL = f"""
SELECT topic, partition_no, record_ts AS idle_from,
    coalesce(lead(record_ts) OVER by_time, max(record_ts) OVER (PARTITION BY topic)) AS idle_until,
    {sql.micros_between("idle_from", "idle_until")} AS idle_us,
    lead(record_ts) OVER by_time IS NULL AS ongoing
FROM {sql.INPUT_ROWS} WHERE ts_type <> -1
WINDOW by_time AS (PARTITION BY topic, partition_no ORDER BY record_ts)
QUALIFY idle_us > 1800000000
"""


def lane_load_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the input topic's load skew across 2, 16 and 24 parallel subtasks (lanes).

    Use this to choose a parallelism. Partitions are assigned by partition number modulo
    ``lane_count``. Idle subtasks are included, and a ``load_ratio`` of 1 is an even share.
    """
    return partitions.lane_load(read_table(spark, data_dir, "input_records"))


LANE_LOAD_SKEW_SQL = f"""
SELECT lane_count, lane,
    count(DISTINCT (topic, partition_no)) FILTER (topic IS NOT NULL) AS partitions_read,
    count(topic) AS records, {sql.VALUE_BYTES} AS value_bytes,
    records * lane_count / nullif(sum(records) OVER (PARTITION BY lane_count), 0) AS load_ratio
FROM (SELECT *, unnest(range(lane_count))::INT AS lane FROM unnest([2, 16, 24]) n(lane_count))
LEFT JOIN {sql.INPUT_RECORDS} ON (partition_no % lane_count + lane_count) % lane_count = lane
GROUP BY lane_count, lane
"""


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size percentiles per partition, to set fetch and request limits.

    Includes redeliveries and excludes null values. Each percentile is an observed size in bytes.
    """
    return quantiles.value_size_quantiles(read_all_records(spark, data_dir))


def partition_volume_forecast(
    spark: SparkSession, data_dir: str, day_start: datetime = FORECAST_DAY
) -> DataFrame:
    """Forecast a day's hourly record counts per partition from the previous six days.

    Useful for planning parallelism. ``actual_records`` is included for evaluation only and is not
    an input to the forecast.
    """
    return forecast_day(read_table(spark, data_dir, "input_records"), day_start)
