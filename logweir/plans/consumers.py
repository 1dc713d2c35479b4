"""Consumer group reports over a directory of exported tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.plans import sql
from logweir.reports import consumers
from logweir.settings import SOURCE_DEFAULTS
from logweir.sources.exports import read_all_records, read_table

FIRST_CHECK = datetime(2025, 3, 3, 1, tzinfo=UTC)
HOURS_IN_A_WEEK = 168


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group and partition, and flag expired committed offsets.

    ``offset_lag`` includes offset gaps, while ``unread_records`` counts only existing records.
    ``lag_state`` is ``unknown`` for a partition missing from the broker metadata, otherwise
    ``expired``, ``ahead``, ``caught_up`` or ``behind``.
    """
    return consumers.lag(
        read_table(spark, data_dir, "offset_commits"),
        read_all_records(spark, data_dir),
        read_table(spark, data_dir, "topic_partitions"),
    )


CONSUMER_LAG_SQL = f"""
SELECT group_id, topic, partition_no, committed_offset,
    coalesce(max(record_offset) + 1, log_start_offset) AS end_offset,
    if(end_offset < committed_offset, 0, end_offset - committed_offset) AS offset_lag,
    {sql.count_if("record_offset >= committed_offset")} AS unread_records,
    CASE WHEN log_start_offset IS NULL THEN 'unknown'
        WHEN committed_offset < log_start_offset THEN 'expired'
        WHEN committed_offset > end_offset THEN 'ahead'
        WHEN committed_offset = end_offset THEN 'caught_up' ELSE 'behind' END AS lag_state
FROM (
    SELECT group_id, topic, partition_no,
        last(committed_offset ORDER BY commit_ts, committed_offset) AS committed_offset
    FROM offset_commits GROUP BY ALL
)
LEFT JOIN topic_partitions USING (topic, partition_no)
LEFT JOIN {sql.ALL_POSITIONS} USING (topic, partition_no)
GROUP BY group_id, topic, partition_no, committed_offset, log_start_offset
"""


def consumer_backlog_history(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = FIRST_CHECK,
    checks: int = HOURS_IN_A_WEEK,
) -> DataFrame:
    """Compute each group's hourly backlog on the input topic, to show when it fell behind.

    Returns one row per group, partition and ``check_time``, starting from the first commit.
    ``backlog_records`` counts records timestamped at or before ``check_time`` whose offset is at or
    above the committed offset as of that time.
    """
    commits = read_table(spark, data_dir, "offset_commits")
    records = read_table(spark, data_dir, "input_records")
    return consumers.backlog_history(commits, records, first_check, checks)


CONSUMER_BACKLOG_HISTORY_SQL = f"""
SELECT group_id, topic, partition_no, check_time, committed_offset,
    count(*) FILTER (ts_type <> -1 AND record_ts <= check_time
        AND record_offset >= committed_offset) AS backlog_records
FROM (
    SELECT group_id, topic, partition_no, check_time,
        last(committed_offset ORDER BY commit_ts, committed_offset) AS committed_offset
    FROM generate_series(TIMESTAMP '2025-03-03 01:00:00', TIMESTAMP '2025-03-10', INTERVAL 1 HOUR)
        checks(check_time)
    JOIN {sql.COMMITS} ON commit_ts <= check_time GROUP BY ALL
) JOIN {sql.INPUT_RECORDS} USING (topic, partition_no)
GROUP BY group_id, topic, partition_no, check_time, committed_offset
"""


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each group's offset rewinds and count the records replayed as a result.

    Useful for explaining duplicate side effects. Returns one row per commit with a lower offset
    than the previous commit. ``replayed_records`` excludes offset gaps.
    """
    commits = read_table(spark, data_dir, "offset_commits")
    return consumers.find_offset_rewinds(commits, read_all_records(spark, data_dir))


COMMIT_REWINDS_SQL = f"""
SELECT group_id, topic, partition_no, commit_ts, from_offset, to_offset,
    {sql.count_if("record_offset >= to_offset AND record_offset < from_offset")} AS replayed_records
FROM (
    SELECT *, committed_offset AS to_offset, lag(committed_offset) OVER (
        PARTITION BY group_id, topic, partition_no ORDER BY commit_ts, committed_offset
    ) AS from_offset
    FROM {sql.COMMITS} QUALIFY to_offset < from_offset
) LEFT JOIN {sql.ALL_POSITIONS} USING (topic, partition_no)
GROUP BY group_id, topic, partition_no, commit_ts, from_offset, to_offset
"""


def commit_delay(
    spark: SparkSession, data_dir: str, group_id: str = SOURCE_DEFAULTS["group.id"]
) -> DataFrame:
    """Compute each input record's commit delay for a group, by default the staged job's.

    ``committed_at`` is the time of the first commit past the record's offset, or null if there is
    none yet. A restart before that time would have replayed the record.
    """
    records = read_table(spark, data_dir, "input_records")
    return consumers.commit_delay(
        records, read_table(spark, data_dir, "offset_commits"), group_id
    )


COMMIT_DELAY_SQL = f"""
SELECT {sql.POSITION}, min(commit_ts) FILTER (committed_offset > record_offset) AS committed_at,
    if(ts_type = -1, NULL, {sql.micros_between("record_ts", "committed_at")}) AS delay_us
FROM {sql.INPUT_RECORDS}
LEFT JOIN (FROM {sql.COMMITS} WHERE group_id = 'my-group') USING (topic, partition_no)
GROUP BY {sql.POSITION}, record_ts, ts_type
"""
