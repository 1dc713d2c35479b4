"""Message key analysis for the input topic in a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from logweir.plans import sql
from logweir.plans.running import run_job_on_tables
from logweir.reports import keys
from logweir.sources.exports import read_table
from logweir.streaming import keyed

_KEYED_SQL = f"""(
    SELECT *, {sql.KEY} AS key_text FROM {sql.INPUT_RECORDS} WHERE key_text IS NOT NULL
)"""


def running_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count and elapsed time per key, tolerating key skew.

    Returns one row per keyed record, with its row number within the key (by event time, across
    partitions) and the microseconds since the key's first and previous records.
    """
    return keys.running_counts(read_table(spark, data_dir, "input_records"))


RUNNING_COUNT_BY_KEY_SQL = f"""
SELECT {sql.POSITION}, key_text, row_number() OVER by_time AS key_count,
    {sql.micros_between("first(record_ts) OVER by_time", "record_ts")} AS since_first_us,
    {sql.micros_between("lag(record_ts) OVER by_time", "record_ts")} AS since_previous_us
FROM {_KEYED_SQL} WINDOW by_time AS (PARTITION BY key_text ORDER BY record_ts, {sql.POSITION})
"""


def hot_keys_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's top five keys and their share of records, to diagnose slow subtasks.

    Ties are broken by key. Null-key records aren't ranked but count toward the partition total.
    """
    return keys.hot_keys(read_table(spark, data_dir, "input_records"))


HOT_KEYS_BY_PARTITION_SQL = f"""
SELECT topic, partition_no,
    (row_number() OVER (PARTITION BY topic, partition_no ORDER BY records DESC, key_text))::INT
        AS key_rank,
    key_text, records, value_bytes, share
FROM (
    SELECT topic, partition_no, {sql.KEY} AS key_text, count(*) AS records,
        {sql.VALUE_BYTES} AS value_bytes,
        records / sum(records) OVER (PARTITION BY topic, partition_no) AS share
    FROM {sql.INPUT_RECORDS} GROUP BY topic, partition_no, key_text
) WHERE key_text IS NOT NULL QUALIFY key_rank <= 5
"""


def key_partition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions and may therefore be processed out of order.

    ``home_partition`` is the key's most frequent partition, and ``stray_records`` counts its
    records in other partitions. ``moves`` counts partition changes between consecutive records in
    event-time order.
    """
    return keys.partition_drift(read_table(spark, data_dir, "input_records"))


KEY_PARTITION_DRIFT_SQL = f"""
SELECT topic, key_text, list(DISTINCT partition_no ORDER BY partition_no) AS partition_list,
    count(*) AS records, first(partition_no ORDER BY here DESC, partition_no) AS home_partition,
    count(*) - max(here) AS stray_records, {sql.count_if("came_from <> partition_no")} AS moves
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic, key_text, partition_no) AS here,
        lag(partition_no) OVER (
            PARTITION BY topic, key_text ORDER BY record_ts, {sql.POSITION}) AS came_from
    FROM {_KEYED_SQL}
) GROUP BY topic, key_text HAVING len(partition_list) > 1
"""


def key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records by key, starting a new session after a gap of more than 30 minutes.

    Returns one row per session, including open sessions. Sessions use event time, so a late record
    can merge two of them.
    """
    return run_job_on_tables(
        spark, data_dir, ["input_records"], keyed.SessionJob
    ).result()


KEY_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, record_ts - lag(record_ts) OVER (PARTITION BY key_text ORDER BY record_ts) AS gap
    FROM {_KEYED_SQL} WHERE ts_type <> -1
), numbered AS (
    SELECT *, {sql.count_if("gap > INTERVAL 30 MINUTE")}
        OVER (PARTITION BY key_text ORDER BY record_ts) AS session_no
    FROM gaps
)
SELECT key_text, min(record_ts) AS session_start, max(record_ts) AS session_end,
    count(*) AS records, {sql.VALUE_BYTES} AS value_bytes
FROM numbered GROUP BY key_text, session_no
"""


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys per day and overall, to size keyed state.

    ``period`` is a UTC date or ``all``. ``keyed_rows`` is exact and includes redeliveries;
    ``distinct_keys`` has a standard error below 1%.
    """
    return run_job_on_tables(
        spark, data_dir, ["input_records"], keyed.DistinctKeysJob
    ).result()


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: every key with at least 0.5% of the keyed rows, and none below 0.4%.

    Redeliveries are included because this measures load. State size is fixed regardless of key
    cardinality.
    """
    return run_job_on_tables(
        spark, data_dir, ["input_records"], keyed.HeavyKeysJob
    ).result()
