"""Decode, parse and store records from a directory of exported tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.batch import rebuilds
from logweir.functions.records import byte_count, header_count, decode_utf8
from logweir.plans import sql
from logweir.plans.running import run_job_on_tables
from logweir.schemas import PARTITION, POSITION, RECORD_TABLES
from logweir.session import new_work_folder
from logweir.settings import SOURCE_DEFAULTS, Settings
from logweir.sources.exports import Export, read_table
from logweir.sources.kafka import KafkaTopic
from logweir.streaming import landing
from logweir.streaming.in_order import MessageDeduplicationJob
from logweir.streaming.keyed import LatestValueJob

# Default saved_at timestamp for rows written by a merge.
MERGED_AT = datetime(2025, 3, 10, tzinfo=UTC)

_PLACEHOLDERS = dict.fromkeys(
    ("bootstrap.servers", "sasl.username", "sasl.password"), "(unset)"
)


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every row of both topics into an envelope, dropping the test topic's keys.

    Redeliveries, nulls and empty strings are preserved. Header values may be binary, so they are
    hex-encoded.
    """
    job = run_job_on_tables(
        spark,
        data_dir,
        RECORD_TABLES,
        landing.EnvelopeJob,
        drop_keys_of=["test_records"],
    )
    hex_headers = F.transform(
        "headers",
        lambda h: F.struct(h.header_key, F.hex(h.header_value).alias("header_hex")),
    )
    return job.result().withColumn("headers", hex_headers)


DECODE_ENVELOPES_SQL = f"""
SELECT {sql.POSITION}, record_ts, {sql.KEY} AS key_text, {sql.VALUE} AS value_text,
    list_transform(coalesce(headers, []),
        lambda h: {{header_key: h.header_key, header_hex: hex(h.header_value)}}) AS headers
FROM (FROM {sql.INPUT_ROWS} UNION ALL BY NAME SELECT * EXCLUDE (record_key) FROM {sql.TEST_ROWS})
"""


def secured_broker_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a topic from its earliest offsets and report the rows ingested per partition.

    If the session's job settings include ``bootstrap.servers`` and SASL credentials, this
    subscribes to the broker as a consumer group. Without a broker it is a dry run: the subscription
    is built and validated with placeholders, and the exported input topic is ingested instead.
    ``source_kind`` identifies the source, and ``subscription`` shows the options without
    credentials.
    """
    settings = Settings.load(spark).with_defaults(SOURCE_DEFAULTS)
    has_broker = bool(settings.get("bootstrap.servers"))
    topic = KafkaTopic(
        spark, settings if has_broker else Settings(settings, _PLACEHOLDERS)
    )
    source = topic if has_broker else Export.of_table(spark, data_dir, "input_records")
    job = landing.EnvelopeJob(source, new_work_folder(spark, "subscription"))
    job.run()
    return (
        job.result()
        .groupBy(*PARTITION)
        .agg(
            F.count("*").alias("rows_landed"),
            F.min("record_offset").alias("first_offset"),
            (F.max("record_offset") + 1).alias("next_offset"),
            F.lit("broker" if has_broker else "export").alias("source_kind"),
            F.lit(repr(topic)).alias("subscription"),
        )
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the input topic into valid envelopes and quarantined records, and return the latter.

    A record is quarantined if its key or value is null or invalid UTF-8. Each row includes all
    rejection ``reasons`` and the raw bytes in hex, so that the record can be repaired.
    """
    job = run_job_on_tables(spark, data_dir, ["input_records"], landing.QuarantineJob)
    return job.result().select(
        *POSITION,
        "reasons",
        F.hex("record_key").alias("key_hex"),
        F.hex("record_value").alias("value_hex"),
    )


QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT {sql.POSITION},
    concat_ws(',', if(record_key IS NULL, 'null_key', NULL),
        if(record_value IS NULL, 'null_value', NULL),
        if(encode({sql.KEY}) <> record_key, 'malformed_key', NULL),
        if(encode({sql.VALUE}) <> record_value, 'malformed_value', NULL)) AS reasons,
    hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM {sql.INPUT_RECORDS} WHERE reasons <> ''
"""


def header_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each input record's routing headers into columns.

    For duplicate header keys the last entry is used, matching Kafka client behavior. The exception
    is ``hops``, which lists every ``hop`` in order.
    """
    return run_job_on_tables(
        spark, data_dir, ["input_records"], landing.RoutingHeadersJob
    ).result()


HEADER_LOOKUP_SQL = f"""
SELECT {sql.POSITION}, {sql.header("message-id")} AS message_id,
    {sql.header("producer")} AS producer,
    {sql.header("content-type")} AS content_type,
    [{sql.text("h.header_value")} FOR h IN coalesce(headers, [])
        IF h.header_key = 'hop' AND h.header_value IS NOT NULL] AS hops,
    coalesce(len(headers), 0)::INT AS header_count
FROM {sql.INPUT_RECORDS}
"""


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the input topic by day, rerun the job, and summarize the archive.

    The archive keeps raw records beyond the broker's retention period. The summary has one row per
    topic, UTC day and partition. The rerun tests idempotency: any rows it added would show up in
    the summary.
    """
    job = run_job_on_tables(spark, data_dir, ["input_records"], landing.ArchiveJob)
    job.run()
    return (
        job.result()
        .groupBy("topic", "record_day", "partition_no")
        .agg(
            F.count("*").alias("records"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.sum(byte_count("record_key")).alias("key_bytes"),
            F.sum(byte_count("record_value")).alias("value_bytes"),
            F.sum(header_count()).alias("header_entries"),
            F.count_if(F.isnull("record_value")).alias("null_values"),
        )
    )


ARCHIVE_TOPIC_SQL = f"""
SELECT topic, record_ts::DATE AS record_day, partition_no, count(*) AS records,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    coalesce(sum(octet_length(record_key)), 0)::BIGINT AS key_bytes,
    {sql.VALUE_BYTES} AS value_bytes,
    coalesce(sum(len(headers)), 0)::BIGINT AS header_entries,
    {sql.count_if("record_value IS NULL")} AS null_values
FROM {sql.INPUT_RECORDS} GROUP BY ALL
"""


def drop_producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate input topic messages that were appended again by producer retries.

    Keeps the lowest offset for each ``message_id`` within a partition. Records without an ID are
    always kept.
    """
    job = run_job_on_tables(spark, data_dir, ["input_records"], MessageDeduplicationJob)
    return job.result().select(*POSITION, "message_id", "record_ts")


DROP_PRODUCER_RETRIES_SQL = f"""
SELECT {sql.POSITION}, nullif({sql.header("message-id")}, '') AS message_id, record_ts
FROM {sql.INPUT_RECORDS}
QUALIFY message_id IS NULL
    OR record_offset = min(record_offset) OVER (PARTITION BY topic, partition_no, message_id)
"""


def compact_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the input topic to the highest-offset record per key in each partition.

    This reduces the data a consumer reads when starting from the earliest offset. Keys are compared
    as bytes, and a key is removed if its last record is a tombstone (null value). ``superseded``
    counts the earlier records that each row replaces.
    """
    records = read_table(spark, data_dir, "input_records")
    return rebuilds.compact(records, new_work_folder(spark, "compacted")).select(
        *POSITION,
        F.hex("record_key").alias("key_hex"),
        decode_utf8("record_value").alias("value_text"),
        "superseded",
    )


COMPACT_BY_KEY_SQL = f"""
SELECT {sql.POSITION}, hex(record_key) AS key_hex, {sql.VALUE} AS value_text,
    count(*) OVER same_key - 1 AS superseded
FROM {sql.INPUT_RECORDS} WHERE record_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_no, record_key)
QUALIFY record_offset = max(record_offset) OVER same_key AND record_value IS NOT NULL
"""


def store_merge_by_position(
    spark: SparkSession, data_dir: str, merged_at: datetime = MERGED_AT
) -> DataFrame:
    """Upsert input records into a copy of ``stored_records`` by topic, partition and offset.

    Returns the full merged table. ``merge_action`` is ``inserted``, ``updated``, ``unchanged``, or
    ``kept`` if a stored row has no matching input record with a non-null key and value.
    """
    records = read_table(spark, data_dir, "input_records")
    stored_records = read_table(spark, data_dir, "stored_records")
    folder = new_work_folder(spark, "merged-store")
    return rebuilds.merge_into_store(records, stored_records, folder, merged_at).drop(
        "saved_at"
    )


STORE_MERGE_BY_POSITION_SQL = f"""
SELECT {sql.POSITION}, coalesce(key_text, record_key) AS record_key,
    coalesce(value_text, record_value) AS record_value,
    CASE WHEN stored_records.topic IS NULL THEN 'inserted' WHEN key_text IS NULL THEN 'kept'
        WHEN key_text = record_key AND value_text = record_value THEN 'unchanged'
        ELSE 'updated' END AS merge_action
FROM stored_records FULL JOIN (
    SELECT {sql.POSITION}, {sql.KEY} AS key_text, {sql.VALUE} AS value_text
    FROM {sql.INPUT_RECORDS} WHERE {sql.IS_COMPLETE}
) USING ({sql.POSITION})
"""


def store_upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the input stream into a copy of ``stored_keys``, keeping the latest value per key.

    Records are compared by event time, so arrival order doesn't matter. A tombstone (null value)
    deletes its key. ``origin`` is ``log`` for rows from the topic and ``store`` for existing rows.
    """
    stored_keys = read_table(spark, data_dir, "stored_keys")
    return run_job_on_tables(
        spark, data_dir, ["input_records"], LatestValueJob, initial=stored_keys
    ).result()


STORE_UPSERT_BY_KEY_SQL = f"""
WITH winners AS (
    SELECT {sql.KEY} AS key_text, {sql.VALUE} AS value_text, record_ts
    FROM {sql.INPUT_RECORDS} WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY key_text ORDER BY (record_ts, {sql.POSITION}) DESC) = 1
), compared AS (
    SELECT *, coalesce(record_ts >= updated_at, key_text IS NOT NULL) AS applies
    FROM {sql.table("stored_keys", "updated_at")} FULL JOIN winners ON record_key = key_text
)
SELECT record_key, record_value, updated_at, 'store' AS origin FROM compared WHERE NOT applies
UNION ALL
SELECT key_text, value_text, record_ts, 'log' FROM compared WHERE applies AND value_text IS NOT NULL
"""
