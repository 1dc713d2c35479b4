"""Header and payload analysis for the input topic."""

from pyspark.sql import DataFrame, SparkSession

from logweir.plans import sql
from logweir.plans.running import run_job_on_tables
from logweir.reports import records
from logweir.reports.chains import find_chain_roots
from logweir.sources.exports import read_table
from logweir.streaming.landing import PayloadJob
from logweir.streaming.windows import PayloadTotalsJob


def decode_health_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily null, empty and malformed record counts and maximum value size per producer.

    Producers are identified by the ``producer`` header. ``undecodable`` counts the records that the
    staged job rejects, which shows which producers need fixing.
    """
    return records.decode_health(read_table(spark, data_dir, "input_records"))


DECODE_HEALTH_BY_PRODUCER_SQL = f"""
SELECT record_ts::DATE AS record_day, coalesce({sql.header("producer")}, '(none)') AS producer,
    count(*) AS records, {sql.count_if("record_key IS NULL")} AS null_keys,
    {sql.count_if("record_value IS NULL")} AS null_values,
    {sql.count_if("octet_length(record_value) = 0")} AS empty_values,
    {sql.count_if(f"encode({sql.VALUE}) <> record_value")} AS malformed_values,
    {sql.count_if(f"NOT {sql.IS_COMPLETE}")} AS undecodable,
    max(octet_length(record_value))::INT AS max_value_bytes
FROM {sql.INPUT_RECORDS} GROUP BY record_day, producer
"""


def header_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode record headers into one row per entry, preserving order and duplicate keys.

    This makes headers searchable with plain SQL. ``header_pos`` is zero-based, and ``is_last``
    marks the entry that a lookup by key would return.
    """
    return records.explode_headers(read_table(spark, data_dir, "input_records"))


HEADER_ENTRIES_SQL = f"""
SELECT {sql.POSITION}, header_pos, entry.header_key,
    {sql.text("entry.header_value")} AS header_text,
    octet_length(entry.header_value)::INT AS header_bytes,
    header_pos = max(header_pos) OVER (PARTITION BY {sql.POSITION}, entry.header_key) AS is_last
FROM (
    SELECT {sql.POSITION}, unnest(headers) AS entry, unnest(range(len(headers)))::INT AS header_pos
    FROM {sql.INPUT_RECORDS}
)
"""


def message_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each message's chain by following ``parent-id`` headers.

    Group the result by ``root_id`` to find what triggered a traffic spike. ``chain_state`` is
    ``rooted``, ``orphaned`` if the chain leads to an unknown parent, or ``cyclic`` if it contains a
    cycle.
    """
    return find_chain_roots(read_table(spark, data_dir, "input_records"))


MESSAGE_CHAIN_ROOTS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT nullif({sql.header("message-id")}, '') AS message_id,
        nullif({sql.header("parent-id")}, '') AS parent_id
    FROM input_records WHERE message_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY {sql.POSITION}) = 1
), reached AS (
    SELECT message_id, if(parent_id IS NULL, 'rooted', 'orphaned') AS chain_state,
        message_id AS root_id, 0::BIGINT AS depth
    FROM links child ANTI JOIN links parent ON child.parent_id = parent.message_id
    UNION ALL
    SELECT links.message_id, chain_state, root_id, depth + 1
    FROM reached JOIN links ON links.parent_id = reached.message_id
)
SELECT message_id, coalesce(chain_state, 'cyclic') AS chain_state, root_id, depth
FROM links LEFT JOIN reached USING (message_id)
"""


# Shared CTEs for each record's parse state and JSON fields, keeping the last of any duplicate keys.
# The regex rejects trailing commas, NaN and Infinity, which DuckDB would otherwise accept.
_PAYLOADS_SQL = rf"""
WITH payloads AS MATERIALIZED (
    SELECT {sql.POSITION}, record_ts, ts_type, {sql.VALUE} AS body,
        CASE WHEN body IS NULL THEN 'null'
            WHEN NOT json_valid(body) OR regexp_matches(
                regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
            THEN 'malformed'
            WHEN json_type(body) = 'OBJECT' THEN 'object' ELSE 'other' END AS parse_state
    FROM {sql.INPUT_RECORDS}
), fields AS MATERIALIZED (
    SELECT {sql.POSITION}, entry.key AS name, entry.type AS kind, entry.value
    FROM payloads, json_each(if(parse_state = 'object', body, NULL)) entry
    QUALIFY row_number() OVER (PARTITION BY {sql.POSITION}, entry.key ORDER BY entry.id DESC) = 1
), typed AS (
    SELECT {sql.POSITION}, record_ts, ts_type, parse_state,
        min(try_cast(value AS BIGINT)) FILTER (name = 'id' AND kind LIKE '%BIGINT') AS payload_id,
        min(value ->> '$') FILTER (name = 'type' AND kind = 'VARCHAR') AS payload_type,
        min(try_cast(value AS DOUBLE))
            FILTER (name = 'amount' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS amount,
        min(value::VARCHAR) FILTER (name = 'origin' AND kind = 'OBJECT') AS origin,
        min(json_array_length(value)::INT) FILTER (name = 'tags' AND kind = 'ARRAY') AS tag_count,
        min(value ->> '$') FILTER (name = 'note' AND kind = 'VARCHAR') AS note
    FROM payloads LEFT JOIN fields USING ({sql.POSITION}) GROUP BY ALL
)"""


def payload_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into typed columns, flagging values that aren't JSON objects.

    Returns one row per record, with a ``parse_state`` of ``object``, ``other``, ``malformed`` or
    ``null``. Fields of the wrong JSON type are set to null rather than coerced.
    """
    job = run_job_on_tables(spark, data_dir, ["input_records"], PayloadJob)
    return job.result().drop("malformed_text")


PAYLOAD_JSON_FIELDS_SQL = f"""{_PAYLOADS_SQL}
SELECT {sql.POSITION}, parse_state, payload_id, payload_type, amount,
    (SELECT last(if(type = 'VARCHAR', value ->> '$', NULL) ORDER BY id)
        FROM json_each(origin) WHERE key = 'region') AS region,
    tag_count, note
FROM typed
"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields, their types and when they appeared, to detect schema drift.

    Returns one row per observed top-level field name and JSON type. ``share`` is the fraction of
    JSON object payloads that contain that combination.
    """
    return records.payload_profile(read_table(spark, data_dir, "input_records"))


PAYLOAD_FIELD_PROFILE_SQL = f"""{_PAYLOADS_SQL}
SELECT name AS field_name,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(*) AS records,
    count(*) / (SELECT count(*) FROM payloads WHERE parse_state = 'object') AS share,
    min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM payloads JOIN fields USING ({sql.POSITION}) GROUP BY field_name, json_type
"""


def payload_totals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the input stream into hourly counts and amount totals per message type.

    Includes only timestamped records with a JSON object payload, and sums only amounts that are
    JSON numbers. Late records update their event-time window.
    """
    return run_job_on_tables(
        spark, data_dir, ["input_records"], PayloadTotalsJob
    ).result()


PAYLOAD_TOTALS_HOURLY_SQL = f"""{_PAYLOADS_SQL}
SELECT date_trunc('hour', record_ts) AS hour_start,
    coalesce(payload_type, '(none)') AS payload_type,
    count(*) AS records, count(amount) AS with_amount, sum(amount) AS amount_total
FROM typed WHERE parse_state = 'object' AND ts_type <> -1 GROUP BY 1, 2
"""
