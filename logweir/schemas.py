"""Schema definitions for the library's input tables."""

PARTITION = ("topic", "partition_no")
POSITION = (*PARTITION, "record_offset")
# POSITION as a join or grouping key. Sorts are fastest with the highest-cardinality column first.
POSITION_KEY = ("record_offset", *PARTITION)

CALL_IDENTITY = ("call_id",)
CALL_ORDER = ("called_at", "call_id")

# The ts_type of a record that has no timestamp; its record_ts is only a placeholder.
NO_TIMESTAMP = -1

# Placeholder shown in reports when a record has no producer or message type.
NONE_LABEL = "(none)"

# Metric names published by the status job.
COUNTER = "myCounter"
GAUGE = "MyGauge"

PARTITION_FIELDS = "topic string, partition_no int"
POSITION_FIELDS = f"{PARTITION_FIELDS}, record_offset bigint"
HEADERS_FIELD = "headers array<struct<header_key: string, header_value: binary>>"

RECORD_SCHEMA = (
    f"{POSITION_FIELDS}, record_ts timestamp, ts_type int, "
    f"record_key binary, record_value binary, {HEADERS_FIELD}"
)
ENVELOPE_SCHEMA = f"{POSITION_FIELDS}, record_ts timestamp, key_text string, value_text string, {HEADERS_FIELD}"
REJECT_SCHEMA = f"{RECORD_SCHEMA}, reasons string"
COMMIT_SCHEMA = (
    f"group_id string, {PARTITION_FIELDS}, committed_offset bigint, commit_ts timestamp"
)
_LINE_SCHEMA = "attempt_id bigint, line_no bigint, line_text string"

RECORD_TABLES = ("input_records", "test_records")
TABLE_SCHEMAS = {
    "input_records": RECORD_SCHEMA,
    "test_records": RECORD_SCHEMA,
    "topic_partitions": f"{PARTITION_FIELDS}, log_start_offset bigint, leader string",
    "offset_commits": COMMIT_SCHEMA,
    "stored_records": (
        f"{POSITION_FIELDS}, record_key string, record_value string, saved_at timestamp"
    ),
    "stored_keys": "record_key string, record_value string, updated_at timestamp",
    "rest_calls": (
        f"call_id bigint, {POSITION_FIELDS}, called_at timestamp, http_status int, latency_ms int"
    ),
    "job_attempts": (
        "attempt_id bigint, run_id bigint, job_name string, parallelism int, "
        "started_at timestamp, ended_at timestamp, end_state string, error_text string"
    ),
    "run_properties": "run_id bigint, layer_name string, line_no int, line_text string",
    "metric_samples": (
        "run_id bigint, subtask int, metric_name string, sample_ts timestamp, metric_value bigint"
    ),
    "stdout_lines": _LINE_SCHEMA,
    "collected_lines": _LINE_SCHEMA,
    "batch_starts": f"{PARTITION_FIELDS}, batch_no bigint, start_offset bigint",
}
