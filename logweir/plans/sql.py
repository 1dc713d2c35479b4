"""DuckDB SQL fragments for the reference queries that define the expected results.

Table subqueries return naive UTC timestamps, regardless of the connection's time zone.
"""


def utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def table(name: str, *time_columns: str, distinct: bool = True) -> str:
    utc_columns = ", ".join(f"{utc(column)} AS {column}" for column in time_columns)
    return f"(SELECT {'DISTINCT' if distinct else ''} * REPLACE ({utc_columns}) FROM {name})"


INPUT_ROWS = table("input_records", "record_ts", distinct=False)
TEST_ROWS = table("test_records", "record_ts", distinct=False)
INPUT_RECORDS = table("input_records", "record_ts")
TEST_RECORDS = table("test_records", "record_ts")
CALLS = table("rest_calls", "called_at")
COMMITS = table("offset_commits", "commit_ts")
SAMPLES = table("metric_samples", "sample_ts")
LINES = "(SELECT DISTINCT * FROM stdout_lines)"
ALL_POSITIONS = """(
    SELECT topic, partition_no, record_offset FROM input_records
    UNION SELECT topic, partition_no, record_offset FROM test_records
)"""

POSITION = "topic, partition_no, record_offset"
IS_COMPLETE = "(record_key IS NOT NULL AND record_value IS NOT NULL)"
SUCCEEDED = "coalesce(http_status BETWEEN 200 AND 299, false)"
LANE = "abs(partition_no % 2)"
VALUE_BYTES = "coalesce(sum(octet_length(record_value)), 0)::BIGINT"

# Regexes over hex-encoded bytes: valid UTF-8 sequences and the longest prefixes of truncated ones.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[123]{_CONTINUATION_BYTE}|F48.)"
_UTF8_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_TRUNCATED_SEQUENCE = (
    f"{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?"
)


def text(binary_expr: str) -> str:
    """Build SQL to decode UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return f"""coalesce(try(decode({binary_expr})), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex({binary_expr}), '{_UTF8_SEQUENCE}|{_TRUNCATED_SEQUENCE}|..'),
        lambda piece: if(regexp_full_match(piece, '{_UTF8_SEQUENCE}'), piece, 'EFBFBD')), ''))))"""


KEY = text("record_key")
VALUE = text("record_value")


def header(name: str) -> str:
    """Build SQL for the decoded value of the last header with the given name."""
    return text(
        f"list_filter(headers, lambda h: h.header_key = '{name}')[-1].header_value"
    )


def envelope(key: str) -> str:
    """Build SQL for the string representation of a record's envelope."""
    entry = f"coalesce(h.header_key, 'null') || '=' || coalesce({text('h.header_value')}, 'null')"
    return f"""concat(
        'KafkaInput{{headers=[', array_to_string(list_transform(headers, lambda h: {entry}), ', '),
        '], key=''', {key}, ''', value=''', {VALUE},
        ''', partition=', partition_no, ', offset=', record_offset, '}}')"""


def micros_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start}))"


def floor_seconds(start: str, end: str) -> str:
    return f"floor({micros_between(start, end)} / 1e6)::BIGINT"


def with_batch(records: str) -> str:
    """Build a subquery that adds the ``batch_no`` in which each record was fetched."""
    return f"""(
        SELECT *, (
            SELECT coalesce(max(batch_no), 0) FROM batch_starts starts
            WHERE starts.topic = own.topic AND starts.partition_no = own.partition_no
                AND start_offset <= record_offset
        ) AS batch_no FROM {records} own
    )"""


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"
