"""Templates for the jobs' log lines, and expressions to format and parse them."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.records import as_column, decode_utf8

# Log line templates. Tools that parse worker output depend on these exact formats.
ENVELOPE_TEMPLATE = (
    "KafkaInput{{headers={headers}, key='{key}', value='{value}', "
    "partition={partition}, offset={offset}}}"
)
MOCK_RESPONSE_TEMPLATE = "Mock API Response for: {envelope}"
TIME_TAKEN_TEMPLATE = "{hours} hours, {minutes} minutes, {seconds} seconds."
STATUS_TEMPLATE = (
    "Count : {count} StartTime : {start}, EndTime: {end} TimeTaken :{time_taken}"
)
LANE_PREFIX = "{lane_number}> "
STAGE_PREFIXES = {
    "save": "Saving to database: ",
    "transform": "Transformation: ",
    "call": "REST call: ",
}
STAGE_SUFFIX = "."


def format_template(template: str, **fields: Column | str) -> Column:
    """Substitute columns into a format string, rendering null values as ``null``."""
    parts, null_text = [], F.lit("null")
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(F.coalesce(as_column(fields[field]).cast("string"), null_text))
    return F.concat(*parts)


def template_to_regex(template: str, **field_patterns: str) -> str:
    """Convert a format string to a regular expression, given a pattern for each field."""
    return "".join(
        re.escape(literal) + (field_patterns[field] if field else "")
        for literal, field, _, _ in Formatter().parse(template)
    )


def format_envelope() -> Column:
    """Format an envelope as a log line, without escaping or truncation."""
    entries = F.transform(
        "headers",
        lambda h: format_template(
            "{name}={value}", name=h.header_key, value=decode_utf8(h.header_value)
        ),
    )
    return format_template(
        ENVELOPE_TEMPLATE,
        headers=format_template("[{entries}]", entries=F.concat_ws(", ", entries)),
        key="key_text",
        value="value_text",
        partition="partition_no",
        offset="record_offset",
    )


def mock_response() -> Column:
    """Return the mock API response for an envelope."""
    return format_template(MOCK_RESPONSE_TEMPLATE, envelope=format_envelope())


def time_taken(start: Column, end: Column) -> Column:
    """Format the duration in a status line. It is computed as ``start - end``, so is negative."""
    delta = clock.elapsed(end, start)
    return format_template(
        TIME_TAKEN_TEMPLATE,
        hours=delta.hours,
        minutes=delta.minutes,
        seconds=delta.seconds,
    )


def stage_template(stage: str) -> str:
    return STAGE_PREFIXES[stage] + "{subject}" + STAGE_SUFFIX


def format_stage_line(stage: str, subject: Column | str) -> Column:
    return format_template(stage_template(stage), subject=subject)
