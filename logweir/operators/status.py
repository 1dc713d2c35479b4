"""Transformations shared by the streaming and batch versions of the status job."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock, lines
from logweir.functions.records import lane_index
from logweir.operators import ordered
from logweir.operators.envelopes import decode
from logweir.schemas import POSITION

DEFAULT_LANES = 2


def mock_call(records: DataFrame) -> DataFrame:
    """Decode records with non-null values, discarding their keys, and add a mock ``response``."""
    envelopes = decode(records, keep_key=False, on_null="drop")
    return envelopes.withColumn("response", lines.mock_response())


def with_status_line(df: DataFrame, start: datetime, end: Column) -> DataFrame:
    """Add the status ``message`` for ``record_count``, and its ``end_time`` and ``time_taken``."""
    started_at = clock.instant(start)
    ended_at = F.col("ended_at")
    message = lines.format_template(
        lines.STATUS_TEMPLATE,
        count="record_count",
        start=F.lit(f"{start.astimezone(UTC):%Y-%m-%dT%H:%M:%S.%f}"),
        end="end_time",
        time_taken="time_taken",
    )
    return (
        df.withColumn("ended_at", end)
        .withColumn("end_time", clock.format_iso_utc(ended_at))
        .withColumn("time_taken", lines.time_taken(started_at, ended_at))
        .withColumn("message", message)
    )


def status_lines_in_time_order(
    records: DataFrame, start: datetime, num_lanes: int = DEFAULT_LANES
) -> DataFrame:
    """Build a status line per record with a non-null value, counting by event time in each lane.

    Event time is also used in place of the wall clock, so the output is deterministic.
    """
    columns = (*POSITION, "record_ts", lane_index(num_lanes).alias("lane"))
    running_counts = ordered.with_running_measures(
        records.filter(F.isnotnull("record_value")).select(*columns),
        ["lane"],
        ["record_ts", *POSITION],
        {"record_count": ordered.count()},
        distinct=True,
        sample_from=records.select(*columns),
    )
    return with_status_line(running_counts, start, F.col("record_ts"))
