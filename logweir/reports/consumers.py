"""Consumer group reports: lag, commit history and resume offsets.

These reports avoid range joins on offset, which would match each commit to much of its partition.
Instead, commits and records are merged into one ordered sequence and use a running aggregate.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.aggregates import max_struct
from logweir.functions.records import has_timestamp
from logweir.operators import offsets, ordered
from logweir.schemas import PARTITION, POSITION
from logweir.session import materialized

_CONSUMER = ("group_id", *PARTITION)


def _latest_offset() -> Column:
    return max_struct("commit_ts", "committed_offset").committed_offset.alias(
        "committed_offset"
    )


def _end_offset() -> Column:
    return (F.max("record_offset") + 1).alias("end_offset")


def lag(commits: DataFrame, records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Compute consumer lag per group and partition, both in offsets and in existing records."""
    latest_commits = commits.groupBy(*_CONSUMER).agg(_latest_offset())
    committed, end, start = map(
        F.col, ("committed_offset", "end_offset", "log_start_offset")
    )
    lag_state = (
        F.when(start.isNull(), "unknown")
        .when(committed < start, "expired")
        .when(committed > end, "ahead")
        .when(committed == end, "caught_up")
        .otherwise("behind")
    )
    return (
        offsets.with_remaining_record_count(
            latest_commits, "committed_offset", offsets.build_offset_bitmaps(records)
        )
        .join(records.groupBy(*PARTITION).agg(_end_offset()), list(PARTITION), "left")
        .join(partitions, list(PARTITION), "left")
        .withColumn("end_offset", F.coalesce(end, start))
        .select(
            *_CONSUMER,
            committed,
            end,
            (end - F.least(committed, end)).alias("offset_lag"),
            F.col("records_from").alias("unread_records"),
            lag_state.alias("lag_state"),
        )
    )


def find_offset_rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Find commits that rewound a group's offset and count the records replayed as a result."""
    transitions = ordered.with_running_measures(
        commits.select(
            *_CONSUMER, "commit_ts", F.col("committed_offset").alias("to_offset")
        ),
        _CONSUMER,
        ["commit_ts", "to_offset"],
        {"from_offset": ordered.previous_value("to_offset")},
        distinct=True,
    )
    rewinds = materialized(
        transitions.filter(F.col("to_offset") < F.col("from_offset")), "rewinds"
    )
    endpoints = rewinds.withColumn(
        "end", F.explode(F.array("to_offset", "from_offset"))
    )
    return (
        offsets.with_remaining_record_count(
            endpoints, "end", offsets.build_offset_bitmaps(records)
        )
        .groupBy(*_CONSUMER, "commit_ts", "from_offset", "to_offset")
        .agg((F.max("records_from") - F.min("records_from")).alias("replayed_records"))
    )


def commit_delay(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Compute the delay until a group first committed past each record.

    A restart before that commit would replay the record.
    """
    record_ts = F.when(has_timestamp(), F.col("record_ts"))
    # A commit covers all offsets below its own, so scan offsets in descending order and sort
    # each commit immediately before the highest record it covers.
    group_commits = commits.filter(F.col("group_id") == group_id).select(
        *PARTITION, (F.col("committed_offset") - 1).alias("record_offset"), "commit_ts"
    )
    merged = (
        records.select(*POSITION, record_ts.alias("record_ts"))
        .unionByName(group_commits, allowMissingColumns=True)
        .withColumns(
            {"from_end": -F.col("record_offset"), "is_record": F.isnull("commit_ts")}
        )
    )
    with_commit_time = ordered.with_running_measures(
        merged,
        PARTITION,
        ["from_end", "is_record"],
        {"committed_at": ordered.running_min("commit_ts")},
        distinct=True,
    )
    delay = clock.micros_between("record_ts", "committed_at")
    return with_commit_time.filter("is_record").select(
        *POSITION, "committed_at", delay.alias("delay_us")
    )


def backlog_history(
    commits: DataFrame, records: DataFrame, first_check: datetime, num_checks: int
) -> DataFrame:
    """Compute backlog per group and partition at ``num_checks`` hourly checks from ``first_check``.

    The backlog is the number of records that existed at check time at or above the offset then
    committed. To avoid replicating records for every check, they are counted in blocks of 1, 2,
    4, ... hours, as in a Fenwick tree: the 13th check sums the blocks for hours 1-8, 9-12 and 13.
    """
    check_no = F.col("check_no")
    hourly_offsets = _hourly_committed_offsets(commits, first_check, num_checks).join(
        records.select(*PARTITION).distinct(), list(PARTITION)
    )
    timestamped = records.filter(has_timestamp())
    arrivals = timestamped.select(
        *POSITION, _next_check_index("record_ts", first_check)
    )
    bitmaps = offsets.build_offset_bitmaps(
        arrivals.filter(check_no < num_checks), ("check_no", *POSITION)
    )

    def explode_blocks(df: DataFrame, index: Column, bit: int) -> DataFrame:
        """Emit each row with its ``block`` for every ``level`` where ``index`` has that bit."""
        levels = df.withColumn(
            "level", F.explode(F.lit(list(range(num_checks.bit_length()))))
        )
        block = F.call_function("shiftright", index, F.col("level") + 1)
        return levels.filter(F.bit_get(index, "level") == bit).withColumn(
            "block", block
        )

    # a < b if and only if a has a 0 at the most significant bit where they differ.
    block_counts = offsets.with_remaining_record_count(
        explode_blocks(hourly_offsets, check_no + 1, bit=1),
        "committed_offset",
        explode_blocks(bitmaps, check_no, bit=0),
        series=(*PARTITION, "level", "block"),
    )
    check_time = clock.add_micros(clock.instant(first_check), check_no * clock.HOUR)
    return block_counts.groupBy(
        *_CONSUMER, check_time.alias("check_time"), "committed_offset"
    ).agg(F.sum("records_from").alias("backlog_records"))


def _next_check_index(ts_col: str, first_check: datetime) -> Column:
    """Return the zero-based index of the first hourly check at or after ``ts_col``."""
    until_first_us = clock.micros_between(ts_col, clock.instant(first_check))
    return F.greatest(-clock.floor_div(until_first_us, clock.HOUR), F.lit(0)).alias(
        "check_no"
    )


def _hourly_committed_offsets(
    commits: DataFrame, first_check: datetime, num_checks: int
) -> DataFrame:
    """Forward-fill ``committed_offset`` per group and partition across the hourly checks."""
    check_no = F.col("check_no")
    next_change = F.lead(check_no, 1, num_checks).over(
        Window.partitionBy(*_CONSUMER).orderBy(check_no)
    )
    return (
        commits.groupBy(*_CONSUMER, _next_check_index("commit_ts", first_check))
        .agg(_latest_offset())
        .filter(check_no < num_checks)
        .withColumn("valid_for", F.sequence(check_no, next_change - 1))
        .select(
            *_CONSUMER, "committed_offset", F.explode("valid_for").alias("check_no")
        )
    )


def committed_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return a group's latest commit per partition as starting offsets for a job taking over."""
    by_partition = commits.filter(F.col("group_id") == group_id).groupBy(*PARTITION)
    latest = by_partition.agg(F.lit("commit").alias("start_from"), _latest_offset())
    return latest.withColumnRenamed("committed_offset", "start_offset")


def resume_offsets(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Return a group's resume offset per partition: its commit if in range, else the earliest."""
    ranges = records.groupBy(*PARTITION).agg(
        F.min("record_offset").alias("first"), _end_offset()
    )
    committed = F.col("start_offset")
    earliest = F.col("first")
    is_in_range = committed.between(earliest, F.col("end_offset"))
    return ranges.join(
        committed_offsets(commits, group_id), list(PARTITION), "left"
    ).select(
        *PARTITION,
        F.when(is_in_range, "commit").otherwise("earliest").alias("start_from"),
        F.when(is_in_range, committed).otherwise(earliest).alias("start_offset"),
    )


def offsets_for_time(records: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's lowest offset at or after ``timestamp``, or else its end offset."""
    first_match = F.min(
        F.when(F.col("record_ts") >= clock.instant(timestamp), F.col("record_offset"))
    )
    return records.groupBy(*PARTITION).agg(
        F.when(first_match.isNull(), "latest")
        .otherwise("timestamp")
        .alias("start_from"),
        F.coalesce(first_match, _end_offset()).alias("start_offset"),
    )
