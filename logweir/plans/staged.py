"""Runs the staged job, its recovery drills and its alternative start modes over exported tables."""

from contextlib import suppress
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.batch import small_files
from logweir.errors import PoisonRecord
from logweir.functions import clock
from logweir.functions.records import header_count
from logweir.operators.joins import broadcast_or_salted_join, size_aware_left_join
from logweir.plans import sql
from logweir.plans.running import (
    build_fetch_replay_source,
    build_batched_source,
    stage_and_get_middle_batch,
    run_job_on_tables,
)
from logweir.plans.status import START_TIME
from logweir.reports import consumers
from logweir.reports.records import find_poison_pills
from logweir.schemas import PARTITION, POSITION, POSITION_KEY
from logweir.session import materialized, new_work_folder
from logweir.settings import SOURCE_DEFAULTS
from logweir.sources.exports import Export, read_table
from logweir.streaming.drills import (
    FailOnceSink,
    InjectedFailure,
    run_with_expected_failure,
)
from logweir.streaming.job import RestartPolicy
from logweir.streaming.landing import StageAuditJob
from logweir.streaming.staged_job import SeekingJob, StagedJob, StageConfig
from logweir.streaming.status_job import StatusJob

REPLAY_TIME = datetime(2025, 3, 7, 12, tzinfo=UTC)

# Drills keep the default restart limit but use a minimal delay, since there is no real outage.
_DRILL_RESTARTS = RestartPolicy(delay_seconds=0.01)


def _union_with_kind(**tables: DataFrame) -> DataFrame:
    """Union tables by column name, adding a ``kind`` column with each row's source table."""
    tagged_dfs = (df.withColumn("kind", F.lit(kind)) for kind, df in tables.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def save_transform_call_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged job end to end on the input topic and return the outcome of each record.

    ``outcome`` is ``rejected`` for records with a null key or value. All others are ``called`` and
    include the saved fields, the request body (``transformed``) and the ``response``. The endpoint
    is a stub that echoes the request.
    """
    job = run_job_on_tables(spark, data_dir, ["input_records"], StagedJob)
    saved_df = job.saved.read().select(
        *POSITION,
        F.lit("called").alias("outcome"),
        F.col("key_text").alias("saved_key"),
        F.col("value_text").alias("saved_value"),
        header_count().alias("saved_headers"),
    )
    responses_df = job.responses.read().select(
        *POSITION, F.col("body").alias("transformed"), "response"
    )
    size_bytes = job.saved.size_in_bytes() + job.responses.size_in_bytes()
    called_df = size_aware_left_join(saved_df, responses_df, POSITION_KEY, size_bytes)
    rejected_df = job.rejects.read().select(
        *POSITION, F.lit("rejected").alias("outcome")
    )
    return rejected_df.unionByName(called_df, allowMissingColumns=True)


SAVE_TRANSFORM_CALL_JOB_SQL = f"""
SELECT {sql.POSITION}, 'called' AS outcome, {sql.KEY} AS saved_key, {sql.VALUE} AS saved_value,
    coalesce(len(headers), 0)::INT AS saved_headers, saved_value AS transformed,
    saved_value AS response
FROM {sql.INPUT_RECORDS} WHERE {sql.IS_COMPLETE}
UNION ALL BY NAME
SELECT {sql.POSITION}, 'rejected' AS outcome FROM {sql.INPUT_RECORDS} WHERE NOT {sql.IS_COMPLETE}
"""


def save_transform_call_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let one batch of the staged job fail before and after its calls, and count the final rows.

    This is a recovery drill, with one row per partition. Despite the two ``restarts``, the saved,
    response and reject tables should hold just what an unbroken run writes.
    """
    folder = new_work_folder(spark, "staged-drill")
    source = build_batched_source(spark, data_dir, "input_records", folder)
    failing_batch = stage_and_get_middle_batch(StagedJob(source, folder))
    stage_config = StageConfig(
        also_save=(FailOnceSink(failing_batch, "between its saves and its calls"),),
        audit=(FailOnceSink(failing_batch, "between its responses and its commit"),),
    )
    job = StagedJob(source, folder, stage_config)
    job.run(restart_policy=_DRILL_RESTARTS)

    tables = {"saved": job.saved, "response": job.responses, "rejected": job.rejects}
    return (
        _union_with_kind(**{kind: table.read() for kind, table in tables.items()})
        .groupBy(*PARTITION)
        .agg(
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_rows")
                for kind in tables
            ),
            F.coalesce(F.sum(F.length("response")), F.lit(0)).alias("response_chars"),
            F.lit(job.restarts).alias("restarts"),
        )
    )


SAVE_TRANSFORM_CALL_RESTART_SQL = f"""
SELECT topic, partition_no, {sql.count_if(sql.IS_COMPLETE)} AS saved_rows,
    saved_rows AS response_rows, count(*) - saved_rows AS rejected_rows,
    sum(if({sql.IS_COMPLETE}, length({sql.VALUE}), 0))::BIGINT AS response_chars, 2 AS restarts
FROM {sql.INPUT_RECORDS} GROUP BY topic, partition_no
"""


def strict_decode_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged job in strict mode until restarts are exhausted and report blocked offsets.

    In strict mode, a record with a null key or value is a poison pill that fails every restart.
    ``blocked_offset`` is the first such offset in each partition. ``records_blocked`` is the
    backlog from that offset onward, which tells an operator how much needs cleaning up.
    """
    source = Export.of_table(spark, data_dir, "input_records")
    job = StagedJob(
        source, new_work_folder(spark, "strict-decode"), StageConfig(strict=True)
    )
    run_with_expected_failure(PoisonRecord, job, _DRILL_RESTARTS)
    return find_poison_pills(source.read()).withColumn("restarts", F.lit(job.restarts))


STRICT_DECODE_HALT_SQL = f"""
SELECT topic, partition_no, blocked_offset,
    min(if(record_key IS NULL, 'null key', 'null value'))
        FILTER (record_offset = blocked_offset) AS cause,
    {sql.count_if("coalesce(record_offset < blocked_offset, true)")} AS records_before,
    count(*) - records_before AS records_blocked,
    {sql.count_if(f"NOT {sql.IS_COMPLETE}")} AS poison_records,
    if(count(blocked_offset) OVER () > 0, 3, 0) AS restarts
FROM (
    SELECT *, min(record_offset) FILTER (NOT {sql.IS_COMPLETE})
        OVER (PARTITION BY topic, partition_no) AS blocked_offset
    FROM {sql.INPUT_RECORDS}
) GROUP BY topic, partition_no, blocked_offset
"""


def rescale_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged job at parallelism 16, stop it, resume at 24 and summarize the saved records.

    This scale-up drill returns one row per partition. There are no duplicates if ``saved_rows``
    equals ``distinct_offsets``.
    """
    folder = new_work_folder(spark, "staged-rescaled")
    source = build_batched_source(spark, data_dir, "input_records", folder)
    initial_job = StagedJob(source, folder, StageConfig(parallelism=16))
    initial_job.run(max_batches=stage_and_get_middle_batch(initial_job))
    job = StagedJob(source, folder, StageConfig(parallelism=24))
    job.run()
    return (
        job.saved.read()
        .groupBy(*PARTITION)
        .agg(
            F.count("*").alias("saved_rows"),
            F.count_distinct("record_offset").alias("distinct_offsets"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.sum(F.length("value_text")).alias("value_chars"),
        )
    )


RESCALE_RESTART_SQL = f"""
SELECT topic, partition_no, count(*) AS saved_rows, count(*) AS distinct_offsets,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    sum(length({sql.VALUE}))::BIGINT AS value_chars
FROM {sql.INPUT_RECORDS} WHERE {sql.IS_COMPLETE} GROUP BY topic, partition_no
"""


def resume_from_commits(
    spark: SparkSession, data_dir: str, group_id: str = SOURCE_DEFAULTS["group.id"]
) -> DataFrame:
    """Resume the staged job from a stopped consumer group's commits and return the new offsets.

    Each partition starts from the group's latest ``commit``, or from the ``earliest`` offset if the
    commit is missing or out of range. ``next_offset`` is where the next run would resume.
    """
    records_df = read_table(spark, data_dir, "input_records")
    commits_df = read_table(spark, data_dir, "offset_commits")
    start_offsets_df = consumers.resume_offsets(records_df, commits_df, group_id)
    job = run_job_on_tables(
        spark,
        data_dir,
        ["input_records"],
        SeekingJob,
        starts=start_offsets_df,
        group_id=group_id,
    )
    output_df = _union_with_kind(
        starts=job.starts.read(),
        saved=job.saved.read(),
        rejected=job.rejects.read(),
        commits=job.commits.read(),
    )
    return output_df.groupBy(*PARTITION).agg(
        F.when(F.bool_or(F.col("start_from") == "commit"), "commit")
        .otherwise("earliest")
        .alias("start_from"),
        F.max("start_offset").alias("start_offset"),
        F.count_if(F.col("kind") == "saved").alias("records_saved"),
        F.count_if(F.col("kind") == "rejected").alias("records_rejected"),
        F.max(F.coalesce("committed_offset", "start_offset")).alias("next_offset"),
    )


RESUME_FROM_COMMITS_SQL = f"""
WITH ranges AS (
    SELECT topic, partition_no, min(record_offset) AS earliest,
        max(record_offset) + 1 AS next_offset
    FROM input_records GROUP BY ALL
), positions AS (
    SELECT topic, partition_no,
        last(committed_offset ORDER BY commit_ts, committed_offset) AS latest
    FROM offset_commits WHERE group_id = 'my-group' GROUP BY ALL
), starts AS (
    SELECT topic, partition_no, next_offset,
        if(latest BETWEEN earliest AND next_offset, 'commit', 'earliest') AS start_from,
        if(start_from = 'commit', latest, earliest) AS start_offset
    FROM ranges LEFT JOIN positions USING (topic, partition_no)
)
SELECT topic, partition_no, start_from, start_offset,
    {sql.count_if(f"record_offset >= start_offset AND {sql.IS_COMPLETE}")} AS records_saved,
    {sql.count_if("record_offset >= start_offset")} - records_saved AS records_rejected, next_offset
FROM {sql.INPUT_RECORDS} JOIN starts USING (topic, partition_no)
GROUP BY topic, partition_no, start_from, start_offset, next_offset
"""


def replay_from_timestamp(
    spark: SparkSession, data_dir: str, replay_time: datetime = REPLAY_TIME
) -> DataFrame:
    """Seek each partition to a timestamp and replay the records from there through the staged job.

    Use this after an incident with a known start time. As on a broker, replay starts at the first
    offset at or after that time and covers all later offsets, even those with earlier timestamps
    (flagged ``before_start``). Rejected records have a null ``response``.
    """
    start_offsets_df = consumers.offsets_for_time(
        read_table(spark, data_dir, "input_records"), replay_time
    )
    job = run_job_on_tables(
        spark,
        data_dir,
        ["input_records"],
        SeekingJob,
        starts=start_offsets_df,
        group_id="replay",
    )
    replayed_df = _union_with_kind(
        responses=job.responses.read(), rejects=job.rejects.read()
    )
    is_before_start = F.col("record_ts") < clock.instant(replay_time)
    return broadcast_or_salted_join(
        replayed_df, job.starts.read(), PARTITION, ["record_offset"]
    ).select(
        *POSITION, "start_offset", is_before_start.alias("before_start"), "response"
    )


REPLAY_FROM_TIMESTAMP_SQL = f"""
SELECT {sql.POSITION},
    min(record_offset) FILTER (record_ts >= TIMESTAMP '2025-03-07 12:00:00')
        OVER (PARTITION BY topic, partition_no) AS start_offset,
    record_ts < TIMESTAMP '2025-03-07 12:00:00' AS before_start,
    if({sql.IS_COMPLETE}, {sql.VALUE}, NULL) AS response
FROM {sql.INPUT_RECORDS} QUALIFY record_offset >= start_offset
"""


def staged_job_commits(
    spark: SparkSession, data_dir: str, group_id: str = SOURCE_DEFAULTS["group.id"]
) -> DataFrame:
    """Run the staged job twice over the recorded fetch batches and return its committed offsets.

    After each batch, the consumer group commits an offset for every partition with records in that
    batch. ``offset_lag`` is the partition's end offset minus the committed offset. The second run
    has no new input and is a no-op.
    """
    folder = new_work_folder(spark, "staged-commits")
    for _ in range(2):
        source = build_fetch_replay_source(spark, data_dir, "input_records", folder)
        job = StagedJob(source, folder, group_id=group_id)
        job.run()
    end_offsets_df = (
        source.export.read()
        .groupBy(*PARTITION)
        .agg((F.max("record_offset") + 1).alias("end"))
    )
    lag = (F.col("end") - F.col("committed_offset")).alias("offset_lag")
    metric_cols = ("committed_offset", "records_saved", "records_rejected", lag)
    commits_df = job.commits.read().join(end_offsets_df, list(PARTITION))
    return commits_df.select("group_id", *PARTITION, "batch_no", *metric_cols)


STAGED_JOB_COMMITS_SQL = f"""
SELECT 'my-group' AS group_id, topic, partition_no, batch_no,
    max(record_offset) + 1 AS committed_offset, {sql.count_if(sql.IS_COMPLETE)} AS records_saved,
    count(*) - records_saved AS records_rejected,
    max(committed_offset) OVER (PARTITION BY topic, partition_no) - committed_offset AS offset_lag
FROM {sql.with_batch(sql.INPUT_RECORDS)} GROUP BY topic, partition_no, batch_no
"""


def named_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status and staged jobs and return the input and output row counts of each step.

    Both jobs replay the recorded fetch batches. A job's first step reads every delivered row and
    emits deduplicated valid records, so the difference is its redeliveries and rejects. The status
    job's last step emits no rows.
    """
    job_factories = {
        "test_records": partial(StatusJob, start_time=START_TIME),
        "input_records": StagedJob,
    }
    count_dfs = []
    for table, make_job in job_factories.items():
        folder = new_work_folder(spark, "step-counts")
        job = make_job(
            build_fetch_replay_source(spark, data_dir, table, folder), folder
        )
        step_counts = job.count_steps()
        job.run()
        count_dfs.append(step_counts.table.read())
    return reduce(DataFrame.union, count_dfs)


NAMED_STEP_COUNTS_SQL = f"""
WITH delivered AS (
    SELECT 'status-report' AS job_name, ['DataSource', 'API Call', 'Sink'] AS steps, batch_no,
        {sql.POSITION}, record_value IS NOT NULL AS is_usable
    FROM {sql.with_batch("test_records")}
    UNION ALL
    SELECT 'save-transform-call', ['kafka-input', 'save', 'transform', 'call'], batch_no,
        {sql.POSITION}, {sql.IS_COMPLETE}
    FROM {sql.with_batch("input_records")}
), batches AS (
    SELECT job_name, steps, batch_no, count(*) AS all_rows,
        count(DISTINCT ({sql.POSITION})) FILTER (is_usable) AS records
    FROM delivered GROUP BY job_name, steps, batch_no
)
SELECT job_name, step_name, batch_no, if(step_name = steps[1], all_rows, records) AS rows_in,
    if(step_name = 'Sink', 0, records) AS rows_out
FROM batches, unnest(steps) AS names(step_name)
"""


def merge_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the saved table, failing the first attempt, and summarize the table at each phase.

    In this drill, ``moment`` identifies the phase: ``before`` (no compaction yet), ``broken``
    (compaction failed after writing its files), ``merged`` (compaction succeeded) or ``restarted``
    (the job ran again). Only ``data_files`` should differ between phases.
    """
    folder = new_work_folder(spark, "staged-merged")
    job = StagedJob(
        build_batched_source(spark, data_dir, "input_records", folder), folder
    )
    job.run()
    merge = partial(
        small_files.merge_small_files, job.saved, committed=job.last_committed()
    )

    def inject_failure() -> None:
        raise InjectedFailure("the merge fails before it takes effect")

    summary_dfs = [_summarize_saved_table(job, "before")]
    with suppress(InjectedFailure):
        merge(before_switch=inject_failure)
    summary_dfs.append(_summarize_saved_table(job, "broken"))
    merge()
    summary_dfs.append(_summarize_saved_table(job, "merged"))
    job.run()
    summary_dfs.append(_summarize_saved_table(job, "restarted"))
    return reduce(DataFrame.union, summary_dfs)


def _summarize_saved_table(job: StagedJob, phase: str) -> DataFrame:
    saved_df = job.saved.read()
    summary_df = saved_df.groupBy(F.lit(phase).alias("moment"), *PARTITION).agg(
        F.count("*").alias("saved_rows"),
        F.count_distinct("record_offset").alias("distinct_offsets"),
        F.sum(F.length("key_text") + F.length("value_text")).alias("text_chars"),
        F.sum(header_count()).alias("header_entries"),
        F.lit(len(saved_df.inputFiles())).cast("bigint").alias("data_files"),
    )
    return materialized(summary_df, "saved-tally")


def stage_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stage's per-record log message to an audit table.

    Each record with a non-null key and value produces three rows, one per ``stage`` (save,
    transform and call), so there is no need to search the executor logs.
    """
    return run_job_on_tables(spark, data_dir, ["input_records"], StageAuditJob).result()


STAGE_AUDIT_LINES_SQL = f"""
SELECT {sql.POSITION}, unnest(['save', 'transform', 'call']) AS stage,
    unnest([
        'Saving to database: ' || {sql.envelope(sql.KEY)},
        'Transformation: ' || {sql.VALUE},
        'REST call: ' || {sql.VALUE}
    ]) || '.' AS message
FROM {sql.INPUT_RECORDS} WHERE {sql.IS_COMPLETE}
"""
