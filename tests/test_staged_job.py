"""Tests for the staged job's saved records, endpoint requests and failure recovery."""

from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.batch import sending
from logweir.errors import JobFailedError, PoisonRecord, SettingsError
from logweir.operators.offsets import start_offset_filter
from logweir.reports.consumers import lag, resume_offsets
from logweir.schemas import COMMIT_SCHEMA, TABLE_SCHEMAS
from logweir.session import session_settings
from logweir.sinks.endpoint import Client, ResponseBatch, RetryPolicy
from logweir.streaming.drills import FailOnceSink
from logweir.streaming.staged_job import SeekingJob, StagedJob, StageConfig
from tests.building import (
    NO_RESTARTS,
    QUICK_RESTARTS,
    START,
    MicroBatchSource,
    LoggingClient,
    make_df,
    record,
)
from tests.comparing import get_query_plan, collect_sorted_rows


class CrashOnceClient(LoggingClient):
    """Client that fails its task once after sending requests, simulating executor loss."""

    def send(self, requests, attempt):
        responses = super().send(requests, attempt)
        crash_marker = Path(self.log_dir, "died")
        if not crash_marker.exists():
            crash_marker.touch()
            raise ConnectionResetError
        return responses


def read_offsets(table):
    return [offset for (offset,) in collect_sorted_rows(table.read(), "record_offset")]


def test_saves_original_value_and_sends_transformed_value(spark, tmp_path, folder):
    records = [
        record(1, b"a", headers=[("hop", b"1")]),
        record(2, key=None),
        record(3, None),
    ]
    saved_values, audit_lines = [], []
    stages = StageConfig(
        also_save=(
            lambda envelopes, _: saved_values.extend(
                collect_sorted_rows(envelopes, "value_text")
            ),
        ),
        transform=F.upper,
        audit=(
            lambda lines_df, _: audit_lines.extend(
                collect_sorted_rows(lines_df, "line")
            ),
        ),
    )
    job = StagedJob(MicroBatchSource(spark, tmp_path / "feed", records), folder, stages)
    job.run(restart_policy=NO_RESTARTS)

    hop_header = {"header_key": "hop", "header_value": b"1"}
    assert collect_sorted_rows(job.saved.read()) == [
        ("t", 0, 1, START, "k", "a", [hop_header])
    ]
    assert collect_sorted_rows(job.responses.read(), "body", "response") == [("A", "A")]
    assert collect_sorted_rows(job.rejects.read(), "reasons") == [
        ("null_key",),
        ("null_value",),
    ]
    assert saved_values == [("a",)]
    assert [line[:18] for (line,) in audit_lines] == [
        "REST call: A.",
        "Saving to database",
        "Transformation: a.",
    ]


def test_saves_before_sending_and_skips_completed_stages_on_restart(
    spark, tmp_path, folder
):
    source = MicroBatchSource(
        spark, tmp_path / "feed", [record(1)], [record(1), record(2)]
    )
    stages = StageConfig(
        also_save=(FailOnceSink(1, "before its calls"),),
        client=partial(LoggingClient, tmp_path),
        audit=(FailOnceSink(1, "after its calls"),),
    )
    job = StagedJob(source, folder, stages)
    with pytest.raises(JobFailedError):
        job.run(restart_policy=NO_RESTARTS)
    assert (read_offsets(job.saved), LoggingClient.offsets_sent(tmp_path)) == (
        [1, 2],
        [1],
    )

    job.run(restart_policy=QUICK_RESTARTS)
    assert read_offsets(job.saved) == read_offsets(job.responses) == [1, 2]
    assert LoggingClient.offsets_sent(tmp_path) == [1, 2]


def test_task_failure_resends_requests_without_duplicating_rows(
    spark, tmp_path, folder
):
    stages = StageConfig(client=partial(CrashOnceClient, tmp_path), parallelism=1)
    job = StagedJob(
        MicroBatchSource(spark, tmp_path / "feed", [record(1), record(2)]),
        folder,
        stages,
    )
    job.run(restart_policy=QUICK_RESTARTS)
    assert LoggingClient.offsets_sent(tmp_path) == [1, 1, 2, 2]
    assert read_offsets(job.saved) == read_offsets(job.responses) == [1, 2]


def test_client_count_matches_parallelism(spark, tmp_path, folder):
    source = MicroBatchSource(spark, tmp_path / "feed", map(record, range(300)))
    stages = StageConfig(client=partial(LoggingClient, tmp_path), parallelism=16)
    StagedJob(source, folder, stages).run(restart_policy=NO_RESTARTS)
    assert LoggingClient.clients(tmp_path) == 16


@pytest.mark.parametrize("parallelism", [0, 25])
def test_rejects_out_of_range_parallelism(parallelism):
    with pytest.raises(SettingsError, match="from 1 to 24"):
        StageConfig(parallelism=parallelism)


def test_strict_mode_fails_on_poison_record_and_keeps_earlier_batches(
    spark, tmp_path, folder
):
    source = MicroBatchSource(
        spark, tmp_path / "feed", [record(1, b"", b"")], [record(2, None)], [record(3)]
    )
    job = StagedJob(source, folder, StageConfig(strict=True))
    with pytest.raises(JobFailedError) as exc_info:
        job.run(restart_policy=QUICK_RESTARTS)
    assert repr(exc_info.value.__cause__) == repr(PoisonRecord("null_value at t/0/2"))
    assert (exc_info.value.restarts, read_offsets(job.saved)) == (3, [1])


def test_resumed_group_sends_only_remaining_records_and_commits_end_offset(
    spark, tmp_path, folder
):
    source = MicroBatchSource(
        spark, tmp_path / "feed", [record(1), record(2), record(5), record(6, None)]
    )
    commits = make_df(spark, [("group", "t", 0, 2, START)], COMMIT_SCHEMA)
    stages = StageConfig(client=partial(LoggingClient, tmp_path))
    start_offsets = resume_offsets(source.read(), commits, "group")
    for _ in range(2):
        job = SeekingJob(source, folder, start_offsets, "group", stages)
        job.run(restart_policy=NO_RESTARTS)
    assert LoggingClient.offsets_sent(tmp_path) == read_offsets(job.responses) == [2, 5]
    all_commits = commits.union(job.commits.read().select(commits.columns))
    next_start_offsets = resume_offsets(source.read(), all_commits, "group")
    assert collect_sorted_rows(next_start_offsets) == [("t", 0, "commit", 7)]


def test_start_offset_filter_is_pushed_down_and_keeps_unlisted_partitions(
    spark, tmp_path
):
    topic_partitions = [
        (topic, partition) for topic in "tu" for partition in range(-1, 5)
    ]
    records = [
        record(n, topic=topic, partition=partition)
        for topic, partition in topic_partitions
        for n in (1, 2)
    ]
    start_offsets = {("t", 0): 2, ("t", 1): 3, ("t", 3): 1, ("u", 2): 2}
    filtered_df = (
        MicroBatchSource(spark, tmp_path / "feed", records)
        .read()
        .filter(start_offset_filter(start_offsets))
    )
    assert collect_sorted_rows(filtered_df) == sorted(
        row for row in records if row[2] >= start_offsets.get(row[:2], 0)
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        assert "GreaterThanOrEqual(record_offset,3)" in get_query_plan(
            filtered_df.select("*")
        )


def test_staged_job_commits_determine_lag_and_resume_offsets(spark, tmp_path, folder):
    source = MicroBatchSource(
        spark, tmp_path / "feed", [record(1), record(4, None)], [record(5), record(6)]
    )
    job = StagedJob(
        source,
        folder,
        StageConfig(audit=(FailOnceSink(1, "before its commit"),)),
        group_id="group",
    )
    with pytest.raises(JobFailedError):
        job.run(restart_policy=NO_RESTARTS)

    commits = spark.read.schema(COMMIT_SCHEMA).parquet(job.commits.path)
    partitions = make_df(
        spark, [("t", 0, 0, "broker")], TABLE_SCHEMAS["topic_partitions"]
    )
    lag_df = lag(commits, source.read(), partitions)
    assert collect_sorted_rows(lag_df) == [("group", "t", 0, 5, 7, 2, 2, "behind")]
    assert collect_sorted_rows(resume_offsets(source.read(), commits, "group")) == [
        ("t", 0, "commit", 5)
    ]


class StatusEchoClient(Client):
    """Client that returns each request's body as its HTTP status code."""

    def send(self, requests, attempt):
        return ResponseBatch(requests["body"].cast(pa.int32()), requests["body"])


def test_retryable_undelivered_records_can_be_redriven(spark, tmp_path, folder):
    source = MicroBatchSource(
        spark, tmp_path / "feed", [record(n, b"%d" % n) for n in (200, 400, 503)]
    )
    job = StagedJob(
        source, folder, StageConfig(client=StatusEchoClient, retry=RetryPolicy(1, 0.0))
    )
    job.run(restart_policy=NO_RESTARTS)
    assert collect_sorted_rows(job.undelivered(), "record_offset", "calls") == [
        (400, 1),
        (503, 2),
    ]

    call_log = spark.read.schema(TABLE_SCHEMAS["rest_calls"]).parquet(
        job.responses.path
    )
    unsent = sending.get_unsent_requests(
        sending.build_requests(source.read()), call_log
    )
    assert collect_sorted_rows(unsent, "record_offset", "reason") == [(503, "gave_up")]
