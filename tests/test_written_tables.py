"""Tests for jobs' side-output tables and how reruns affect them."""

import os
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logweir.batch import rebuilds, sending
from logweir.plans.staged import merge_small_files
from logweir.schemas import POSITION, TABLE_SCHEMAS
from logweir.sinks.endpoint import RetryPolicy, ScriptedClient
from logweir.sources.exports import Export, read_table
from logweir.streaming.in_order import LateRecordsJob
from logweir.streaming.landing import ArchiveJob, EnvelopeJob, PayloadJob, QuarantineJob
from tests.building import (
    NO_RESTARTS,
    START,
    MicroBatchSource,
    LoggingClient,
    timestamp_at,
    call,
    make_df,
    record,
)
from tests.comparing import assert_results_equal, collect_sorted_rows


def run_job_to_completion(job_class, source, job_dir):
    job = job_class(source, job_dir)
    job.run(restart_policy=NO_RESTARTS)
    return job


def test_archive_round_trips_raw_records_as_table_and_stream(spark, odd_dir, folder):
    source = Export.of_table(spark, odd_dir, "input_records")
    archive = run_job_to_completion(ArchiveJob, source, folder).as_source()
    assert_results_equal(archive.read(), source.read().distinct())
    assert "record_day=2025-03-03" in os.listdir(f"{archive.path}/topic=input-topic")
    decoded_df = run_job_to_completion(
        EnvelopeJob, archive, f"{folder}-reader"
    ).table.read()
    assert collect_sorted_rows(decoded_df, *POSITION) == collect_sorted_rows(
        archive.read(), *POSITION
    )


def test_each_record_is_either_clean_or_quarantined(spark, odd_dir, folder):
    source = Export.of_table(spark, odd_dir, "input_records")
    job = run_job_to_completion(QuarantineJob, source, folder)
    positions = collect_sorted_rows(job.clean.read(), *POSITION) + collect_sorted_rows(
        job.quarantine.read(), *POSITION
    )
    assert sorted(positions) == collect_sorted_rows(source.read().distinct(), *POSITION)


def test_each_record_is_either_late_or_on_time_and_unchanged(
    spark, odd_dir, folder, as_at_scale
):
    source = Export.of_table(spark, odd_dir, "input_records")
    job = run_job_to_completion(LateRecordsJob, source, folder)
    late_df = job.late.read().drop("high_ts", "late_by_us")
    assert_results_equal(job.on_time.read().union(late_df), source.read().distinct())


def test_preserves_malformed_payload_text(spark, tmp_path, folder):
    source = MicroBatchSource(
        spark, tmp_path / "feed", [record(1, b'{"id":1}'), record(2, b'{"id":')]
    )
    table = run_job_to_completion(PayloadJob, source, folder).table
    assert collect_sorted_rows(table.read(), "payload_id", "malformed_text") == [
        (None, '{"id":'),
        (1, None),
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_backfill_rerun_overwrites_status_lines(spark, folder):
    rebuilds.backfill_status_lines(
        make_df(spark, [record(1), record(2)]), folder, START
    )
    backfilled_df = rebuilds.backfill_status_lines(
        make_df(spark, [record(2)]), folder, START
    )
    assert collect_sorted_rows(backfilled_df, "record_offset", "record_count") == [
        (2, 1)
    ]


def test_compaction_preserves_record_contents_and_is_idempotent(spark, odd_dir, folder):
    records = read_table(spark, odd_dir, "input_records")
    compacted_df = rebuilds.compact(records, folder).drop("superseded")
    assert_results_equal(
        compacted_df, records.distinct().join(compacted_df, list(POSITION), "semi")
    )
    expected_df = compacted_df.withColumn("superseded", F.lit(0).cast("bigint"))
    assert_results_equal(rebuilds.compact(compacted_df, folder), expected_df)


def test_merge_sets_saved_at_only_on_upserted_rows(spark, folder):
    records = make_df(spark, map(record, (1, 2, 3)))
    contents = [("old", None), ("v", START), ("?", START)]
    rows = [("t", 0, offset, "k", *content) for offset, content in enumerate(contents)]
    stored_df = make_df(spark, rows, TABLE_SCHEMAS["stored_records"])
    merged_df = rebuilds.merge_into_store(
        records, stored_df, folder, timestamp_at(days=1)
    )
    assert collect_sorted_rows(
        merged_df, "record_offset", "merge_action", "saved_at"
    ) == [
        (0, "kept", None),
        (1, "unchanged", START),
        (2, "updated", timestamp_at(days=1)),
        (3, "inserted", timestamp_at(days=1)),
    ]
    rerun_df = rebuilds.merge_into_store(
        records, merged_df.drop("merge_action"), folder, timestamp_at(days=2)
    )
    assert_results_equal(rerun_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_quarantines_truncated_save_line(spark, folder):
    line = "Saving to database: KafkaInput{headers=[], key='k', value='v', partition=1, offset=2}."
    rows = [(1, 1, line), (1, 2, line[:-1]), (1, 3, "REST call: v.")]
    stdout_df = make_df(spark, rows, TABLE_SCHEMAS["stdout_lines"])
    recovered_df = rebuilds.recover_saved_lines(stdout_df, folder)
    assert collect_sorted_rows(recovered_df) == [(1, 2, "k", "v", 1, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/quarantine"), "line_no"
    ) == [(2,)]


def test_redrive_rerun_sends_no_requests(spark, tmp_path, folder):
    requests = sending.build_requests(make_df(spark, map(record, (1, 2, 3, 4, 4))))
    call_log = [
        call(1, offset=1),
        call(2, offset=2, status=400),
        call(3, offset=3, status=None),
    ]
    unsent = sending.get_unsent_requests(
        requests, make_df(spark, call_log, TABLE_SCHEMAS["rest_calls"])
    )
    for _ in range(2):
        outcomes = sending.send_new_requests(
            unsent, folder, partial(LoggingClient, tmp_path)
        )
    assert collect_sorted_rows(outcomes, "record_offset", "reason") == [
        (3, "gave_up"),
        (4, "never_called"),
    ]
    assert LoggingClient.offsets_sent(tmp_path) == [3, 4]


def test_writes_undelivered_records_to_dead_letter_table(spark, folder):
    retry = RetryPolicy(first_delay_seconds=0.0)
    requests = sending.build_requests(make_df(spark, [record(1), record(2)]))
    call_log = make_df(
        spark, [call(1, offset=2, status=413)], TABLE_SCHEMAS["rest_calls"]
    )
    sending.send_new_requests(
        sending.with_logged_statuses(requests, call_log, retry), folder, ScriptedClient
    )
    undelivered_df = spark.read.parquet(f"{folder}/undelivered")
    assert collect_sorted_rows(
        undelivered_df, "record_offset", "http_status", "body"
    ) == [(2, 413, "v")]


class FailAfterFirstPartitionClient(LoggingClient):
    """Client that starts failing once any client has finished sending its partition."""

    def send(self, requests, attempt):
        if LoggingClient.offsets_sent(self.log_dir):
            raise ConnectionResetError
        return super().send(requests, attempt)


def test_failed_redrive_preserves_completed_partitions(
    spark, tmp_path, folder, monkeypatch
):
    requests_per_core = 10 / spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sending, "PART_REQUESTS_PER_CORE", requests_per_core)
    requests = sending.build_requests(make_df(spark, map(record, range(30))))
    with pytest.raises(PySparkException):
        sending.send_new_requests(
            requests, folder, partial(FailAfterFirstPartitionClient, tmp_path)
        )
    assert 0 < len(LoggingClient.offsets_sent(tmp_path)) < 30

    assert (
        sending.send_new_requests(
            requests, folder, partial(LoggingClient, tmp_path)
        ).count()
        == 30
    )
    assert LoggingClient.offsets_sent(tmp_path) == list(range(30))


def test_merging_small_files_changes_only_file_count(spark, odd, odd_dir):
    saved_rows = [row for row in set(odd["input_records"]) if None not in row[5:7]]
    expected = []
    for partition in sorted({row[:2] for row in saved_rows}):
        partition_rows = [row for row in saved_rows if row[:2] == partition]
        char_count = sum(
            len(raw.decode(errors="replace"))
            for row in partition_rows
            for raw in row[5:7]
        )
        header_count = sum(len(row.headers or ()) for row in partition_rows)
        expected.append(
            (
                *partition,
                len(partition_rows),
                len(partition_rows),
                char_count,
                header_count,
            )
        )

    actual = collect_sorted_rows(merge_small_files(spark, odd_dir))
    file_counts = {row[0]: row[-1] for row in actual}
    assert (
        file_counts["before"]
        == file_counts["broken"]
        > file_counts["merged"]
        == file_counts["restarted"]
        == 1
    )
    assert [row[1:-1] for row in actual] == 4 * expected
