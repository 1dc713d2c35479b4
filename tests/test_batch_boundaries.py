"""Test that micro-batch processing with a replayed batch matches the single-batch result."""

from datetime import timedelta

import pytest

from logweir.plans import calls, running
from logweir.plans.catalog import QUERIES
from logweir.schemas import TABLE_SCHEMAS
from logweir.sources.exports import Export
from logweir.sources.stepped import Stepped
from logweir.streaming.deadlines import DeadlineJob
from logweir.streaming.drills import FailOnceSink
from logweir.streaming.in_order import MessageDeduplicationJob
from logweir.streaming.job import Job
from logweir.streaming.keyed import LatestValueJob, SessionJob
from logweir.streaming.watermarks import ClosedWindowsJob
from tests.building import (
    NO_RESTARTS,
    QUICK_RESTARTS,
    START,
    MicroBatchSource,
    timestamp_at,
    make_df,
    record,
    write_tables,
)
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql

STATEFUL_QUERIES = [
    "archive_topic",
    "call_deadline_match",
    "drop_producer_retries",
    "endpoint_health_hourly",
    "key_sessions",
    "late_records",
    "payload_totals_hourly",
    "reject_rate_sliding",
    "resume_from_commits",
    "running_count_by_partition",
    "store_upsert_by_key",
    "throughput_per_minute",
    "watermark_by_partition",
]


@pytest.fixture
def in_pieces(odd, tmp_path, monkeypatch):
    """Patch the named queries to stream each edge-case table in three micro-batches."""

    class SplitTableSource(MicroBatchSource):
        @classmethod
        def of_table(cls, spark, data_dir, name):
            identity = Export.of_table(spark, data_dir, name).identity
            batches = (odd[name][start::3] for start in range(3))
            schema = TABLE_SCHEMAS[name]
            return cls(
                spark, tmp_path / name, *batches, schema=schema, identity=identity
            )

        def in_offset_order(self, folder, min_steps=3):
            return Stepped(Export(self.spark, self.path), folder, min_steps)

    monkeypatch.setattr(running, "Stepped", SplitTableSource.in_offset_order)
    for module in (running, calls):
        monkeypatch.setattr(module, "Export", SplitTableSource)


@pytest.fixture
def fuse(monkeypatch):
    """Inject one failure after a job's second batch is written but before it is committed."""
    failing_sink = FailOnceSink(1, "before its commit")
    original_handle = Job.handle

    def handle_and_fail(job, batch_df, batch_id):
        original_handle(job, batch_df, batch_id)
        failing_sink(batch_df, batch_id)

    monkeypatch.setattr(Job, "handle", handle_and_fail)
    monkeypatch.setattr(Job, "restart_policy", QUICK_RESTARTS)
    return failing_sink


@pytest.mark.parametrize("name", STATEFUL_QUERIES)
def test_micro_batching_and_replay_preserve_results(
    spark, odd_dir, in_pieces, fuse, name
):
    assert_results_equal(
        QUERIES[name].run(spark, odd_dir), run_sql(QUERIES[name].sql, odd_dir)
    )
    assert fuse.blown


def test_late_record_merges_two_sessions(spark, tmp_path, folder, as_at_scale):
    source = MicroBatchSource(
        spark, tmp_path / "feed", [record(1), record(2, ts=timestamp_at(minutes=60))]
    )
    job = SessionJob(source, folder)
    job.run(restart_policy=NO_RESTARTS)
    assert job.table.read().count() == 2
    source.add([record(3, ts=timestamp_at(minutes=30))])
    job.run(restart_policy=NO_RESTARTS)
    assert collect_sorted_rows(job.table.read()) == [
        ("k", START, timestamp_at(minutes=60), 3, 3)
    ]


def test_older_record_does_not_overwrite_tombstone(
    spark, tmp_path, folder, as_at_scale
):
    tombstone_batch = [record(5, None, ts=timestamp_at(hours=2))]
    older_batch = [record(1, ts=timestamp_at(hours=1)), record(2, b"", key=b"other")]
    job = LatestValueJob(
        MicroBatchSource(spark, tmp_path / "feed", tombstone_batch, older_batch), folder
    )
    job.run(restart_policy=NO_RESTARTS)
    assert collect_sorted_rows(job.result()) == [("other", "", START, "log")]


def test_window_is_emitted_once_after_watermark_passes(spark, tmp_path, folder):
    event_seconds = [[10, 70], [20, 100], [200], [30, 215]]
    batches = (
        [record(second, ts=timestamp_at(seconds=second)) for second in batch]
        for batch in event_seconds
    )
    job = ClosedWindowsJob(
        MicroBatchSource(spark, tmp_path / "feed", *batches), folder, delay_seconds=30
    )
    job.run(restart_policy=NO_RESTARTS)
    totals_df = job.result().drop("closed_after")
    assert collect_sorted_rows(totals_df) == [
        ("t", START, 2, 2),
        ("t", timestamp_at(minutes=1), 2, 2),
    ]


def test_closed_window_drops_late_records_from_next_batch(spark, tmp_path):
    base_ts = timestamp_at(days=-30_000)
    seconds_by_offset = {1: 59, 2: 60, 3: 0, 4: 119, 5: 120}
    records = [
        record(n, ts=base_ts + timedelta(seconds=second))
        for n, second in seconds_by_offset.items()
    ]
    batch_starts = [("t", 0, 2, 3), ("t", 0, 5, 5)]
    data_dir = write_tables(
        tmp_path, input_records=records * 2, batch_starts=batch_starts
    )
    assert collect_sorted_rows(
        QUERIES["closed_window_counts"].run(spark, data_dir)
    ) == [
        ("t", base_ts, 1, 1, 0),
        ("t", base_ts + timedelta(minutes=1), 2, 2, 5),
    ]


def test_deduplicates_old_messages_without_reading_history(spark, tmp_path, folder):
    def make_message(offset, message_id):
        return record(offset, headers=[("message-id", b"%d" % message_id)])

    batches = ([make_message(2 * n, n), make_message(2 * n + 1, 0)] for n in range(20))
    job = MessageDeduplicationJob(
        MicroBatchSource(spark, tmp_path / "feed", *batches, identity=()), folder
    )
    job.sql_settings |= {"spark.sql.shuffle.partitions": "1"}
    job.passed.read = None
    job.run(restart_policy=NO_RESTARTS)
    batch_metrics = [
        (p.numInputRows, p.stateOperators[0].numRowsUpdated)
        for p in job.query.recentProgress
    ]
    assert len(batch_metrics) == 20 and len(set(batch_metrics[1:])) == 1
    output_offsets = collect_sorted_rows(
        spark.read.parquet(job.passed.path), "record_offset"
    )
    assert output_offsets == [(2 * n,) for n in range(20)]


def test_deadline_matching_reads_only_overlapping_batches(spark, folder):
    job = DeadlineJob(Export(spark, "records"), Export(spark, "calls"), folder)
    original_read = job.events.read_at_least
    batches_read = []
    job.events.read_at_least = lambda batch_ids: batches_read.append(
        sorted(batch_ids)
    ) or original_read(batch_ids)

    def process_batch(batch_id, record_offsets, call_offsets):
        events = [("t", 0, offset, START, None, None) for offset in record_offsets]
        events += [("t", 0, offset, None, START, offset) for offset in call_offsets]
        job.process(
            make_df(spark, events, job.events.schema.toDDL()).coalesce(1), batch_id
        )

    for n in range(20):
        process_batch(n, record_offsets=[2 * n, 2 * n + 1], call_offsets=[2 * n - 1])
    process_batch(20, record_offsets=[], call_offsets=[4])
    assert batches_read == [[], *([n] for n in range(19)), [2]]
    on_time_offsets = collect_sorted_rows(
        job.result().filter("on_time"), "record_offset"
    )
    assert on_time_offsets == sorted([(4,), *zip(range(1, 39, 2))])
