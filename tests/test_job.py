"""Test behavior shared by all streaming jobs: checkpointing, restarts and deduplication."""

import queue
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from logweir.errors import JobFailedError, OutOfOrderError, SettingsError
from logweir.schemas import POSITION
from logweir.sinks.fanout import discard
from logweir.sources.base import UnionSource
from logweir.sources.exports import Export
from logweir.sources.stepped import Stepped
from logweir.streaming import deliveries
from logweir.streaming.fanout_job import FanOutJob
from logweir.streaming.job import Job, RestartPolicy
from logweir.streaming.staged_job import StagedJob, StageConfig
from logweir.streaming.status_job import StatusJob
from tests.building import (
    NO_RESTARTS,
    QUICK_RESTARTS,
    MicroBatchSource,
    make_df,
    record,
)
from tests.comparing import collect_sorted_rows


class OffsetRecordingJob(Job):
    """Test job that fails its first ``failures`` attempts, then records each batch's offsets."""

    name = "offsets"

    def __init__(self, source, folder, failures=0):
        super().__init__(source, folder)
        self.failures = failures
        self.batches = queue.Queue()

    def process(self, batch_df, batch_id):
        if self.failures:
            self.failures -= 1
            raise ZeroDivisionError("planted")
        self.batches.put(
            (batch_id, sorted(row.record_offset for row in batch_df.collect()))
        )

    def seen(self):
        return list(self.batches.queue)


def create_feed(spark, path, *batches):
    return MicroBatchSource(
        spark, path, *([record(offset) for offset in batch] for batch in batches)
    )


def test_deduplicates_within_and_across_batches_and_runs(spark, tmp_path, folder):
    source = create_feed(spark, tmp_path / "feed", [63, 63, 64, -1], [62, 63, 2**40])
    job = OffsetRecordingJob(source, folder)
    job.run(restart_policy=NO_RESTARTS)
    assert job.seen() == [(0, [-1, 63, 64]), (1, [62, 2**40])]

    source.add([record(2**40), record(-1), record(-1, partition=1)])
    resumed_job = OffsetRecordingJob(source, folder)
    resumed_job.run(restart_policy=NO_RESTARTS)
    assert resumed_job.seen() == [(2, [-1])]


def test_deduplicates_record_redelivered_many_batches_later(spark, tmp_path, folder):
    redelivered_record = record(7, partition=1)
    intervening_batches = [[record(offset)] for offset in range(1, 5)]
    batches = [
        [redelivered_record],
        *intervening_batches,
        [record(3), record(5)],
        [redelivered_record, record(6)],
    ]
    job = OffsetRecordingJob(
        MicroBatchSource(spark, tmp_path / "feed", *batches), folder
    )
    job.run(restart_policy=NO_RESTARTS)
    assert [offsets for _, offsets in job.seen()] == [[7], [1], [2], [3], [4], [5], [6]]


def test_does_not_deduplicate_across_sources(spark, tmp_path, folder):
    union_source = UnionSource(
        *(create_feed(spark, tmp_path / name, [1, 1]) for name in ("a", "b"))
    )
    job = OffsetRecordingJob(union_source, folder)
    job.run(restart_policy=NO_RESTARTS)
    assert job.seen() == [(0, [1, 1])]


def test_ordered_job_tolerates_redelivery_but_rejects_out_of_order_record(
    spark, tmp_path, folder
):
    job = OffsetRecordingJob(
        create_feed(spark, tmp_path / "feed", [1, 5], [1, 6], [3]), folder
    )
    job.needs_offset_order = True
    with pytest.raises(JobFailedError) as exc_info:
        job.run(restart_policy=NO_RESTARTS)
    assert isinstance(exc_info.value.__cause__, OutOfOrderError)
    assert job.seen() == [(0, [1, 5]), (1, [6])]


@pytest.mark.parametrize(
    ("make_job", "identity"),
    [
        (partial(FanOutJob, sinks=[discard] * 3), POSITION),
        (StatusJob, POSITION),
        (StatusJob, ()),
        (StagedJob, ()),
    ],
)
def test_source_is_read_once_for_all_outputs(
    spark, tmp_path, folder, make_job, identity
):
    job = make_job(
        MicroBatchSource(
            spark, tmp_path / "feed", map(record, range(5)), identity=identity
        ),
        folder,
    )
    job.run(restart_policy=NO_RESTARTS)
    assert job.query.lastProgress.numInputRows == 5


def test_failed_batch_is_replayed_in_full(spark, tmp_path, folder):
    job = OffsetRecordingJob(
        create_feed(spark, tmp_path / "feed", [1, 2]), folder, failures=3
    )
    job.run(restart_policy=QUICK_RESTARTS)
    assert (job.restarts, job.seen()) == (3, [(0, [1, 2])])


def test_job_waits_between_restarts_then_fails_with_cause(spark, tmp_path, folder):
    job = OffsetRecordingJob(
        create_feed(spark, tmp_path / "feed", [1]), folder, failures=4
    )
    restart_delays = []
    job.pause = restart_delays.append
    with pytest.raises(
        JobFailedError, match="'offsets' failed after 3 restart"
    ) as exc_info:
        job.run(restart_policy=RestartPolicy())
    assert isinstance(exc_info.value.__cause__, ZeroDivisionError)
    assert restart_delays == [30.0] * 3
    assert spark.streams.active == []


def test_rejects_folder_with_tables_but_no_matching_checkpoint(spark, tmp_path, folder):
    class OtherJob(OffsetRecordingJob):
        name = "other"

    source = create_feed(spark, tmp_path / "feed", [1])
    OffsetRecordingJob(source, folder).run(restart_policy=NO_RESTARTS)
    with pytest.raises(SettingsError, match="no checkpoint of this job"):
        OtherJob(source, folder).run(restart_policy=NO_RESTARTS)


def test_stop_cancels_pending_restart(spark, tmp_path, folder):
    job = OffsetRecordingJob(
        create_feed(spark, tmp_path / "feed", [1]), folder, failures=1
    )
    prepared_streams = []
    job.prepare = lambda stream_df: prepared_streams.append(stream_df) or stream_df
    job.pause = lambda seconds: job.stop()
    job.run()
    assert (len(prepared_streams), job.seen()) == (1, [])


def test_follow_mode_processes_new_input_until_stopped(spark, tmp_path, folder):
    source = create_feed(spark, tmp_path / "feed", [1])
    job = OffsetRecordingJob(source, folder)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, follow_every=0.1, restart_policy=NO_RESTARTS)
        try:
            assert job.batches.get(timeout=120) == (0, [1])
            source.add([record(1), record(2)])
            assert job.batches.get(timeout=120) == (1, [2])
        finally:
            job.stop()
        future.result(timeout=120)
    assert spark.streams.active == []


def test_follow_mode_uses_single_query_for_large_unordered_export(
    spark, tmp_path, folder
):
    class OrderedJob(OffsetRecordingJob):
        needs_offset_order = True

    source = create_feed(spark, tmp_path / "feed", [4, 3], [2, 1])
    batch_bytes = sum(file.size for file in source.files()) // 2 + 1
    job = OrderedJob(Export(spark, source.path, batch_bytes=batch_bytes), folder)
    assert not Path(folder).exists()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, follow_every=0.1, restart_policy=NO_RESTARTS)
        try:
            assert [job.batches.get(timeout=120) for _ in range(2)] == [
                (0, [1, 2]),
                (1, [3, 4]),
            ]
            source.add([record(5), record(1)])
            assert job.batches.get(timeout=120) == (2, [5])
            run_id = job.query.runId
            source.add([record(6)])
            assert (job.batches.get(timeout=120)[1], job.query.runId) == ([6], run_id)
        finally:
            job.stop()
        future.result(timeout=120)
    assert len(list(Path(folder, "input", "released").iterdir())) <= 2


def test_shuffles_only_duplicates_when_batch_is_evenly_partitioned(
    spark, folder, monkeypatch
):
    offsets = [*range(0, 640, 5), 5, 70, *[600] * 4]
    batch_df = make_df(spark, map(record, offsets)).repartition(
        spark.sparkContext.defaultParallelism
    )
    shuffled_offsets = []
    original_distinct = type(batch_df).distinct

    def distinct_spy(df):
        shuffled_offsets.extend(
            offset for (offset,) in collect_sorted_rows(df, "record_offset")
        )
        return original_distinct(df)

    monkeypatch.setattr(type(batch_df), "distinct", distinct_spy)
    with deliveries.first_deliveries(batch_df, 0, Export(spark, "unused"), folder) as (
        deduplicated_df,
        count,
    ):
        assert count == len(set(offsets))
        assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
            make_df(spark, map(record, set(offsets)))
        )
    assert {offset for offset in shuffled_offsets if offset // 64 != 600 // 64} == {
        5,
        70,
    }


def test_spark_job_description_includes_job_name_and_step(spark, tmp_path, folder):
    descriptions = []

    def capture_description(batch_df, batch_id):
        descriptions.append(
            spark.sparkContext.getLocalProperty("spark.job.description")
        )

    stage_config = StageConfig(
        also_save=(capture_description,), audit=(capture_description,)
    )
    StagedJob(create_feed(spark, tmp_path / "feed", [1]), folder, stage_config).run()
    assert descriptions == [
        f"save-transform-call: {step}, batch 0" for step in ("save", "bookkeeping")
    ]


def test_externally_stopped_query_does_not_lose_pending_steps(spark, tmp_path, folder):
    export = Export(spark, create_feed(spark, tmp_path / "feed", [1, 2, 3]).path)
    job = OffsetRecordingJob(Stepped(export, f"{folder}/input", min_steps=3), folder)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, restart_policy=NO_RESTARTS)
        first_batch = job.batches.get(timeout=120)
        job.query.stop()
        future.exception(timeout=120)
    job.run(restart_policy=NO_RESTARTS)
    assert dict([first_batch, *job.seen()]) == {0: [1], 1: [2], 2: [3]}
