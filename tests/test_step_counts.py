"""Tests that per-step row counts need no extra reads and are unchanged by batch replay."""

from functools import partial

import pytest

from logweir.plans import staged
from logweir.streaming.drills import FailOnceSink
from logweir.streaming.staged_job import StagedJob, StageConfig
from logweir.streaming.status_job import StatusJob
from tests.building import (
    NO_RESTARTS,
    QUICK_RESTARTS,
    START,
    MicroBatchSource,
    LoggingClient,
    record,
    write_tables,
)
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql

# A batch with duplicates and null or empty fields, a fully filtered-out batch, and an empty batch.
BATCHES = (
    [record(1), record(1), record(2, None), record(3, key=None), record(4, b"", b"")],
    [record(4, b"", b""), record(5, None)],
    [],
)
STAGED_COUNTS = {
    "kafka-input": [(5, 2), (2, 0), (0, 0)],
    "save": [(2, 2), (0, 0), (0, 0)],
    "transform": [(2, 2), (0, 0), (0, 0)],
    "call": [(2, 2), (0, 0), (0, 0)],
}
STATUS_COUNTS = {
    "DataSource": [(5, 3), (2, 0), (0, 0)],
    "API Call": [(3, 3), (0, 0), (0, 0)],
    "Sink": [(3, 0), (0, 0), (0, 0)],
}


def assert_counts(job, expected, batches=len(BATCHES)):
    actual_rows = collect_sorted_rows(
        job.step_counts.table.read(), "step_name", "batch_no", "rows_in", "rows_out"
    )
    expected_rows = [
        (step, n, *counts[n])
        for step, counts in expected.items()
        for n in range(batches)
    ]
    assert sorted(actual_rows) == sorted(expected_rows)


@pytest.mark.parametrize(
    ("make_job", "outputs", "expected"),
    [
        (StagedJob, ["saved", "responses"], STAGED_COUNTS),
        (partial(StatusJob, start_time=START), ["lines"], STATUS_COUNTS),
        (StatusJob, ["lines"], STATUS_COUNTS),
    ],
)
def test_counts_rows_without_rereading_outputs(
    spark, tmp_path, folder, make_job, outputs, expected
):
    job = make_job(MicroBatchSource(spark, tmp_path / "feed", *BATCHES), folder)
    for table in (job.count_steps().table, *(getattr(job, name) for name in outputs)):
        table.read_batch = None
    job.run(restart_policy=NO_RESTARTS)
    assert_counts(job, expected)


@pytest.mark.parametrize("fails_in", ["also_save", "audit", "sinks"])
def test_replayed_batch_is_counted_once_and_not_resent(
    spark, tmp_path, folder, fails_in
):
    source = MicroBatchSource(spark, tmp_path / "feed", BATCHES[0])
    failing_sink = FailOnceSink(0, "before its counts")
    client_factory = partial(LoggingClient, tmp_path)
    if fails_in == "sinks":
        job = StatusJob(source, folder, sinks=[failing_sink], client=client_factory)
        expected = STATUS_COUNTS
    else:
        stages = StageConfig(
            client=client_factory, parallelism=2, **{fails_in: (failing_sink,)}
        )
        job = StagedJob(source, folder, stages)
        expected = STAGED_COUNTS
    job.count_steps()
    job.run(restart_policy=QUICK_RESTARTS)
    assert job.restarts == 1
    assert_counts(job, expected, batches=1)
    assert LoggingClient.offsets_sent(tmp_path) == (
        [1, 3, 4] if fails_in == "sinks" else [1, 4]
    )


def test_counts_record_with_null_partition(spark, tmp_path):
    records = [*BATCHES[0], record(6, partition=None)]
    data_dir = write_tables(tmp_path, input_records=records, test_records=records)
    expected = run_sql(staged.NAMED_STEP_COUNTS_SQL, data_dir)
    assert_results_equal(staged.named_step_counts(spark, data_dir), expected)
