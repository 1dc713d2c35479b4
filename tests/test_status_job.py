"""Tests comparing the status job with a record-by-record reference implementation."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import pairwise
from math import fmod

import pytest

from logweir.errors import SettingsError
from logweir.functions import lines
from logweir.plans.status import (
    endpoint_load_test,
    status_report_job,
    wall_clock_throughput_run,
)
from logweir.reports.stdout import parse_status_lines
from logweir.schemas import POSITION
from logweir.sinks.tables import BatchTable
from logweir.sources.exports import Export
from logweir.sources.stepped import Stepped
from logweir.streaming.drills import FailOnceSink
from logweir.streaming.metrics import LaneMetrics
from logweir.streaming.status_job import StatusJob
from tests.building import (
    NO_RESTARTS,
    QUICK_RESTARTS,
    START,
    MicroBatchSource,
    LoggingClient,
    timestamp_at,
    make_df,
    record,
    write_tables,
)
from tests.comparing import collect_sorted_rows


def check_lines(lines_df, input_records):
    """Assert each non-tombstone record has the expected line and lane counts follow offset order."""
    timestamps = {
        row[:3]: row.record_ts for row in input_records if row.record_value is not None
    }
    rows = collect_sorted_rows(
        lines_df, *POSITION, "lane", "record_count", "end_time", "time_taken", "message"
    )
    assert [row[:3] for row in rows] == sorted(timestamps)
    for *position, lane, count, end_time, time_taken, message in rows:
        record_ts = timestamps[tuple(position)]
        delta_seconds = (START - record_ts) // timedelta(seconds=1)
        parts = (
            int(fmod(delta_seconds / unit, modulus))
            for unit, modulus in ((3600, 24), (60, 60), (1, 60))
        )
        assert lane == position[1] % 2
        assert end_time == record_ts.strftime("%Y-%m-%dT%H:%M:%S.%f")
        assert time_taken == "{} hours, {} minutes, {} seconds.".format(*parts)
        assert message == (
            f"Count : {count} StartTime : 2025-03-03T00:00:00.000000, "
            f"EndTime: {end_time} TimeTaken :{time_taken}"
        )
    for lane, size in Counter(row[3] for row in rows).items():
        assert sorted(row[4] for row in rows if row[3] == lane) == list(
            range(1, size + 1)
        )
    for earlier, later in pairwise(rows):
        assert earlier[:2] != later[:2] or earlier[4] < later[4]


def test_emits_status_line_for_each_non_tombstone_record(spark, odd, odd_dir):
    check_lines(status_report_job(spark, odd_dir), odd["test_records"])


def test_counts_accumulate_across_slices_batches_and_restart(
    spark, odd, odd_dir, folder, as_at_scale
):
    source = Stepped(
        Export.of_table(spark, odd_dir, "input_records"), f"{folder}/input", 2
    )
    job = StatusJob(source, folder, START, sinks=[FailOnceSink(1, "after its lines")])
    job.run(restart_policy=QUICK_RESTARTS)
    assert job.restarts == 1
    check_lines(job.lines.read(), odd["input_records"])
    tombstones = {row[:3] for row in odd["input_records"] if row.record_value is None}
    assert collect_sorted_rows(job.rejects.read(), *POSITION) == sorted(tombstones)


def test_publishes_metrics_per_batch_and_emits_parseable_lines(spark, tmp_path, folder):
    first_batch = [
        record(1),
        record(1),
        record(2, value=None),
        record(3, value=b"", ts=timestamp_at(seconds=7.18)),
    ]
    source = MicroBatchSource(
        spark,
        tmp_path / "feed",
        first_batch,
        [record(9, partition=1, ts=timestamp_at(hours=1))],
    )
    stdout_table = BatchTable(
        spark, str(tmp_path / "printed"), "line string", file_format="text"
    )
    published_metrics = []
    job = StatusJob(
        source,
        folder,
        START,
        sinks=[stdout_table.write],
        reporters=[published_metrics.append],
    )
    job.run(restart_policy=NO_RESTARTS)

    assert published_metrics == [
        [
            (0, "myCounter", 2),
            (0, "MyGauge", 2),
            (1, "myCounter", 0),
            (1, "MyGauge", 0),
        ],
        [
            (0, "myCounter", 2),
            (0, "MyGauge", 2),
            (1, "myCounter", 1),
            (1, "MyGauge", 1),
        ],
    ]
    stdout_df = stdout_table.read().selectExpr(
        "1L AS attempt_id", "1L AS line_no", "line AS line_text"
    )
    assert collect_sorted_rows(
        parse_status_lines(stdout_df), "subtask", "record_count", "printed_seconds"
    ) == [
        (0, 1, 0),
        (0, 2, -8),
        (1, 1, -3600),
    ]
    envelope = lines.ENVELOPE_TEMPLATE.format(
        headers="[]", key="null", value="v", partition=1, offset=9
    )
    response = lines.MOCK_RESPONSE_TEMPLATE.format(envelope=envelope)
    assert collect_sorted_rows(job.lines.read_batch(1), "response_bytes") == [
        (len(response),)
    ]


def test_rejects_resuming_counts_with_different_number_of_lanes(spark, folder):
    LaneMetrics(spark, folder, lanes=2).count(
        make_df(spark, [(1,)], "lane int"), batch_id=0
    )
    with pytest.raises(SettingsError, match="of 2 lanes, not 3"):
        LaneMetrics(spark, folder, lanes=3).totals_before(1)


def test_wall_clock_run_measures_throughput_per_lane(spark, odd, odd_dir):
    started_at = datetime.now(UTC)
    rates = collect_sorted_rows(wall_clock_throughput_run(spark, odd_dir))
    elapsed_seconds = (datetime.now(UTC) - started_at).total_seconds()
    non_tombstones = (
        row for row in set(odd["test_records"]) if row.record_value is not None
    )
    assert dict(rate[:2] for rate in rates) == Counter(
        row.partition_no % 2 for row in non_tombstones
    )
    for (
        _,
        record_count,
        startup_seconds,
        processing_seconds,
        records_per_second,
    ) in rates:
        assert (
            0 < startup_seconds < startup_seconds + processing_seconds < elapsed_seconds
        )
        assert records_per_second == record_count / processing_seconds


def test_load_test_records_latency_per_call_and_tolerates_failures(spark, tmp_path):
    slow_payload = "é" * 1001
    records = [
        record(1, b" a\xff", headers=[("h", None)]),
        record(2, b""),
        record(3, None),
    ]
    records += [record(4, slow_payload.encode(), partition=1)] * 2
    actual = collect_sorted_rows(
        endpoint_load_test(spark, write_tables(tmp_path, test_records=records))
    )
    assert [row[1:-1] for row in actual] == [
        (0, 1, 0, True, "0:1:1: a\ufffd"),
        (0, 2, 0, False, None),
        (1, 4, 1, True, f"1:4:0:{slow_payload}"),
    ]
    assert min(row[-1] for row in actual) >= 0 and actual[-1][-1] >= 1000


def test_calls_client_once_per_record_when_batch_is_replayed(spark, tmp_path, folder):
    source = MicroBatchSource(
        spark, tmp_path / "feed", [record(1), record(1), record(2, None), record(3)]
    )
    client_factory = partial(LoggingClient, tmp_path)
    failing_sink = FailOnceSink(0, "after its lines")
    job = StatusJob(source, folder, START, sinks=[failing_sink], client=client_factory)
    job.run(restart_policy=QUICK_RESTARTS)
    assert (LoggingClient.clients(tmp_path), LoggingClient.offsets_sent(tmp_path)) == (
        1,
        [1, 3],
    )
    assert (
        collect_sorted_rows(job.calls.read(), "succeeded", "response")
        == [(True, "v")] * 2
    )
    check_lines(job.lines.read(), [record(1), record(3)])
