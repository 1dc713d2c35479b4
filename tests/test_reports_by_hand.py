"""Test reports on small edge-case inputs against hand-computed results."""

import pytest

from logweir.plans.catalog import QUERIES
from tests.building import START, timestamp_at, call, record, write_tables
from tests.comparing import collect_sorted_rows

MICROS_PER_SECOND = 1_000_000


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name].run(spark, write_tables(tmp_path, **tables))
    )


def make_commit(offset, second=0, group="my-group", partition=0):
    return group, "t", partition, offset, timestamp_at(seconds=second)


def attempt(
    attempt_id,
    run_id,
    start,
    end,
    state="FAILED",
    error=None,
    job="save-transform-call",
):
    return (
        attempt_id,
        run_id,
        job,
        2,
        timestamp_at(seconds=start),
        end and timestamp_at(seconds=end),
        state,
        error,
    )


def sample(second, value, metric_name="myCounter"):
    return 1, 0, metric_name, timestamp_at(seconds=second), value


def test_consumer_lag_excludes_offset_gaps_from_record_count_and_reports_each_state(
    report,
):
    offsets = {"a": 9, "b": 10, "c": 21, "d": 22}
    commits = [make_commit(offset, 5, group) for group, offset in offsets.items()]
    commits += [
        make_commit(99, 4, "a"),
        make_commit(3, 5, "b"),
        make_commit(7, 0, "e", partition=1),
    ]
    assert report(
        "consumer_lag",
        input_records=map(record, (10, 20, 20)),
        offset_commits=commits,
        topic_partitions=[("t", 0, 10, None)],
    ) == [
        ("a", "t", 0, 9, 21, 12, 2, "expired"),
        ("b", "t", 0, 10, 21, 11, 2, "behind"),
        ("c", "t", 0, 21, 21, 0, 0, "caught_up"),
        ("d", "t", 0, 22, 21, 0, 0, "ahead"),
        ("e", "t", 1, 7, None, None, 0, "unknown"),
    ]


def test_rewind_replays_from_target_offset_up_to_previous_offset(report):
    commits = [
        make_commit(9, 1),
        make_commit(5, 1),
        make_commit(3, 2),
        make_commit(3, 2),
        make_commit(4, 2),
        make_commit(4, 3),
    ]
    records = map(record, (2, 3, 8, 9))
    actual = report("commit_rewinds", input_records=records, offset_commits=commits)
    assert actual == [("my-group", "t", 0, timestamp_at(seconds=2), 9, 3, 2)]


def test_commit_delay_uses_first_commit_past_record_offset(report):
    records = [record(4, ts=timestamp_at(seconds=3)), record(5, ts=None), record(6)]
    commits = [
        make_commit(5, 1),
        make_commit(0, 2),
        make_commit(6, 7),
        make_commit(9, 0, "My-Group"),
    ]
    assert report("commit_delay", input_records=records, offset_commits=commits) == [
        ("t", 0, 4, timestamp_at(seconds=1), -2 * MICROS_PER_SECOND),
        ("t", 0, 5, timestamp_at(seconds=7), None),
        ("t", 0, 6, None, None),
    ]


def test_reconciliation_assigns_one_state_per_expected_record_and_counts_unexpected_separately(
    report,
):
    assert report(
        "delivery_reconcile",
        input_records=[*map(record, (1, 1, 2, 3, 4)), record(5, key=None)],
        stored_records=[("t", 0, offset, None, None, None) for offset in (0, 1, 2, 5)],
        rest_calls=[
            call(1, 1, 299),
            call(2, 2, 300),
            call(3, 3),
            call(4, 4, None),
            call(5, 5),
        ],
    ) == [("t", 0, 4, 1, 1, 1, 1, 2, 1, 2)]


def test_calls_with_tied_timestamps_are_ordered_by_id(report):
    later_ts = timestamp_at(seconds=1)
    calls = [call(2, 1), call(1, 1, 500), call(1, 1, 500), call(3, 1, None, later_ts)]
    calls += [call(4, 2, 429), call(6, 3, 204), call(5, 3, 200, later_ts)]
    assert report("rest_call_outcomes", rest_calls=calls) == [
        ("t", 0, 1, 3, 1, 1, START, None, "delivered"),
        ("t", 0, 2, 1, 0, 1, None, 429, "failed"),
        ("t", 0, 3, 2, 2, 0, START, 200, "duplicated"),
    ]


def test_key_partition_drift_breaks_ties_by_lowest_partition(report):
    same_key_records = [
        record(n, partition=partition, ts=timestamp_at(seconds=n))
        for n, partition in enumerate((7, 2, 2, 7))
    ]
    records = [*same_key_records, same_key_records[0], record(9, key=b"K", partition=3)]
    assert report("key_partition_drift", input_records=records) == [
        ("t", "k", [2, 7], 4, 2, 2, 2)
    ]


def test_idle_period_must_exceed_30_minutes(report):
    half_hour_ts = timestamp_at(minutes=30)
    end_ts = timestamp_at(minutes=60, microseconds=1)
    records = [record(1), record(2, ts=half_hour_ts), record(3, ts=end_ts)]
    records += [
        record(1, partition=1, ts=half_hour_ts),
        record(2, partition=1, ts=None),
    ]
    assert report("idle_partition_spells", input_records=records) == [
        ("t", 0, half_hour_ts, end_ts, 1800 * MICROS_PER_SECOND + 1, False),
        ("t", 1, half_hour_ts, end_ts, 1800 * MICROS_PER_SECOND + 1, True),
    ]


def test_restarts_are_audited_against_job_delay_and_limit(report):
    stack_trace = "Caused by: A\nCaused by:  B \n\tat x"
    attempts = [attempt(1, 1, 0, 1, job="status-report"), attempt(2, 1, 6, 8)]
    attempts += [attempt(3, 1, 7, 9), attempt(4, 1, 13, 14, error=stack_trace)]
    attempts += [attempt(5, 2, 0, 1), attempt(6, 2, 30, None, state=None)]
    assert report("restart_policy_audit", job_attempts=attempts) == [
        (1, "status-report", 3, 2, 9 * MICROS_PER_SECOND, "gave_up", " B "),
        (2, "save-transform-call", 1, 1, 29 * MICROS_PER_SECOND, "unknown", None),
    ]


def test_failure_cause_counts_as_repeated_only_if_consecutive_within_run(report):
    causes = [(1, "A: x"), (1, "A: y"), (1, "B"), (1, "A"), (2, "A")]
    attempts = [
        attempt(n, run_id, n, n + 1, error=f"Caused by: {cause}")
        for n, (run_id, cause) in enumerate(causes)
    ]
    assert report("failure_cause_summary", job_attempts=attempts) == [
        (
            "save-transform-call",
            "A",
            4,
            1,
            timestamp_at(seconds=1),
            timestamp_at(seconds=5),
        ),
        (
            "save-transform-call",
            "B",
            1,
            0,
            timestamp_at(seconds=3),
            timestamp_at(seconds=3),
        ),
    ]


def test_counter_decrease_is_reset_and_negative_gauge_is_overflow(report):
    counter_samples = [
        sample(second, value) for second, value in enumerate((10, 10, None, 4, 9))
    ]
    samples = [
        *counter_samples,
        counter_samples[3],
        sample(0, -1, "MyGauge"),
        sample(1, None, "MyGauge"),
    ]
    totals = report("run_metric_totals", metric_samples=samples)
    assert totals == [(1, 0, 4, 1, 19, 9, -1, 2**32 - 1)]


def test_counter_delta_is_assigned_to_window_of_its_end_timestamp(report):
    samples = [sample(0, 50), sample(300, 650), sample(599, 299), sample(1200, 299)]
    assert report("counter_rate_windows", metric_samples=samples) == [
        (
            1,
            0,
            timestamp_at(minutes=5),
            899,
            599 * MICROS_PER_SECOND,
            pytest.approx(899 / 599),
            False,
        ),
        (1, 0, timestamp_at(minutes=20), 0, 601 * MICROS_PER_SECOND, 0.0, True),
    ]


def test_record_exactly_at_watermark_is_not_late(report):
    records = [
        record(n, ts=timestamp_at(seconds=second))
        for n, second in enumerate((60, 50, 60, 0))
    ]
    late_counts_by_delay = {
        row[1]: row[2]
        for row in report("watermark_delay_tradeoff", input_records=records)
    }
    assert late_counts_by_delay == {0: 2, 1: 2, 10: 1, 60: 0, 600: 0, 3600: 0, 86400: 0}


def make_save_log_line(offset, value="v"):
    envelope = f"headers=[], key='k', value='{value}', partition=0, offset={offset}"
    return f"Saving to database: KafkaInput{{{envelope}}}."


def test_save_counts_as_repeated_only_across_attempts_of_same_run(report):
    saves = [(1, 5), (1, 5), (1, 6), (2, 6), (3, 6), (4, 5)]
    assert report(
        "restart_repeated_saves",
        job_attempts=[
            attempt(n, run_id, 0, 1) for n, run_id in enumerate((1, 1, 1, 2), 1)
        ],
        stdout_lines=[
            (attempt_id, n, make_save_log_line(offset))
            for n, (attempt_id, offset) in enumerate(saves)
        ],
    ) == [(1, 2, 1, 2), (2, 1, 0, 0)]


def test_stage_lines_are_matched_by_value_and_occurrence_number(report):
    texts = [
        make_save_log_line(7),
        "REST call: v.",
        "Transformation: v.",
        make_save_log_line(8),
    ]
    texts += ["Transformation: v.", "REST call: v.", "REST call: v", "REST call: ."]
    log_lines = [(1, line_no, text) for line_no, text in enumerate(texts, 1)]
    assert report("stage_line_order", collected_lines=log_lines * 2) == [
        ("collected_lines", 1, "", 1, None, None, None, None, 8, "missing"),
        ("collected_lines", 1, "v", 1, 0, 7, 1, 3, 2, "out_of_order"),
    ]
