"""Test the accuracy of the trained models on held-out data."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from logweir.models import failure_risk
from logweir.models.templates import count_templates_by_attempt
from logweir.models.volume import forecast_day
from logweir.plans.calls import TRAIN_UNTIL, call_failure_risk
from logweir.plans.partitions import FORECAST_DAY, partition_volume_forecast
from logweir.plans.workers import stdout_template_mining
from logweir.schemas import POSITION, TABLE_SCHEMAS
from logweir.sources.exports import read_table
from tests.building import START, timestamp_at, call, make_df, record, write_tables
from tests.comparing import collect_sorted_rows


def compute_log_losses(spark, data_dir, predictions) -> tuple[float, float]:
    """Return the log loss of the model and of a per-producer historical failure rate baseline."""
    calls_df = read_table(spark, data_dir, "rest_calls")
    first_calls = {}
    for called_at, _, status, *position in collect_sorted_rows(
        calls_df, "called_at", "call_id", "http_status", *POSITION
    ):
        first_calls.setdefault(
            tuple(position), (called_at, status not in range(200, 300))
        )
    producers = {
        row[:3]: {h["header_key"]: h["header_value"] for h in row[3] or ()}.get(
            "producer"
        )
        for row in collect_sorted_rows(
            read_table(spark, data_dir, "input_records"), *POSITION, "headers"
        )
        if row[:3] in first_calls
    }
    test_labels = {
        pos: first_calls[pos][1]
        for pos in producers
        if first_calls[pos][0] >= TRAIN_UNTIL
    }
    train_counts = Counter(
        (producers[pos], first_calls[pos][1])
        for pos in producers
        if pos not in test_labels
    )

    def baseline_probability(producer, failed):
        return (train_counts[producer, failed] + 1) / (
            train_counts[producer, 0] + train_counts[producer, 1] + 2
        )

    assert [(row[:3], row[3]) for row in predictions] == sorted(test_labels.items())
    assert all(0 < risk < 1 for *_, risk in predictions)
    return (
        fmean(
            -math.log(risk if failed else 1 - risk) for *_, failed, risk in predictions
        ),
        fmean(
            -math.log(baseline_probability(producers[pos], failed))
            for pos, failed in test_labels.items()
        ),
    )


def test_failure_risk_is_as_accurate_as_per_producer_baseline(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    loss, baseline_loss = compute_log_losses(
        spark, data_dir, collect_sorted_rows(call_failure_risk(spark, data_dir))
    )
    assert loss <= 1.01 * baseline_loss


def test_failure_risk_model_learns_large_payloads_fail_and_can_be_reloaded(
    spark, odd, tmp_path
):
    rng = random.Random(1)
    records = list(odd["input_records"])
    calls = list(odd["rest_calls"])
    for offset in range(3000):
        size, failure_rate = rng.choice([(10, 0.05), (900, 0.9)])
        status = 413 if rng.random() < failure_rate else 200
        records.append(record(offset, b"x" * size))
        calls.append(
            call(10_000 + offset, offset, status, timestamp_at(days=offset % 7))
        )
    data_dir = write_tables(tmp_path, input_records=records, rest_calls=calls)
    model_path = str(tmp_path / "model")

    predictions = collect_sorted_rows(
        call_failure_risk(spark, data_dir, model_path=model_path)
    )
    loss, baseline_loss = compute_log_losses(spark, data_dir, predictions)
    assert loss < 0.6 * baseline_loss
    unseen_df = failure_risk.with_features(make_df(spark, [record(0, b"y" * 1000)]))
    assert (
        failure_risk.score(PipelineModel.load(model_path), unseen_df).first().risk > 0.8
    )


def test_forecast_is_as_accurate_as_historical_mean_baseline(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    records = set(
        collect_sorted_rows(
            read_table(spark, data_dir, "input_records"), *POSITION, "record_ts"
        )
    )
    historical_counts = Counter(
        (*row[:2], row[3].hour) for row in records if START <= row[3] < FORECAST_DAY
    )
    forecasts = collect_sorted_rows(partition_volume_forecast(spark, data_dir))
    mae = fmean(abs(forecast - actual) for *_, forecast, actual in forecasts)
    assert mae <= fmean(
        abs(historical_counts[*row[:2], row[2].hour] / 6 - row[4]) for row in forecasts
    )


def test_forecast_has_no_data_leakage_from_target_day(spark, odd):
    records = {
        *odd["input_records"],
        record(0, ts=None),
        record(0, ts=FORECAST_DAY, topic="new"),
    }
    train_records = [row for row in records if row.record_ts < FORECAST_DAY]
    forecasts = collect_sorted_rows(
        forecast_day(make_df(spark, [*records, *records]), FORECAST_DAY)
    )
    train_only_forecasts = collect_sorted_rows(
        forecast_day(make_df(spark, train_records), FORECAST_DAY)
    )

    hourly_counts = Counter(
        (*row[:2], row.record_ts.strftime("%F %H")) for row in records
    )
    assert Counter(row[:2] for row in forecasts) == {
        row[:2]: 24 for row in train_records
    }
    assert [row[4] for row in forecasts] == [
        hourly_counts[*row[:2], row[2].strftime("%F %H")] for row in forecasts
    ]
    assert [row[3] for row in forecasts] == pytest.approx(
        [row[3] for row in train_only_forecasts]
    )
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_template_mining_recovers_original_templates(spark):
    rng = random.Random(1)

    def random_word():
        return "".join(rng.choices("abcdefgh", k=8))

    # Synthetic worker output, in which the second attempt prints a warning that the first did not.
    lines = [
        (1 + n % 2, f"Sent {random_word()} {random_word()} to host in {n} ms")
        for n in range(200)
    ]
    lines += [(1, f"WARN slow reply from {random_word()}") for _ in range(30)]
    lines += [(2, f"WARN disk '{random_word()}' is full") for _ in range(5)]
    rows = [(attempt, line_no, text) for line_no, (attempt, text) in enumerate(lines)]
    result_df = count_templates_by_attempt(
        make_df(spark, rows + rows[:9], TABLE_SCHEMAS["stdout_lines"])
    )
    assert collect_sorted_rows(
        result_df, "attempt_id", "template", "lines", "template_lines", "is_new"
    ) == [
        (1, "Sent <*> to host in <*> ms", 100, 200, True),
        (1, "WARN slow reply from <*>", 30, 30, True),
        (2, "Sent <*> to host in <*> ms", 100, 200, False),
        (2, "WARN disk <*> is full", 5, 5, True),
    ]


def test_every_stdout_line_maps_to_one_template(spark, odd, odd_dir):
    counts_df = (
        stdout_template_mining(spark, odd_dir).groupBy("attempt_id").sum("lines")
    )
    expected_counts = Counter(
        attempt for attempt, _, text in set(odd["stdout_lines"]) if text is not None
    )
    assert dict(collect_sorted_rows(counts_df)) == expected_counts
