"""Compare approximate and exact aggregates on inputs large enough to make the sketches lossy."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

from logweir.reports import quantiles
from logweir.schemas import TABLE_SCHEMAS
from logweir.streaming.keyed import DistinctKeysJob, HeavyKeysJob
from tests.building import (
    NO_RESTARTS,
    MicroBatchSource,
    timestamp_at,
    call,
    make_df,
    record,
)
from tests.comparing import collect_sorted_rows


def run_streaming_job(job_class, spark, tmp_path, records):
    source = MicroBatchSource(spark, tmp_path / "feed", records[::2], records[1::2])
    job = job_class(source, str(tmp_path / "job"))
    job.run(restart_policy=NO_RESTARTS)
    return job


def check_percentiles(actual: list[tuple], values_by_group: dict[tuple, list[int]]):
    assert [row[:-5] for row in actual] == sorted(values_by_group)
    for *group, count, p50, p95, p99, max_value in actual:
        values = values_by_group[tuple(group)]
        assert (count, max_value) == (len(values), max(values))
        assert p50 <= p95 <= p99
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )


def test_estimates_distinct_keys_by_day_and_overall(spark, odd, tmp_path):
    rng = random.Random(1)
    bulk_records = [
        record(n, key=b"%d" % rng.randrange(30_000), ts=timestamp_at(days=n % 3))
        for n in range(50_000)
    ]
    records = [
        *odd["input_records"],
        *bulk_records,
        record(0, key=b"", topic="only the empty key"),
    ]
    keys_by_group = defaultdict(list)
    for row in records:
        for period in ("all", row.record_ts.date().isoformat()):
            keys_by_group[row.topic, period] += (
                [] if row.record_key is None else [row.record_key]
            )

    actual = collect_sorted_rows(
        run_streaming_job(DistinctKeysJob, spark, tmp_path, records).result()
    )
    assert {row[:2]: row[2] for row in actual} == {
        group: len(keys) for group, keys in keys_by_group.items() if keys
    }
    for topic, period, _, estimate in actual:
        distinct_count = len(set(keys_by_group[topic, period]))
        assert abs(estimate - distinct_count) <= 0.03 * distinct_count


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    keys = [b"%d" % n for n in range(64_000)] + [b"hot"] * 34_000 + [None] * 500
    # Two synthetic malformed keys decode to the same text and are a heavy hitter only combined.
    keys += [b""] * 500 + [b"\xfe", b"\xff"] * 250 + [b"light"] * 397
    random.Random(1).shuffle(keys)
    exact_counts = Counter(
        key.decode(errors="replace") for key in keys if key is not None
    )

    job = run_streaming_job(
        HeavyKeysJob, spark, tmp_path, [record(0, key=key) for key in keys]
    )
    actual = collect_sorted_rows(job.result())
    assert [key for key, *_ in actual] == ["", "hot", "\ufffd"]
    for key, estimate, keyed_row_count in actual:
        assert keyed_row_count == exact_counts.total()
        assert abs(estimate - exact_counts[key]) <= 0.001 * keyed_row_count


def test_value_size_quantiles_are_within_tolerance(spark, odd):
    rng = random.Random(1)
    bulk_records = [record(n, b"x" * int(rng.expovariate(0.01))) for n in range(60_000)]
    records = odd["input_records"] + bulk_records
    sizes_by_partition = defaultdict(list)
    for row in records:
        if row.record_value is not None:
            sizes_by_partition[row[:2]].append(len(row.record_value))
    check_percentiles(
        collect_sorted_rows(quantiles.value_size_quantiles(make_df(spark, records))),
        sizes_by_partition,
    )


def test_delivery_delay_quantiles_are_within_tolerance(spark, odd):
    rng = random.Random(1)
    records = odd["input_records"] + [record(n) for n in range(20_000)]
    calls = odd["rest_calls"] + [
        call(n, n, ts=timestamp_at(seconds=rng.gauss(5, 9))) for n in range(20_000)
    ]
    success_times = defaultdict(list)
    delays_by_date = defaultdict(list)
    for row in calls:
        if row.http_status in range(200, 300):
            success_times[row[1:4]].append(row.called_at)
    for row in set(records):
        if row.ts_type != -1 and row[:3] in success_times:
            delay = min(success_times[row[:3]]) - row.record_ts
            delays_by_date[(row.record_ts.date(),)].append(
                delay // timedelta(microseconds=1)
            )

    calls_df = make_df(spark, calls, TABLE_SCHEMAS["rest_calls"])
    check_percentiles(
        collect_sorted_rows(
            quantiles.delivery_delay_quantiles(make_df(spark, records), calls_df)
        ),
        delays_by_date,
    )
