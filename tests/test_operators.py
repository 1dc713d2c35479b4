"""Test the skew-handling operators against brute-force reference results."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from logweir.operators import joins, offsets, ordered, slices
from logweir.schemas import POSITION_FIELDS
from logweir.session import session_settings
from tests.building import timestamp_at, make_df
from tests.comparing import get_query_plan, collect_sorted_rows

# Prevent Spark from coalescing small partitions and automatically broadcasting small tables.
NO_AQE_NO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SCHEMA = "name string, moment timestamp, serial bigint, amount bigint"


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def generate_skewed_rows(num_rows: int) -> list[tuple]:
    rng = random.Random(num_rows)
    names = ["hot"] * 12 + [None] * 3 + ["", 'q"\\', "é"]
    return [
        (
            rng.choice([*names, f"rare-{serial}"]),
            timestamp_at(microseconds=rng.choice([501, 501, 501, rng.randrange(1000)])),
            serial,
            rng.choice([None, rng.randint(-50, 50)]),
        )
        for serial in rng.sample(range(-num_rows, num_rows), num_rows)
    ]


def compute_expected_running_aggregates(rows: list[tuple]) -> set[tuple]:
    expected = set()
    for _, group in groupby(
        sorted(rows, key=lambda r: (repr(r[0]), r[1:3])), lambda r: r[0]
    ):
        amounts, previous = [], None
        for row_number, row in enumerate(group, 1):
            preceding_max = max(amounts, default=None)
            amounts += [] if row[3] is None else [row[3]]
            running_min = min(amounts, default=None)
            expected.add(
                (*row, row_number, sum(amounts), running_min, preceding_max, previous)
            )
            previous = row[3]
    return expected


@pytest.mark.parametrize("min_slice_rows", [1, 40, slices.MIN_SLICE_ROWS])
def test_running_aggregates_are_independent_of_slice_size(
    spark, monkeypatch, min_slice_rows
):
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", min_slice_rows)
    rows = generate_skewed_rows(1500)
    measures = {
        "place": ordered.count(),
        "total": ordered.total("amount"),
        "lowest": ordered.running_min("amount"),
        "highest_before": ordered.highest_before("amount"),
        "previous": ordered.previous_value("amount"),
    }
    duplicated_df = make_df(spark, rows + rows[:100] + rows[:1] * 700, SCHEMA)
    result_df = ordered.with_running_measures(
        duplicated_df, ["name"], ["moment", "serial"], measures, distinct=True
    )
    actual = collect_sorted_rows(result_df)
    assert len(actual) == len(rows)
    assert set(actual) == compute_expected_running_aggregates(rows)


def test_hot_key_with_tied_timestamps_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 10)
    with session_settings(spark, NO_AQE_NO_BROADCAST_CONF):
        df = make_df(spark, generate_skewed_rows(12_000), SCHEMA)
        result_df = ordered.with_running_measures(
            df, ["name"], ["moment", "serial"], {"place": ordered.count()}
        )
        assert get_max_partition_fraction(result_df) < 0.25


def test_groups_with_colliding_hashes_are_counted_separately(spark, as_at_scale):
    # Spark's hash functions skip nulls, so these two grouping keys collide.
    rows = [
        (*group_key, n)
        for group_key in (("a", None), (None, "a"))
        for n in range(1, 200)
    ]
    df = make_df(spark, rows, "x string, y string, n int")
    result_df = ordered.with_running_measures(
        df, ["x", "y"], ["n"], {"place": ordered.count()}
    )
    assert collect_sorted_rows(result_df, "n", "place") == sorted(
        (n, n) for *_, n in rows
    )


def test_running_aggregates_return_no_rows_for_empty_input(spark):
    result_df = ordered.with_running_measures(
        make_df(spark, [], SCHEMA), [], ["serial"], {"place": ordered.count()}
    )
    assert result_df.count() == 0


def test_salted_left_join_spreads_hot_key_and_keeps_unmatched_rows(spark):
    rows = generate_skewed_rows(4000)
    labels = {"hot": 1, "": 2, "unused": 3}
    with session_settings(spark, NO_AQE_NO_BROADCAST_CONF):
        lookup_df = make_df(spark, labels.items(), "name string, label int")
        joined_df = joins.salted_left_join(
            make_df(spark, rows, SCHEMA), lookup_df, ["name"], ["serial"]
        )
        assert Counter(collect_sorted_rows(joined_df)) == Counter(
            (*row, labels.get(row[0])) for row in rows
        )
        assert get_max_partition_fraction(joined_df) < 0.3


def test_table_with_few_but_large_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    with session_settings(spark, NO_AQE_NO_BROADCAST_CONF):
        df = make_df(spark, generate_skewed_rows(10), SCHEMA)
        for label_length, expect_broadcast in ((10, True), (2000, False)):
            lookup_df = make_df(
                spark, [("hot", "x" * label_length)], "name string, label string"
            )
            joined_df = joins.broadcast_or_salted_join(
                df, lookup_df, ["name"], ["serial"]
            )
            assert ("Broadcast" in get_query_plan(joined_df)) == expect_broadcast


def test_remaining_record_count_across_bitmap_word_boundaries(spark, as_at_scale):
    rng = random.Random(3)
    boundary_offsets = [
        base + delta for base in (-64, 0, 64, 2**32, 2**62) for delta in range(-3, 4)
    ]
    candidate_offsets = boundary_offsets + [rng.randrange(20_000) for _ in range(300)]
    positions = [
        ("t", rng.randrange(2), rng.choice(candidate_offsets)) for _ in range(600)
    ]
    probes = [
        ("t", partition, offset)
        for partition in range(3)
        for offset in boundary_offsets
    ]
    result_df = offsets.with_remaining_record_count(
        make_df(spark, probes, POSITION_FIELDS),
        "record_offset",
        offsets.build_offset_bitmaps(make_df(spark, positions, POSITION_FIELDS)),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*probe, sum(p[:2] == probe[:2] and p[2] >= probe[2] for p in set(positions)))
        for probe in probes
    )
