"""Late record detection takes few scans, regardless of the offset distribution."""

import random

import pytest
from pyspark.sql import functions as F

from logweir.operators import slices
from logweir.plans.partitions import LATE_RECORDS_SQL
from logweir.schemas import POSITION
from logweir.sources.exports import Export
from logweir.streaming.in_order import LateRecordsJob
from tests.building import (
    NO_RESTARTS,
    MicroBatchSource,
    timestamp_at,
    make_df,
    record,
    write_tables,
)
from tests.comparing import assert_results_equal, collect_sorted_rows, run_sql


def test_large_partition_timestamps_are_scanned_twice(spark, folder):
    num_records = 3 * slices.MIN_SLICE_ROWS
    records = [
        record(n, ts=timestamp_at(seconds=n - 2 * (n % 10 == 9)))
        for n in range(num_records)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def count_reads(ts_type):
        rows_read.add(1)
        return ts_type

    job = LateRecordsJob(Export(spark, "unused"), folder)
    job.process(
        make_df(spark, records).withColumn("ts_type", count_reads("ts_type")), 0
    )
    assert collect_sorted_rows(job.result(), "record_offset") == [
        (n,) for n in range(9, num_records, 10)
    ]
    # Two timestamp scans, plus one scan for each of the two output tables.
    assert rows_read.value == (2 + 2) * num_records


@pytest.mark.parametrize("is_at_scale", [False, True])
def test_max_timestamp_propagates_across_offset_gaps(
    spark, tmp_path, folder, request, is_at_scale
):
    if is_at_scale:
        request.getfixturevalue("as_at_scale")
    rng = random.Random(0)
    boundaries = [-(2**40), -(2**14), 0, 2**14, 2**15, 2**16, 2**40, 2**62]
    offsets = [boundary + delta for boundary in boundaries for delta in range(-3, 3)]
    # Synthetic records with null keys and values. Around one boundary, all timestamps are null.
    records = [
        record(offset, None, None, partition, None if abs(offset - 2**15) <= 3 else ts)
        for index, offset in enumerate(offsets)
        for partition, ts in enumerate(
            [
                timestamp_at(seconds=index + rng.randrange(9)),
                timestamp_at(seconds=-index),
                timestamp_at(seconds=0),
                None,
            ]
        )
    ]
    split_index = 4 * offsets.index(2**14 + 1)
    source = MicroBatchSource(
        spark,
        tmp_path / "feed",
        records[:split_index] * 2,
        [],
        records[split_index // 2 :],
    )
    job = LateRecordsJob(source, folder)
    job.run(restart_policy=NO_RESTARTS)

    expected = run_sql(
        LATE_RECORDS_SQL, write_tables(tmp_path / "all", input_records=records)
    )
    assert_results_equal(job.result().select(expected.column_names), expected)
    written_df = job.on_time.read().unionByName(
        job.result().drop("high_ts", "late_by_us")
    )
    assert_results_equal(written_df, make_df(spark, records))


def test_record_with_null_partition_or_offset_is_not_late(spark, folder):
    records = [
        record(None, ts=timestamp_at(hours=2)),
        record(2**20, ts=timestamp_at(hours=1)),
        record(1, ts=timestamp_at(hours=2), partition=None),
        record(2, ts=timestamp_at(hours=1), partition=None),
    ]
    job = LateRecordsJob(Export(spark, "unused"), folder)
    job.process(make_df(spark, records), 0)
    assert collect_sorted_rows(job.result(), *POSITION, "high_ts") == [
        ("t", 0, 2**20, timestamp_at(hours=2))
    ]
