"""Tests that larger inputs produce more tasks or batches while task size stays bounded."""

import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logweir.functions.records import byte_count
from logweir.operators import joins
from logweir.plans import landing, partitions, staged
from logweir.schemas import TABLE_SCHEMAS
from logweir.session import session_settings
from logweir.sources import exports
from logweir.sources.base import UnionSource, Source
from logweir.sources.exports import Export
from logweir.streaming import deliveries
from logweir.streaming.staged_job import StagedJob, StageConfig
from tests.building import (
    NO_RESTARTS,
    MicroBatchSource,
    make_arrow_table,
    timestamp_at,
    record,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TASK_BYTES = 64 << 10
RECORDS = 2400
RECORDS_PER_FILE = 100
VALUE_BYTES = 256
FEW_SHUFFLE_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_bytes_per_task(df):
    task_bytes_df = df.groupBy(F.spark_partition_id()).agg(
        F.sum(byte_count("record_value"))
    )
    return [size for _, size in task_bytes_df.collect()]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a topic across many files, using random bytes so the values don't compress."""
    path = tmp_path_factory.mktemp("topic")
    rng = random.Random(0)
    records = [
        record(
            n,
            rng.randbytes(VALUE_BYTES),
            ts=timestamp_at(days=5),
            headers=[("message-id", b"%d" % n)],
        )
        for n in range(RECORDS)
    ]
    file_batches = (
        records[n : n + RECORDS_PER_FILE] for n in range(0, RECORDS, RECORDS_PER_FILE)
    )
    MicroBatchSource(spark, path / "input_records.parquet", *file_batches)
    pq.write_table(
        make_arrow_table([], TABLE_SCHEMAS["batch_starts"]),
        path / "batch_starts.parquet",
    )
    return str(path)


@pytest.fixture(scope="module")
def one_row_group_dir(data_dir, tmp_path_factory):
    """Write the same topic as a single row group, with many duplicates of its first record."""
    path = tmp_path_factory.mktemp("one-row-group")
    records = pq.read_table(f"{data_dir}/input_records.parquet")
    with_duplicates = records.take([*range(RECORDS), *[0] * RECORDS])
    pq.write_table(
        with_duplicates,
        path / "input_records.parquet",
        row_group_size=len(with_duplicates),
    )
    pq.write_table(
        make_arrow_table([], TABLE_SCHEMAS["batch_starts"]),
        path / "batch_starts.parquet",
    )
    return str(path)


@pytest.fixture
def held(monkeypatch):
    """Record the value bytes per task for every deduplicated micro-batch of any job."""
    sizes = []

    @contextmanager
    def first_deliveries_spy(*args):
        with deliveries.first_deliveries(*args) as (deduplicated_df, count):
            sizes.extend(get_bytes_per_task(deduplicated_df))
            yield deduplicated_df, count

    monkeypatch.setattr("logweir.streaming.job.first_deliveries", first_deliveries_spy)
    return sizes


@pytest.mark.parametrize(
    "query",
    [
        staged.save_transform_call_restart,
        staged.rescale_restart,
        staged.replay_from_timestamp,
        staged.staged_job_commits,
        landing.archive_topic,
        landing.quarantine_bad_records,
        staged.save_transform_call_job,
        staged.stage_audit_lines,
        landing.drop_producer_retries,
        partitions.late_records,
    ],
)
def test_batch_bytes_per_task_are_bounded(spark, data_dir, held, monkeypatch, query):
    monkeypatch.setattr(Source, "task_bytes", TASK_BYTES)
    monkeypatch.setattr(deliveries, "_is_best_left_in_place", lambda batch: True)
    large_input_conf = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, large_input_conf):
        query(spark, data_dir)
    assert sum(held) >= RECORDS * VALUE_BYTES
    assert max(held) <= 2 * TASK_BYTES


@pytest.mark.parametrize(
    "query",
    [
        landing.archive_topic,
        landing.quarantine_bad_records,
        staged.save_transform_call_job,
        staged.stage_audit_lines,
    ],
)
def test_large_row_group_is_split_across_tasks(
    spark, data_dir, one_row_group_dir, held, monkeypatch, query
):
    expected = sorted(query(spark, data_dir).collect())
    held.clear()
    monkeypatch.setattr(Source, "task_bytes", TASK_BYTES)
    monkeypatch.setattr(deliveries, "_is_best_left_in_place", lambda batch: True)
    assert sorted(query(spark, one_row_group_dir).collect()) == expected
    assert sum(held) == RECORDS * VALUE_BYTES
    assert max(held) <= 2 * TASK_BYTES


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_within_batch_deduplication_bounds_task_size(
    spark, data_dir, tmp_path, held, monkeypatch, broadcast_limit
):
    with_duplicates = pq.read_table(f"{data_dir}/input_records.parquet").take(
        [*range(RECORDS)] * 2
    )
    pq.write_table(
        with_duplicates,
        tmp_path / "input_records.parquet",
        row_group_size=RECORDS_PER_FILE,
    )
    monkeypatch.setattr(Source, "task_bytes", TASK_BYTES)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(deliveries, "_is_best_left_in_place", lambda batch: True)
    with session_settings(spark, FEW_SHUFFLE_PARTITIONS_CONF):
        quarantined = landing.quarantine_bad_records(spark, str(tmp_path)).collect()
    assert sorted(row.record_offset for row in quarantined) == list(range(RECORDS))
    assert sum(held) == RECORDS * VALUE_BYTES
    assert max(held) <= 2 * TASK_BYTES


def test_cross_batch_deduplication_bounds_task_size(
    spark, tmp_path, held, as_at_scale, monkeypatch
):
    # Use random values because they barely compress.
    rng = random.Random(0)
    records = [record(n, rng.randbytes(VALUE_BYTES)) for n in range(RECORDS)]
    MicroBatchSource(
        spark, tmp_path / "input_records.parquet", records[::RECORDS_PER_FILE], records
    )
    monkeypatch.setattr(exports, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(Source, "task_bytes", TASK_BYTES)
    with session_settings(spark, FEW_SHUFFLE_PARTITIONS_CONF):
        lines = staged.stage_audit_lines(spark, str(tmp_path)).collect()
    expected = [
        (n, stage) for n in range(RECORDS) for stage in ("call", "save", "transform")
    ]
    assert sorted((line.record_offset, line.stage) for line in lines) == expected
    assert sum(held) == RECORDS * VALUE_BYTES
    assert max(held) <= 2 * TASK_BYTES


def test_read_once_deduplication_bounds_task_size(spark, data_dir, folder, as_at_scale):
    source = Export.of_table(spark, data_dir, "input_records")
    with_duplicates = (
        source.read().union(source.read()).repartition(2 * RECORDS // RECORDS_PER_FILE)
    )
    with session_settings(spark, FEW_SHUFFLE_PARTITIONS_CONF):
        with deliveries.first_deliveries(
            with_duplicates, 0, source, folder, read_once=True
        ) as (deduplicated_df, _):
            sizes = get_bytes_per_task(deduplicated_df)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert sum(sizes) == RECORDS * VALUE_BYTES
    assert max(sizes) <= 2 * TASK_BYTES


def test_export_splits_evenly_unless_row_groups_are_large(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(Source, "task_bytes", TASK_BYTES)
    records = pq.read_table(f"{data_dir}/input_records.parquet")
    export = Export(spark, str(tmp_path))
    union_source = UnionSource(
        Export.of_table(spark, data_dir, "input_records"), export
    )

    pq.write_table(
        records, tmp_path / "small-groups.parquet", row_group_size=RECORDS_PER_FILE
    )
    assert (export.splits_evenly(), union_source.splits_evenly()) == (True, True)
    pq.write_table(records, tmp_path / "one-group.parquet", row_group_size=RECORDS)
    assert (export.splits_evenly(), union_source.splits_evenly()) == (False, False)


@pytest.mark.parametrize(("given", "tasks"), [("1GB", 6), ("8m", 12), ("50000", 24)])
def test_stream_caps_split_size_without_changing_caller_session(
    spark, data_dir, folder, given, tasks
):
    observed = []

    def capture_batch_state(envelopes, batch_id):
        caller_state = spark.conf.get(MAX_PARTITION_BYTES_KEY), len(
            spark.streams.active
        )
        observed.append((envelopes.rdd.getNumPartitions(), *caller_state))

    source = Export(spark, f"{data_dir}/input_records.parquet", identity=())
    with session_settings(
        spark, {MAX_PARTITION_BYTES_KEY: given, "spark.sql.files.minPartitionNum": "1"}
    ):
        StagedJob(source, folder, StageConfig(also_save=(capture_batch_state,))).run(
            restart_policy=NO_RESTARTS
        )
    assert observed == [(tasks, given, 1)]


@pytest.mark.parametrize("group_id", [None, "group"])
def test_fixed_parallelism_splits_input_into_more_batches(
    spark, data_dir, folder, monkeypatch, group_id
):
    source = Export.of_table(spark, data_dir, "input_records")
    task_row_counts = []
    bytes_per_task = sum(file.size for file in source.files()) * 3 // 10
    monkeypatch.setattr(exports, "BATCH_BYTES_PER_TASK", bytes_per_task)

    def capture_task_row_counts(envelopes, batch_id):
        task_row_counts.extend(
            n for _, n in envelopes.groupBy(F.spark_partition_id()).count().collect()
        )

    stages = StageConfig(also_save=(capture_task_row_counts,), parallelism=2)
    StagedJob(source, folder, stages, group_id).run(restart_policy=NO_RESTARTS)
    assert (len(task_row_counts), sum(task_row_counts)) == (4, RECORDS)
    assert max(task_row_counts) <= RECORDS // 3


def test_fixed_parallelism_preserves_explicit_batch_size(spark, folder):
    source = Export(spark, "unused", batch_bytes=1 << 30)
    StagedJob(source, folder, StageConfig(parallelism=1))
    assert source.batch_bytes == 1 << 30


def test_payloads_are_not_shuffled_into_one_task_per_state_store(
    spark, data_dir, held, as_at_scale
):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    settings = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert landing.drop_producer_retries(spark, data_dir).count() == RECORDS
    assert (len(held), sum(held)) == (num_tasks, RECORDS * VALUE_BYTES)


def test_joining_saved_rows_to_responses_bounds_task_size(spark, data_dir, monkeypatch):
    monkeypatch.setattr(joins, "JOIN_TASK_BYTES", TASK_BYTES)
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        outcomes = staged.save_transform_call_job(spark, data_dir)
        sizes = get_bytes_per_task(
            outcomes.withColumnRenamed("response", "record_value")
        )
    assert sum(sizes) >= RECORDS * VALUE_BYTES
    assert max(sizes) <= TASK_BYTES
