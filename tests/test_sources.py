"""Test the Kafka and export sources. All brokers and credentials are dummy values."""

import json
import os
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F

from logweir.errors import SettingsError
from logweir.plans.landing import secured_broker_subscribe
from logweir.schemas import PARTITION
from logweir.session import session_settings
from logweir.settings import SOURCE_DEFAULTS, Settings
from logweir.sources import kafka
from logweir.sources.exports import BATCH_BYTES_PER_CORE, Export
from logweir.sources.stepped import MAX_STEPS_WITHOUT_SHUFFLE, Stepped
from tests.building import START, MicroBatchSource, make_df, record
from tests.comparing import assert_results_equal, get_query_plan, collect_sorted_rows

BROKER_CONFIG = {
    "bootstrap.servers": "broker.invalid:9092",
    "sasl.username": "reader",
    "sasl.password": 'made"up',
}


class FakeKafkaDataSource(datasource.DataSource):
    """Mimics the Spark Kafka connector's schema and returns one record to authenticated readers."""

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int, "
            "headers array<struct<key: string, value: binary>>"
        )

    def reader(self, schema):
        return FakeKafkaReader(self.options)

    def streamReader(self, schema):
        return FakeKafkaStreamReader(self.reader(schema))


class FakeKafkaReader(datasource.DataSourceReader):
    def __init__(self, options):
        assert 'username="reader"' in options["kafka.sasl.jaas.config"]
        self.topic = options["subscribe"]

    def read(self, partition):
        yield (b"k", b"v", self.topic, 3, 7, START, 0, [("hop", b"1")])


class FakeKafkaStreamReader(datasource.DataSourceStreamReader):
    def __init__(self, reader):
        self.reader = reader

    def initialOffset(self):
        return {"offset": 7}

    def latestOffset(self):
        return {"offset": 8}

    def partitions(self, start, end):
        return [datasource.InputPartition(0)]

    def read(self, partition):
        return self.reader.read(partition)


@pytest.fixture
def stand_in_connector(spark, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(kafka, "CONNECTOR", FakeKafkaDataSource.name())


def build_reader_options(overrides=None):
    return kafka.reader_options(
        Settings(SOURCE_DEFAULTS, BROKER_CONFIG, overrides or {}), cores=100
    )


def test_default_options_use_sasl_earliest_offsets_and_bounded_partitioned_batches():
    assert build_reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "input-topic",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "25000000",
        "minPartitions": "200",
        "kafka.group.id": "my-group",
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule "
        'required username="reader" password="made\\"up";',
    }


def test_consumer_properties_pass_through_but_named_settings_take_precedence():
    overrides = {
        "kafka.group.id": "other",
        "kafka.max.poll.records": "9",
        "batch.max.records": "50",
    }
    options = build_reader_options(overrides)
    assert options["kafka.group.id"] == "my-group"
    assert (options["kafka.max.poll.records"], options["maxOffsetsPerTrigger"]) == (
        "9",
        "50",
    )


def test_subscription_can_start_from_timestamp():
    options = build_reader_options({"starting.time": "1970-01-02"})
    assert options["startingTimestamp"] == "86400000"


def test_sasl_without_credentials_raises():
    with pytest.raises(SettingsError, match="SASL needs"):
        build_reader_options({"sasl.password": ""})


def test_kafka_topic_reads_raw_records_and_redacts_credentials(
    spark, stand_in_connector
):
    topic = kafka.KafkaTopic(spark, Settings(SOURCE_DEFAULTS, BROKER_CONFIG))
    records_df = topic.read()
    expected = record(7, partition=3, headers=[("hop", b"1")], topic="input-topic")
    assert_results_equal(records_df, make_df(spark, [expected]))
    assert "made" not in repr(topic) + get_query_plan(records_df)


def test_subscription_ingests_topic_from_configured_broker(spark, stand_in_connector):
    with session_settings(
        spark, {f"spark.logweir.{name}": BROKER_CONFIG[name] for name in BROKER_CONFIG}
    ):
        ((*summary, subscription),) = collect_sorted_rows(
            secured_broker_subscribe(spark, "unused")
        )
    assert summary == ["input-topic", 3, 1, 7, 8, "broker"]
    assert "broker.invalid" in subscription and "made" not in subscription


def test_builds_subscription_and_ingests_export_when_no_broker_is_configured(
    spark, odd, odd_dir
):
    summary_rows = collect_sorted_rows(secured_broker_subscribe(spark, odd_dir))
    for (
        *partition,
        row_count,
        first_offset,
        next_offset,
        source_type,
        subscription,
    ) in summary_rows:
        offsets = [
            row.record_offset
            for row in odd["input_records"]
            if list(row[:2]) == partition
        ]
        assert (row_count, first_offset, next_offset, source_type) == (
            len(offsets),
            min(offsets),
            max(offsets) + 1,
            "export",
        )
        assert (
            "'my-group'" in subscription
            and "'kafka.sasl.jaas.config': '***'" in subscription
        )
    assert sum(row[2] for row in summary_rows) == len(odd["input_records"])


def test_seek_sets_starting_offset_for_every_partition(spark):
    topic = kafka.KafkaTopic(
        spark, Settings(BROKER_CONFIG, {"topic": "t", "topic.partitions": "3"})
    )
    topic.seek({("t", 1): 70, ("other", 0): 5})
    assert json.dumps({"t": {"0": -2, "1": 70, "2": -2}}) in repr(topic)


def test_export_batch_size_depends_only_on_core_count(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        bytes_per_core = (
            Export(spark, "unused").batch_bytes / spark.sparkContext.defaultParallelism
        )
    assert bytes_per_core == BATCH_BYTES_PER_CORE


def get_staged_steps(source, transform=lambda df: df):
    """Stage the source and return a DataFrame for each pending step."""
    return [
        source.spark.read.parquet(path) for path in source.stage(transform).values()
    ]


def get_offsets_by_step(source):
    return [
        [offset for (offset,) in collect_sorted_rows(step_df, "record_offset")]
        for step_df in get_staged_steps(source)
    ]


@pytest.mark.parametrize("steps", [3, MAX_STEPS_WITHOUT_SHUFFLE + 1])
def test_steps_cover_all_rows_in_increasing_offset_order(spark, odd_dir, folder, steps):
    export = Export.of_table(spark, odd_dir, "input_records")
    assert len(get_staged_steps(Stepped(export, folder, steps))) == steps
    staged_df = spark.read.option("basePath", f"{folder}/arrival=0").parquet(
        f"{folder}/*/step=*"
    )
    assert_results_equal(staged_df.drop("step"), export.read())
    offset_ranges_df = staged_df.groupBy(*PARTITION, "step").agg(
        F.min("record_offset"), F.max("record_offset")
    )
    for previous, current in pairwise(collect_sorted_rows(offset_ranges_df)):
        assert previous[:2] != current[:2] or previous[-1] < current[-2]


def test_step_byte_sizes_are_balanced_despite_offset_gap_and_large_values(
    spark, tmp_path, folder
):
    records = [
        record(n, b"x" * (4000 if n < 200 else 100)) for n in [*range(3000), 2**50]
    ]
    source = MicroBatchSource(spark, tmp_path / "feed", records)
    step_dfs = get_staged_steps(Stepped(Export(spark, source.path), folder, 5))
    sizes = [
        sum(
            len(value) + 64 for (value,) in collect_sorted_rows(step_df, "record_value")
        )
        for step_df in step_dfs
    ]
    assert len(sizes) == 5 and max(sizes) < 1.1 * min(sizes)


def test_only_required_rows_and_columns_are_staged(spark, tmp_path, folder):
    source = Export(
        spark, MicroBatchSource(spark, tmp_path / "feed", [record(1), record(2)]).path
    )
    (step_df,) = get_staged_steps(
        Stepped(source, folder), lambda df: df.select("record_offset").limit(1)
    )
    assert collect_sorted_rows(step_df) == [(1,)]


def test_only_new_and_replaced_files_are_staged(spark, tmp_path, folder):
    source = MicroBatchSource(spark, tmp_path / "feed", [record(1), record(2)])
    export = Export(spark, source.path)
    assert get_offsets_by_step(Stepped(export, folder)) == [[1, 2]]
    assert get_offsets_by_step(Stepped(export, folder)) == [[1, 2]]

    first_file = Path(source.path, "0.parquet")
    original_size = export.files()[0].size
    first_file.unlink()
    source.add([record(3), record(4)])
    os.utime(first_file)
    assert export.files()[0].size == original_size
    assert get_offsets_by_step(Stepped(export, folder)) == [[1, 2], [3, 4]]

    source.add([record(5)])
    assert get_offsets_by_step(Stepped(export, folder)) == [[1, 2], [3, 4], [5]]
