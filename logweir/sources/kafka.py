"""Source for a live Kafka topic. Requires Spark's Kafka connector on the classpath."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.errors import SettingsError
from logweir.functions import clock
from logweir.settings import Settings, mask_secrets
from logweir.sources.base import Offsets, Prepare, Source

CONNECTOR = "kafka"

# By default, batch size is capped and each Kafka partition is read by multiple tasks.
BATCH_RECORDS_PER_CORE = 250_000
TASKS_PER_CORE = 2
# The connector's sentinel value for a partition's earliest offset.
_EARLIEST = -2

# Settings passed through to the Kafka client under the same names.
_CLIENT_SETTINGS = (
    "bootstrap.servers",
    "group.id",
    "security.protocol",
    "sasl.mechanism",
    "sasl.jaas.config",
)
# Maps setting names to Spark connector options.
_CONNECTOR_OPTIONS = {
    "starting.offsets": "startingOffsets",
    "batch.max.records": "maxOffsetsPerTrigger",
    "source.parallelism": "minPartitions",
    "fail.on.data.loss": "failOnDataLoss",
}
_PLAIN_LOGIN = (
    "org.apache.kafka.common.security.plain.PlainLoginModule required "
    'username="{username}" password="{password}";'
)


def reader_options(settings: Settings, cores: int) -> dict[str, str]:
    """Build the connector options from a job's settings and the cluster's core count.

    Any consumer property can be passed through as ``kafka.NAME``; named settings take precedence.
    ``sasl.username`` and ``sasl.password`` configure SASL/PLAIN unless ``sasl.jaas.config`` is set.
    """
    options = {
        name: value for name, value in settings.items() if name.startswith("kafka.")
    }
    options |= {
        "kafka.bootstrap.servers": settings.text("bootstrap.servers"),
        "subscribe": settings.text("topic"),
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": str(BATCH_RECORDS_PER_CORE * cores),
        "minPartitions": str(TASKS_PER_CORE * cores),
    }
    if settings.get("sasl.password"):
        options["kafka.sasl.jaas.config"] = _PLAIN_LOGIN.format(
            username=_escape_quoted_value(settings.text("sasl.username")),
            password=_escape_quoted_value(settings["sasl.password"]),
        )
    if starting_time := settings.instant("starting.time"):
        options["startingTimestamp"] = str(
            clock.epoch_micros(starting_time) // clock.MILLISECOND
        )
        options["startingOffsetsByTimestampStrategy"] = "latest"
    option_map = {
        name: f"kafka.{name}" for name in _CLIENT_SETTINGS
    } | _CONNECTOR_OPTIONS
    options |= {
        option: settings[name]
        for name, option in option_map.items()
        if settings.get(name)
    }

    uses_sasl = options.get("kafka.security.protocol", "").startswith("SASL")
    if uses_sasl and "kafka.sasl.jaas.config" not in options:
        raise SettingsError(
            "SASL needs sasl.username and sasl.password, or sasl.jaas.config"
        )
    return options


def _escape_quoted_value(text: str) -> str:
    return text.replace("\\", "\\\\").replace('"', '\\"')


def to_raw_records(kafka_df: DataFrame) -> DataFrame:
    """Map the connector's columns to the raw record schema."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("timestampType").alias("ts_type"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.col("headers").cast(
            "array<struct<header_key: string, header_value: binary>>"
        ),
    )


class KafkaTopic(Source):
    """A topic subscription. Spark reads each offset in only one batch, so none is redelivered."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._options = reader_options(settings, spark.sparkContext.defaultParallelism)
        self._partitions = settings.integer("topic.partitions", 0)
        super().__init__(
            spark, settings.get("source.name") or settings["topic"], identity=()
        )

    def read(self) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame."""
        return to_raw_records(
            self.spark.read.format(CONNECTOR).options(**self._options).load()
        )

    def stream(self, prepare: Prepare) -> DataFrame:
        reader = self.spark.readStream.format(CONNECTOR).options(**self._options)
        return prepare(to_raw_records(reader.load()))

    def seek(self, offsets: Offsets) -> None:
        """Start reading at ``offsets``, and at the earliest offset in all other partitions.

        The connector requires every partition to be listed, so ``topic.partitions`` must be set
        if the highest partition is missing from ``offsets``. A starting timestamp takes precedence
        and does not need this list.
        """
        topic = self._options["subscribe"]
        by_partition = {
            p: offset for (name, p), offset in offsets.items() if name == topic
        }
        if by_partition:
            partitions = range(max(self._partitions, max(by_partition) + 1))
            starting_offsets = {p: by_partition.get(p, _EARLIEST) for p in partitions}
            self._options["startingOffsets"] = json.dumps({topic: starting_offsets})

    def __repr__(self) -> str:
        return f"KafkaTopic({mask_secrets(self._options)})"
