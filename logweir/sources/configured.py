"""Build a source from job settings."""

from pyspark.sql import SparkSession

from logweir.settings import Settings
from logweir.sources.exports import Export
from logweir.sources.kafka import KafkaTopic


def open_topic(spark: SparkSession, settings: Settings) -> Export | KafkaTopic:
    """Return the export at ``source.path`` if set, otherwise the configured Kafka ``topic``."""
    if not settings.get("source.path"):
        return KafkaTopic(spark, settings)
    return Export(
        spark,
        settings["source.path"],
        name=settings.get("source.name"),
        batch_bytes=settings.integer("batch.max.bytes"),
        is_ordered=settings.flag("source.ordered"),
    )
