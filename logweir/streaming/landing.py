"""Jobs that ingest a topic's records into landing tables, without aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.records import (
    all_headers,
    header_count,
    last_header,
    decode_utf8,
)
from logweir.operators import payloads
from logweir.operators.envelopes import (
    DEFECTS,
    NullPolicy,
    decode,
    build_stage_lines,
    filter_defective_records,
    drop_defective_records,
)
from logweir.schemas import (
    ENVELOPE_SCHEMA,
    POSITION,
    POSITION_FIELDS,
    RECORD_SCHEMA,
    REJECT_SCHEMA,
)
from logweir.sinks.tables import PartitionedTable
from logweir.sources.base import SOURCE_NAME, Source
from logweir.sources.exports import Export, restore_empty_topics
from logweir.streaming.job import AppendingJob, Job


class EnvelopeJob(AppendingJob):
    """Decodes every record into an envelope, without deduplicating redeliveries.

    Keys are set to null for the sources in ``drop_keys_of``, which must belong to a
    ``UnionSource``. ``on_null`` sets whether to keep, drop or fail on a null key or value.
    """

    name = "decode"
    schema = ENVELOPE_SCHEMA
    once_each = False

    def __init__(
        self,
        source: Source,
        folder: str,
        drop_keys_of: Sequence[str] = (),
        on_null: NullPolicy = "keep",
    ):
        super().__init__(source, folder)
        self.drop_keys_of = list(drop_keys_of)
        self.on_null = on_null

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.drop_keys_of:
            keep_key = ~F.col(SOURCE_NAME).isin(self.drop_keys_of)
            stream = stream.withColumn(
                "record_key", F.when(keep_key, F.col("record_key"))
            )
        return decode(stream, on_null=self.on_null)


class QuarantineJob(Job):
    """Splits a topic into ``clean`` envelopes and a ``quarantine`` of raw rejects with reasons."""

    name = "quarantine"

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        self.clean = self.batch_table("clean", ENVELOPE_SCHEMA)
        self.quarantine = self.batch_table("quarantine", REJECT_SCHEMA)

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.clean.write(decode(drop_defective_records(df, DEFECTS)), batch_id)
        self.quarantine.write(filter_defective_records(df, DEFECTS), batch_id)

    def result(self) -> DataFrame:
        return self.quarantine.read()


class ArchiveJob(AppendingJob):
    """Archives deduplicated raw records, partitioned by topic and UTC date."""

    name = "archive"
    schema = f"{RECORD_SCHEMA}, record_day date"

    def __init__(self, source: Source, folder: str):
        super().__init__(source, folder)
        partition_cols = ("topic", "record_day")
        self.table = PartitionedTable(
            self.spark, self.table.path, self.schema, partition_cols
        )

    def output(self, df: DataFrame) -> DataFrame:
        return df.withColumn("record_day", clock.utc_date("record_ts"))

    def result(self) -> DataFrame:
        return restore_empty_topics(self.table.read())

    def as_source(self) -> Export:
        """Return the archive as a source of raw records for other jobs."""
        return Export(
            self.spark, self.table.path, name=f"archive of {self.source.name}"
        )


class RoutingHeadersJob(AppendingJob):
    """Extracts message metadata and routing headers into columns."""

    name = "routing-headers"
    schema = (
        f"{POSITION_FIELDS}, message_id string, producer string, content_type string, "
        "hops array<string>, header_count int"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.narrow(
            stream,
            *POSITION,
            message_id=last_header("message-id"),
            producer=last_header("producer"),
            content_type=last_header("content-type"),
            hops=all_headers("hop"),
            header_count=header_count(),
        )


class PayloadJob(AppendingJob):
    """Parses JSON payloads into typed columns, preserving the raw text of malformed payloads."""

    name = "payload-fields"
    schema = (
        f"{POSITION_FIELDS}, parse_state string, payload_id bigint, payload_type string, "
        "amount double, region string, tag_count int, note string, malformed_text string"
    )
    sql_settings = payloads.JSON_SETTINGS

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Parse payloads in the read stage, so that only typed fields are shuffled."""
        text_df = self.source.on_all_cores(stream).withColumn(
            "value_text", decode_utf8("record_value")
        )
        return self.narrow(
            payloads.parse_payloads(text_df),
            *POSITION,
            "parse_state",
            payload_id=payloads.integer_field("id"),
            payload_type=payloads.string_field("type"),
            amount=payloads.number_field("amount"),
            region=payloads.string_field("origin.region"),
            tag_count=payloads.array_length("tags"),
            note=payloads.string_field("note"),
            malformed_text=F.when(
                F.col("parse_state") == "malformed", F.col("value_text")
            ),
        )


class StageAuditJob(AppendingJob):
    """Stores the audit line that each stage of the staged job emits for a record."""

    name = "stage-audit"
    schema = f"{POSITION_FIELDS}, stage string, message string"

    def output(self, df: DataFrame) -> DataFrame:
        return build_stage_lines(decode(df, on_null="drop")).withColumnRenamed(
            "line", "message"
        )
