"""Record content reports: headers, payload fields and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.functions.records import (
    has_key_and_value,
    is_invalid_utf8,
    last_header,
    decode_utf8,
)
from logweir.operators import offsets, payloads
from logweir.operators.joins import broadcast_or_salted_join
from logweir.schemas import NONE_LABEL, PARTITION, POSITION
from logweir.session import materialized, session_settings


def explode_headers(records: DataFrame) -> DataFrame:
    """Return one row per header, with its index. ``is_last`` marks the entry a lookup returns."""
    # Wrap header names in structs for null-safe equality.
    names = F.transform("headers", lambda header: F.struct(header.header_key))
    name = F.col("entry.header_key")
    value = F.col("entry.header_value")
    last_pos = F.array_size("names_from_end") - F.array_position(
        "names_from_end", F.struct(name)
    )
    return (
        records.select(*POSITION, "headers")
        .distinct()
        .withColumn("names_from_end", F.reverse(names))
        .select("*", F.posexplode("headers").alias("header_pos", "entry"))
        .select(
            *POSITION,
            "header_pos",
            name,
            decode_utf8(value).alias("header_text"),
            F.octet_length(value).alias("header_bytes"),
            (F.col("header_pos") == last_pos).alias("is_last"),
        )
    )


def decode_health(records: DataFrame) -> DataFrame:
    """Report null, empty and malformed record counts and max value size per producer and day."""
    size = F.col("value_bytes")
    record_stats = records.select(
        *POSITION,
        clock.utc_date("record_ts").alias("record_day"),
        F.coalesce(last_header("producer"), F.lit(NONE_LABEL)).alias("producer"),
        F.isnull("record_key").alias("lacks_key"),
        F.octet_length("record_value").alias("value_bytes"),
        is_invalid_utf8("record_value").alias("is_malformed"),
    ).distinct()
    return record_stats.groupBy("record_day", "producer").agg(
        F.count("*").alias("records"),
        F.count_if("lacks_key").alias("null_keys"),
        F.count_if(size.isNull()).alias("null_values"),
        F.count_if(size == 0).alias("empty_values"),
        F.count_if("is_malformed").alias("malformed_values"),
        F.count_if(F.col("lacks_key") | size.isNull()).alias("undecodable"),
        F.max(size).alias("max_value_bytes"),
    )


def find_poison_pills(records: DataFrame) -> DataFrame:
    """Find the offset that blocks a strict job in each partition and count the blocked records."""
    bitmaps = materialized(
        records.groupBy(
            *PARTITION, offsets.bitmap_word_index("record_offset").alias("word")
        ).agg(
            offsets.bitmap_agg_if(F.lit(True)).alias("bits"),
            offsets.bitmap_agg_if(~has_key_and_value()).alias("poison"),
            offsets.bitmap_agg_if(F.isnull("record_key")).alias("keyless"),
        ),
        "poison-words",
    )
    blocked_offset = F.min(offsets.lowest_offset("word", "poison"))
    cause = F.when(
        F.min(offsets.lowest_offset("word", "keyless")) == blocked_offset, "null key"
    )
    first_poison_pills = bitmaps.groupBy(*PARTITION).agg(
        blocked_offset.alias("blocked_offset"),
        cause.when(blocked_offset.isNotNull(), "null value").alias("cause"),
    )
    blocked_bits = offsets.bits_at_or_above("word", "bits", "blocked_offset")
    return (
        broadcast_or_salted_join(bitmaps, first_poison_pills, PARTITION, ["word"])
        .groupBy(*first_poison_pills.columns)
        .agg(
            offsets.count_bits(offsets.bitmap_and_not("bits", blocked_bits)).alias(
                "records_before"
            ),
            offsets.count_bits(blocked_bits).alias("records_blocked"),
            offsets.count_bits("poison").alias("poison_records"),
        )
    )


def elapsed_parts(records: DataFrame, start: datetime) -> DataFrame:
    """Split the time from ``start`` to each record into parts, forward and reversed as printed."""
    start_ts = clock.instant(start)
    forward_parts = clock.elapsed(start_ts, "record_ts")._asdict()
    printed_parts = clock.elapsed("record_ts", start_ts)._asdict()
    timestamps = records.select(*POSITION, "record_ts").distinct()
    return timestamps.select(
        *POSITION,
        *(part.alias(name) for name, part in forward_parts.items()),
        *(
            printed_parts[name].alias(f"printed_{name}")
            for name in ("hours", "minutes", "seconds")
        ),
    )


def payload_profile(records: DataFrame) -> DataFrame:
    """Profile top-level payload fields by name and JSON type: frequency, first and last seen."""
    deduplicated = records.select(*POSITION, "record_ts", "record_value").distinct()
    decoded = deduplicated.select(
        "record_ts", decode_utf8("record_value").alias("value_text")
    )
    with session_settings(records.sparkSession, payloads.JSON_SETTINGS):
        fields = payloads.explode_fields(
            payloads.filter_json_objects(decoded), "record_ts"
        )
        # Count each object once: at its first field, or at the null row if the object is empty.
        counts = fields.groupBy(
            "field_name", payloads.json_type("value").alias("json_type")
        ).agg(
            F.count("*").alias("records"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("objects"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
        counts = materialized(counts, "payload-fields")
    share = F.col("records") / counts.agg(F.sum("objects")).scalar()
    return counts.filter(F.isnotnull("field_name")).select(
        "field_name",
        "json_type",
        "records",
        share.alias("share"),
        "first_ts",
        "last_ts",
    )
