"""Jobs that rebuild a table from a retained topic or from worker output.

Each writes a ``VersionedTable`` and returns its contents, so a rerun replaces the previous result.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock
from logweir.operators import offsets
from logweir.operators.envelopes import decode
from logweir.operators.status import DEFAULT_LANES, status_lines_in_time_order
from logweir.reports import stdout
from logweir.schemas import (
    PARTITION,
    POSITION,
    POSITION_FIELDS,
    POSITION_KEY,
    RECORD_SCHEMA,
    TABLE_SCHEMAS,
)
from logweir.session import cached
from logweir.sinks.tables import VersionedTable


def backfill_status_lines(
    records: DataFrame,
    folder: str,
    start_time: datetime,
    num_lanes: int = DEFAULT_LANES,
) -> DataFrame:
    """Run the status job as a deterministic batch, counting each lane in record timestamp order."""
    schema = f"{POSITION_FIELDS}, lane int, record_count bigint, message string"
    status_lines = status_lines_in_time_order(records, start_time, num_lanes)
    return VersionedTable(records.sparkSession, folder, schema).replace(status_lines)


def compact(records: DataFrame, folder: str) -> DataFrame:
    """Keep the latest record per key and partition, unchanged, unless it is a tombstone.

    ``superseded`` counts the key's earlier records. Records with a null key are dropped.
    """
    keyed_df = records.filter(F.isnotnull("record_key"))
    key_cols = ["key_hash", "record_key", *PARTITION]
    # Selecting a whole record uses a sort-based aggregate, which is much faster on a key hash.
    hashed_df = keyed_df.withColumn("key_hash", F.xxhash64("record_key"))
    latest = F.max_by(F.struct(*keyed_df.drop(*key_cols).columns), "record_offset")
    latest_df = (
        hashed_df.groupBy(*key_cols)
        .agg(latest.alias("last"))
        .select(*key_cols, "last.*")
    )
    counts_df = (
        offsets.build_offset_bitmaps(hashed_df, (*key_cols, "record_offset"))
        .groupBy(*key_cols)
        .agg((offsets.count_bits("bits") - 1).alias("superseded"))
    )
    table = VersionedTable(
        records.sparkSession, folder, f"{RECORD_SCHEMA}, superseded bigint"
    )
    return table.replace(
        latest_df.filter(F.isnotnull("record_value")).join(counts_df, key_cols)
    )


def merge_into_store(
    records: DataFrame, stored_df: DataFrame, folder: str, merged_at: datetime
) -> DataFrame:
    """Upsert topic records into a copy of ``stored_df``, repairing missing and corrupt rows.

    ``merge_action`` records the action taken for each row. Inserted and updated rows get
    ``merged_at`` as their ``saved_at``; it is a parameter so that reruns are deterministic.
    """
    source_df = (
        decode(records, on_null="drop")
        .select(*POSITION, "key_text", "value_text")
        .dropDuplicates(list(POSITION_KEY))
    )
    is_unchanged = (F.col("key_text") == F.col("record_key")) & (
        F.col("value_text") == F.col("record_value")
    )
    merge_action = (
        F.when(F.isnull("is_stored"), "inserted")
        .when(F.isnull("key_text"), "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    is_upserted = F.col("merge_action").isin("inserted", "updated")
    upserted_at = clock.instant(merged_at)
    merged_df = (
        source_df.join(
            stored_df.withColumn("is_stored", F.lit(True)), list(POSITION_KEY), "full"
        )
        .withColumn("merge_action", merge_action)
        .withColumns(
            {
                "record_key": F.coalesce("key_text", "record_key"),
                "record_value": F.coalesce("value_text", "record_value"),
                "saved_at": F.when(is_upserted, upserted_at).otherwise(
                    F.col("saved_at")
                ),
            }
        )
    )
    schema = f"{TABLE_SCHEMAS['stored_records']}, merge_action string"
    return VersionedTable(records.sparkSession, folder, schema).replace(merged_df)


def recover_saved_lines(stdout_df: DataFrame, folder: str) -> DataFrame:
    """Load envelopes that earlier runs only logged as saved into the ``recovered`` table.

    Truncated or malformed lines with the save prefix go to the ``quarantine`` table.
    """
    spark = stdout_df.sparkSession
    quarantine = VersionedTable(
        spark, f"{folder}/quarantine", TABLE_SCHEMAS["stdout_lines"]
    )
    recovered = VersionedTable(
        spark,
        f"{folder}/recovered",
        "partition_no int, record_offset bigint, record_key string, record_value string, "
        "attempt_id bigint, times_printed bigint",
    )
    with cached(stdout.with_saved_envelope(stdout_df)) as save_lines:
        quarantine.replace(save_lines.filter(~F.col("fits")))
        return recovered.replace(stdout.get_latest_envelopes(save_lines.filter("fits")))
