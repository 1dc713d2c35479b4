"""Decodes raw records into envelopes with string keys and values, applying a null policy."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.errors import SettingsError
from logweir.functions import lines
from logweir.functions.records import as_column, is_invalid_utf8, decode_utf8
from logweir.schemas import POSITION

NullPolicy = Literal["keep", "drop", "fail"]

MISSING = ("null_key", "null_value")
DEFECTS = (*MISSING, "malformed_key", "malformed_value")


def _has_defect(defect: str) -> Column:
    defect_type, field = defect.split("_")
    raw = F.col(f"record_{field}")
    return raw.isNull() if defect_type == "null" else is_invalid_utf8(raw)


def _has_any_defect(defects: Sequence[str]) -> Column:
    return reduce(or_, map(_has_defect, defects))


def _defect_reasons(defects: Sequence[str]) -> Column:
    return F.concat_ws(
        ",", *(F.when(_has_defect(defect), defect) for defect in defects)
    )


def filter_defective_records(records: DataFrame, defects: Sequence[str]) -> DataFrame:
    """Return the raw records with any of ``defects``, listed in an added ``reasons`` column."""
    return records.filter(_has_any_defect(defects)).withColumn(
        "reasons", _defect_reasons(defects)
    )


def drop_defective_records(records: DataFrame, defects: Sequence[str]) -> DataFrame:
    return records.filter(~_has_any_defect(defects))


def fail_on_defects(records: DataFrame, defects: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails on a record with any of ``defects``, reporting its position."""
    message = lines.format_template(
        "undecodable record ({reasons}) at {topic}/{partition_no}/{record_offset}",
        reasons=_defect_reasons(defects),
        **{name: name for name in POSITION},
    )
    return records.filter(
        F.when(_has_any_defect(defects), F.raise_error(message)).otherwise(True)
    )


def decode(
    records: DataFrame,
    *extra_cols: Column,
    keep_key: bool = True,
    on_null: NullPolicy = "keep",
) -> DataFrame:
    """Decode keys and values as UTF-8, keeping position, timestamp, headers and ``extra_cols``.

    ``on_null`` controls how null values are handled, and null keys too if ``keep_key`` is set.
    Empty bytes are not treated as null. Null headers become an empty array.
    """
    null_defects = MISSING if keep_key else ("null_value",)
    if on_null == "drop":
        records = drop_defective_records(records, null_defects)
    elif on_null == "fail":
        records = fail_on_defects(records, null_defects)
    elif on_null != "keep":
        raise SettingsError(
            f"the null policy must be keep, drop or fail, not {on_null!r}"
        )
    return records.select(
        *POSITION,
        "record_ts",
        (decode_utf8("record_key") if keep_key else F.lit(None).cast("string")).alias(
            "key_text"
        ),
        decode_utf8("record_value").alias("value_text"),
        F.coalesce("headers", F.array()).alias("headers"),
        *extra_cols,
    )


def build_stage_lines(
    envelopes: DataFrame, sent: Column | str = "value_text"
) -> DataFrame:
    """Return three rows per envelope, with the log ``line`` of each ``stage`` of the staged job."""
    stage_cols = {"save": "envelope", "transform": "value_text", "call": "sent"}
    stage_lines = (
        F.struct(
            F.lit(stage).alias("stage"),
            lines.format_stage_line(stage, column).alias("line"),
        )
        for stage, column in stage_cols.items()
    )
    formatted = envelopes.withColumns(
        {"envelope": lines.format_envelope(), "sent": as_column(sent)}
    )
    return formatted.select(*POSITION, F.inline(F.array(*stage_lines)))
