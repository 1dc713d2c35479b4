"""Test raw record decoding and the policies for handling null keys and values."""

import pytest
from pyspark.errors import PySparkException

from logweir.operators.envelopes import (
    DEFECTS,
    decode,
    filter_defective_records,
    drop_defective_records,
)
from tests.building import make_df, record
from tests.comparing import collect_sorted_rows

# The malformed bytes are synthetic test data.
RECORDS = [
    record(0, key="ключ".encode(), value="値😀\x00".encode()),
    record(1, key=None),
    record(2, value=None),
    record(3, key=b"", value=b""),
    record(4, key=b"\xc3", value=b"\xffA"),
    record(5, key=None, value=None),
]


def test_decode_preserves_null_and_empty_values(spark):
    assert collect_sorted_rows(
        decode(make_df(spark, RECORDS)), "record_offset", "key_text", "value_text"
    ) == [
        (0, "ключ", "値😀\x00"),
        (1, None, "v"),
        (2, "k", None),
        (3, "", ""),
        (4, "\ufffd", "\ufffdA"),
        (5, None, None),
    ]


def test_decode_does_not_truncate_long_values(spark):
    text = "é" * 500_000 + "end"
    assert collect_sorted_rows(
        decode(make_df(spark, [record(0, text.encode())])), "value_text"
    ) == [(text,)]


def test_key_is_required_only_when_keep_key_is_enabled(spark):
    records_df = make_df(spark, RECORDS)
    assert collect_sorted_rows(decode(records_df, on_null="drop"), "record_offset") == [
        (0,),
        (3,),
        (4,),
    ]
    keyless_df = decode(records_df, keep_key=False, on_null="drop")
    assert collect_sorted_rows(keyless_df, "record_offset", "key_text") == [
        (n, None) for n in (0, 1, 3, 4)
    ]


def test_fail_on_null_reports_record_position(spark):
    assert decode(make_df(spark, RECORDS[3:5]), on_null="fail").count() == 2
    with pytest.raises(
        PySparkException, match=r"undecodable record \(null_value\) at t/0/2"
    ):
        decode(make_df(spark, RECORDS[2:5]), on_null="fail").count()


def test_rejects_unknown_null_policy(spark):
    with pytest.raises(ValueError, match="keep, drop or fail"):
        decode(make_df(spark, RECORDS), on_null="skip")


def test_every_record_is_valid_or_has_rejection_reasons(spark):
    records_df = make_df(spark, RECORDS)
    assert collect_sorted_rows(
        drop_defective_records(records_df, DEFECTS), "record_offset"
    ) == [(0,), (3,)]
    assert collect_sorted_rows(
        filter_defective_records(records_df, DEFECTS), "record_offset", "reasons"
    ) == [
        (1, "null_key"),
        (2, "null_value"),
        (4, "malformed_key,malformed_value"),
        (5, "null_key,null_value"),
    ]
