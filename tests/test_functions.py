"""Test column expressions against their plain Python equivalents."""

from datetime import UTC, datetime, timedelta
from itertools import product

import pytest

from logweir.functions import clock, lines, records
from logweir.operators.envelopes import decode
from tests.building import NO_TIME, START, timestamp_at, make_df, record
from tests.comparing import collect_sorted_rows

# Boundary values of the UTF-8 byte ranges, used to generate malformed test input.
EDGE_BYTES = (
    b"\x00A\x7f\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
)


def test_utf8_decoding_matches_python(spark):
    byte_strings = [
        bytes(raw) for length in range(5) for raw in product(EDGE_BYTES, repeat=length)
    ]
    decoded_df = make_df(spark, zip(byte_strings), "raw binary").select(
        "raw", records.decode_utf8("raw"), records.is_invalid_utf8("raw")
    )
    texts = [raw.decode(errors="replace") for raw in byte_strings]
    expected = [
        (raw, text, text.encode() != raw) for raw, text in zip(byte_strings, texts)
    ]
    assert collect_sorted_rows(decoded_df) == sorted(expected)


def test_duplicate_headers_resolve_to_last_value_even_if_null(spark):
    header_lists = [
        None,
        [],
        [("a", b"1"), ("A", b"2"), (None, b"3")],
        [("a", b"1"), ("b", b"2"), ("a", b"")],
        [("a", b"1"), ("a", None)],
    ]
    actual_df = make_df(
        spark, (record(n, headers=headers) for n, headers in enumerate(header_lists))
    ).select(
        "record_offset",
        records.last_header("a"),
        records.id_header("a"),
        records.all_headers("a"),
        records.header_count(),
    )
    assert collect_sorted_rows(actual_df) == [
        (0, None, None, [], 0),
        (1, None, None, [], 0),
        (2, "1", "1", ["1"], 3),
        (3, "", None, ["1", ""], 3),
        (4, None, None, ["1"], 2),
    ]


@pytest.mark.parametrize(
    ("end", "forward", "printed"),
    [
        (START, (0, 0, 0, 0, 0), "0 hours, 0 minutes, 0 seconds."),
        (
            timestamp_at(seconds=7.18),
            (7, 0, 0, 0, 7),
            "0 hours, 0 minutes, -8 seconds.",
        ),
        (
            timestamp_at(microseconds=-1),
            (-1, 0, 0, 0, -1),
            "0 hours, 0 minutes, 0 seconds.",
        ),
        (
            timestamp_at(hours=26, seconds=61),
            (93_661, 1, 2, 1, 1),
            "-2 hours, -1 minutes, -1 seconds.",
        ),
    ],
)
def test_elapsed_time_is_floored_and_formatted_as_start_minus_end(
    spark, end, forward, printed
):
    start = clock.instant(START)
    end = clock.instant(end)
    actual_df = spark.range(1).select(
        *clock.elapsed(start, end), lines.time_taken(start, end)
    )
    assert collect_sorted_rows(actual_df) == [(*forward, printed)]


def test_timestamps_are_formatted_parsed_and_floored_in_utc(spark):
    timestamps = [
        NO_TIME,
        timestamp_at(microseconds=-1),
        START,
        datetime(2025, 3, 30, 2, 30, 0, 5, tzinfo=UTC),
    ]
    formatted_col = clock.format_iso_utc("moment")
    actual_df = make_df(spark, zip(timestamps), "moment timestamp").select(
        clock.parse_utc(formatted_col),
        formatted_col,
        clock.utc_date("moment"),
        clock.floor_time("moment", clock.HOUR),
    )
    assert collect_sorted_rows(actual_df) == [
        (
            ts,
            ts.strftime("%Y-%m-%dT%H:%M:%S.%f"),
            ts.date(),
            ts - (ts - START) % timedelta(hours=1),
        )
        for ts in timestamps
    ]


def test_envelope_is_formatted_without_escaping(spark):
    headers = [("a", b"1"), ("a", None), (None, b"\xff")]
    edge_case_record = record(
        5, value=b"}', key='x\n", key=None, partition=3, headers=headers
    )
    envelopes_df = decode(make_df(spark, [edge_case_record, record(6)]))
    assert collect_sorted_rows(envelopes_df.select(lines.format_envelope())) == [
        ("KafkaInput{headers=[], key='k', value='v', partition=0, offset=6}",),
        (
            "KafkaInput{headers=[a=1, a=null, null=\ufffd], key='null', value='}', key='x\n', "
            "partition=3, offset=5}",
        ),
    ]
