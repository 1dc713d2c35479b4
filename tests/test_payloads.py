"""Test strict JSON parsing against Python's json module."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.errors import SettingsError
from logweir.functions import oversized_json
from logweir.operators import payloads
from logweir.plans import contents
from logweir.session import session_settings
from tests.building import START, make_df, record, write_tables
from tests.comparing import collect_sorted_rows

# Synthetic test inputs, most of them intentionally malformed.
JSON_DOCUMENTS = [
    *(
        None,
        "",
        " ",
        "{}",
        " \t{}\r\n",
        "[]",
        "null",
        "12",
        '"{}"',
        "{} {}",
        "{}x",
        "{},1",
        "{}]",
    ),
    *(
        "1],[2",
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        "\ufeff{}",
        "\x0b{}",
        "{}\x00",
        "/**/{}",
    ),
    *(
        '{"a":1,"a":"last"}',
        '{"a":"first","a":null}',
        '{"A":1}',
        '{"\\u0061":2}',
        '{"b":{"a":1}}',
    ),
]
FIELD_VALUES = [
    *(
        "0",
        "-0",
        "-12",
        "1.0",
        "1e2",
        "1E-2",
        "0.1",
        "1e-400",
        "01",
        "+1",
        ".5",
        "1.",
        "NaN",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808", "1" * 50),
    *(
        "0." + "3" * 45,
        "123456789.123456789",
        '"1"',
        '""',
        '"\\n\\u00e9\\ud83d\\ude00\\u0000"',
    ),
    *(
        '"raw\nbreak"',
        '"\\x"',
        "true",
        "null",
        "[]",
        '[1,null,[2],{"b":3}]',
        '"[1]"',
        '{"b":1}',
    ),
]
JSON_FRAGMENTS = [*"{}[],: 1-.e", '"a"', '"a":', "null", "0"]
TEXTS = JSON_DOCUMENTS + ['{"a":%s}' % value for value in FIELD_VALUES]


def parse_with_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return ("null" if text is None else "malformed", None, None, None, None)
    field = value.get("a") if type(value) is dict else None
    return (
        "object" if type(value) is dict else "other",
        field if type(field) is str else None,
        float(field) if type(field) in (int, float) else None,
        field if type(field) is int and -(2**63) <= field < 2**63 else None,
        len(field) if type(field) is list else None,
    )


def test_parse_states_and_fields_match_python_parser(spark):
    texts_df = make_df(spark, enumerate(TEXTS), "number int, value_text string")
    with session_settings(spark, payloads.JSON_SETTINGS):
        parsed_df = payloads.parse_payloads(texts_df).select(
            "number",
            "parse_state",
            payloads.string_field("a"),
            payloads.number_field("a"),
            payloads.integer_field("a"),
            payloads.array_length("a"),
        )
        fields_by_text = {
            TEXTS[index]: tuple(fields)
            for index, *fields in collect_sorted_rows(parsed_df)
        }
    assert fields_by_text == {text: parse_with_python(text) for text in TEXTS}


def test_parsing_raises_if_session_disallows_duplicate_keys(spark):
    with pytest.raises(SettingsError, match="allowDuplicateKeys"):
        payloads.parse_payloads(make_df(spark, [("{}",)], "value_text string"))


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=9).map("".join))
def test_shrink_preserves_valid_json_and_rejects_malformed_json(text):
    is_valid = parse_with_python(text)[0] != "malformed"
    assert oversized_json.shrink(text) == (
        text.replace(" ", "") + ",{}" if is_valid else None
    )


def test_shrink_is_as_strict_as_python_parser_on_edge_cases():
    for text in TEXTS[1:]:
        assert (oversized_json.shrink(text) is None) == (
            parse_with_python(text)[0] == "malformed"
        )


def test_parses_valid_json_exceeding_spark_parser_limits(spark, tmp_path):
    long_name = "n" * 60_000
    deeply_nested = "[" * 1100 + "]" * 1100
    texts = [
        '{"id":1,"amount":0.25%s}' % ("0" * 1200),
        '{"id":2,"%s":true,"type":"t"}' % long_name,
        '{"id":%s,"tags":[%s,1]}' % ("3" * 1200, deeply_nested),
        deeply_nested,
        deeply_nested + "]",
        '{"\\ud800":1,"\\ud801":2}',
    ]
    records = [record(offset, text.encode()) for offset, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, input_records=records)

    fields_df = contents.payload_json_fields(spark, data_dir)
    assert collect_sorted_rows(
        fields_df, "record_offset", "parse_state", "payload_id", "amount", "tag_count"
    ) == [
        (0, "object", 1, 0.25, None),
        (1, "object", 2, None, None),
        (2, "object", None, None, 2),
        (3, "other", None, None, None),
        (4, "malformed", None, None, None),
        (5, "object", None, None, None),
    ]
    profile_df = contents.payload_field_profile(spark, data_dir)
    assert collect_sorted_rows(
        profile_df, "field_name", "json_type", "records", "share"
    ) == [
        ("?", "number", 1, 0.25),
        ("amount", "number", 1, 0.25),
        ("id", "number", 3, 0.75),
        (long_name, "boolean", 1, 0.25),
        ("tags", "array", 1, 0.25),
        ("type", "string", 1, 0.25),
    ]
    totals_df = contents.payload_totals_hourly(spark, data_dir)
    assert collect_sorted_rows(totals_df) == [
        (START, "(none)", 3, 1, 0.25),
        (START, "t", 1, 0, None),
    ]


def test_json_accepted_by_spark_skips_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(oversized_json, "shrink", lambda text: 1 / 0)
    texts_df = make_df(
        spark, [('{"a":"%s"}' % ("x" * 5000),), ("{short",)], "value_text string"
    )
    with session_settings(spark, payloads.JSON_SETTINGS):
        states = collect_sorted_rows(payloads.parse_payloads(texts_df), "parse_state")
    assert states == [("malformed",), ("object",)]
