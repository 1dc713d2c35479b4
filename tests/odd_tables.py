"""Small test tables covering the edge cases their schemas allow.

All data is synthetic, including the corrupted text and the passwords.
"""

import json
import random
from datetime import timedelta

from tests.building import NO_TIME, Call, Record, timestamp_at

# Edge cases: unusual topic names, a negative partition, and a partition shared by both tables.
_INPUT_PARTITIONS = [("input-topic", n) for n in (0, 0, 0, 1, 17, -3)] + [
    ("a b/c=%", 0),
    ("", 0),
]
_TEST_PARTITIONS = [
    ("test-topic", 0),
    ("test-topic", 1),
    ("test-topic", 6),
    ("input-topic", 1),
]

_KEYS = [b"hot"] * 6 + [None, b"", b"Hot", b"hot ", b"\xff", b"\xfe", b"k'\x00"]
_KEYS += [text.encode() for text in ("\ufffd", "é", "e\u0301", "\U0001f600", "\uff5e")]

_VALUES = [
    None,
    None,
    b"",
    b" ",
    b"{}",
    b"[1]",
    b"null",
    b"7",
    b'"x"',
    b"{} junk",
    b'{"id":1',
]
_VALUES += [
    b"\xe2\x82",
    b"a\xffb\x00\n",
    b"}', key='x",
    b'{"id":1,}',
    b'{"note":"\xff"}',
]

_FIELD_VALUES = [
    "1",
    "-7",
    "2.5",
    "1e2",
    "1.0",
    str(2**63),
    '"5"',
    '"a\\n\\u00e9"',
    '""',
]
_FIELD_VALUES += [
    "true",
    "null",
    "[]",
    "[1,null]",
    '{"region":"north"}',
    '{"region":1}',
]

_PROPERTIES = [
    None,
    "",
    "# a=b",
    " ! c",
    "topic=a",
    "topic : b=c ",
    "topic=",
    "=x",
    "verbose",
]
_PROPERTIES += [
    "Group.Id=\tq",
    "my.PassWord=made-up",
    "sasl.jaas.config:made-up",
    "a\n=b\n",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    input_records = _generate_records(rng, _INPUT_PARTITIONS, 400)
    test_records = _generate_records(rng, _TEST_PARTITIONS, 120)
    return {
        "input_records": _add_duplicates(rng, input_records),
        "test_records": _add_duplicates(rng, test_records),
        "topic_partitions": [
            ("input-topic", 0, 20, "b1"),
            ("input-topic", 1, 0, None),
            ("test-topic", 6, 2**40, "b2"),
            ("empty", 0, 5, "b1"),
        ],
        "offset_commits": _add_duplicates(
            rng, _generate_commits(rng, input_records + test_records)
        ),
        "stored_records": _generate_stored_records(rng, input_records),
        "stored_keys": [
            (
                key,
                rng.choice([None, "", "old"]),
                _generate_timestamp(rng) + timedelta(days=rng.choice([0, 9])),
            )
            for key in (
                "hot",
                "Hot",
                "",
                "\ufffd",
                "é",
                "e\u0301",
                "absent",
                "also absent",
            )
        ],
        "rest_calls": _add_duplicates(rng, _generate_calls(rng, input_records)),
        "job_attempts": _generate_attempts(rng),
        "run_properties": [
            (run, layer, line_no, rng.choice(_PROPERTIES))
            for run in range(12)
            for layer in rng.sample(["file", "system", "File", "default"], 2)
            for line_no in range(1, 7)
        ],
        "metric_samples": _add_duplicates(rng, _samples(rng)),
        "stdout_lines": _add_duplicates(rng, _generate_printed_lines(rng)),
        "collected_lines": _add_duplicates(rng, _generate_collected_lines(rng)),
        "batch_starts": _generate_batch_starts(rng, input_records + test_records),
    }


def _add_duplicates(rng: random.Random, rows: list) -> list:
    """Return the rows in random order, with some duplicated and one heavily duplicated."""
    with_duplicates = (
        rows
        + rng.choices(rows, k=len(rows) // 5)
        + [rng.choice(rows)] * (len(rows) // 4)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_timestamp(rng: random.Random):
    """Return a random timestamp, biased toward ties and values on or near window boundaries."""
    day, hour = rng.choice(
        [(-1, 23), (0, 0), (0, 0), (3, 11), (4, 11), (6, 1), (6, 23)]
    )
    minutes = rng.choice([0, 5, 30, 60, 90, 121])
    micros = rng.choice([0, 0, -1, 1, 7_180_000])
    return timestamp_at(days=day, hours=hour, minutes=minutes, microseconds=micros)


def _generate_payload(rng: random.Random) -> bytes | None:
    if rng.random() < 0.35:
        return rng.choice(_VALUES)
    names = rng.choices(
        ["id", "type", "amount", "tags", "origin", "note", "ID", "", "a.b"], k=6
    )
    fields = ",".join(
        f"{json.dumps(name)}:{rng.choice(_FIELD_VALUES)}" for name in names
    )
    return rng.choice(["{%s}", "\r\n {%s}\t"]).encode() % fields.encode()


def _generate_headers(rng: random.Random, index: int):
    if rng.random() < 0.1:
        return rng.choice([None, ()])
    message_id = index if rng.random() < 0.8 else rng.randrange(20)
    parent_id = rng.choice([index - 1] * 12 + [index, index + 1, 3, 9999])
    headers = [("message-id", b"m%d" % message_id), ("parent-id", b"m%d" % parent_id)]
    names = ["producer"] * 4 + ["hop"] * 3 + ["content-type", "Producer", "", None]
    names += rng.choice([[], [], ["message-id", "parent-id"]])
    for name in rng.choices(names, k=rng.randrange(5)):
        headers.append((name, rng.choice([b"a", b"b ", b"", b"\xc3", b"(none)", None])))
    return tuple(headers)


def _generate_records(rng: random.Random, partitions: list, count: int) -> list[Record]:
    offsets = {
        partition: rng.choice([-70, 0, 60, 2**32 - 9]) for partition in partitions
    }
    records = []
    for index in range(count):
        partition = rng.choice(partitions)
        offsets[partition] += rng.choice([1] * 12 + [2, 63, 64, 1000])
        timestamp, ts_type = (
            (NO_TIME, -1)
            if rng.random() < 0.05
            else (_generate_timestamp(rng), index % 2)
        )
        content = (
            rng.choice(_KEYS),
            _generate_payload(rng),
            _generate_headers(rng, index),
        )
        records.append(
            Record(*partition, offsets[partition], timestamp, ts_type, *content)
        )
    return records


def _generate_commits(rng: random.Random, records: list[Record]) -> list[tuple]:
    positions = [record[:3] for record in rng.choices(records, k=150)]
    positions += [
        ("empty", 0, 5),
        ("empty", 0, 4),
        ("nowhere", 9, 1),
        ("input-topic", 17, 2**50),
    ]
    return [
        (
            rng.choice(["my-group", "My-Group"]),
            *partition,
            offset + rng.randrange(2),
            _generate_timestamp(rng),
        )
        for *partition, offset in positions
    ]


def _generate_batch_starts(rng: random.Random, records: list[Record]) -> list[tuple]:
    """Generate batch start offsets that may be non-monotonic, missing or past the end offset."""
    start_offsets = {
        (*record[:2], rng.choice([1, 4])): record[2]
        for record in rng.sample(records, 20)
    }
    return [(*batch_key, offset) for batch_key, offset in start_offsets.items()] + [
        ("input-topic", 0, 7, 2**50)
    ]


def _generate_collected_lines(rng: random.Random) -> list[tuple]:
    envelope = "KafkaInput{headers=[], key='k', value='%s', partition=1, offset=2}"
    templates = [
        f"Saving to database: {envelope}.",
        "Transformation: %s.",
        "REST call: %s.",
    ] * 5
    values = ["ping"] * 8 + ["Ping", "ping.", "", "a\rb", "REST call: ping."]
    return [
        (
            attempt_id,
            line_no,
            rng.choice([*templates, "REST call: %s"]) % rng.choice(values),
        )
        for attempt_id in (1, 900)
        for line_no in range(1, 120)
    ]


def _generate_stored_records(rng: random.Random, records: list[Record]) -> list[tuple]:
    def generate_stored_text(raw):
        text = (raw or b"").decode(errors="replace")
        return rng.choice([text, text, text, text + " ", None])

    rows = [
        (
            *record[:3],
            generate_stored_text(record.record_key),
            generate_stored_text(record.record_value),
            None,
        )
        for record in rng.sample(records, 120)
    ]
    return [
        *rows,
        ("input-topic", 0, -500, "expired", None, timestamp_at()),
        ("gone", 2, 0, None, "x", None),
    ]


def _generate_calls(rng: random.Random, records: list[Record]) -> list[Call]:
    sent_records = rng.choices(records[:300], k=500) + [records[7]] * 60
    sent_records.append(records[0]._replace(topic="gone"))
    calls = []
    for call_id, record in zip(
        rng.sample(range(-5, 5000), len(sent_records)), sent_records
    ):
        delay = timedelta(
            minutes=rng.choice([-2, 0, 1, 10]), microseconds=rng.randint(-1, 1)
        )
        status = rng.choice(
            [200, 200, 204, 299, 300, 400, 429, 499, 500, 599, 600, None, None]
        )
        latency = rng.choice([None, -1, 0, 1, 60_000, 8_000_000, 2**31 - 1])
        calls.append(
            Call(call_id, *record[:3], record.record_ts + delay, status, latency)
        )
    return calls


def _generate_attempts(rng: random.Random) -> list[tuple]:
    stack_traces = [
        None,
        "no cause",
        "x\nCaused by: A\nCaused by:  B \r\n\tat y",
        "Caused by: ",
    ]
    return [
        (
            attempt_id,
            rng.randrange(30),
            rng.choice(["status-report", "Status-Report", "save-transform-call"]),
            rng.choice([None, 2]),
            timestamp_at(seconds=5 * rng.randrange(12)),
            rng.choice(
                [None, *(timestamp_at(seconds=5 * rng.randrange(8)) for _ in range(4))]
            ),
            rng.choice(["FAILED", "FAILED", "FAILED", "failed", "RUNNING", None]),
            rng.choice(stack_traces),
        )
        for attempt_id in range(1, 100)
    ]


def _samples(rng: random.Random) -> list[tuple]:
    scrapes = {
        (rng.randrange(3), rng.randrange(2), name, _generate_timestamp(rng))
        for name in ["myCounter", "myCounter", "MyGauge", "mycounter"] * 40
    }
    scrapes |= {(8, 0, "MyGauge", timestamp_at()), (9, 0, "myCounter", timestamp_at())}
    values = [None, 0, 5, 5, 70, -(2**31), 2**40]
    return [(*scrape, rng.choice(values)) for scrape in sorted(scrapes)]


def _generate_printed_lines(rng: random.Random) -> list[tuple]:
    def generate_status_line() -> str:
        times = ["T00:00", "T10:00:07", "T10:00:07.5", "T23:59:59.123456789"] * 4
        times += ["T24:00", "T10:60", "T10:00:60", "T10:00:07.", "T10:00:07.1234567890"]
        dates = ["2025-03-01"] * 8 + ["2024-02-29", "2025-02-29", "2025-13-01"]
        start, end = (rng.choice(dates) + rng.choice(times) for _ in range(2))
        prefix = rng.choice(["", "1> ", "2> ", "2> ", "0> ", "1234567890> ", "2>"])
        count = rng.choice(["1", "2", "007", "64", "200", "9" * 18, "9" * 19, "\u0663"])
        hours = rng.choice([0, -1, -23, 100])
        seconds = rng.randint(-9, 9)
        duration = f"{hours} hours, -59 minutes, {seconds} seconds."
        return f"{prefix}Count : {count} StartTime : {start}, EndTime: {end} TimeTaken :{duration}"

    def generate_save_line() -> str:
        parts = [
            "",
            "a",
            ", key='",
            "', value='",
            "', partition=1, offset=2}.",
            "\u2028",
            "\r",
        ]
        headers, key, value = ("".join(rng.choices(parts, k=2)) for _ in range(3))
        partition = rng.choice(["1", "01", "2", "-1"])
        offset = rng.choice([*range(5), 10**18])
        return (
            f"Saving to database: KafkaInput{{headers={headers}, key='{key}', value='{value}', "
            f"partition={partition}, offset={offset}}}."
        )

    def generate_other_line() -> str:
        return rng.choice(
            ["", "Transformation: v.", "REST call: ", "REST call:", "WARN 12 ms"]
        )

    lines = []
    for attempt_id in (1, 2, 3, 4, 5, 6, 7, 8, 500):
        for line_no in rng.sample(range(1, 200), 60):
            text = rng.choice(
                [
                    generate_status_line,
                    generate_status_line,
                    generate_save_line,
                    generate_other_line,
                ]
            )()
            malformed_lines = [text[:-3], text + "\n", text + text, " " + text, None]
            lines.append(
                (attempt_id, line_no, rng.choice([text] * 20 + malformed_lines))
            )
    return lines
