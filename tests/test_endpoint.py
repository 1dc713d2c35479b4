"""Test the REST stage and its HTTP client without network access."""

from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pytest

from logweir.errors import SettingsError
from logweir.schemas import POSITION_FIELDS
from logweir.session import session_settings
from logweir.sinks import endpoint
from logweir.sinks.endpoint import RetryPolicy, ScriptedClient, call_endpoint
from logweir.sinks.http import HttpClient
from tests.building import LoggingClient, make_df
from tests.comparing import collect_sorted_rows


def test_retries_only_transient_failures_up_to_limit(spark):
    status_sequences = [
        [200],
        [204],
        [400],
        [None, 429, 503, 200],
        [500] * 4,
        [None] * 5,
        [599, 600],
    ]
    requests_df = make_df(
        spark,
        (
            ("t", 0, offset, "body", statuses)
            for offset, statuses in enumerate(status_sequences)
        ),
        f"{POSITION_FIELDS}, body string, script array<int>",
    )
    outcomes_df = call_endpoint(
        requests_df.coalesce(1), ScriptedClient, RetryPolicy(3, 0.0)
    )
    assert collect_sorted_rows(
        outcomes_df, "record_offset", "calls", "http_status", "delivered", "response"
    ) == [
        (0, 1, 200, True, "body"),
        (1, 1, 204, True, "body"),
        (2, 1, 400, False, None),
        (3, 4, 200, True, "body"),
        (4, 4, 500, False, None),
        (5, 4, None, False, None),
        (6, 2, 600, False, None),
    ]


def test_creates_one_client_per_task(spark, tmp_path):
    rows = [("t", 0, offset, "body") for offset in range(20)]
    requests_df = make_df(spark, rows, f"{POSITION_FIELDS}, body string").repartition(2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        call_endpoint(requests_df, partial(LoggingClient, tmp_path)).collect()
    assert LoggingClient.clients(tmp_path) == 2
    assert LoggingClient.offsets_sent(tmp_path) == list(range(20))


class FakeConnection:
    """Fake HTTP connection that echoes the body in uppercase, or times out if it is ``slow``."""

    def __init__(self):
        self.requests = []
        self.times_closed = 0

    def request(self, method, target, body, headers):
        self.requests.append((method, target, body, headers["Idempotency-Key"]))

    def getresponse(self):
        body = self.requests[-1][2]
        if body == b"slow":
            raise TimeoutError
        return SimpleNamespace(status=201, read=body.upper)

    def close(self):
        self.times_closed += 1


def test_http_client_posts_body_with_position_as_idempotency_key():
    connection = FakeConnection()
    client = HttpClient("https://endpoint.invalid/records?v=2", max_in_flight=1)
    client.connect = lambda: connection
    columns = {"topic": ["t"] * 3, "partition_no": [4] * 3, "record_offset": [7, 8, 9]}
    responses = client.send(
        pa.record_batch({**columns, "body": ["aé", "slow", ""]}), attempt=1
    )
    client.close()

    assert responses.statuses.to_pylist() == [201, None, 201]
    assert responses.bodies.to_pylist() == ["Aé", None, ""]
    assert connection.requests[0] == ("POST", "/records?v=2", "aé".encode(), "t/4/7")
    assert connection.times_closed == 2


def test_http_client_accepts_only_http_urls():
    connection = HttpClient.factory("http://endpoint.invalid:81/", 5.0)().connect()
    assert (connection.host, connection.port, connection.timeout) == (
        "endpoint.invalid",
        81,
        5.0,
    )
    with pytest.raises(SettingsError, match="http://"):
        HttpClient.factory("file:///records")


@pytest.mark.parametrize(
    ("waiting_bytes", "order"), [(1 << 20, [1, 2, 3, 0]), (0, [0, 1, 2, 3])]
)
def test_pending_retry_blocks_only_when_buffer_is_full(
    spark, monkeypatch, waiting_bytes, order
):
    monkeypatch.setattr(endpoint, "MAX_WAITING_BYTES", waiting_bytes)
    rows = [
        ("t", 0, offset, "body", [200 if offset else 503, 200]) for offset in range(4)
    ]
    requests_df = make_df(
        spark, rows, f"{POSITION_FIELDS}, body string, script array<int>"
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        outcomes = call_endpoint(
            requests_df, ScriptedClient, RetryPolicy(1, 0.5)
        ).collect()
    assert [row.record_offset for row in outcomes] == order
