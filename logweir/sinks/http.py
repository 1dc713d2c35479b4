"""An endpoint client that posts each record over HTTP."""

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import quote, urlsplit

import pyarrow as pa

from logweir.errors import SettingsError
from logweir.sinks.endpoint import Client, ClientFactory, ResponseBatch

_CONNECTIONS = {"http": HTTPConnection, "https": HTTPSConnection}


class HttpClient(Client):
    """Posts each body to ``url``, with at most ``max_in_flight`` concurrent requests per task.

    The ``Idempotency-Key`` header contains the record's position and is stable across retries.
    Connections are kept alive. A request that gets no response is treated as a timeout.
    """

    TIMEOUT_SECONDS = 30.0
    MAX_IN_FLIGHT = 8

    def __init__(
        self,
        url: str,
        timeout_seconds: float = TIMEOUT_SECONDS,
        max_in_flight: int = MAX_IN_FLIGHT,
    ):
        self._url = urlsplit(url)
        self._target = (
            self._url._replace(scheme="", netloc="", fragment="").geturl() or "/"
        )
        self._timeout_seconds = timeout_seconds
        self._pool = ThreadPoolExecutor(max_in_flight)
        self._connections: dict[int, HTTPConnection] = {}

    @classmethod
    def factory(cls, url: str, *options) -> ClientFactory:
        """Return a client factory for ``url``, validating the scheme before any task runs."""
        if urlsplit(url).scheme not in _CONNECTIONS:
            raise SettingsError(
                "the endpoint's URL must start with http:// or https://"
            )
        return partial(cls, url, *options)

    def send(self, requests: pa.RecordBatch, attempt: int) -> ResponseBatch:
        responses = list(self._pool.map(self._post, requests.to_pylist()))
        return ResponseBatch(
            pa.array([status for status, _ in responses], pa.int32()),
            pa.array([body for _, body in responses], pa.string()),
        )

    def close(self) -> None:
        self._pool.shutdown()
        for connection in self._connections.values():
            connection.close()

    def connect(self) -> HTTPConnection:
        """Create a per-thread connection. Override this for proxies or client certificates."""
        connection_cls = _CONNECTIONS[self._url.scheme]
        return connection_cls(
            self._url.hostname, self._url.port, timeout=self._timeout_seconds
        )

    def _post(self, request: dict) -> tuple[int | None, str | None]:
        thread_id = threading.get_ident()
        if thread_id not in self._connections:
            self._connections[thread_id] = self.connect()
        connection = self._connections[thread_id]
        headers = {
            "Content-Type": "text/plain; charset=utf-8",
            "Idempotency-Key": quote(
                "{topic}/{partition_no}/{record_offset}".format(**request)
            ),
        }
        try:
            connection.request(
                "POST", self._target, (request["body"] or "").encode(), headers
            )
            response = connection.getresponse()
            return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            connection.close()
            return None, None
