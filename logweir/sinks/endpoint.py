"""REST stage: send each row to an endpoint with bounded retries, and record failures as rows.

Rows reach Python as Arrow batches and a client handles a whole batch at a time, so it can send
concurrent or bulk requests. When Spark reruns a task, its calls are repeated. Every request
therefore includes its record's position, which the endpoint can use as an idempotency key.
"""

import heapq
import sys
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.functions.statuses import OK, TOO_MANY_REQUESTS, succeeded

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REPLY_FIELDS = "calls int, http_status int, response string"
OUTCOME_FIELDS = f"{_REPLY_FIELDS}, delivered boolean"
TIMED_FIELDS = (
    "succeeded boolean, response string, latency_us bigint, ended_at timestamp"
)

# Backpressure limit: a task reads no new requests while its retry queue exceeds this size.
MAX_WAITING_BYTES = 64 << 20


class ResponseBatch(NamedTuple):
    """Response statuses and bodies, in request order. A null status indicates a timeout."""

    statuses: pa.Array
    bodies: pa.Array


class Client:
    """Base endpoint client. Each task creates one, sends all its rows and closes it."""

    def send(self, requests: pa.RecordBatch, attempt: int) -> ResponseBatch:
        """Send the ``body`` column of each request. ``attempt`` is the 1-based attempt number."""
        raise NotImplementedError

    def call(self, request: dict) -> str | None:
        """Send one request and return the response body. Raise on a timeout or non-2xx status."""
        responses = self.send(pa.RecordBatch.from_pylist([request]), attempt=1)
        if not OK <= (status := responses.statuses[0].as_py() or 0) <= 299:
            raise ConnectionError(f"the endpoint answered {status or 'nothing'}")
        return responses.bodies[0].as_py()

    def close(self) -> None:
        """Release connections and threads."""


ClientFactory = Callable[[], Client]


class EchoClient(Client):
    """Stub client that accepts every request and echoes its body."""

    def send(self, requests: pa.RecordBatch, attempt: int) -> ResponseBatch:
        return ResponseBatch(pa.repeat(OK, len(requests)), requests["body"])


class ScriptedClient(Client):
    """Simulates an unreliable endpoint, for testing a retry policy against logged responses.

    Each attempt returns the next status from the record's ``script`` column.
    """

    def send(self, requests: pa.RecordBatch, attempt: int) -> ResponseBatch:
        return ResponseBatch(
            pc.list_element(requests["script"], attempt - 1), requests["body"]
        )


class SummarizingClient(Client):
    """Simulates an endpoint under load that rejects empty values and is slow on long ones.

    The response contains the envelope's partition, offset, header count and value.
    """

    SLOW_ABOVE_CHARS = 1000
    SLOW_SECONDS = 0.001

    def call(self, request: dict) -> str:
        if not request["body"]:
            raise ValueError("the value is empty")
        if len(request["body"]) > self.SLOW_ABOVE_CHARS:
            time.sleep(self.SLOW_SECONDS)
        position = f"{request['partition_no']}:{request['record_offset']}"
        return f"{position}:{len(request['headers'])}:{request['body']}"


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff policy for retrying timeouts, throttling and server errors."""

    max_retries: int = 3
    first_delay_seconds: float = 1.0


def call_endpoint(
    requests: DataFrame,
    client: ClientFactory = EchoClient,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Send the ``body`` column of each row to the endpoint and append the outcome columns.

    Adds the number of ``calls``, the last ``http_status``, a ``delivered`` flag and, on success,
    the ``response``. The client also receives the other input columns. Every evaluation of the
    result repeats the calls, so write it once and use the written data downstream.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(client()) as connection:
            sender = _RequestSender(connection, retry)
            for batch in batches:
                yield sender.send(batch)
                yield from sender.retry(leaving_bytes=MAX_WAITING_BYTES)
            yield from sender.retry(leaving_bytes=0)

    schema = StructType([*requests.schema, *StructType.fromDDL(_REPLY_FIELDS)])
    return requests.mapInArrow(send_partition, schema).withColumns(
        {"response": F.when(succeeded(), F.col("response")), "delivered": succeeded()}
    )


def time_calls(
    requests: DataFrame, client: ClientFactory, *keep_cols: str
) -> DataFrame:
    """Send each row individually, without retries, and return ``keep_cols`` plus ``TIMED_FIELDS``.

    Latency is measured per call. Exceptions are caught and recorded as failed calls.
    """
    result_type = pa.struct(
        {
            "succeeded": pa.bool_(),
            "response": pa.string(),
            "latency_us": pa.int64(),
            "ended_at": pa.timestamp("us", "UTC"),
        }
    )

    def time_call(connection: Client, request: dict) -> tuple:
        start_ns = time.perf_counter_ns()
        try:
            result = True, connection.call(request)
        except Exception:
            result = False, None
        return (
            *result,
            (time.perf_counter_ns() - start_ns) // 1000,
            time.time_ns() // 1000,
        )

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(client()) as connection:
            for batch in batches:
                results = [
                    time_call(connection, request) for request in batch.to_pylist()
                ]
                cols = [
                    *batch.select(keep_cols).columns,
                    *pa.array(results, result_type).flatten(),
                ]
                yield pa.record_batch(cols, [*keep_cols, *result_type.names])

    schema = StructType(
        [*requests.select(*keep_cols).schema, *StructType.fromDDL(TIMED_FIELDS)]
    )
    return requests.mapInArrow(send_partition, schema)


@dataclass(order=True)
class _PendingRetry:
    due: float
    attempt: int
    requests: pa.RecordBatch = field(compare=False)


class _RequestSender:
    """Sends request batches, queueing retries so that they do not block other requests."""

    def __init__(self, client: Client, policy: RetryPolicy):
        self._client, self._policy = client, policy
        self._waiting: list[_PendingRetry] = []
        self._waiting_bytes = 0

    def send(self, requests: pa.RecordBatch, attempt: int = 1) -> pa.RecordBatch:
        """Send the requests once, queue those to be retried and return the results of the rest."""
        responses = self._client.send(requests, attempt)
        statuses = responses.statuses.cast(pa.int32())
        call_counts = pa.repeat(pa.scalar(attempt, pa.int32()), len(requests))
        results = (
            requests.append_column("calls", call_counts)
            .append_column("http_status", statuses)
            .append_column("response", responses.bodies.cast(requests["body"].type))
        )
        retry_mask = _is_retryable(statuses) & (attempt <= self._policy.max_retries)
        if not retry_mask.any():
            return results
        retry_at = time.monotonic() + self._policy.first_delay_seconds * 2 ** (
            attempt - 1
        )
        retry_batch = requests.filter(pa.array(retry_mask))
        heapq.heappush(self._waiting, _PendingRetry(retry_at, attempt + 1, retry_batch))
        self._waiting_bytes += retry_batch.nbytes
        return results.filter(pa.array(~retry_mask))

    def retry(self, leaving_bytes: int) -> Iterator[pa.RecordBatch]:
        """Send due retries, blocking for more only while the queue exceeds ``leaving_bytes``."""
        while self._waiting:
            delay = self._waiting[0].due - time.monotonic()
            if delay > 0 and self._waiting_bytes <= leaving_bytes:
                return
            time.sleep(max(delay, 0))
            pending = heapq.heappop(self._waiting)
            self._waiting_bytes -= pending.requests.nbytes
            yield self.send(pending.requests, pending.attempt)


def _is_retryable(statuses: pa.Array) -> np.ndarray:
    status = statuses.cast(pa.float64()).to_numpy(zero_copy_only=False)
    return (
        np.isnan(status)
        | (status == TOO_MANY_REQUESTS)
        | ((status >= 500) & (status <= 599))
    )
