"""Micro-batch sinks, including fan-out of one batch to multiple sinks.

A sink is any callable that takes a batch and its ID, such as ``BatchTable.write``. After a failure
the batch is replayed with the same ID, which the sink can use to skip completed work.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from logweir.session import cached

Sink = Callable[[DataFrame, int], None]


def discard(rows: DataFrame, batch_id: int) -> None:
    """Evaluate every row and column without writing any output."""
    rows.write.format("noop").mode("append").save()


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that caches each batch and writes it to all ``sinks`` in order."""

    def write_to_sinks(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            for sink in sinks:
                sink(rows, batch_id)

    return write_to_sinks
