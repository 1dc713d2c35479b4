"""Sinks that print lines to worker stdout, which is captured in the executor logs."""

import io
import sys
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.sinks.fanout import discard
from logweir.sinks.tables import BatchTable

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An executor's workers share one pipe. Writes up to this size are atomic and never interleave.
ATOMIC_BYTES = 4096

_CAPTURED_SCHEMA = "line_text string"


def print_lines(rows: DataFrame, batch_id: int) -> None:
    """Print the ``line`` column to stdout on the worker that processes each partition."""

    def print_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            write_lines(batch["line"], sys.stdout.buffer)
        yield from ()

    discard(
        _with_line_feeds(rows).mapInArrow(print_partition, _CAPTURED_SCHEMA), batch_id
    )


class CapturingPrintSink:
    """Prints like ``print_lines`` and also captures the output in a table, one row per line."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, _CAPTURED_SCHEMA)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        def print_and_capture(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                write_lines(batch["line"], output := _TeeWriter(sys.stdout.buffer))
                *captured, _ = output.getvalue().decode().split("\n")
                yield pa.record_batch({"line_text": pa.array(captured, pa.string())})

        captured_df = _with_line_feeds(rows).mapInArrow(
            print_and_capture, _CAPTURED_SCHEMA
        )
        self.table.write(captured_df, batch_id)


def write_lines(lines: pa.Array, output: BinaryIO) -> None:
    """Write lines directly from the Arrow buffer in chunks of up to ``ATOMIC_BYTES``.

    Lines are never split, so a line that exceeds the limit is written on its own.
    """
    lines = lines.cast(pa.large_string())
    _, offsets_buffer, data = lines.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[lines.offset :][: len(lines) + 1]
    start = 0
    while start < len(lines):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + ATOMIC_BYTES, "right") - 1,
        )
        output.write(data[offsets[start] : offsets[stop]])
        output.flush()
        start = stop


def _with_line_feeds(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.concat(F.coalesce("line", F.lit("null")), F.lit("\n")).alias("line")
    )


class _TeeWriter(io.BytesIO):
    """Forwards writes to an output stream and keeps a copy of the bytes actually written."""

    def __init__(self, output: BinaryIO):
        super().__init__()
        self._output = output

    def write(self, data: bytes) -> int:
        return super().write(data[: self._output.write(data)])

    def flush(self) -> None:
        self._output.flush()
