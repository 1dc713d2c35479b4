"""Test the print sink and the per-sink row counts of a stream fan-out."""

import io

import pyarrow as pa

from logweir.plans.status import fanout_to_sinks
from logweir.sinks.printing import ATOMIC_BYTES, CapturingPrintSink, write_lines
from logweir.streaming.fanout_job import StoringSink
from tests.building import make_df, record, write_tables
from tests.comparing import collect_sorted_rows


class WriteRecorder(io.BytesIO):
    def __init__(self):
        super().__init__()
        self.each = []

    def write(self, data):
        self.each.append(bytes(data))
        return super().write(data)


def test_writes_are_batched_without_splitting_lines():
    lines = [f"line {line_no} é\n" for line_no in range(2000)]
    write_lines(pa.array(["skipped", *lines])[1:], output := WriteRecorder())
    assert output.getvalue().decode() == "".join(lines)
    assert all(
        chunk.endswith(b"\n") and len(chunk) <= ATOMIC_BYTES for chunk in output.each
    )
    assert len(output.each) < 10


def test_print_sink_captures_each_line_once_on_batch_replay(spark, folder):
    long_line = "x" * 2 * ATOMIC_BYTES
    df = make_df(
        spark, zip(["same", "same", "two\nlines", "", None, long_line]), "line string"
    )
    sink = CapturingPrintSink(spark, folder)
    for _ in range(2):
        sink(df, 0)
    captured = [line for (line,) in collect_sorted_rows(sink.table.read())]
    assert captured == ["", "lines", "null", "same", "same", "two", long_line]


def test_fanout_row_counts_detect_sink_that_drops_rows(spark, tmp_path, folder):
    class LossySink(StoringSink):
        def __call__(self, batch_df, batch_id):
            super().__call__(batch_df.filter("record_offset <> 2"), batch_id)

    data_dir = write_tables(tmp_path / "tables", test_records=map(record, range(3)))
    sink_stats_df = fanout_to_sinks(spark, data_dir, LossySink(spark, folder))
    counts = dict(collect_sorted_rows(sink_stats_df, "sink_name", "rows_received"))
    assert counts == {"discard": 3, "lines": 3, "custom": 2}
