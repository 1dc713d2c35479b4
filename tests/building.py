"""Builds small tables and streams for tests."""

import os
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.schemas import POSITION, RECORD_SCHEMA, TABLE_SCHEMAS
from logweir.sinks.endpoint import EchoClient
from logweir.sources.exports import Export
from logweir.streaming.job import RestartPolicy

START = datetime(2025, 3, 3, tzinfo=UTC)
NO_TIME = datetime(1969, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC)

NO_RESTARTS = RestartPolicy(max_restarts=0)
QUICK_RESTARTS = RestartPolicy(delay_seconds=0.0)


def timestamp_at(**since_start: float) -> datetime:
    return START + timedelta(**since_start)


class Record(NamedTuple):
    topic: str
    partition_no: int
    record_offset: int
    record_ts: datetime
    ts_type: int
    record_key: bytes | None
    record_value: bytes | None
    headers: Sequence[tuple[str | None, bytes | None]] | None


class Call(NamedTuple):
    call_id: int
    topic: str
    partition_no: int
    record_offset: int
    called_at: datetime
    http_status: int | None
    latency_ms: int | None


def record(
    offset, value=b"v", key=b"k", partition=0, ts=START, headers=None, topic="t"
) -> Record:
    return Record(
        topic, partition, offset, ts or NO_TIME, 0 if ts else -1, key, value, headers
    )


def call(
    call_id, offset, status=200, ts=START, latency=10, partition=0, topic="t"
) -> Call:
    return Call(call_id, topic, partition, offset, ts, status, latency)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class MicroBatchSource(Export):
    """An export source that emits one micro-batch per added list of rows."""

    def __init__(
        self, spark, path: Path, *batches, schema=RECORD_SCHEMA, identity=POSITION
    ):
        path.mkdir(parents=True)
        super().__init__(
            spark, str(path), schema, identity, batch_bytes=1, is_ordered=True
        )
        self.add(*batches)

    def add(self, *batches: Iterable[tuple]) -> None:
        for rows in batches:
            file_index = len(os.listdir(self.path))
            staging_path = Path(self.path, "_arriving")
            pq.write_table(make_arrow_table(rows, self.schema.toDDL()), staging_path)
            # The file stream source reads files by modification time, oldest first.
            os.utime(staging_path, (START.timestamp() + file_index,) * 2)
            staging_path.rename(Path(self.path, f"{file_index}.parquet"))


class LoggingClient(EchoClient):
    """Echoes requests and writes the sent offsets to a log file on close."""

    def __init__(self, log_dir: Path):
        self.log_dir = log_dir
        self._offsets = []

    def send(self, requests, attempt):
        self._offsets += requests["record_offset"].to_pylist()
        return super().send(requests, attempt)

    def close(self):
        Path(self.log_dir, f"{uuid.uuid4()}.sent").write_text(
            " ".join(map(str, self._offsets))
        )

    @staticmethod
    def clients(log_dir: Path) -> int:
        return len(list(log_dir.glob("*.sent")))

    @staticmethod
    def offsets_sent(log_dir: Path) -> list[int]:
        return sorted(
            int(n) for file in log_dir.glob("*.sent") for n in file.read_text().split()
        )
