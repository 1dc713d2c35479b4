"""Batch and streaming readers for topics and logs exported to Parquet."""

from collections.abc import Sequence
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir import folders
from logweir.schemas import (
    CALL_IDENTITY,
    POSITION,
    RECORD_SCHEMA,
    RECORD_TABLES,
    TABLE_SCHEMAS,
)
from logweir.sources.base import Prepare, Source
from logweir.sources.stepped import Stepped

# Micro-batch size limit, in Parquet bytes per cluster core.
BATCH_BYTES_PER_CORE = 256 << 20
# Micro-batch size limit per task, for jobs with a fixed task count.
BATCH_BYTES_PER_TASK = 32 << 20
# A file up to this size usually has one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20
# If every row group fits in a split, a task reads less than this multiple of the split size.
_MAX_SHARES_PER_TASK = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all topic tables in ``data_dir``."""
    paths = (f"{data_dir}/{name}.parquet" for name in RECORD_TABLES)
    return spark.read.schema(RECORD_SCHEMA).parquet(*paths)


def restore_empty_topics(df: DataFrame) -> DataFrame:
    """Restore empty topic names, which Spark reads from partition directories as null."""
    return df.fillna({"topic": ""})


class Export(Source):
    """A Parquet file, or a directory that may keep receiving files, streamed oldest file first.

    Rows may be duplicated and out of order. Setting ``is_ordered`` declares that a later file
    never contains a new record with an offset below one in an earlier file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = RECORD_SCHEMA,
        identity: tuple[str, ...] = POSITION,
        name: str | None = None,
        batch_bytes: int | None = None,
        is_ordered: bool = False,
    ):
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        cores = spark.sparkContext.defaultParallelism
        self.batch_bytes = batch_bytes or BATCH_BYTES_PER_CORE * cores
        self._is_sized_by_caller = bool(batch_bytes)
        self.is_ordered = is_ordered
        self._measured: set[folders.File] = set()
        self._fullest_split = 0.0
        super().__init__(
            spark, name or basename(self.path).removesuffix(".parquet"), identity
        )

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str, name: str) -> "Export":
        """Create a source for a record table or the call log in ``data_dir``."""
        identity = CALL_IDENTITY if name == "rest_calls" else POSITION
        return cls(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name], identity)

    def read(self) -> DataFrame:
        """Read the export's current contents as a batch DataFrame."""
        return self._declared(self.spark.read.schema(self.schema).parquet(self.path))

    def files(self) -> list[folders.File]:
        return list(folders.list_data_files(self.spark, self.path))

    def read_files(self, files: Sequence[folders.File]) -> DataFrame:
        """Read only the given ``files`` from the export."""
        reader = self.spark.read.schema(self.schema)
        if not folders.is_file(self.spark, self.path):
            reader = reader.option("basePath", self.path)
        return self._declared(reader.parquet(*(file.path for file in files)))

    def stream(self, prepare: Prepare) -> DataFrame:
        path = self.path
        if folders.is_file(self.spark, path):
            # A file stream requires a directory or a glob, so match the single file with a glob.
            path = f"{dirname(path) or '.'}/{{{basename(path)}}}"
        # The default maxFileAge would skip a new file that is a week older than the newest one.
        df = self._parquet_stream(
            path, self.schema, maxBytesPerTrigger=self.batch_bytes, maxFileAge="36500d"
        )
        return prepare(self._declared(df))

    def on_all_cores(self, stream: DataFrame) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        is_small_file = (
            folders.is_file(self.spark, self.path)
            and folders.size_in_bytes(self.spark, self.path) <= _ROW_GROUP_BYTES
        )
        return stream.repartition(cores, "record_offset") if is_small_file else stream

    def splits_evenly(self) -> bool:
        """Return whether the input splits are balanced.

        Tasks read whole row groups, so an oversized row group leaves adjacent splits empty.
        """
        limit = _MAX_SHARES_PER_TASK * self.task_bytes
        # A stream's path may also be a glob, which cannot be listed.
        files = self.files() if folders.exists(self.spark, self.path) else []
        if unmeasured := sorted(
            {file for file in files if file.size > limit} - self._measured
        ):
            self._fullest_split = max(
                self._fullest_split, self._most_bytes_in_a_split(unmeasured)
            )
            self._measured.update(unmeasured)
        return self._fullest_split <= limit

    def in_offset_order(self, folder: str) -> Source:
        return self if self.is_ordered else Stepped(self, folder)

    def fit_batches_to(self, num_tasks: int) -> None:
        if not self._is_sized_by_caller:
            self.batch_bytes = min(self.batch_bytes, BATCH_BYTES_PER_TASK * num_tasks)

    def _most_bytes_in_a_split(self, files: Sequence[folders.File]) -> float:
        """Estimate the size of the largest input split in bytes.

        Uses each split's share of its file's row count, so no data columns are read.
        """
        reader = self._splitting_session().read.schema(self.schema)
        df = reader.parquet(*(file.path for file in files))
        split_counts = df.groupBy(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"
        ).count()
        max_share = F.max("count") / F.sum("count")
        by_file = split_counts.groupBy("file_path", "file_size").agg(
            max_share.alias("share")
        )
        return by_file.agg(F.max(F.col("share") * F.col("file_size"))).first()[0] or 0.0

    def _declared(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns, some of which may come from partition directories."""
        projected = df.select(*self.schema.names)
        # Restore topics only when needed, since filling nulls blocks predicate pushdown on them.
        is_partitioned_by_topic = folders.glob_paths(self.spark, self.path, "topic=*")
        return restore_empty_topics(projected) if is_partitioned_by_topic else projected
