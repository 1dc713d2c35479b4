"""The source interface for streaming jobs."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.session import clone_session, get_conf_bytes

SOURCE_NAME = "source_name"

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

# A row-wise transformation that applies filters and projections.
Prepare = Callable[[DataFrame], DataFrame]
# Maps (topic, partition) to an offset.
Offsets = Mapping[tuple[str, int], int]


class Source(ABC):
    """Base class for a named streaming source.

    ``identity`` lists the key columns used to deduplicate redelivered rows. The last one must be an
    integer, such as an offset. It is empty for a source that never redelivers rows.
    """

    # Whether rows enter the stream only when released by ``releases``.
    is_paced = False
    # Maximum bytes of Parquet per task in a batch. The data is many times larger once cached.
    task_bytes = 16 << 20

    def __init__(self, spark: SparkSession, name: str, identity: tuple[str, ...]):
        self.spark = spark
        self.name = name
        self.identity = identity

    @abstractmethod
    def stream(self, prepare: Prepare) -> DataFrame:
        """Return a streaming DataFrame starting at the earliest rows, with ``prepare`` applied."""

    def on_all_cores(self, stream_df: DataFrame) -> DataFrame:
        """Repartition a stream that is too small to split, to parallelize costly per-row work."""
        return stream_df

    def splits_evenly(self) -> bool:
        """Return whether each task reads at most roughly ``task_bytes`` of a batch."""
        return True

    def releases(self, prepare: Prepare) -> Iterator[int]:
        """Release pending batches one at a time. The job processes each before the next."""
        return iter(())

    def batch_number(self, batch_id: int) -> int:
        """Map Spark's ``batch_id`` for the current batch to the source's own batch number."""
        return batch_id

    def may_repeat(self) -> bool:
        """Return whether the current batch may contain duplicates of rows in earlier batches."""
        return bool(self.identity)

    def in_offset_order(self, staging_dir: str) -> "Source":
        """Return a source with batches in offset order, staged in ``staging_dir`` if needed."""
        return self

    def seek(self, offsets: Offsets) -> None:
        """Hint that a new stream can skip records below ``offsets``."""

    def fit_batches_to(self, num_tasks: int) -> None:
        """Hint that each batch will run in ``num_tasks`` tasks, regardless of cluster size."""

    def _splitting_session(self) -> SparkSession:
        """Create a session that reads files in splits of at most ``task_bytes``."""
        split_bytes = min(self.task_bytes, get_conf_bytes(self.spark, _SPLIT_BYTES))
        return clone_session(self.spark, {_SPLIT_BYTES: str(split_bytes)})

    def _parquet_stream(self, path: str, schema: StructType, **options) -> DataFrame:
        """Create a Parquet stream with a capped split size, so larger batches use more tasks.

        Spark splits each batch using the config of the session that defined the stream. To leave
        the caller's config unchanged, a cloned session defines it and shares it through a global
        temp view.
        """
        reader = self._splitting_session().readStream
        database = self.spark.conf.get("spark.sql.globalTempDatabase")
        view = f"stream_{uuid.uuid4().hex}"
        reader.options(**options).schema(schema).parquet(path).createGlobalTempView(
            view
        )
        try:
            return self.spark.table(f"{database}.{view}")
        finally:
            self.spark.catalog.dropGlobalTempView(view)


class UnionSource(Source):
    """A union of several sources, with a ``source_name`` column identifying each row's origin.

    Missing columns are filled with nulls. Identical rows from different sources are not duplicates.
    """

    def __init__(self, *sources: Source):
        identity = max((source.identity for source in sources), key=len)
        super().__init__(
            sources[0].spark,
            "+".join(source.name for source in sources),
            (SOURCE_NAME, *identity) if identity else (),
        )
        self.sources = sources

    def stream(self, prepare: Prepare) -> DataFrame:
        streams = (
            src.stream(partial(_with_source_name, src.name)) for src in self.sources
        )
        return prepare(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
        )

    def splits_evenly(self) -> bool:
        return all(source.splits_evenly() for source in self.sources)


def _with_source_name(name: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn(SOURCE_NAME, F.lit(name))
