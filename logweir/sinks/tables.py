"""Tables with idempotent micro-batch writes.

After a failure Spark replays a batch with the same ID. These tables write to a staging directory
and commit by renaming it to a path derived from that ID, so readers never see partial writes and a
replay skips committed data. Like Spark's checkpoints, this requires an atomic rename.

A ``batch=N`` directory contains one batch. A ``batch=M..N`` directory contains batches M through N
and supersedes their previous directories as soon as it is committed.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir import folders


class Batches(NamedTuple):
    """The inclusive range of batch IDs stored in one directory."""

    first: int
    last: int
    is_merged: bool = False

    @classmethod
    def of_folder(cls, name: str) -> "Batches":
        first, separator, last = name.removeprefix("batch=").partition("..")
        return cls(int(first), int(last or first), bool(separator))

    @property
    def folder(self) -> str:
        return (
            f"batch={self.first}..{self.last}"
            if self.is_merged
            else f"batch={self.first}"
        )


def _active_batch_ranges(
    parts: Iterable[Batches], before: int | None = None
) -> list[Batches]:
    """Return the batch ranges that are not superseded, in order.

    If ``before`` is given, only ranges that end before that batch ID are considered.
    """
    active = []
    for part in sorted(
        parts, key=lambda part: (part.first, -part.last, not part.is_merged)
    ):
        if (before is None or part.last < before) and not (
            active and part.last <= active[-1].last
        ):
            active.append(part)
    return active


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format
        # Only directories created by this run may be deleted.
        self._made_in_this_run: set[str] = set()

    def parts(self, before: int | None = None) -> list[Batches]:
        """Return the active batch ranges, optionally as they were before a given batch."""
        return _active_batch_ranges(self._written(), before)

    def folder_of(self, part: Batches) -> str:
        return f"{self.path}/{part.folder}"

    def _written(self) -> list[Batches]:
        return list(
            map(Batches.of_folder, folders.glob_paths(self.spark, self.path, "batch=*"))
        )

    def _write_hidden(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        staging_dir = f"{self.path}/_pending/{uuid.uuid4().hex}"
        writer = df.select(*self.schema.names).write.format(self.file_format)
        writer.partitionBy(*partition_by).save(staging_dir)
        return staging_dir

    def _reveal(self, staging_dir: str, part: Batches) -> None:
        folders.move(self.spark, staging_dir, self.folder_of(part))
        self._made_in_this_run.add(self.folder_of(part))

    def _remove_if_own(self, path: str) -> bool:
        is_owned = path in self._made_in_this_run
        if is_owned:
            folders.remove(self.spark, path)
            self._made_in_this_run.remove(path)
        return is_owned

    def _load(self, *paths: str) -> DataFrame:
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.range(0).to(self.schema.toNullable()).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .format(self.file_format)
            .load(list(paths))
        )


class BatchTable(_Table):
    """An append-only table with one directory per micro-batch, readable by any Spark job."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        super().__init__(spark, path, schema, file_format)
        self._abandoned: list[str] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if not self.has_batch(batch_id):
            self._reveal(self._write_hidden(df), Batches(batch_id, batch_id))

    def has_batch(self, batch_id: int) -> bool:
        return folders.exists(self.spark, self.folder_of(Batches(batch_id, batch_id)))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` under the next batch ID. For use outside a streaming query."""
        self.write(df, self.next_id())

    def next_id(self) -> int:
        return max((part.last for part in self._written()), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those before a given batch ID."""
        return self._load(*map(self.folder_of, self.parts(before)))

    def size_in_bytes(self) -> int:
        return sum(
            folders.size_in_bytes(self.spark, self.folder_of(part))
            for part in self.parts()
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a committed batch that has not been compacted."""
        return self._load(self.folder_of(Batches(batch_id, batch_id)))

    def read_at_least(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, plus any others compacted into the same directories."""
        matching_parts = (
            p for p in self.parts() if any(p.first <= n <= p.last for n in batch_ids)
        )
        return self._load(*map(self.folder_of, matching_parts))

    def rewrite(
        self,
        parts: Sequence[Batches],
        num_files: int,
        before_commit: Callable[[], None],
    ) -> None:
        """Compact consecutive batch directories into one with at most ``num_files`` files."""
        staging_dir = self._write_hidden(
            self._load(*map(self.folder_of, parts)).coalesce(num_files)
        )
        self._abandoned.append(staging_dir)
        before_commit()
        self._reveal(
            self._abandoned.pop(),
            Batches(parts[0].first, parts[-1].last, is_merged=True),
        )
        self.retire_superseded()

    def retire_superseded(self) -> None:
        """Delete abandoned and superseded directories created by this run.

        Superseded directories from other runs are moved to ``_replaced``, which readers ignore.
        """
        while self._abandoned:
            folders.remove(self.spark, self._abandoned.pop())
        committed = self._written()
        for part in set(committed).difference(_active_batch_ranges(committed)):
            if not self._remove_if_own(batch_dir := self.folder_of(part)):
                folders.move(
                    self.spark, batch_dir, f"{self.path}/_replaced/{part.folder}"
                )


class PartitionedTable(_Table):
    """An append-only table partitioned by column, with batch directories inside each partition."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.partition_by = tuple(partition_by)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to the partitions that are missing it, rebalancing to avoid small files."""
        staging_dir = self._write_hidden(
            df.hint("rebalance", *self.partition_by), self.partition_by
        )
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        for partition in folders.glob_paths(self.spark, staging_dir, pattern):
            target = f"{self.path}/{partition}/batch={batch_id}"
            if not folders.exists(self.spark, target):
                folders.move(self.spark, f"{staging_dir}/{partition}", target)
        folders.remove(self.spark, staging_dir)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those before a given batch ID."""
        df = (
            self._load(self.path)
            if folders.exists(self.spark, self.path)
            else self._load()
        )
        if before is not None and "batch" in df.columns:
            df = df.filter(F.col("batch") < before)
        return df.select(*self.schema.names)


class MergedTable(_Table):
    """A merge-on-read Parquet table for micro-batch upserts. It must be read through ``read``.

    Each directory stores the changes from its batches. ``merge`` reduces them to one row per key
    and must be associative and commutative. A write also compacts the newest directories, as long
    as each is not much larger than all newer ones combined. This keeps the directory count low,
    and a large directory is rewritten only once newer changes reach a fixed fraction of its size.
    """

    SHARE_TO_REWRITE = 0.5
    # Retain superseded directories for this many batches, for replays and in-progress reads.
    RETAINED_BATCHES = 100

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changes unless the batch is already committed."""
        committed = self._written()
        if any(part.first <= batch_id <= part.last for part in committed):
            return
        new_part = Batches(batch_id, batch_id)
        if parts_to_compact := self._due_for_merging(
            _active_batch_ranges(committed, batch_id)
        ):
            existing_df = self._load(*map(self.folder_of, parts_to_compact))
            changes_df = changes_df.unionByName(existing_df, allowMissingColumns=True)
            new_part = Batches(parts_to_compact[0].first, batch_id, is_merged=True)
        self._reveal(self._write_hidden(self._merge(changes_df)), new_part)

        old_parts = {
            part for part in committed if part.last < batch_id - self.RETAINED_BATCHES
        }
        for part in old_parts.difference(_active_batch_ranges(old_parts)):
            self._remove_if_own(self.folder_of(part))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot before a given batch ID."""
        parts = self.parts(before)
        df = self._load(*map(self.folder_of, parts))
        return self._merge(df).select(*self.schema.names) if len(parts) > 1 else df

    def _due_for_merging(self, parts: Sequence[Batches]) -> Sequence[Batches]:
        newer_bytes = count = 0
        for part in reversed(parts):
            size = folders.size_in_bytes(self.spark, self.folder_of(part))
            if count and newer_bytes < self.SHARE_TO_REWRITE * size:
                break
            newer_bytes, count = newer_bytes + size, count + 1
        return parts[-count:] if count > 1 else []


class VersionedTable(_Table):
    """A batch job's output table, replaced on every run by a new ``version=N`` directory.

    A failed run leaves the latest version intact. Older versions are never deleted.
    """

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as a new version of the table and return the written data."""
        staging_dir = self._write_hidden(df)
        folders.move(
            self.spark, staging_dir, f"{self.path}/version={self._latest() + 1}"
        )
        return self.read()

    def read(self) -> DataFrame:
        version = self._latest()
        return self._load(f"{self.path}/version={version}") if version else self._load()

    def _latest(self) -> int:
        names = folders.glob_paths(self.spark, self.path, "version=*")
        return max((int(name.removeprefix("version=")) for name in names), default=0)
