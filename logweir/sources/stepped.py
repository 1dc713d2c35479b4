"""Streams an export's records in offset order even though its files are unordered.

Each set of newly discovered files is an *arrival*. It is staged once, with only the rows and
columns the job needs, into *steps*: ascending offset ranges of one micro-batch each. The steps are
then moved one at a time into the stream's input directory:

    arrival=N/files.json   manifest of the arrival's file names, sizes and timestamps
    arrival=N/step=K/      a staged step awaiting release
    released/step=K/       a step visible to the stream
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir import folders
from logweir.functions.records import byte_count
from logweir.operators.joins import broadcast_or_salted_join
from logweir.schemas import PARTITION, POSITION
from logweir.session import cached
from logweir.sources.base import Prepare, Source

if TYPE_CHECKING:
    from logweir.sources.exports import Export

# Above this step count, staging shuffles to avoid writing one small file per task per step.
MAX_STEPS_WITHOUT_SHUFFLE = 8

# Per-record overhead on top of the value size, and the approximate weighted sample size per step.
_RECORD_BYTES = 64
_SAMPLED_PER_STEP = 20_000
# Tasks read whole row groups, which must be well below the split size for a step to split evenly.
_ROW_GROUPS_PER_TASK = 4


class Stepped(Source):
    """An export staged in steps, at least ``min_steps`` per arrival if there are enough rows.

    An optional ``schedule`` sets the step boundaries explicitly. It gives the ``start_offset`` of
    each ``batch_no`` per partition. Records below their partition's lowest start go to batch 0.
    """

    is_paced = True

    def __init__(
        self,
        export: "Export",
        folder: str,
        min_steps: int = 1,
        schedule: DataFrame | None = None,
    ):
        super().__init__(export.spark, export.name, export.identity)
        self.export = export
        self.folder = folder
        self._min_steps = min_steps
        self._schedule = schedule
        self._staged_in_this_run: set[int] = set()
        self._files_of: dict[int, set[folders.File]] = {}

    def stream(self, prepare: Prepare) -> DataFrame:
        schema = prepare(self.export.read_files([])).schema
        # A step may be older than Spark's default maxFileAge by the time it is released.
        return self._parquet_stream(
            f"{self.folder}/released/step=*", schema, maxFileAge="36500d"
        )

    def releases(self, prepare: Prepare) -> Iterator[int]:
        for step, path in self.stage(prepare).items():
            processed_steps = self._numbers("released/step=*")
            folders.move(self.spark, path, f"{self.folder}/released/step={step}")
            yield step
            for processed_step in self._staged_in_this_run.intersection(
                processed_steps
            ):
                folders.remove(
                    self.spark, f"{self.folder}/released/step={processed_step}"
                )
                self._staged_in_this_run.remove(processed_step)

    def batch_number(self, batch_id: int) -> int:
        return max(self._numbers("released/step=*"))

    def may_repeat(self) -> bool:
        """Return whether duplicates can span batches. Within one arrival, they share a step."""
        return len(self._numbers("arrival=*")) > 1

    def fit_batches_to(self, num_tasks: int) -> None:
        self.export.fit_batches_to(num_tasks)

    def stage(self, prepare: Prepare) -> dict[int, str]:
        """Stage any new files and return the directory of each unreleased step, in order.

        An overwritten file counts as new, even if its size is unchanged.
        """
        for arrival, path in self._numbers("arrival=*").items():
            if arrival not in self._files_of:
                manifest = json.loads(
                    folders.read_bytes(self.spark, f"{path}/files.json")
                )
                self._files_of[arrival] = {folders.File(*file) for file in manifest}
        if new_files := sorted(
            set(self.export.files()).difference(*self._files_of.values())
        ):
            tmp_dir = f"{self.folder}/_pending/{uuid.uuid4().hex}"
            self._write_steps(new_files, prepare, tmp_dir)
            folders.write_bytes(
                self.spark, f"{tmp_dir}/files.json", json.dumps(new_files).encode()
            )
            arrival = f"arrival={len(self._files_of)}"
            folders.move(self.spark, tmp_dir, f"{self.folder}/{arrival}")
            self._staged_in_this_run.update(self._numbers(f"{arrival}/step=*"))
        return self._numbers("arrival=*/step=*")

    def _numbers(self, pattern: str) -> dict[int, str]:
        """Return the matching directories keyed by numeric suffix, in ascending order."""
        names = folders.glob_paths(self.spark, self.folder, pattern)
        return dict(
            sorted(
                (int(name.split("=")[-1]), f"{self.folder}/{name}") for name in names
            )
        )

    def _write_steps(
        self, files: Sequence[folders.File], prepare: Prepare, path: str
    ) -> None:
        records = self.export.read_files(files)
        total_bytes = sum(file.size for file in files)
        num_steps = max(
            self._min_steps, math.ceil(total_bytes / self.export.batch_bytes)
        )
        first_step = F.lit(
            max(self._numbers("{arrival=*,released}/step=*"), default=-1) + 1
        )
        if self._schedule is None and num_steps == 1:
            self._write_by_step(prepare(records).withColumn("step", first_step), path)
            return

        schedule = self._schedule or _balanced_start_offsets(
            records, num_steps, total_bytes
        )
        starts = F.collect_list(F.struct("batch_no", "start_offset")).alias("_starts")
        candidates = F.filter(
            "_starts", lambda start: start.start_offset <= F.col("record_offset")
        )
        step = first_step + F.coalesce(F.array_max(candidates.batch_no), F.lit(0))
        with cached(schedule.groupBy(*PARTITION).agg(starts)) as by_partition:
            joined = broadcast_or_salted_join(
                prepare(records), by_partition, PARTITION, ["record_offset"]
            )
            with_step = joined.withColumn("step", step).drop("_starts")
            if num_steps > MAX_STEPS_WITHOUT_SHUFFLE:
                with_step = with_step.hint("rebalance", "step")
            self._write_by_step(with_step, path)

    def _write_by_step(self, df: DataFrame, path: str) -> None:
        row_group_bytes = self.task_bytes // _ROW_GROUPS_PER_TASK
        df.write.option("parquet.block.size", row_group_bytes).partitionBy(
            "step"
        ).parquet(path)


def _balanced_start_offsets(
    df: DataFrame, num_steps: int, total_bytes: int
) -> DataFrame:
    """Compute start offsets that divide each partition's bytes evenly across steps.

    The boundaries are offset quantiles weighted by record size, so offset gaps do not skew them.
    """
    unit = max(_RECORD_BYTES, total_bytes // (num_steps * _SAMPLED_PER_STEP))
    jitter = F.pmod(F.xxhash64(*POSITION), F.lit(unit))
    weight = F.floor((byte_count("record_value") + _RECORD_BYTES + jitter) / unit).cast(
        "int"
    )
    quantiles = [step / num_steps for step in range(1, num_steps)]
    return (
        df.select(
            *PARTITION,
            F.explode(F.array_repeat("record_offset", weight)).alias("drawn"),
        )
        .groupBy(*PARTITION)
        .agg(F.percentile_approx("drawn", quantiles, 100 * num_steps).alias("ends"))
        .select(*PARTITION, F.posexplode("ends").alias("step", "end"))
        .withColumns({"batch_no": F.col("step") + 1, "start_offset": F.col("end") + 1})
    )
