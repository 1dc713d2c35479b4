"""Runs a streaming job over exported tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from logweir.session import new_work_folder
from logweir.sources.base import UnionSource
from logweir.sources.exports import Export, read_table
from logweir.sources.stepped import Stepped
from logweir.streaming.job import Job

# Minimum batch count for a batch to have a committed batch before it and unread input after it.
SEVERAL_BATCHES = 3


def run_job_on_tables[AnyJob: Job](
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job_class: type[AnyJob],
    min_batches: int = 1,
    **options,
) -> AnyJob:
    """Stream entire tables through a job in a new working directory and return the finished job."""
    folder = new_work_folder(spark, job_class.name)
    source, *other_sources = (Export.of_table(spark, data_dir, name) for name in tables)
    if other_sources:
        source = UnionSource(source, *other_sources)
    elif min_batches > 1:
        source = Stepped(source, f"{folder}/input", min_batches)
    job = job_class(source, folder, **options)
    job.run()
    return job


def build_batched_source(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> Stepped:
    """Build a source that stages a table under ``folder`` as micro-batches in offset order."""
    return Stepped(
        Export.of_table(spark, data_dir, table), f"{folder}/input", SEVERAL_BATCHES
    )


def build_fetch_replay_source(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> Stepped:
    """Build a source that replays a table in the consumer fetch batches from ``batch_starts``."""
    schedule = read_table(spark, data_dir, "batch_starts")
    return Stepped(
        Export.of_table(spark, data_dir, table), f"{folder}/input", schedule=schedule
    )


def stage_and_get_middle_batch(job: Job) -> int:
    """Stage the ``Stepped`` source of a job that has not run yet and return the middle batch ID."""
    return len(job.source.stage(job.prepare)) // 2
