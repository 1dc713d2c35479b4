"""Fault injection for testing a job's recovery on real input."""

from pyspark.sql import DataFrame

from logweir.errors import JobFailedError
from logweir.streaming.job import Job, RestartPolicy


class InjectedFailure(RuntimeError):
    """A failure raised deliberately to test recovery."""


class FailOnceSink:
    """A sink that fails the first time it receives a given batch."""

    def __init__(self, batch_id: int, place: str):
        self.batch_id = batch_id
        self.place = place
        self.blown = False

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        if batch_id == self.batch_id and not self.blown:
            self.blown = True
            raise InjectedFailure(f"batch {batch_id} fails {self.place}")


def run_with_expected_failure(
    error_type: type[Exception], job: Job, policy: RestartPolicy
) -> None:
    """Run a job, suppressing a failure caused by ``error_type``. Other failures propagate."""
    try:
        job.run(restart_policy=policy)
    except JobFailedError as exc:
        if not isinstance(exc.__cause__, error_type):
            raise
