"""Exceptions raised by jobs."""


class SettingsError(ValueError):
    """A setting is missing or invalid, so the job cannot start."""


class OutOfOrderError(RuntimeError):
    """A job that requires offset order received a new record below an already processed offset."""


class PoisonRecord(RuntimeError):
    """Strict decoding encountered a record with a null key or value."""


class JobFailedError(RuntimeError):
    """A job exhausted its restart attempts. ``__cause__`` is the error from the last attempt."""

    def __init__(self, job_name: str, restarts: int):
        super().__init__(f"job {job_name!r} failed after {restarts} restart(s)")
        self.job_name = job_name
        self.restarts = restarts
