"""Predicates that classify a call's HTTP status. A null status means the call timed out."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = 200
TOO_MANY_REQUESTS = 429


def _status_between(low: int, high: int) -> Column:
    status = F.col("http_status")
    return status.isNotNull() & status.between(low, high)


def succeeded() -> Column:
    return _status_between(200, 299)


def throttled() -> Column:
    return F.col("http_status").eqNullSafe(TOO_MANY_REQUESTS)


def is_permanent_failure() -> Column:
    """Return true for any 4xx except 429: the record itself was rejected, so retries won't help."""
    return _status_between(400, 499) & ~throttled()


def server_error() -> Column:
    return _status_between(500, 599)


def timed_out() -> Column:
    return F.col("http_status").isNull()
