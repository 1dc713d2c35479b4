"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame

from logweir.plans import (
    calls,
    consumers,
    contents,
    keys,
    landing,
    partitions,
    runs,
    staged,
    status,
    workers,
)


class Query(NamedTuple):
    run: Callable[..., DataFrame]
    purpose: str
    sql: str | None


def _discover_queries(*modules: ModuleType) -> Iterator[tuple[str, Query]]:
    """Yield a ``(name, Query)`` pair for each public function defined in ``modules``."""
    for module in modules:
        for name, function in vars(module).items():
            is_local_function = (
                inspect.isfunction(function) and function.__module__ == module.__name__
            )
            if is_local_function and not name.startswith("_"):
                purpose = inspect.getdoc(function).splitlines()[0]
                yield name, Query(
                    function, purpose, getattr(module, f"{name.upper()}_SQL", None)
                )


QUERIES = dict(
    _discover_queries(
        status,
        staged,
        landing,
        contents,
        partitions,
        keys,
        consumers,
        calls,
        workers,
        runs,
    )
)
