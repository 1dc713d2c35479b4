"""Spark session helpers and the shared directory for checkpoints and intermediate tables."""

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from logweir import folders
from logweir.errors import SettingsError

CHECKPOINT_DIR = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One batch can generate more classes than the default limit of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_CACHE_SETTINGS = {
    # Let AQE coalesce the partitions of small cached DataFrames, which avoids many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Data is cached only while it is being written, so compression costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_contexts_with_package = WeakSet()
# Directories to delete when each active ``temporary_tables`` context exits, innermost first.
_temporary_folders: ContextVar[tuple[list[str], ...]] = ContextVar(
    "temporary_folders", default=()
)


def build_session(
    name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the current config of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_shuffle_partitions(
    spark: SparkSession, minimum: int
) -> AbstractContextManager[None]:
    """Use at least ``minimum`` shuffle partitions for queries run or cached in this context.

    Spark still coalesces small partitions.
    """
    num_partitions = max(minimum, shuffle_partitions(spark))
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as ``16m``, in bytes."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary directory only in local mode, where all tasks run on one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweir-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/logweir/{name}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed.

    If the package was loaded from an archive, assume ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    with zipfile.ZipFile(
        buffer := io.BytesIO(), "w", strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{new_work_folder(spark, 'package')}.zip"
    folders.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(folders.qualified_uri(spark, path))
    _contexts_with_package.add(sc)


def materialized(rows: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, so they survive executor loss.

    A ``lasting`` table outlives the innermost ``temporary_tables`` context and is cleaned up by
    the enclosing one, if any.
    """
    path = new_work_folder(rows.sparkSession, name)
    if scopes := _temporary_folders.get()[1 if lasting else 0 :]:
        scopes[0].append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by ``materialized`` within this context."""
    token = _temporary_folders.set((temp_paths := [], *_temporary_folders.get()))
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_paths:
            folders.remove(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within this context. Lost cache blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    with session_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
