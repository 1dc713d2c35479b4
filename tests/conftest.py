import os
from pathlib import Path

import pytest

from logweir.operators import joins, slices
from logweir.session import CHECKPOINT_DIR, build_session
from logweir.streaming import deliveries
from tests.building import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        # The default manager spawns several processes per checkpoint file on a local disk.
        "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution"
        ".streaming.checkpointing.FileSystemBasedCheckpointFileManager",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("logweir-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> str:
    """Return the path of a job directory that does not exist yet."""
    return str(tmp_path / "job")


@pytest.fixture(scope="session")
def odd() -> dict[str, list[tuple]]:
    """Return edge-case rows keyed by table name."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture
def as_at_scale(monkeypatch):
    """Force small inputs through the large-input code paths: sliced groups and no broadcasts."""
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(slices, "SAMPLED_PER_SLICE", 3)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(deliveries, "_is_best_left_in_place", lambda batch: True)
