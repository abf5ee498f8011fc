import os
from pathlib import Path

import pytest

from gridmargin.operators import skew
from gridmargin.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Generated code that is too large to compile should fail, not just run slowly.
            "spark.sql.codegen.fallback": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # A half-hour offset with DST exposes any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write(data_dir, with_rows=False)
    return str(data_dir)


@pytest.fixture(params=["ordinary", "oversized"])
def size_limits(request, monkeypatch):
    """Run a test with the default size limits, then with low ones that force large-data paths."""
    if request.param == "oversized":
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 40)


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists the shared scratch paths created since the test started."""

    def list_scratch_paths() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("gridmargin-*/*"))

    initial_paths = list_scratch_paths()
    return lambda: list_scratch_paths() - initial_paths
