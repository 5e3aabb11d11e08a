import os
import uuid
from pathlib import Path

import pytest

from leadflow.session import apply_defaults, build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def data_with(tmp_path_factory):
    """Return a factory that writes rows to a temporary directory of input tables; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture
def session_with(spark):
    """Return a factory for sessions with custom SQL settings, leaving the shared session unchanged."""

    def create_session(settings):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return apply_defaults(session)

    return create_session
