"""Shared fixtures for the local Spark session, test data directories and JDBC database."""

import os
import uuid
from pathlib import Path

import pytest

from tests import odd_tables
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Use a DST time zone far from the exchange's to expose session time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start Spark outside the repository so that workers cannot import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(scratch_dir)
        patch.delenv("PYTHONPATH", raising=False)
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["given", "odd"])
def any_dir(request, spark, data_dir, tmp_path_factory) -> str:
    """Return the directory of either the standard test tables or small edge-case tables."""
    if request.param == "given":
        return data_dir
    return odd_tables.write_tables(spark, tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def url(spark, tmp_path):
    """Return the JDBC URL of an embedded in-memory Derby database, which opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
