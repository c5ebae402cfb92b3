"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(ROOT), os.environ.get("PYTHONPATH")]))


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from cabrisk.session import recommended_conf

    scratch = tempfile.mkdtemp(prefix="run-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("cabrisk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster setting, so they name their own shared folder.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder of the small scale factor used by most tests."""
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables():
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    """The small copy with nulls, repeated rows and repeated keys, when present."""
    d = data_dir() / "odd"
    if not d.exists():
        pytest.skip("no odd tables next to the scale factors")
    return str(d)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-")
