import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "flows", "entities", "cust_accounts", "serials", "raw_serials", "load_log", "landing_files",
]


def data_dir(scale: str) -> str:
    """Folder of the input tables at one scale (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="hopper-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hopper-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="hopper-test-")
