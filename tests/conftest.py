import os
import tempfile
import time

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 input tables (required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from starmart.session import get_session

    ckpt = tempfile.mkdtemp(prefix="starmart-test-")
    s = get_session(
        "local[*]",
        app="starmart-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "8g",
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", ckpt)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_dir(), "odd")
