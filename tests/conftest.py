import os
import tempfile

import pytest

from slotmart.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(dir="/tmp", prefix="run-")
    session = build_session(
        "local[*]",
        8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd")
