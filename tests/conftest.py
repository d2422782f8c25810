import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from lendbook.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lendbook-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "6g",
                                        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
