import os
import tempfile

import pytest

from exprlab.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="exprlab-test-")
    session = build_session(app="exprlab-tests", master="local[8]", shuffle_partitions=8,
                            checkpoint_dir=scratch, extra_conf={"exprlab.reuseWritten": "false", "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
