import os
import tempfile

import pytest

from tidewater.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tests-", dir="/tmp")
    session = local_session(
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="case-", dir="/tmp")
