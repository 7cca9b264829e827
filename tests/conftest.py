import os
import tempfile
import uuid

import pytest

from reelstats.session import RUN_NAME_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="reelstats-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(RUN_NAME_CONF, f"tests-{uuid.uuid4().hex[:12]}")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
