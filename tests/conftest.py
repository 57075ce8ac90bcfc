import os
import tempfile

import pytest

from paymart.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(
        cores="*", shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        warehouse_dir=os.path.join(scratch, "warehouse"),
    )
    yield session
    session.stop()


@pytest.fixture()
def fresh_dir(scratch):
    return tempfile.mkdtemp(prefix="case-", dir=scratch)
