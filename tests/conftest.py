import os
import tempfile

import pytest

from shortbook.config import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app="shortbook-tests", shared=tempfile.mkdtemp(prefix="shortbook-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def smoke_dir():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_dir(), "odd")
