import os

import pytest

from rsvpflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("rsvpflow-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smoke_dir(data_dir):
    return f"{data_dir}/sf0.001"
