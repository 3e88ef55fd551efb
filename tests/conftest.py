import os
import tempfile

import pytest

from studgrid.session import build_session


def data_dir(sf: str) -> str:
    """The extract folder of one scale (the root comes from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="studgrid-test-")
    session = build_session(
        app="studgrid-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": work, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
