import os
import tempfile

import pytest

from matchfold.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale (``sf0.001``, ``sf0.01``, ``sf0.1``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "matchfold-tests", {"spark.sql.shuffle.partitions": "8",
                                                             "spark.driver.memory": "8g"})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchfold-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.01")
