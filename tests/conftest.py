import os
import tempfile

import pytest

from kairos.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", conf={"spark.sql.shuffle.partitions": "8",
                                                      "spark.default.parallelism": "8"})
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kairos-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
