import os
import tempfile

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="eventide-tests", shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        # tests run on one machine: a fresh local folder stands in for the shared one
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]
