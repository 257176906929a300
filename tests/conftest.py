import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def local_session(*args, **kwargs):
    from cardveil.session import local_session as make

    return make(*args, **kwargs)


@pytest.fixture(scope="session")
def spark():
    session = local_session("cardveil-tests", cores="*", shuffle_partitions=8)
    session.conf.set("spark.cardveil.now", "2025-01-05 00:00:00")
    if not session.conf.get("spark.checkpoint.dir", None):
        base = tempfile.mkdtemp(prefix="cardveil-tests-")
        session.conf.set("spark.checkpoint.dir", base)
        session.sparkContext.setCheckpointDir(base)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
