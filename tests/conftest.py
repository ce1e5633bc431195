import os
import tempfile

import pytest

from logtide.session import build_session


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="logtide-test-")
    session = build_session(
        app_name="logtide-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={
            "spark.checkpoint.dir": os.path.join(scratch, "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="logtide-case-")
