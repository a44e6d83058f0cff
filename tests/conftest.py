import os
import shutil
import tempfile

import pytest

from rowsmith.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores=4, shuffle_partitions=4, app_name="rowsmith-tests")


@pytest.fixture()
def scratch():
    folder = tempfile.mkdtemp(prefix="rowsmith-test-")
    yield folder
    shutil.rmtree(folder, ignore_errors=True)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
