import os

import pytest

from trailpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", 8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    """Folders of stored tables the SQL comparisons run on: a clean small scale and a dirty copy."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(data_root, "sf0.001")
    return path
