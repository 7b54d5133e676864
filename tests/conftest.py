import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from weighbridge.session import local_session
from weighbridge.storage import Folder


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, memory="8g", app_name="weighbridge-tests")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample dataset with 10,000 raw records."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    write_empty_tables(path)
    return str(path)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)
