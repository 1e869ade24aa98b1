import os

import pytest

from tallyloom.operators.ordered import MIN_HOT_ROWS_SETTING
from tallyloom.session import create_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import settings, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the session time zone."""
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def eager_slicing(spark):
    """Detect hot keys by their fraction of rows alone, with no minimum row count."""
    with settings(spark, {MIN_HOT_ROWS_SETTING: "1"}):
        yield


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    """Parametrize over the source directories. The edge-case dataset also exercises the hot-key code paths."""
    if request.param == "awkward_dir":
        request.getfixturevalue("eager_slicing")
    return request.getfixturevalue(request.param)
