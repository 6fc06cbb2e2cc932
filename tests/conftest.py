import pytest

from tallymart import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark():
    # DST used to start at midnight in this time zone, which exposes unintended time zone conversions of dates.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    """Return a directory of staging tables, parametrized over the realistic sample and the edge-case data."""
    return request.getfixturevalue(request.param)
