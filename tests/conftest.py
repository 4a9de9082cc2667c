import os

import pytest

from queixario import settings
from queixario.session import get_session
from queixario.storage.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.support import Landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-scale code paths (group splitting and shuffle joins) on small data."""
    session = spark.newSession()
    session.conf.set(settings.MIN_SLICE_ROWS.key, "3")
    session.conf.set(settings.MAX_BROADCAST_BYTES.key, "0")
    session.conf.set(settings.SHUFFLE_PARTITIONS.key, "17")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def small_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    landing = Landing(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(landing, seed=1)
    return landing.path


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return Landing(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def landing(tmp_path):
    return Landing(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
