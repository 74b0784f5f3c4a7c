"""Shared fixtures: the Spark session, sample tables and temporary data lakes."""

import os
from pathlib import Path

import pytest

from marketsift.session import get_session
from marketsift.sources.lake import Lake
from tests.awkward_tables import write_edge_case_tables
from tests.builders import LandingZone

pytest.register_assert_rewrite("tests.comparison")

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=EDGE_CASE_DATASET,
        help="folders under TEST_DATA_DIR to check every query on, separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        metafunc.parametrize(
            "folder", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASE_DATASET))


def get_tables_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return get_tables_folder("sf0.01")


@pytest.fixture
def folder(request) -> str:
    """Return the input folder for end-to-end query tests, parametrized by ``--tables``."""
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue("awkward_folder")
    return get_tables_folder(request.param)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def set_option(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_option):
    """Disable partition coalescing and automatic broadcast joins to simulate large-table plans."""
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
