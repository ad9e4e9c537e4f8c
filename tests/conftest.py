"""Shared Spark session and warehouse fixtures."""

import os

import pytest

from lotclock.session import build_session
from tests.awkward import awkward_tables
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Most generated code runs only once in tests, so skip the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC and with DST to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """A sample warehouse with enough sales to train a meaningful model."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A warehouse with saved models and allowed codes but no listings or scores."""
    static_tables = {
        name: awkward_tables()[name] for name in ("saved_trees", "allowed_codes")
    }
    return write_warehouse(tmp_path_factory.mktemp("empty"), **static_tables)
