"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from chartlake.session import build_session
from tests import awkward, tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a non-UTC time zone to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def samples_root() -> str:
    """Return the directory containing the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root) -> str:
    """Return the sf0.01 sample directory, which has about 8,000 encounter rows."""
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables that consist mostly of edge cases."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.make_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every table is empty."""
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir) -> list[str]:
    """Return the data directories that every query is tested against."""
    return [sample_dir, awkward_dir, empty_dir]
