"""Fixtures for the shared Spark session and the input datasets."""

import os
from pathlib import Path

import pytest

from ratebook.operators.skew import MIN_HOT_ROWS_KEY
from ratebook.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import session_settings, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="comma-separated sets of tables for the tests that run whole jobs: folders of "
        "TEST_DATA_DIR, 'empty', or 'awkward' with an optional seed such as 'awkward7'",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        names = metafunc.config.getoption("--tables").split(",")
        metafunc.parametrize("table_set", names, indirect=True, scope="session")


def get_test_data_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose steps where naive timestamps depend on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table_set(request, tmp_path_factory) -> Path:
    name = request.param
    if name == "empty":
        return Path(write_tables(tmp_path_factory.mktemp(name)))
    if name.startswith("awkward"):
        tables = generate_edge_case_tables(int(name.removeprefix("awkward") or 0))
        return Path(write_tables(tmp_path_factory.mktemp(name), **tables))
    return get_test_data_path(name)


@pytest.fixture
def source(spark, table_set):
    """Yield the dataset path, lowering the skew threshold so small edge-case tables trigger it."""
    settings = {MIN_HOT_ROWS_KEY: "4"} if table_set.name.startswith("awkward") else {}
    with session_settings(spark, settings):
        yield str(table_set)


@pytest.fixture(scope="session")
def realistic_source() -> str:
    """Return the path to a realistic dataset large enough to evaluate models and sketches."""
    return str(get_test_data_path("sf0.01"))


@pytest.fixture(params=["whole groups", "hot groups split"])
def splitting(request, spark):
    """Run a test both with groups left whole and with hot groups split, however small."""
    min_hot_rows = "1000000" if request.param == "whole groups" else "4"
    with session_settings(spark, {MIN_HOT_ROWS_KEY: min_hot_rows}):
        yield
