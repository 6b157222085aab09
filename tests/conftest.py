import os
from pathlib import Path

import pytest

from mapsheaf import runtime
from tests.support.awkward import write_edge_case_tables
from tests.support.dataset import Dataset

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default=f"sf0.01,{EDGE_CASE_DATASET}",
        help=f"folders below TEST_DATA_DIR to run the jobs on; '{EDGE_CASE_DATASET}' is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption(
            "--datasets", f"sf0.01,{EDGE_CASE_DATASET}"
        ).split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    return (
        runtime.session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.python.unix.domain.socket.enabled", "true")
        # The tests run many short queries, which finish before the optimizing JIT compiler pays off.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data(request, tmp_path_factory) -> Dataset:
    if request.param == EDGE_CASE_DATASET:
        return Dataset(
            write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASE_DATASET))
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"], request.param))
