import os
from pathlib import Path

import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["tables", "odd_tables", "empty_tables"])
def folder(request) -> str:
    """Return the input directory, parametrized over the sample, edge-case and empty tables."""
    return request.getfixturevalue(request.param)
