"""Shared pytest fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlens.operators import joins, ordering
from marketlens.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


def get_sample_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The same query plans run on several datasets, so keep their generated code cached.
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Return the directory of the fixture named by the indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def large_data_paths():
    """Lower the size thresholds so small inputs trigger group slicing and salted joins."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 16)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 50)
        yield


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool to run jobs ahead of their tests, as a small job uses only one core."""
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)
