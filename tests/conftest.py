import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadpace.operators import slicing
from roadpace.session import build_session
from tests.awkward import make_edge_case_tables
from tests.city import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # This zone has a DST gap from 02:00 to 03:00 on 2023-03-12, which exposes any dependence on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="class")
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Treat every group of six or more rows as oversized, so that small inputs exercise the slicing code path."""
    spark.conf.set(slicing.MIN_SLICE_ROWS_SETTING, "3")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(slicing, "SLICES_PER_PARTITION", 1000)
        yield
    spark.conf.unset(slicing.MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def reports(caplog: pytest.LogCaptureFixture) -> Callable[[], list[tuple]]:
    """Return a callable that lists the arguments of each record the library has logged during the test."""
    caplog.set_level("INFO", "roadpace")
    return lambda: [
        record.args for record in caplog.records if record.name.startswith("roadpace")
    ]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def either_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
