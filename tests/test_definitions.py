"""Compare each query with its SQL definition on realistic data, sliced boundary cases, and empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from roadpace.catalog import QUERIES
from roadpace.definitions import get_sql_definition, has_sql_definition
from roadpace.sources import schemas
from tests.city import write_tables
from tests.compare import assert_same_table, run_sql

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="class")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield futures for the class's selected queries, run concurrently because small jobs mostly wait."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


class TestRealisticData:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, medium_dir):
        return medium_dir

    @pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
    def test_matches_sql_definition(self, name, results, data_dir):
        expected = run_sql(get_sql_definition(name), data_dir)
        assert expected.num_rows > 0
        assert_same_table(results[name].result(), expected)


@pytest.mark.usefixtures("tiny_slices")
class TestBoundaryCasesInSlices(TestRealisticData):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, awkward_dir):
        return awkward_dir


class TestNoData:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLES, ())
        )

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_no_spurious_rows(self, name, results, data_dir):
        if has_sql_definition(name):
            assert_same_table(
                results[name].result(), run_sql(get_sql_definition(name), data_dir)
            )
        elif name == "approx_distinct_vehicles":
            assert [
                tuple(row.values()) for row in results[name].result().to_pylist()
            ] == [(None, None, 0, 0)]
        else:
            assert results[name].result().num_rows == 0
