import pytest
from pyspark.sql import DataFrame, SparkSession

from roadpace.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_ROWS, create_df, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return materialize(with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return materialize(create_df(spark, []))
