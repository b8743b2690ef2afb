from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture
def odd_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
