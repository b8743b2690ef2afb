from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sparecast.session import build_session
from sparecast.sources.schemas import SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.settings import CLUSTER_LIKE_SETTINGS, session_settings
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.comparison")

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.memory": "4g",
    # The suite runs thousands of tiny jobs, which finish faster with the C1 JIT compiler and the parallel GC.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def like_a_cluster(configure: Callable[[dict[str, str]], None]) -> None:
    configure(CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
