import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift.jobs.outputs import OutputRoot
from tests.awkward import write_edge_case_dataset
from tests.support import DATASETS, make_arrival, make_review, write_dataset

# The tests run thousands of tiny jobs, so compilation and memory allocation dominate the runtime.
LOW_OVERHEAD_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starsift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config(map=LOW_OVERHEAD_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def root(spark: SparkSession, tmp_path: Path) -> OutputRoot:
    return OutputRoot(spark, str(tmp_path / "outputs"))


@pytest.fixture(scope="session")
def tables_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(tables_dir: Path) -> str:
    return str(tables_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(tables_dir: Path) -> str:
    return str(tables_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def single_row_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("single-row"),
        reviews=[make_review()],
        review_arrivals=[make_arrival(1, "2020-01-16", "new")],
        review_lines=[("a.json", '{"review_id":"r","stars":4,"text":"Fine"}')],
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def training_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the datasets that are large enough for model training."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=DATASETS)
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize over the realistic, edge-case, minimal and empty datasets."""
    return request.getfixturevalue(request.param)
