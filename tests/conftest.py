from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from batchstar.session import session_builder
from batchstar.sources.scratch import ScratchWarehouse
from batchstar.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import as_on_a_cluster, write_tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("batchstar-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # Thousands of tiny jobs gain nothing from the JVM's slower, optimising JIT compiler.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each edge-case table from `tests.awkward` as three files and return the directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1), files=3
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrise a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return ScratchWarehouse(spark)


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    with as_on_a_cluster(spark):
        yield
