from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from milepost.session import build_session
from milepost.workspace import Workspace
from tests.odd_data import write_edge_case_datasets
from tests.support import DATASET_SCHEMAS, get_test_data_dir, write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with DST to expose any reliance on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work space"), f"test_{uuid4().hex}")


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, small_data) -> str:
    return write_edge_case_datasets(tmp_path_factory.mktemp("odd"), small_data)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(DATASET_SCHEMAS, ())
    )
