from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskframe.session import build_session
from tests import portfolios
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # The default 1 GB heap is too small to run eight tasks and several model fits concurrently.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return portfolios.write_tables(
        tmp_path_factory.mktemp("awkward"), portfolios.awkward_rows()
    )


@pytest.fixture(scope="session")
def sparse(tmp_path_factory: pytest.TempPathFactory) -> str:
    return portfolios.write_tables(
        tmp_path_factory.mktemp("sparse"), portfolios.sparse_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return portfolios.write_tables(
        tmp_path_factory.mktemp("empty"), portfolios.empty_tables()
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure) -> None:
    configure(LARGE_DATA_SETTINGS)
