"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardsift.session import build_session
from tests.samples import (
    make_empty_tables,
    make_edge_case_tables,
    make_no_fraud_tables,
    write_data_folder,
)

pytest.register_assert_rewrite("tests.comparing")

_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session in a time zone with DST, to catch results that depend on the time zone."""
    session = build_session(
        "cardsift tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as on a cluster."""
    spark.conf.set(_COALESCE_PARTITIONS_KEY, "false")
    yield
    spark.conf.unset(_COALESCE_PARTITIONS_KEY)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """A data directory with a few thousand realistic rows per table."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with edge-case rows that still conform to the schemas."""
    return write_data_folder(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def one_sided_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with extreme values and no fraud."""
    return write_data_folder(
        tmp_path_factory.mktemp("one_sided"), make_no_fraud_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), make_empty_tables())
