import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from wellwarden.session import get_or_create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any accidental use of local time.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = get_or_create_session("wellwarden-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample datasets sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet(data_root: Path) -> str:
    """Return the path to a realistic dataset with a few dozen assets."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small edge-case dataset of ties, boundary values and dirty data."""
    return made_up.write_dataset(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset with no rows."""
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tuned(spark: SparkSession) -> Callable[[Mapping[str, object]], SparkSession]:
    """Return a factory that creates sessions with SQL config overrides, leaving the shared session unchanged."""

    def create_session(overrides: Mapping[str, object]) -> SparkSession:
        session = spark.newSession()
        for name, value in overrides.items():
            session.conf.set(name, str(value))
        return session

    return create_session


@pytest.fixture
def as_if_large(tuned: Callable[[Mapping[str, object]], SparkSession]) -> SparkSession:
    """Return a session that simulates large tables by disabling auto-broadcast joins and AQE partition coalescing."""
    return tuned(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
