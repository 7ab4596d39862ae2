import os

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from runframe import build_session
from tests.awkward import write_edge_case_tables
from tests.support import write_tables

# Each Hypothesis example runs a Spark job, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, sample_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data_folder(spark, sample_dir, tmp_path_factory):
    """Return a factory that writes a data folder from the rows given for each table."""
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("data"), sample_dir, **tables
    )
