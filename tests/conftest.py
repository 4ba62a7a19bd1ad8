import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from tests.extracts import EdgeCaseTables, write_extract
from timepoint.session import open_session
from timepoint.sources.extract import Extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession with an unusual time zone to catch results that depend on the session time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return open_session("local[4]", spark_conf)


def get_sample_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample extract {scale_factor}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small(spark) -> Extract:
    return Extract(spark, get_sample_dir("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark) -> Extract:
    return Extract(spark, get_sample_dir("sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Extract:
    return Extract(
        spark, EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="session")
def extract_of(spark, tmp_path_factory) -> Callable[..., Extract]:
    """Return a factory that builds an extract from lists of rows keyed by table name."""
    return lambda **tables: Extract(
        spark, write_extract(tmp_path_factory.mktemp("extract"), **tables)
    )


@pytest.fixture(scope="session")
def empty(extract_of) -> Extract:
    return extract_of()
