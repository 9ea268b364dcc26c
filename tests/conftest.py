import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from smeltery.session import RECOMMENDED_SETTINGS
from smeltery.storage.warehouse import Warehouse
from tests.messy_shop import generate_messy_tables
from tests.support import AT_SCALE_SETTINGS, settings, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time-zone-dependent behavior."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_extract(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["messy", "sf0.01", "sf0.1"])
def any_extract(request, test_data, messy_extract) -> str:
    return messy_extract if request.param == "messy" else str(test_data / request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def at_scale(spark):
    with settings(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "at_scale"])
def at_any_scale(request):
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
