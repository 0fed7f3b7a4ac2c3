import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables
from touchline.session import build_session
from touchline.sources.scratch import CHECKPOINT_DIR
from touchline.sources.warehouse import ParquetWarehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone far from UTC, with a half-hour offset and DST, exposes any dependency on the session time zone.
    overrides = {
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "8",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The code generated for thousands of queries overflows the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables covering a few dozen competitions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with many ties, nulls, duplicates and malformed payloads."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, tmp_path / "ware house")
