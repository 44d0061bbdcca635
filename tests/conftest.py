import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from mendwatch.operators.joins import BROADCAST_BYTES_SETTING
from mendwatch.operators.sequences import SLICE_ROWS_SETTING
from mendwatch.session import build_session, overridden
from tests.messy_plant import write_messy_plant
from tests.plant import write_plant

# Force large-data code paths on small inputs: disable broadcast joins and partition coalescing, and slice groups.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    BROADCAST_BYTES_SETTING: "0",
    SLICE_ROWS_SETTING: "4",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Tests run many short queries, which are faster with C1-only JIT compilation and the serial GC.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_plant(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_plant(tmp_path_factory.mktemp("empty"), departments=[])
