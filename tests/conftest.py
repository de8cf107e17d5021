import os
from pathlib import Path

import pytest

from schemaferry.session import build_session
from schemaferry.sources.history_table import HistoryTable
from schemaferry.workspace import unique_name
from tests import awkward

# The suite's many short jobs run faster without the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={base_dir}",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_snapshot_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_snapshot():
    return get_snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def sample_snapshot():
    return get_snapshot_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory):
    return awkward.write_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def history(spark):
    """Return a history table whose database does not exist yet."""
    return HistoryTable(spark, f"{unique_name('test')}.history")
