from __future__ import annotations

import os

import pytest

from bankmart.session import get_session, settings_for
from bankmart.sources.warehouse import Dump, Warehouse
from tests import small_bank
from tests.helpers import write_dump
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # test_lost_executors simulates shuffle output loss far more often than it occurs on a real cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001/ and sf0.01/",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_dump(tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dump(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def bank(spark, tmp_path) -> Warehouse:
    """Return a warehouse seeded with the ``small_bank`` tables."""
    return Warehouse(
        spark,
        str(tmp_path / "bank"),
        Dump(spark, write_dump(tmp_path / "dump", small_bank.ROWS)),
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    with settings_for(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def forced_spills(spark):
    """Force every sort to spill early, which reorders ties as it would on large datasets."""
    config_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    active_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    active_conf.set(config_key, "101")
    yield
    active_conf.remove(config_key)
