import os
from pathlib import Path

import pytest

from spatewatch.queries.inputs import Inputs
from spatewatch.session import build_session
from spatewatch.sources.centroids import CENTROID_SCHEMA
from tests import made_up
from tests.support import create_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session that retries a failed task once, to mimic cluster retries."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "5g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty("derby.system.home", str(temp_dir))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def inputs(spark, data_dir):
    return Inputs(spark, data_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), made_up.make_tables_without_valid_readings()
    )


@pytest.fixture(scope="session")
def centroids(spark):
    return create_df(spark, made_up.make_centroid_rows(), CENTROID_SCHEMA)
