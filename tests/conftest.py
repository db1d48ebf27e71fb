import os
from pathlib import Path

import pytest

from alertsift.session import build_session
from alertsift.sources.scratch import create_literal_df
from alertsift.sources.warehouse import Warehouse
from alertsift.streaming.runner import StreamOptions
from tests.hostile import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has a DST gap within the data's time range. Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry a failed task once, since a cluster would also retry it.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(data_root, tmp_path_factory):
    """Return a dataset directory with edge-case values, shuffled rows and a hot key covering a third of the events."""
    output_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory, ``frame(schema, *rows)``, that builds a DataFrame."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def stocked(spark, tmp_path, small_dir):
    """Return a warehouse seeded with the small dataset."""
    return Warehouse(spark, tmp_path / "stocked", small_dir)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def inbox(tmp_path):
    """Return an empty input directory for a streaming file source."""
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"
