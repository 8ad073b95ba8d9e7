from __future__ import annotations

import os

import pytest

from tests.messy_tables import generate_messy_tables, write_table
from wickwork import build_session
from wickwork.plans.workspace import Workspace


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession that spreads even tiny inputs over several partitions and uses a time zone far from UTC."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def messy_rows():
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_folder(spark, messy_rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("messy")
    for name, rows in messy_rows.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))
