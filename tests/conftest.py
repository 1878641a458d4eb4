from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallystar.cli import available_queries
from tallystar.session import build_session
from tallystar.warehouse.star import Warehouse
from tests.builders import Tables, collect_sorted_rows, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:+UseParallelGC -Xmn400m -Dderby.system.home={spark_dir}"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": java_options,
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables in three sizes."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on small tables and collects the sorted rows.

    Optional column expressions are selected from the result before collecting.
    """

    def run_query(name: str, tables: Tables, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            available_queries()[name](spark, write_tables(tmp_path, tables)), *columns
        )

    return run_query


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Simulate large-table plans by disabling auto broadcast joins and AQE partition coalescing."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
