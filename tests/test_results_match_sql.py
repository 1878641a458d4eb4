"""Test that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from tallystar.cli import available_queries
from tallystar.duckdb_sql import SQL_FILES, build_query
from tests.builders import write_tables
from tests.compare import assert_matches_sql
from tests.messy_tables import generate_messy_tables

QUERIES = {
    name: query for name, query in available_queries().items() if name in SQL_FILES
}

# Together, these queries cover every load stage and every ledger rule.
CORE_QUERY_NAMES = [
    "load_warehouse",
    "monthly_net_sales_crc",
    "unmatched_credits",
    "scan_sales_json",
]


@pytest.fixture(scope="module")
def messy_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_messy_tables(spark, messy_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, messy_folder), messy_folder, build_query(name)
    )


@pytest.mark.parametrize("name", CORE_QUERY_NAMES)
def test_matches_sql_on_sample_tables(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, build_query(name))


@pytest.mark.parametrize(
    "name", [*CORE_QUERY_NAMES, "check_facts", "customer_abc", "rate_coverage"]
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, {})
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, build_query(name))
