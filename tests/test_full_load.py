import json
import logging
import shutil

import pytest
from tallystar.cli import main
from tallystar.operators.quality import ValidationError
from tallystar.plans.backfill import backfill_crc
from tallystar.plans.erp import load_erp_facts
from tallystar.plans.full_load import LoadOptions, load_warehouse
from tallystar.schemas import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
)
from tallystar.sources.inputs import Inputs
from tallystar.warehouse.star import Warehouse
from tests.builders import make_inputs, collect_sorted_rows, workbook
from tests.small_company import (
    EXPECTED_ERP_FACTS,
    EXPECTED_JSON_FACTS,
    SALES_BLOCKS,
    TABLES,
    collect_fact_rows,
)


@pytest.fixture(scope="module")
def inputs(spark) -> Inputs:
    return make_inputs(spark, TABLES)


@pytest.fixture(scope="module")
def first_load(spark, inputs, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("first-load")
    return warehouse_dir, load_warehouse(
        Warehouse(spark, str(warehouse_dir)), inputs, LoadOptions(reset=True)
    )


@pytest.fixture
def loaded(spark, first_load, tmp_path) -> Warehouse:
    """Return a copy of the `small_company` warehouse that a test can safely modify."""
    return Warehouse(spark, str(shutil.copytree(first_load[0], tmp_path / "a copy")))


def collect_ids_and_load_timestamps(warehouse: Warehouse, source: str) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.facts().filter(f"source_system = '{source}'"), "id", "load_ts"
    )


def test_full_load_writes_facts_dimensions_and_rejected_rows(loaded):
    assert collect_fact_rows(loaded) == EXPECTED_ERP_FACTS + EXPECTED_JSON_FACTS
    assert collect_sorted_rows(loaded.members(PRODUCT)) == [
        (1, "P1", "Bolt", "Acme"),
        (2, "P2", "Nut", "B9"),
        (3, "N1", "N1", "AGG_JSON"),
        (4, "P3", "P3", "AGG_JSON"),
    ]
    assert collect_sorted_rows(loaded.members(CUSTOMER)) == [
        (1, "AGG_JSON", "Ventas agregadas JSON", "AGG", None),
        (2, "C1", "One", "Central", 1),
        (3, "C2", "Two", None, None),
        (4, "C_JSON", "Cliente agregado JSON", "Z_JSON", None),
    ]
    inferred_dates_df = loaded.calendar().filter("tc_usd_crc IS NULL")
    assert collect_sorted_rows(inferred_dates_df, "id_date") == [
        (20240301,),
        (20240401,),
    ]
    assert collect_sorted_rows(
        loaded["quarantined_sales"].read(), "doc_entry", "amount", "reasons"
    ) == [(5, 20, "null_date,unknown_customer")]
    assert collect_sorted_rows(loaded["rejected_sales_files"].read(), "file_name") == [
        ("cut off.json",)
    ]


def test_full_load_reports_expected_metrics(first_load):
    expected = {
        "rate_inserts": 3,
        "dim_products_shared_name": 1,
        "invoice_lines": 6,
        "credit_lines": 3,
        "zero_nets": 1,
        "net_rows": 6,
        "quarantined": 1,
        "erp_facts": 5,
        "product_fallbacks": 1,
        "unknown_currency": 1,
        "foreign_key_misses": 1,
        "products_inferred": 2,
        "dates_inferred": 2,
        "json_facts": 4,
        "json_files_rejected": 1,
        "converted": 2,
    }
    assert {metric: first_load[1][metric] for metric in expected} == expected


def test_reload_preserves_surrogate_keys_and_resolves_inferred_products(loaded, inputs):
    before = [
        collect_sorted_rows(loaded.members(dimension)) for dimension in DIMENSIONS
    ]
    report = load_warehouse(loaded, inputs)
    assert [
        collect_sorted_rows(loaded.members(dimension)) for dimension in DIMENSIONS
    ] == before
    assert (report["json_facts_cleared"], report["product_fallbacks"]) == (4, 0)
    resolved_fact = ("1004", 20231231, "C1", "P3", 1, 20, None)
    assert collect_fact_rows(loaded) == [
        *EXPECTED_ERP_FACTS[:3],
        resolved_fact,
        EXPECTED_ERP_FACTS[4],
        *EXPECTED_JSON_FACTS,
    ]


def test_strict_load_fails_before_modifying_facts(loaded, inputs):
    before = collect_sorted_rows(loaded.facts())
    with pytest.raises(ValidationError, match="null_date,unknown_customer"):
        load_erp_facts(loaded, inputs, strict=True)
    assert collect_sorted_rows(loaded.facts()) == before


def test_unlinked_credits_are_matched_and_product_fallback_can_be_disabled(
    warehouse, inputs
):
    unlinked_inputs = inputs.replace(
        erp_credit_lines=inputs["erp_credit_lines"].drop("base_line")
    )
    report = load_warehouse(warehouse, unlinked_inputs, LoadOptions(skip_json=True))
    assert report["unmatched_credits"] == 1
    assert collect_fact_rows(warehouse) == EXPECTED_ERP_FACTS

    load_erp_facts(warehouse, inputs, fallback_product=False)
    assert collect_sorted_rows(
        warehouse["quarantined_sales"].read(), "doc_entry", "reasons"
    )[0] == (4, "no_product")


def test_missing_sales_file_fails_before_reset(loaded, inputs, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.json"):
        load_warehouse(
            loaded,
            inputs,
            LoadOptions(reset=True, json_path=f"{tmp_path}/nowhere.json"),
        )
    assert loaded.facts().count() == 9


def test_missing_rates_log_warning_without_failing(spark, loaded, caplog):
    with caplog.at_level(logging.WARNING):
        load_warehouse(
            loaded, Inputs(spark), LoadOptions(skip_erp=True, skip_json=True)
        )
    assert "Skipping the rate load" in caplog.text


def test_skipping_rates_also_skips_backfill(loaded, inputs):
    load_warehouse(loaded, inputs, LoadOptions(skip_rates=True, skip_json=True))
    assert collect_fact_rows(loaded)[0] == ("1001", 20240101, "C1", "P1", 6, 60, None)


def test_creating_inputs_does_not_change_session_query_results(spark):
    session = spark.newSession()
    before = session.sql("SELECT upper('\ua7c1')").first()
    Inputs(session)
    assert session.sql("SELECT upper('\ua7c1')").first() == before


def test_reset_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.database}")
    spark.range(1).write.saveAsTable(f"{warehouse.database}.fact_sales")
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        warehouse.reset()
    assert spark.table(f"{warehouse.database}.fact_sales").count() == 1


def test_cli_loads_from_json_and_excel_files(warehouse, tmp_path, capsys):
    sales_path = tmp_path / "sales.json"
    rates_path = tmp_path / "rates.xlsx"
    sales_path.write_text(json.dumps(SALES_BLOCKS, indent=1))
    rates_path.write_bytes(
        workbook({"2024": [["Fecha", "TipoCambio_USD_CRC"], [45292, 510.5]]})
    )
    file_args = [
        "--json-path",
        str(sales_path),
        "--rate-path",
        str(rates_path),
        "--sheet",
        "2024",
    ]
    main(["load", warehouse.path, "--skip-erp", *file_args])
    assert json.loads(capsys.readouterr().out)["json_facts"] == 4
    assert collect_fact_rows(warehouse) == EXPECTED_JSON_FACTS

    main(["check", warehouse.path])
    assert set(json.loads(capsys.readouterr().out).values()) == {0}
