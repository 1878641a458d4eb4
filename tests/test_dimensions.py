import pytest

from tallystar.operators import ordering
from tallystar.operators.masters import (
    resolve_customer_geography,
    build_product_candidates,
)
from tallystar.plans.dimensions import load_dimension, load_masters
from tallystar.plans.monthly_sales import add_missing_products
from tallystar.schemas import DIMENSIONS, PRODUCT, WAREHOUSE
from tests.builders import make_df, make_inputs, collect_sorted_rows
from tests.messy_tables import generate_messy_tables

CANDIDATE_SCHEMA = {
    "row_id": "bigint",
    "item_code": "string",
    "name": "string",
    "brand": "string",
}


def load_products(warehouse, *rows) -> dict:
    return load_dimension(
        warehouse, PRODUCT, make_df(warehouse.spark, CANDIDATE_SCHEMA, rows)
    )


def test_only_new_codes_with_new_names_are_inserted(warehouse):
    load_products(
        warehouse, (9, "b", "Nut"), (3, " a", "Bolt"), (4, "A", "Saw"), (5, "c", "Bolt")
    )
    load_products(warehouse, (11, "B ", "Renamed"), (12, "d", "Nut"), (13, "e", "nut"))
    assert collect_sorted_rows(
        warehouse.members(PRODUCT), "id_product", "item_code", "name"
    ) == [
        (1, " a", "Bolt"),
        (2, "b", "Nut"),
        (3, "e", "nut"),
    ]


def test_rejected_rows_include_all_rejection_reasons(warehouse):
    rows = [
        (1, None, None),
        (2, "\t", "x" * 201),
        (3, "a", "Bolt", "b" * 101),
        (4, "a", "😀" * 200),
    ]
    report = load_products(warehouse, *rows)
    assert (report["dim_products_inserted"], report["dim_products_rejected"]) == (1, 3)
    assert collect_sorted_rows(
        warehouse["rejected_dim_products"].read(), "row_id", "reasons"
    ) == [
        (1, "null_code,null_name"),
        (2, "blank_code,name_too_long"),
        (3, "brand_too_long"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_surrogate_keys_are_consecutive_across_partitions(warehouse, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 10)
    load_products(warehouse, (0, "first", "first"))
    load_products(warehouse, *((n**5, str(n), str(n)) for n in range(300, 1, -1)))
    assert collect_sorted_rows(warehouse.members(PRODUCT), "id_product", "item_code")[
        1:
    ] == [(n, str(n)) for n in range(2, 301)]


def test_loading_messy_master_data_is_idempotent(spark, warehouse):
    inputs = make_inputs(spark, generate_messy_tables(seed=2))
    load_masters(warehouse, inputs)
    before = [
        collect_sorted_rows(warehouse.members(dimension)) for dimension in DIMENSIONS
    ]
    load_masters(warehouse, inputs)
    assert [
        collect_sorted_rows(warehouse.members(dimension)) for dimension in DIMENSIONS
    ] == before
    assert collect_sorted_rows(warehouse.members(WAREHOUSE))[0] == (
        0,
        "UNK",
        "Bodega Desconocida",
    )


def test_inferred_products_are_inserted_once_in_code_point_order(spark, warehouse):
    load_products(warehouse, (1, " b", "Bolt"))
    items_df = make_df(spark, {"item_code": "string"}, [("Ñ",), ("Z",), ("B",)])
    assert [add_missing_products(warehouse, items_df) for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(warehouse.members(PRODUCT))[1:] == [
        (2, "Z", "Z", "AGG_JSON"),
        (3, "Ñ", "Ñ", "AGG_JSON"),
    ]


@pytest.mark.parametrize("brand_names, first", [(True, "Acme"), (False, "B1")])
def test_brand_name_falls_back_to_code_then_empty_string(spark, brand_names, first):
    products_df = make_df(
        spark,
        "erp_products",
        [(1, "a", "a", "B1"), (2, "b", "b", "b1 "), (3, "c", "c")],
    )
    brands_df = make_df(
        spark,
        "erp_code_lists",
        [(2, "brand", "B1", "Later"), (1, "brand", "B1", " Acme")],
    )
    candidates_df = build_product_candidates(products_df, brands_df, brand_names)
    assert collect_sorted_rows(candidates_df, "row_id", "brand") == [
        (1, first),
        (2, "b1"),
        (3, ""),
    ]


@pytest.mark.parametrize(
    "own_country, zone_field, source, countries",
    [
        ("pa", " cr", "customer", ["PA", None]),
        (None, " cr", "zone", ["CR", "CR"]),
        (None, "far", "none", [None, None]),
    ],
)
def test_country_source_is_chosen_once_for_all_rows(
    spark, own_country, zone_field, source, countries
):
    partners = [
        (1, "a", "a", "Z", own_country, "C"),
        (2, "b", "b", "Z", None, "C"),
        (3, "s", "s", "Z", "US", "S"),
    ]
    zones_df = make_df(
        spark, "erp_code_lists", [(1, "zone", "Z", "Zone", "north", zone_field)]
    )
    geography_df = resolve_customer_geography(
        make_df(spark, "erp_partners", partners), zones_df
    )
    assert collect_sorted_rows(
        geography_df, "row_id", "country_source", "country_code"
    ) == [(row_id, source, country) for row_id, country in enumerate(countries, 1)]


def test_zone_user_defined_columns_are_optional(spark):
    zones_df = make_df(spark, "erp_code_lists", [(1, "zone", "Z", "Zone")]).drop(
        "u_ruta", "u_pais"
    )
    geography_df = resolve_customer_geography(
        make_df(spark, "erp_partners", [(1, "a", "a", "Z", None, "C")]), zones_df
    )
    assert collect_sorted_rows(geography_df, "zone_name", "country_source") == [
        ("Zone", "none")
    ]
