import json

import pytest
from tallystar.operators.quality import compute_control_totals
from tallystar.plans.calendar import load_rate_cells
from tallystar.plans.full_load import load_warehouse
from tallystar.warehouse.star import Warehouse
from tests.builders import make_df, make_inputs, collect_sorted_rows
from tests.small_company import TABLES


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("published")))
    load_warehouse(warehouse, make_inputs(spark, TABLES))
    return warehouse


def test_control_totals(spark):
    costs_df = make_df(
        spark, "erp_product_costs", [("añ ", None, "1.000001"), ("", "b", None)]
    )
    totals_df = compute_control_totals({"costs": costs_df, "none": costs_df.limit(0)})
    assert [(*row[:4], str(row[4])) for row in collect_sorted_rows(totals_df)] == [
        ("costs", 2, 2, 4, "1.000001"),
        ("none", 0, 0, 0, "0.000000"),
    ]
