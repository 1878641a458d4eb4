import re

from tallystar.reports import baskets
from tests.builders import collect_sorted_rows
from tests.plans import plan


def test_partition_count_scales_with_number_of_item_pairs(spark, monkeypatch):
    monkeypatch.setattr(baskets, "ROWS_PER_TASK", 50)
    lines = spark.range(120).selectExpr(
        "id DIV 20 AS doc_entry", "string(id % 20) AS item_code", "1 AS quantity"
    )
    rules = baskets.mine_association_rules(lines)
    repartition_match = re.search(
        r"hashpartitioning\(low\S+ high\S+ (\d+)\), REPARTITION_BY_NUM", plan(rules)
    )
    assert int(repartition_match[1]) >= 6 * 190 / 50
    assert collect_sorted_rows(rules, "baskets") == [(6,)] * 380
