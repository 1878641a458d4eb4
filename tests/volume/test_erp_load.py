import re

import pyarrow.parquet as pq

from tallystar.plans import erp
from tallystar.plans.erp import load_erp, load_erp_facts
from tallystar.warehouse.table import Table
from tests.plans import plan

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_fact_write_temporarily_lowers_advisory_partition_size(
    spark, warehouse, inputs, settings, monkeypatch
):
    settings(ADVISORY_PARTITION_SIZE_KEY, "64m")
    advisory_sizes = []
    stage_parts = Table.stage_parts

    def spy_stage_parts(table, df):
        advisory_sizes.append(spark.conf.get(ADVISORY_PARTITION_SIZE_KEY))
        return stage_parts(table, df)

    monkeypatch.setattr(Table, "stage_parts", spy_stage_parts)
    load_erp_facts(warehouse, inputs)
    assert (
        advisory_sizes == ["24m"]
        and spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "64m"
    )


def test_partition_count_scales_with_lines_beyond_session_default(
    warehouse, inputs, monkeypatch
):
    monkeypatch.setattr(erp, "LINES_PER_TASK", 5, raising=False)
    partition_counts = set()
    stage_parts = Table.stage_parts

    def spy_stage_parts(table, df):
        partition_counts.update(
            map(int, re.findall(r"hashpartitioning\(doc_entry#\w+, (\d+)\)", plan(df)))
        )
        return stage_parts(table, df)

    monkeypatch.setattr(Table, "stage_parts", spy_stage_parts)
    load_erp_facts(warehouse, inputs)
    assert partition_counts == {inputs["erp_invoice_lines"].count() // 5 + 1}


def test_ids_are_sorted_within_each_file(warehouse, inputs):
    load_erp(warehouse, inputs)
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist() for file in warehouse.facts().inputFiles()
    ]
    assert ids_per_file and all(ids == sorted(ids) for ids in ids_per_file)
    assert warehouse["fact_sales"].note("last_id") >= max(map(max, ids_per_file))
