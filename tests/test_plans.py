"""Test physical plan properties that matter on a cluster but are not visible in query results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tallystar.cli import available_queries
from tallystar.operators.frames import materialize
from tallystar.operators.members import with_surrogate_key
from tallystar.schemas import PRODUCT
from tallystar.session import new_scratch_path

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(spark, sample_data, capsys, monkeypatch):
    def explain(
        query_name: str, mode: str = "simple", include_materialized: bool = False
    ) -> str:
        write_parquet = DataFrameWriter.parquet

        def explain_and_write(writer, path):
            writer._df.explain(mode)
            write_parquet(writer, path)

        if include_materialized:
            monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        available_queries()[query_name](spark, str(sample_data / "sf0.001")).explain(
            mode
        )
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "fact_erp_sales",
        "fact_json_sales",
        "credit_asof",
        "check_foreign_keys",
        "choose_country_source",
        "sales_by_geography",
        "salesperson_scorecard",
        "stock_cover",
        "shift_dates",
    ],
)
def test_no_cross_joins_or_python_udfs_and_single_partition_only_for_global_aggregates(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    for child_node in re.findall(r"SinglePartition.*\n(.*)", plan):
        assert re.search(r"Aggregate\(keys?=\[\], functions=\[partial_", child_node)


def test_netting_scans_invoice_lines_once_with_column_pruning(plan_of):
    scans = [
        node
        for node in plan_of("net_sales", "formatted").split("\n\n")
        if "invoice_lines" in node
    ]
    assert len(scans) == 1 and "whs_code" not in scans[0]


def test_only_calendar_is_broadcast_unconditionally(plan_of):
    join_keys = re.findall(
        r"BroadcastHashJoin \[(\w+)", plan_of("monthly_net_sales_crc")
    )
    assert set(join_keys) == {"id_date"}


@pytest.mark.parametrize(
    "name", ["monthly_net_sales_crc", "fact_erp_sales", "check_foreign_keys"]
)
def test_each_master_table_is_scanned_once(plan_of, name):
    plans = plan_of(name, "formatted", include_materialized=True)
    master_tables = ("erp_partners", "erp_products", "erp_salespeople")
    assert [plans.count(f"/{table}.parquet") for table in master_tables] == [1, 1, 1]


def test_filters_are_pushed_down_and_keys_are_deduplicated_before_shuffle(plan_of):
    plan = plan_of("fact_erp_sales", "formatted", include_materialized=True)
    assert "EqualTo(card_type,C)" in plan
    assert "row_number(), 1, Partial" in plan


def test_skewed_key_lookup_is_split_across_tasks(spark, settings):
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    dimension_df = spark.range(1000).selectExpr(
        "id AS id_product", "string(id) AS item_code"
    )
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "sha1(string(id)) AS payload", "string(IF(id % 3 = 0, 0, id % 1000)) AS product"
    )
    joined_df = with_surrogate_key(skewed_df, dimension_df, PRODUCT).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert (
        materialize(joined_df).groupBy("task").count().agg({"count": "max"}).first()[0]
        < 15_000
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_storage_on_cluster(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, applicationId="a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_spark, "step").startswith(
        "hdfs:///shared/tallystar-a/step-"
    )
