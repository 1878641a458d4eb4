from tallystar.ledger.datasets import initial_load_keys, keyed_net_sales, net_sales
from tallystar.operators.documents import with_base_invoice
from tests.plans import get_shuffle_keys


def test_netting_shuffles_by_document_only(inputs):
    document_keys = {"doc_entry", "invoice_entry", "coalesce(base_entry, doc_entry)"}
    assert set(get_shuffle_keys(net_sales(inputs))) == document_keys


def test_unlinked_credits_are_distributed_across_partitions(spark, inputs, as_if_large):
    credits = spark.range(1000).selectExpr(
        "id AS doc_entry", "IF(id = 1, id, NULL) AS base_entry"
    )
    joined = with_base_invoice(credits, inputs["erp_invoices"])
    rows = joined.selectExpr("*", "spark_partition_id() AS task").collect()
    unlinked = [row for row in rows if row.base_entry is None]
    assert len({row.task for row in unlinked}) > 4
    assert {(row.base_doc_num, row.base_doc_date) for row in unlinked} == {(None, None)}
