from tallystar.ledger.datasets import credit_lines, net_sales
from tallystar.operators.documents import with_headers
from tallystar.operators.netting import drop_zero_nets, aggregate_net_groups
from tests.builders import collect_sorted_rows


def test_netting_keeps_each_document_range_in_one_partition(inputs, as_if_large):
    bucket_expr = "pmod(doc_entry DIV 70, 16)"
    invoices = inputs["erp_invoices"]
    sales = with_headers(inputs["erp_invoice_lines"], invoices, bucket_expr)
    groups = aggregate_net_groups(
        sales, credit_lines(inputs), invoices, part=bucket_expr
    )
    bucket_partitions = set(
        collect_sorted_rows(groups, bucket_expr, "spark_partition_id()")
    )
    assert len(bucket_partitions) == len(dict(bucket_partitions)) > 1
    assert collect_sorted_rows(drop_zero_nets(groups)) == collect_sorted_rows(
        net_sales(inputs)
    )
