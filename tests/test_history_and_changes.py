from tallystar.plans.changes import FACT_CHANGES_SCHEMA, record_changes
from tallystar.plans.full_load import load_warehouse
from tallystar.plans.history import VERSIONS_SCHEMA, load_history
from tallystar.schemas import ERP_SOURCE
from tallystar.warehouse.table import Table, part_of
from tests.builders import make_inputs, line, collect_sorted_rows
from tests.small_company import TABLES


def test_scd2_opens_version_per_change_without_rewriting_closed_versions(
    spark, tmp_path
):
    snapshots = [
        (1, "Bolt", None),
        (2, " Bolt ", None),
        (2, "ignored", None),
        (3, "Bolt", ""),
    ]
    snapshots.append((4, "Bolt", None))
    products = [
        (n, " p1", name, brand, 0, None, extract_no)
        for n, (extract_no, name, brand) in enumerate(snapshots)
    ]
    history = Table(spark, str(tmp_path), VERSIONS_SCHEMA)
    report = load_history(history, make_inputs(spark, {"erp_products": products[:-1]}))
    assert [tuple(counts.values()) for counts in report.values()] == [
        (1, 0),
        (0, 0),
        (1, 1),
    ]
    closed_folders = {
        folder for folder in history.folders() if part_of(folder) == "closed"
    }

    report = load_history(history, make_inputs(spark, {"erp_products": products}))
    assert [counts["opened"] for counts in report.values()] == [0, 0, 0, 1]
    assert closed_folders and closed_folders < set(history.folders())
    assert collect_sorted_rows(
        history.read(), "code", "version", "u_marca", "from_extract", "to_extract"
    ) == [
        ("P1", 1, None, 1, 3),
        ("P1", 2, "", 3, 4),
        ("P1", 3, None, 4, None),
    ]


def test_change_feed_counts_duplicates_and_records_updates_as_delete_and_insert(
    spark, warehouse, tmp_path
):
    load_warehouse(warehouse, make_inputs(spark, TABLES))
    before_df = warehouse.coded_facts()
    duplicate_line = line(3, "2024-01-03", 1, 9, line_num=1)
    tables = TABLES | {
        "erp_invoice_lines": [*TABLES["erp_invoice_lines"], duplicate_line]
    }
    load_warehouse(warehouse, make_inputs(spark, tables))

    changes = Table(spark, str(tmp_path / "changes"), FACT_CHANGES_SCHEMA)
    report = record_changes(changes, before_df, warehouse.coded_facts())
    assert report == {ERP_SOURCE: {"added": 2, "withdrawn": 1}}
    # The second load resolves P3, which was inferred from monthly sales during the first load.
    assert collect_sorted_rows(
        changes.read(), "source_doc_id", "product", "copies_before", "copies_after"
    ) == [
        ("1003", "P1", 1, 2),
        ("1004", "P1", 1, 0),
        ("1004", "P3", 0, 1),
    ]
