from tallystar.ledger.datasets import credit_lines, invoice_lines
from tallystar.operators.facts import CODED_FACT_COLUMNS
from tallystar.plans.changes import (
    FACT_CHANGES_SCHEMA,
    _prefilter_changed_documents,
    record_changes,
)
from tallystar.warehouse.table import Table
from tests.builders import make_df, collect_sorted_rows

CODED_FACT_SCHEMA = {name: FACT_CHANGES_SCHEMA[name] for name in CODED_FACT_COLUMNS}


def fact(document: int, **values) -> dict:
    return {"source_system": "S", "source_doc_id": str(document)} | values


def test_prefilter_excludes_unchanged_documents(spark, tmp_path):
    old = make_df(spark, CODED_FACT_SCHEMA, map(fact, range(500))).selectExpr(
        "*", "true AS is_old"
    )
    new = make_df(spark, CODED_FACT_SCHEMA, map(fact, range(501))).selectExpr(
        "*", "false AS is_old"
    )
    candidates = collect_sorted_rows(
        _prefilter_changed_documents(old.union(new), str(tmp_path)), "source_doc_id"
    )
    assert ("500",) in candidates and len(candidates) < 20


def test_checksums_detect_added_duplicates_and_currency_changes(spark, tmp_path):
    before = make_df(spark, CODED_FACT_SCHEMA, [fact(1), fact(2, total_usd=5), fact(3)])
    after = make_df(
        spark, CODED_FACT_SCHEMA, [*[fact(1)] * 3, fact(2, total_crc=5), fact(3)]
    )
    changes = Table(spark, str(tmp_path), FACT_CHANGES_SCHEMA)
    assert record_changes(changes, before, after) == {"S": {"added": 3, "withdrawn": 1}}
