"""Change data feed for reloads, so that consumers can avoid copying the whole fact table again."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallystar.operators.facts import CODED_FACT_COLUMNS
from tallystar.operators.frames import exprs, materialize, union_all, workspace
from tallystar.operators.prefilter import bloom_prefilter
from tallystar.schemas import FACTS_SCHEMA
from tallystar.warehouse.table import Table

log = logging.getLogger(__name__)

FACT_CHANGES_SCHEMA = {
    **{name: FACTS_SCHEMA.get(name, "string") for name in CODED_FACT_COLUMNS},
    "copies_before": "bigint",
    "copies_after": "bigint",
}


def record_changes(
    changes_table: Table, before_df: DataFrame, after_df: DataFrame
) -> dict[str, dict]:
    """Write the diff between two `Warehouse.coded_facts` snapshots as `FACT_CHANGES_SCHEMA` rows.

    Facts have no natural key, so identical rows are counted, and a restated fact appears with both
    its old and new values. Returns the `added` and `withdrawn` fact counts for each source.
    """
    snapshots = [
        before_df.selectExpr("*", "true AS is_old"),
        after_df.selectExpr("*", "false AS is_old"),
    ]
    count_exprs = exprs(
        "count_if(is_old) AS copies_before", "count_if(NOT is_old) AS copies_after"
    )
    with workspace(changes_table.spark) as work_dir:
        counts_df = (
            _prefilter_changed_documents(union_all(snapshots), work_dir)
            .groupBy(*CODED_FACT_COLUMNS)
            .agg(*count_exprs)
        )
        changes_table.replace(counts_df.filter("copies_before != copies_after"))
    total_exprs = exprs(
        "sum(greatest(copies_after - copies_before, 0)) AS added",
        "sum(greatest(copies_before - copies_after, 0)) AS withdrawn",
    )
    source_totals = (
        changes_table.read().groupBy("source_system").agg(*total_exprs).collect()
    )
    report = {
        source: {"added": added, "withdrawn": withdrawn}
        for source, added, withdrawn in source_totals
    }
    log.info("Changed facts: %s", report)
    return report


def _prefilter_changed_documents(facts_df: DataFrame, work_dir: str) -> DataFrame:
    """Return all old and new facts of documents whose checksum changed, plus a few false positives.

    The checksum is the exact sum of the facts' 64-bit hashes, so duplicates do not cancel out. A
    document's facts are co-located, so computing it shuffles only about one row per document.
    """
    # Hashing skips nulls, so add a null mask to detect an amount moving to the other currency.
    null_mask = " + ".join(
        f"{1 << bit} * int({name} IS NULL)"
        for bit, name in enumerate(CODED_FACT_COLUMNS)
    )
    checksum = (
        f"CAST(xxhash64({', '.join(CODED_FACT_COLUMNS)}, {null_mask}) AS DECIMAL(19,0))"
    )
    facts_df = facts_df.selectExpr(
        "*", "hash(source_doc_id, id_date, customer) AS document"
    )
    changed_docs_df = (
        facts_df.selectExpr("document", "is_old", f"{checksum} AS checksum")
        .groupBy("document")
        .agg(*exprs("sum(IF(is_old, -checksum, checksum)) AS difference"))
        .filter("difference != 0")
        .select("document")
    )
    # Duplicate facts are rare, so partial aggregation before the shuffle would only waste memory.
    return bloom_prefilter(
        facts_df, materialize(changed_docs_df, work_dir), ["document"]
    ).repartition(*CODED_FACT_COLUMNS)
