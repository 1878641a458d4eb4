"""Load ERP master data into dimensions, and invoices net of credit notes into the fact table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallystar.functions.money import as_measure
from tallystar.ledger import datasets
from tallystar.operators.conversion import convert_pending
from tallystar.operators.documents import has_link_columns
from tallystar.operators.facts import erp_facts, build_keyed_net_groups
from tallystar.operators.frames import materialize_with_count, observe_metrics
from tallystar.operators.netting import IS_ZERO
from tallystar.operators.quality import ValidationError
from tallystar.plans.dimensions import load_masters
from tallystar.schemas import ERP_SOURCE, FACTS_SCHEMA, QUARANTINED_SALES_SCHEMA, to_ddl
from tallystar.session import overriding
from tallystar.sources.buckets import by_document
from tallystar.sources.inputs import Inputs
from tallystar.warehouse import fact_table
from tallystar.warehouse.constraints import dangling_fact_keys
from tallystar.warehouse.star import Warehouse
from tallystar.warehouse.table import part_of

log = logging.getLogger(__name__)

_QUARANTINE = "quarantine"
_UNSTAMPED_COLUMNS = [name for name in FACTS_SCHEMA if name not in ("id", "load_ts")]

# A single task joins, nets and sorts its lines, expanding them to over 10x their shuffle size.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m"}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LINES_PER_TASK = 500_000


def load_erp(
    warehouse: Warehouse,
    inputs: Inputs,
    *,
    reset: bool = False,
    strict: bool = False,
    fallback_product: bool = True,
) -> dict:
    """Load the six dimensions, replace ERP facts and check foreign keys. See `load_erp_facts`."""
    if reset:
        warehouse.reset()
    report = load_masters(warehouse, inputs)
    report |= load_erp_facts(
        warehouse, inputs, strict=strict, fallback_product=fallback_product
    )
    return report | recheck_keys(warehouse)


def load_erp_facts(
    warehouse: Warehouse,
    inputs: Inputs,
    *,
    strict: bool = False,
    fallback_product: bool = True,
    convert: bool = False,
) -> dict:
    """Replace the ERP facts with current net sales and quarantine invalid rows.

    Netting, key lookup, validation, counting and staging run in one pass, before publishing. With
    `strict`, any invalid row raises `ValidationError` and existing facts are left unchanged. With
    `convert`, USD facts are converted to CRC during the load, so the backfill need not rewrite them.
    """
    report = {}
    needs_matching = not has_link_columns(inputs["erp_credit_lines"])
    if needs_matching:
        inputs = by_document(inputs)
    credits = datasets.linked_credits(inputs)
    if needs_matching:
        credits, report["unmatched_credits"] = materialize_with_count(
            credits, "base_entry IS NULL"
        )
    members = warehouse.members
    net_groups = build_keyed_net_groups(
        inputs["erp_invoice_lines"], inputs["erp_invoices"], credits, members
    )
    rows = erp_facts(net_groups, members, fallback_product)
    if convert:
        rows = convert_pending(rows, warehouse.calendar())
    else:
        rows = rows.selectExpr("*", "false AS converted")

    sales_table = warehouse["fact_sales"]
    rows, load_metrics = observe_metrics(
        _assign_output_partition(rows),
        invoice_lines="coalesce(sum(invoice_lines), 0)",
        credit_lines="coalesce(sum(credit_lines), 0)",
        zero_nets="count_if(is_zero)",
        net_rows="count_if(NOT is_zero)",
        quarantined="count_if(NOT is_zero AND NOT is_loaded)",
        erp_facts="count_if(is_loaded)",
        product_fallbacks="count_if(is_loaded AND unknown_product)",
        unknown_currency="count_if(is_loaded AND id_currency IS NULL)",
        converted="count_if(is_loaded AND converted)",
    )
    nonzero_rows = rows.filter("NOT is_zero").selectExpr(
        *_UNSTAMPED_COLUMNS, "unfit", "part"
    )
    # Sort before assigning IDs, since IDs that increase in storage order compress better.
    rows_with_ids = fact_table.stamped(
        nonzero_rows.sortWithinPartitions("id_date"), sales_table
    )
    rows_with_ids, id_metrics = observe_metrics(
        rows_with_ids.selectExpr(*FACTS_SCHEMA, "unfit", "part"), last_id="max(id)"
    )
    with overriding(
        warehouse.spark, _build_partition_conf(inputs["erp_invoice_lines"])
    ):
        staged_folders = sales_table.stage_parts(rows_with_ids)
    report |= load_metrics.get
    if strict and report["quarantined"]:
        reason_counts = (
            _read_quarantined_rows(warehouse, staged_folders)
            .groupBy("reasons")
            .count()
            .collect()
        )
        raise ValidationError(
            f"{report['quarantined']} net rows are unfit: {dict(reason_counts)}"
        )

    # Replace the quarantine table first, so new facts never appear with a previous load's rejects.
    warehouse["quarantined_sales"].replace(
        _read_quarantined_rows(warehouse, staged_folders)
    )
    valid_folders = [
        folder for folder in staged_folders if part_of(folder) != _QUARANTINE
    ]
    fact_table.publish_staged(
        sales_table, ERP_SOURCE, valid_folders, id_metrics.get["last_id"]
    )
    log.info("Loaded ERP facts: %s", report)
    return report


def _build_partition_conf(lines: DataFrame) -> dict[str, str]:
    """Return partition settings that avoid spills. AQE coalesces small partitions but adds none."""
    conf = lines.sparkSession.conf
    configured_partitions = int(
        conf.get(_INITIAL_PARTITIONS_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    required_partitions = lines.count() // LINES_PER_TASK + 1
    return _SMALL_PARTITION_CONF | (
        {_INITIAL_PARTITIONS_KEY: str(required_partitions)}
        if required_partitions > configured_partitions
        else {}
    )


def _assign_output_partition(rows: DataFrame) -> DataFrame:
    """Add the `part` partition column. Invalid rows go to quarantine, in the `unfit` struct."""
    return rows.selectExpr(
        *(name for name in _UNSTAMPED_COLUMNS if name != "quantity"),
        f"{as_measure('quantity')} AS quantity",
        f"IF(reasons IS NULL, NULL, struct({', '.join(QUARANTINED_SALES_SCHEMA)})) AS unfit",
        f"IF(reasons IS NULL, {fact_table.FACT_PART}, '{_QUARANTINE}') AS part",
        f"{IS_ZERO} AS is_zero",
        f"NOT {IS_ZERO} AND reasons IS NULL AS is_loaded",
        "invoice_lines",
        "credit_lines",
        "unknown_product",
        "converted",
    )


def _read_quarantined_rows(
    warehouse: Warehouse, staged_folders: Sequence[str]
) -> DataFrame:
    quarantine_folders = [
        folder for folder in staged_folders if part_of(folder) == _QUARANTINE
    ]
    read_schema = {"unfit": f"struct<{to_ddl(QUARANTINED_SALES_SCHEMA)}>"}
    return (
        warehouse["fact_sales"].read(quarantine_folders, read_schema).select("unfit.*")
    )


def recheck_keys(warehouse: Warehouse) -> dict:
    """Count dangling foreign keys in facts. Dates outside the calendar count but are not errors."""
    dangling_keys = dangling_fact_keys(warehouse, warehouse.facts())
    misses_by_relation = dict(
        dangling_keys.groupBy("relation").sum("occurrences").collect()
    )
    if misses_by_relation:
        log.warning("Stored facts point to missing members: %s", misses_by_relation)
    return {"foreign_key_misses": sum(misses_by_relation.values())}
