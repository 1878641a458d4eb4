"""The command line: load, check or publish a warehouse, or run a query on input tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.full_load import STAGES, LoadOptions, load_warehouse
from tallystar.plans.publish import publish_warehouse
from tallystar.schemas import ERP_TABLES
from tallystar.session import build_session
from tallystar.sources.erp_database import extract_erp, extract_native_erp
from tallystar.sources.inputs import Inputs
from tallystar.sources.jdbc import Database
from tallystar.warehouse.constraints import constraint_violations
from tallystar.warehouse.star import Warehouse

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "ledger",
    "audits",
    "reports",
    "streaming",
    "predictions",
)
_ERP_LAYOUTS = {"native": extract_native_erp, "tables": extract_erp}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"tallystar.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _database(settings_file: str) -> Database:
    """Read JDBC settings from a JSON file, which keeps passwords out of the process list."""
    options = json.loads(Path(settings_file).read_text(encoding="utf-8"))
    url = options.pop("url")
    connections = options.pop("connections", Database.connections)
    return Database(
        url, {name: str(value) for name, value in options.items()}, connections
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    load_options = {
        field.name: getattr(arguments, field.name) for field in fields(LoadOptions)
    }
    warehouse = Warehouse(spark, arguments.warehouse, arguments.database)
    inputs = Inputs(spark, arguments.inputs)
    if arguments.erp and not arguments.skip_erp:
        erp_tables = _ERP_LAYOUTS[arguments.erp_layout](spark, arguments.erp)
        inputs = inputs.replace(**{name: erp_tables[name] for name in ERP_TABLES})
    report = load_warehouse(warehouse, inputs, LoadOptions(**load_options))
    if arguments.target and arguments.stop_after == STAGES[-1]:
        report["published"] = publish_warehouse(warehouse, arguments.target)
    print(json.dumps(report, indent=2))


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse["fact_sales"].note("version"):
        raise FileNotFoundError(f"No facts were ever loaded into {warehouse.path}")
    print(json.dumps(publish_warehouse(warehouse, arguments.target), indent=2))


def _check(spark: SparkSession, arguments: argparse.Namespace) -> None:
    violations = constraint_violations(Warehouse(spark, arguments.warehouse))
    print(json.dumps(dict(sorted(violations.collect())), indent=2))


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = available_queries()[arguments.name]
    query_kwargs = {}
    if "database" in inspect.signature(query).parameters:
        if not arguments.target:
            raise SystemExit(f"{arguments.name} needs --target")
        query_kwargs["database"] = arguments.target
    result = query(spark, arguments.inputs, **query_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser("load", help="load or reload a warehouse")
    load.set_defaults(run=_load)
    load.add_argument("warehouse", help="folder of the warehouse")
    load.add_argument("--inputs", help="folder of the input tables")
    load.add_argument(
        "--database", help="catalog database in which to show the warehouse"
    )
    for flag, help_text in {
        "--reset": "start from an empty warehouse",
        "--skip-erp": "leave out the ERP",
        "--skip-json": "leave out the monthly sales",
        "--skip-rates": "leave out the rates and the CRC backfill",
        "--strict": "fail on unfit ERP rows instead of quarantining them",
        "--resume": "go on after the last stage that a stopped run finished",
    }.items():
        load.add_argument(flag, action="store_true", help=help_text)
    load.add_argument(
        "--json-path", help="monthly sales files, instead of the input table"
    )
    load.add_argument(
        "--rate-path", help="CSV or workbook rate files, instead of the input table"
    )
    load.add_argument(
        "--sheet", default=LoadOptions.sheet, help="sheet of the rate workbooks"
    )
    load.add_argument("--stop-after", choices=STAGES, default=LoadOptions.stop_after)
    jdbc_kwargs = {"type": _database, "metavar": "FILE"}
    jdbc_help = "JSON file with the JDBC url and options of"
    load.add_argument(
        "--erp", help=f"{jdbc_help} the ERP, instead of its input tables", **jdbc_kwargs
    )
    load.add_argument(
        "--erp-layout",
        choices=_ERP_LAYOUTS,
        default="native",
        help="whether that database has the ERP's own tables, or ones like the input tables",
    )
    load.add_argument(
        "--target", help=f"{jdbc_help} a database to publish the load to", **jdbc_kwargs
    )

    publish = subparsers.add_parser(
        "publish", help="copy a warehouse to a relational database"
    )
    publish.set_defaults(run=_publish)
    publish.add_argument("warehouse", help="folder of the warehouse")
    publish.add_argument(
        "--target", required=True, help=f"{jdbc_help} the database", **jdbc_kwargs
    )

    check = subparsers.add_parser(
        "check", help="count a warehouse's constraint violations"
    )
    check.set_defaults(run=_check)
    check.add_argument("warehouse", help="folder of the warehouse")

    query = subparsers.add_parser(
        "query", help="run an audit, report or model on input tables"
    )
    query.set_defaults(run=_query)
    query.add_argument("name", choices=sorted(available_queries()), metavar="name")
    query.add_argument("--inputs", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query.add_argument(
        "--target",
        help=f"{jdbc_help} the database, if the query needs one",
        **jdbc_kwargs,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    arguments.run(build_session(), arguments)
