"""Schemas for the input and star schema tables, plus the dimensions' seed rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]

MEASURE_TYPE = "decimal(21,6)"
TOTAL_TYPE = "decimal(38,6)"
RATE_TYPE = "decimal(18,6)"


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL string for `DataFrameReader.schema` and `CREATE TABLE`."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


_HEADER_SCHEMA = {
    "doc_entry": "bigint",
    "doc_num": "bigint",
    "doc_date": "date",
    "card_code": "string",
    "slp_code": "bigint",
    "doc_cur": "string",
    "posted_at": "timestamp_ntz",
}
_LINE_SCHEMA = {
    "doc_entry": "bigint",
    "line_num": "int",
    "item_code": "string",
    "quantity": MEASURE_TYPE,
    "line_total": MEASURE_TYPE,
    "whs_code": "string",
}
_FILE_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
}

# Some ERP installations lack these columns; their credits are matched to invoices instead.
CREDIT_LINKS_SCHEMA = {"base_entry": "bigint", "base_line": "int"}

ERP_TABLES: Mapping[str, Columns] = {
    "erp_invoices": _HEADER_SCHEMA,
    "erp_invoice_lines": _LINE_SCHEMA,
    "erp_credit_notes": _HEADER_SCHEMA,
    "erp_credit_lines": _LINE_SCHEMA | CREDIT_LINKS_SCHEMA,
    "erp_partners": {
        "row_id": "bigint",
        "card_code": "string",
        "card_name": "string",
        "u_zona": "string",
        "country": "string",
        "card_type": "string",
        "extract_no": "int",
    },
    "erp_products": {
        "row_id": "bigint",
        "item_code": "string",
        "item_name": "string",
        "u_marca": "string",
        "on_hand": MEASURE_TYPE,
        "card_code": "string",
        "extract_no": "int",
    },
    "erp_product_costs": {
        "item_code": "string",
        "whs_code": "string",
        "avg_price": MEASURE_TYPE,
    },
    "erp_salespeople": {
        "row_id": "bigint",
        "slp_code": "bigint",
        "slp_name": "string",
        "active": "string",
        "u_gestor": "bigint",
    },
    "erp_code_lists": {
        "row_id": "bigint",
        "list_name": "string",
        "code": "string",
        "name": "string",
        "u_ruta": "string",
        "u_pais": "string",
    },
}

INPUT_TABLES: Mapping[str, Columns] = {
    **ERP_TABLES,
    "fx_rates": {
        "batch_no": "int",
        "row_no": "bigint",
        "fecha": "string",
        "tipocambio_usd_crc": "string",
    },
    "fx_rate_files": _FILE_SCHEMA | {"content": "binary"},
    "monthly_sales_files": _FILE_SCHEMA | {"content": "string"},
}

# The `source_system` values that identify the two sales sources in the fact table.
ERP_SOURCE = "DB_SALES"
JSON_SOURCE = "AGG_VENTAS_USD_JSON"

# Monthly sales files have no customer or brand, so their rows use these placeholders.
JSON_CUSTOMER = {
    "card_code": "C_JSON",
    "name": "Cliente agregado JSON",
    "zona": "Z_JSON",
}
JSON_BRAND = "AGG_JSON"

USD_KEY = 1
CRC_KEY = 2
UNKNOWN_WAREHOUSE_KEY = 0
UNKNOWN_WAREHOUSE_CODE = "UNK"


@dataclass(frozen=True, eq=False)
class Dimension:
    """An insert-only dimension whose first two columns are its surrogate and business keys.

    `member` is the entity name, also used for the normalised business key column in results.
    `limits` maps string columns to their maximum lengths. `fixed` holds seed rows with predefined
    keys, which exist before any other rows. `grows` marks a high-cardinality dimension that may
    reach millions of members.
    """

    table: str
    member: str
    columns: Columns
    limits: Mapping[str, int]
    fixed: tuple[tuple, ...] = ()
    unique_name: bool = False
    grows: bool = False

    @property
    def key(self) -> str:
        return list(self.columns)[0]

    @property
    def code(self) -> str:
        return list(self.columns)[1]


COUNTRY = Dimension(
    "dim_country",
    "country",
    {"id_country": "int", "iso2": "string", "name": "string"},
    limits={"iso2": 2, "name": 100},
)
CUSTOMER = Dimension(
    "dim_customers",
    "customer",
    {
        "id_customer": "int",
        "card_code": "string",
        "name": "string",
        "zona": "string",
        "id_country": "int",
    },
    limits={"card_code": 50, "name": 200, "zona": 100},
    fixed=((1, "AGG_JSON", "Ventas agregadas JSON", "AGG", None),),
    grows=True,
)
PRODUCT = Dimension(
    "dim_products",
    "product",
    {"id_product": "int", "item_code": "string", "name": "string", "brand": "string"},
    limits={"item_code": 50, "name": 200, "brand": 100},
    unique_name=True,
    grows=True,
)
SALESPERSON = Dimension(
    "dim_salesperson",
    "salesperson",
    {"id_salesperson": "int", "sp_code": "string", "name": "string"},
    limits={"sp_code": 50, "name": 200},
)
WAREHOUSE = Dimension(
    "dim_warehouse",
    "warehouse",
    {"id_warehouse": "int", "whs_code": "string", "name": "string"},
    limits={"whs_code": 50, "name": 200},
    fixed=((UNKNOWN_WAREHOUSE_KEY, UNKNOWN_WAREHOUSE_CODE, "Bodega Desconocida"),),
)
CURRENCY = Dimension(
    "dim_currency",
    "currency",
    {"id_currency": "int", "code": "string", "name": "string"},
    limits={"code": 3, "name": 50},
    fixed=((USD_KEY, "USD", "US Dollar"), (CRC_KEY, "CRC", "Costa Rican Colón")),
)

FACT_DIMENSIONS = (CUSTOMER, PRODUCT, SALESPERSON, WAREHOUSE, CURRENCY)
DIMENSIONS = (COUNTRY, *FACT_DIMENSIONS)

CALENDAR_SCHEMA: Columns = {
    "id_date": "int",
    "cal_date": "date",
    "year": "int",
    "month": "tinyint",
    "day": "tinyint",
    "quarter": "tinyint",
    "month_name": "string",
    "tc_usd_crc": RATE_TYPE,
}

FACTS_SCHEMA: Columns = {
    "id": "bigint",
    "id_date": "int",
    **{dimension.key: "int" for dimension in FACT_DIMENSIONS},
    "quantity": MEASURE_TYPE,
    "total_usd": MEASURE_TYPE,
    "total_crc": MEASURE_TYPE,
    "source_system": "string",
    "source_doc_id": "string",
    "load_ts": "timestamp",
}

STAR_TABLES: Mapping[str, Columns] = {
    "dim_time": CALENDAR_SCHEMA,
    **{dimension.table: dimension.columns for dimension in DIMENSIONS},
    "fact_sales": FACTS_SCHEMA,
}

NET_SALES_SCHEMA: Columns = {
    "doc_entry": "bigint",
    "line_num": "int",
    "item_code": "string",
    "card_code": "string",
    "slp_code": "bigint",
    "doc_cur": "string",
    "unlinked_credit": "boolean",
    "doc_date": "date",
    "doc_num": "bigint",
    "quantity": TOTAL_TYPE,
    "amount": TOTAL_TYPE,
}

QUARANTINED_SALES_SCHEMA: Columns = {**NET_SALES_SCHEMA, "reasons": "string"}
REJECTED_MEMBERS_SCHEMA: Columns = {
    "row_id": "bigint",
    "code": "string",
    "name": "string",
    "reasons": "string",
}
REJECTED_FILES_SCHEMA: Columns = {
    "file_id": "bigint",
    "file_name": "string",
    "reason": "string",
}
