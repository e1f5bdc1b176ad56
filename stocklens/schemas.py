"""Declared schemas of the ERP tables.

Codes are text (they carry leading zeros and must never be inferred as numbers),
timestamps carry no time zone and money and quantities are exact decimals.
"""

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()
_QTY = T.DecimalType(18, 4)
_PRICE = T.DecimalType(14, 4)


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


ERP_SCHEMAS = {
    "product_groups": _schema(("group_id", _L), ("group_name", _S)),
    "brands": _schema(("brand_id", _L), ("brand_name", _S)),
    "products": _schema(
        ("code", _S), ("description", _S), ("group_id", _L), ("status", _I),
        ("min_stock", _QTY), ("lead_time", _I), ("avg_cost", _PRICE), ("product_ref", _S),
        ("pack_size", _I), ("note", _S), ("brand_id", _L),
    ),
    "suppliers": _schema(("supplier_id", _L), ("supplier_name", _S)),
    "issue_headers": _schema(("issue_id", _L), ("moved_at", _TS), ("posted_at", _TS)),
    "issue_lines": _schema(("issue_id", _L), ("code", _S), ("quantity", _QTY)),
    "requisitions": _schema(("requisition_id", _L), ("requested_at", _TS)),
    "requisition_lines": _schema(
        ("requisition_id", _L), ("code", _S), ("quantity", _QTY), ("status", _I)
    ),
    "purchase_headers": _schema(
        ("order_id", _L), ("supplier_id", _L), ("status", _S), ("issued_at", _TS)
    ),
    "purchase_lines": _schema(
        ("order_id", _L), ("code", _S), ("description", _S), ("unit", _S),
        ("balance", _QTY), ("price", _PRICE), ("due_date", _S), ("status", _S),
        ("mrp_status", _I),
    ),
    "invoices": _schema(("invoice_id", _L), ("issued_at", _TS), ("posted_at", _TS)),
    "invoice_lines": _schema(
        ("invoice_id", _L), ("code", _S), ("quantity", _QTY), ("price", _PRICE),
        ("discount_pct", T.DecimalType(5, 2)),
    ),
}

STOCK_TABLES = (
    "issue_lines", "issue_headers", "requisitions", "requisition_lines", "products",
    "product_groups",
)
PURCHASE_TABLES = ("purchase_lines", "purchase_headers", "suppliers")
SALES_TABLES = ("invoices", "invoice_lines", "products", "brands")
