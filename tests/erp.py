"""Builds small ERP tables for hand-sized tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stocklens.schemas import ERP_SCHEMAS
from stocklens.sources.tables import ErpTables

GROUPS = [
    (1001, "INJETADO"), (1002, "ALMOXARIFADO ELABORACAO"), (1003, "SUSEPE"), (1004, "EMBALAGEM"),
    (1005, "PINTURA"), (5009, "FINISHED"), (5000, "EXCLUDED A"), (3068, "EXCLUDED B"),
]


def product(code, description, group_id, min_stock, lead_time, status=0, product_ref=None, brand_id=1):
    return (code, description, group_id, status, Decimal(str(min_stock)), lead_time, None, product_ref, None, None, brand_id)


class ErpBuilder:
    """Accumulates rows per table and turns them into ErpTables."""

    def __init__(self):
        self.rows = {name: [] for name in ERP_SCHEMAS}
        self.rows["product_groups"] = list(GROUPS)
        self._next_issue = 1

    def add(self, table, *rows):
        self.rows[table].extend(rows)
        return self

    def issue(self, code, when, quantity, issue_id=None):
        """One issue document with one line."""
        issue_id = issue_id or self._next_issue
        self._next_issue = max(self._next_issue, issue_id) + 1
        self.rows["issue_headers"].append((issue_id, when, when))
        qty = None if quantity is None else Decimal(str(quantity))
        self.rows["issue_lines"].append((issue_id, code, qty))
        return issue_id

    def build(self, spark) -> ErpTables:
        frames = {name: spark.createDataFrame(rows, ERP_SCHEMAS[name]) for name, rows in self.rows.items()}
        return ErpTables(spark, "/nonexistent", frames)


def tenth(year, month):
    return dt.datetime(year, month, 10, 9, 30)
