"""Whole reports over a few made-up rows, with values worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from stocklens.config import MIN_STOCK_SUFFICIENT, MIN_STOCK_TOO_LOW
from stocklens.operators import movements
from stocklens.plans import jobs
from tests.erp import ErpBuilder, product, tenth
from tests.test_refresh_and_io import _write_tables


@pytest.fixture(scope="module")
def folder(spark):
    b = ErpBuilder()
    b.add(
        "products",
        product("A1", "Bracket", 1001, 100, 0, product_ref="R1"),
        product("A2", "Carton", 1001, 5, 22),
        product("A3", "Primer", 1005, 0, 5),
    )
    for code, month, quantity in [
        ("A1", 1, 10), ("A1", 3, 20), ("A1", 4, 60), ("A1", 6, 40), ("A2", 5, 40), ("A2", 6, 30), ("A2", 6, 50), ("A3", 6, 7),
    ]:
        b.issue(code, tenth(2025, month), quantity)
    b.add("suppliers", (7, "Acme"))
    b.add("purchase_headers", (1, 7, "Aberta", tenth(2025, 1)), (2, None, "Aberta", tenth(2025, 1)))
    for order, unit, balance, price, due in [(2, "UN", 1, 4, "2025-08-01"), (1, "UN", 3, 2, "2025-09-02"), (1, "CT", "0.6", 10, "2025-09-01")]:
        b.add("purchase_lines", (order, "A1", "d", unit, Decimal(balance), Decimal(price), due, "Pendente", 0))
    b.add("brands", (1, "INFINITY"))
    b.add("invoices", (1, tenth(2024, 5), tenth(2024, 5)))
    for invoice, code, quantity, discount in [(1, "A1", 2, 5), (1, "A1", 3, 5), (1, "A1", 1, None), (9, "A1", 1, 5), (1, "ZZ", 1, 5)]:
        b.add("invoice_lines", (invoice, code, Decimal(quantity), Decimal(10), discount and Decimal(discount)))
    path = tempfile.mkdtemp(prefix="erp-", dir="/tmp")
    _write_tables(spark, b, path)
    return path


def rows(df, *columns):
    """The chosen columns as tuples, decimals as floats."""
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.select(*columns).collect()]


def test_moving_averages_count_existing_months_only(spark, folder):
    found = jobs.demand_moving_averages(spark, folder).where("code = 'A1'").orderBy("month")
    assert rows(found, "quantity", "ma3", "ma6", "expanding_mean", "running_total") == [
        (10, 10, 10, 10, 10), (20, 15, 15, 15, 30), (60, 30, 30, 30, 90), (40, 40, 32.5, 32.5, 130),
    ]


def test_latest_month_and_dimension(spark, folder):
    june = dt.date(2025, 6, 1)
    latest = jobs.latest_active_month(spark, folder)
    assert sorted(rows(latest, "code", "month", "quantity")) == [("A1", june, 40), ("A2", june, 80), ("A3", june, 7)]
    dimension = jobs.product_dimension(spark, folder)
    assert rows(dimension, "code", "description", "min_stock", "lead_time") == [
        ("A1", "Bracket", 100, 1), ("A2", "Carton", 5, 22), ("A3", "Primer", 0, 5),
    ]


def test_reorder_points_differ_by_their_rounding(spark, folder):
    # A1: deviation 22.17; 33 div 22 * 1 day against 32.5 / 22 * 0 days. A2: deviation 28.28; 2 * 22 against 60.
    found = jobs.reorder_points_compare(spark, folder)
    assert sorted(rows(found, "code", "whole", "fractional", "differs")) == [
        ("A1", 23, 22, True), ("A2", 72, 88, True), ("A3", None, None, None),
    ]


def test_product_statistics(spark, folder):
    found = jobs.product_statistics(spark, folder)
    columns = ("code", "group_count", "item_count", "share", "line_sum", "line_q1", "line_median", "monthly_count")
    assert rows(found, *columns) == [
        ("A1", 7, 4, 0.571429, 130, 17.5, 30, 4), ("A2", 7, 3, 0.428571, 120, 35, 40, 2), ("A3", 1, 1, 1, 7, 7, 7, 1),
    ]


def test_stock_report_of_the_previous_month(spark, folder):
    found = jobs.stock_report(spark, folder, dt.date(2025, 7, 15))
    assert sorted(rows(found, "code", "reorder_point", "monthly_mean", "ma3", "ma6", "stock_status")) == [
        ("A1", 23, 33, 40, 32, MIN_STOCK_SUFFICIENT), ("A2", 72, 60, 60, 60, MIN_STOCK_TOO_LOW),
    ]
    other = jobs.stock_report_other(spark, folder, dt.date(2025, 7, 15))
    assert rows(other, "code", "group_name") == [("A3", "PINTURA")]
    groups = jobs.stock_status_by_group(spark, folder, dt.date(2025, 6, 20)).where("group_name = 'INJETADO'")
    assert rows(groups, "products", "minimum_too_low") == [(2, 1)]


def test_purchase_schedule_and_report(spark, folder):
    september = [dt.date(2025, 9, 1), dt.date(2025, 9, 2)]
    schedule = jobs.purchase_schedule(spark, folder)
    assert rows(schedule, "supplier_name", "due_date", "quantity", "line_value") == [
        ("Acme", september[0], 60, 6), ("Acme", september[1], 3, 6), (None, dt.date(2025, 8, 1), 1, 4),
    ]
    report = jobs.purchase_report(spark, folder)
    assert sorted(rows(report, "quantity", "reorder_point", "order_check")) == [
        (1, 22, "OK"), (3, 22, "OK"), (60, 22, "VERIFICAR ORDEM DE COMPRA"),
    ]


def test_sales_lines_and_invoice_totals(spark, folder):
    lines = jobs.sales_lines(spark, folder)
    assert sorted(rows(lines, "quantity", "product_ref", "brand_name")) == [(q, "R1", "INFINITY") for q in (1, 2, 3)]
    totals = jobs.invoice_totals(spark, folder).orderBy("quantity")
    assert rows(totals, "discount_pct", "quantity", "gross") == [(None, 1, 10), (5, 5, 50)]


def test_late_postings(spark):
    b = ErpBuilder().add("products", product("A1", "Bracket", 1001, 1, 1))
    b.issue("A1", tenth(2025, 2), 4)
    b.issue("A1", tenth(2025, 3), 5)
    b.add("issue_headers", (50, tenth(2025, 2), dt.datetime(2025, 3, 5))).add("issue_lines", (50, "A1", Decimal(6)))
    path = tempfile.mkdtemp(prefix="erp-", dir="/tmp")
    _write_tables(spark, b, path)
    found = jobs.late_postings(spark, path)
    assert rows(found, "lines", "late_lines", "quantity", "late_quantity", "max_delay_days") == [(2, 1, 10, 6, 23), (1, 0, 5, None, None)]


def test_one_dated_line_stands_for_a_product(spark):
    b = ErpBuilder().add("products", product("A", "a", 1001, 1, 0), product("B", "b", 1001, 1, 1))
    for day in (1, 2, 3):
        b.issue("A", dt.datetime(2025, 1, day), day)
    b.issue("B", dt.datetime(2022, 12, 31), 1)  # before the first year that counts
    tables = b.build(spark)
    one = movements.one_line_per_product(tables)
    assert [(r["issue_id"], r["code"]) for r in one.issue_lines.collect()] == [(1, "A")]
    whole, short = (movements.product_dimension(movements.weighted_movements(t)).collect() for t in (tables, one))
    assert whole == short and len(short) == 1
