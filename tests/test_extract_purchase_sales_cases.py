"""Hand-sized cases for the movement extract, the purchase review and the sales report."""

import datetime as dt
from decimal import Decimal

import pytest

from stocklens.config import SalesScope
from stocklens.operators import movements, purchasing, quality, sales
from stocklens.plans.jobs import StockModel
from tests.erp import ErpBuilder, product, tenth


def _collect(df):
    return [r.asDict() for r in df.collect()]


def test_fan_out_repeats_per_attended_requisition_line(spark):
    b = ErpBuilder().add("products", product("00001", "Bracket", 1001, 2.7, 3), product("00002", None, 1001, 1, 1))
    doc = b.issue("00001", tenth(2025, 3), 2.7)
    b.add("requisitions", (doc, None))
    b.add("requisition_lines", (doc, "X", None, 2), (doc, "Y", None, 2), (doc, "Z", None, 2), (doc, "W", None, 1))
    other = b.issue("00001", tenth(2025, 3), -2.7)
    b.add("requisition_lines", (other, "X", None, 2))  # no requisition header: does not count
    b.issue("00002", tenth(2025, 4), 1)
    tables = b.build(spark)
    rows = _collect(movements.extract_movements(tables))
    by_qty = sorted(r["quantity"] for r in rows if r["code"] == "00001")
    assert by_qty == [-2, 2, 2, 2]
    assert all(r["min_stock"] == 2 for r in rows if r["code"] == "00001")
    from stocklens.config import MovementSettings

    plain = _collect(movements.extract_movements(tables, MovementSettings(fan_out=False)))
    assert sorted(r["quantity"] for r in plain if r["code"] == "00001") == [-2, 2]
    nulls = {r["column_name"]: r["null_count"] for r in quality.null_report(
        movements.stage_movements(movements.weighted_movements(tables))).collect()}
    assert nulls == {"code": 0, "description": 1, "moved_at": 0, "quantity": 0}


def test_inactive_excluded_unknown_groups_and_old_or_undated_issues_drop(spark):
    b = ErpBuilder().add(
        "products",
        product("00001", "Kept", 1001, 1, 1),
        product("00002", "Inactive", 1001, 1, 1, status=1),
        product("00003", "Excluded", 5000, 1, 1),
        product("00004", "Unknown group", 7777, 1, 1),
        product("00005", "No group", None, 1, 1),
    )
    for code in ("00001", "00002", "00003", "00004", "00005", "00001 "):
        b.issue(code, tenth(2025, 1), 1)
    b.issue("00001", dt.datetime(2022, 12, 31, 23, 59), 1)
    b.issue("00001", None, 1)
    rows = _collect(movements.extract_movements(b.build(spark)))
    assert [r["code"] for r in rows] == ["00001"]


def test_repeated_input_lines_stay_repeated(spark):
    b = ErpBuilder().add("products", product("00001", "Kept", 1001, 1, 1))
    doc = b.issue("00001", tenth(2025, 1), 5)
    b.add("issue_lines", (doc, "00001", Decimal("5")))
    assert movements.extract_movements(b.build(spark)).count() == 2


@pytest.fixture(scope="module")
def review(spark):
    b = ErpBuilder().add(
        "products",
        product("00001", "Bracket", 1001, 100, 10),
        product("00002", "Carton", 1004, 5, 0),
        product("00003", "Primer", 1005, 0, 5),
        product("00004", "Washer", 1003, 30, 22),
    )
    for month, qty in [(1, 10), (2, 20), (3, 30), (4, 40), (5, 50), (6, 60), (7, 30), (7, 40), (8, 80)]:
        b.issue("00001", tenth(2025, month), qty)
    b.issue("00002", tenth(2025, 6), 2)
    b.issue("00002", tenth(2025, 7), 3)
    b.issue("00003", tenth(2025, 7), 500)
    b.issue("00004", tenth(2025, 1), 43)
    b.issue("00004", tenth(2025, 7), 43)
    b.add("suppliers", (7, "Acme"))
    b.add("purchase_headers", (1, 7, "Aberta", dt.datetime(2025, 1, 1)), (2, 99, "Aberta", dt.datetime(2025, 1, 1)))

    def line(order, code, unit, balance, price, due="2025-09-01", status="Pendente", mrp=0):
        return (order, code, "d", unit, Decimal(str(balance)), Decimal(str(price)), due, status, mrp)

    b.add(
        "purchase_lines",
        line(1, "00001", "UN", 54, 1),
        line(1, "00001", "UN", 55, 1, due=" 2025-09-02 10:00:00.000000 "),
        line(1, "00002", "UN", 2.5, 2),
        line(1, "00003", "UN", 999, 1),
        line(1, "00004", "CT", 0.6, 10),
        line(2, "99999", "UN", 1, 1.005, due="bad"),
        line(1, "00001", "UN", 1, 1, mrp=1),
        line(1, "00001", "UN", 1, 1, status="pendente"),
        line(3, "00001", "UN", 1, 1),
        line(1, "00001", "UN", 1, 1, due="2024-02-30"),
    )
    tables = b.build(spark)
    model = StockModel(tables)
    purchases = purchasing.extract_purchases(tables.purchase_lines, tables.purchase_headers, tables.suppliers)
    staged = purchasing.stage_purchases(purchases)
    return tables, purchasing.order_review(purchasing.purchase_review(staged, model.profile()))


def test_purchase_review_flags(review):
    _, df = review
    rows = _collect(df)
    got = [(r["code"], r["quantity"], float(r["line_value"]), r["reorder_point"], r["order_check"]) for r in rows]
    review_flag = "VERIFICAR ORDEM DE COMPRA"
    expected = {
        ("00001", 54, 54.0, 45, "OK"),
        ("00001", 55, 55.0, 45, review_flag),
        ("00002", 2, 5.0, 1, review_flag),
        ("00003", 999, 999.0, 0, "OK"),
        ("00004", 60, 6.0, 43, review_flag),
        ("99999", 1, 1.01, 0, "OK"),
        ("00001", 1, 1.0, 45, "OK"),
    }
    assert set(got) == expected and len(got) == 7
    unknown = [r for r in rows if r["code"] == "99999"][0]
    assert unknown["supplier_name"] is None and unknown["due_date"] is None
    assert rows[-1]["code"] == "99999"  # unknown supplier sorts last
    assert [r for r in rows if r["quantity"] == 55][0]["due_date"] == dt.date(2025, 9, 2)


def test_unparseable_due_dates(review):
    tables, _ = review
    bad = _collect(purchasing.unparseable_due_dates(tables.purchase_lines, tables.purchase_headers))
    assert sorted(r["due_text"] for r in bad) == ["2024-02-30", "bad"]


def _sales(spark, monthly_quantities, extra=()):
    b = ErpBuilder().add("products", product("00009", "Widget", 5009, 1, 1, product_ref="REF 9 "))
    b.add("brands", (1, "INFINITY"))
    invoice = 0
    for month, qty in monthly_quantities:
        invoice += 1
        b.add("invoices", (invoice, dt.datetime(2024, month, 5), dt.datetime(2024, month, 5)))
        b.add("invoice_lines", (invoice, "00009", Decimal(str(qty)), Decimal("5.00"), Decimal("10.00")))
    for row in extra:
        b.add(*row)
    t = b.build(spark)
    return t, sales.sales_lines(t.invoices, t.invoice_lines, t.products, t.brands)


@pytest.mark.parametrize(
    "quantities, text",
    [
        ([(1, 4)], ["4", "4", "4", "4,0", "nan", "nan", "0"]),
        ([(1, 1), (2, 2), (3, 2), (4, 2)], ["1", "2", "7", "1,75", "0,25", "0,5", "1"]),
        ([(1, 2), (2, 2)], ["2", "2", "4", "2,0", "0,0", "0,0", "0"]),
    ],
)
def test_sales_report_text(spark, quantities, text):
    _, lines = _sales(spark, quantities)
    rows = sales.sales_report_lines(sales.sales_variability(lines)).collect()
    assert len(rows) == 1
    assert rows[0]["product_ref"] == "REF 9 "
    assert [rows[0][c] for c in ("qty_min", "qty_max", "qty_sum", "qty_mean", "qty_variance", "qty_stddev", "qty_range")] == text


def test_decimal_comma_never_uses_exponents(spark):
    from stocklens.functions.text import decimal_comma

    df = spark.createDataFrame([(43.916666666666664,), (1.23456785e7,), (5.0e-4,), (None,)], "x double")
    assert [r[0] for r in df.select(decimal_comma(df.x)).collect()] == ["43,916666666666664", "12345678,5", "0,0005", "nan"]


def test_net_revenue_skips_null_discounts(spark):
    b = ErpBuilder().add("products", product("00009", "Widget", 5009, 1, 1, product_ref="R"))
    b.add("brands", (1, "INFINITY"))
    b.add("invoices", (1, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1)), (2, dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 2)),
          (3, dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 1)), (4, dt.datetime(2024, 12, 31, 10), dt.datetime(2024, 12, 31, 10)))
    b.add("invoice_lines", (1, "00009", Decimal(10), Decimal("5.00"), Decimal("10.00")), (2, "00009", Decimal(2), Decimal("5.00"), None),
          (3, "00009", Decimal(2), Decimal("5.00"), None), (4, "00009", Decimal(1), Decimal("5.00"), Decimal("0")))
    t = b.build(spark)
    lines = sales.sales_lines(t.invoices, t.invoice_lines, t.products, t.brands)
    net = {r["month"]: r["net_revenue"] for r in sales.monthly_net_sales(sales.invoice_totals(lines)).collect()}
    assert net == {3: Decimal("55.00"), 4: None}
    assert SalesScope().end == dt.datetime(2024, 12, 31)


def test_a_source_can_compare_text_ignoring_case_and_trailing_spaces(spark):
    b = ErpBuilder().add("products", product("00001", "Bracket", 1001, 1, 1))
    b.add("purchase_headers", (1, None, "Aberta", dt.datetime(2025, 1, 1)))
    for status in ("Pendente", "pendente", "PENDENTE ", "Baixada"):
        b.add("purchase_lines", (1, "00001", "d", "UN", Decimal(1), Decimal(1), "2025-01-01", status, 0))
    exact = b.build(spark)
    assert purchasing.extract_purchases(exact.purchase_lines, exact.purchase_headers, exact.suppliers).count() == 1
    from stocklens.sources.tables import ErpTables

    relaxed = ErpTables(spark, exact.folder, exact._overrides, collation="UTF8_LCASE_RTRIM")
    assert purchasing.extract_purchases(relaxed.purchase_lines, relaxed.purchase_headers, relaxed.suppliers).count() == 3


def test_supplier_summary_keeps_suppliers_apart(spark):
    from stocklens.operators import purchasing

    # Two suppliers share a name, one has none, and one order names no supplier.
    lines = [(1, "Parts", "OK", 5), (2, "Parts", "OK", 6), (3, None, "OK", 7), (None, None, "OK", 8)]
    review = spark.createDataFrame(lines, "supplier_id bigint, supplier_name string, order_check string, line_value int")
    found = {r["supplier_id"]: int(r["open_value"]) for r in purchasing.review_by_supplier(review).collect()}
    assert found == {1: 5, 2: 6, 3: 7, None: 8}
