"""The planning jobs against reference SQL, plain loops, and cases worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from stocklens.operators import backtest, baskets, classes, demand, exceptions, movements, quality, sales
from stocklens.plans import jobs, planning
from stocklens.plans.planning_sql import PLANNING_SQL
from tests.compare import assert_same_rows
from tests.erp import ErpBuilder, product, tenth


@pytest.mark.parametrize("name", sorted(PLANNING_SQL))
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert assert_same_rows(getattr(planning, name)(spark, folder), folder, PLANNING_SQL[name]) > 0


def daily(spark, code, lead_time, quantities, first=dt.date(2025, 1, 1)):
    """Daily demand rows; None stands for an idle day."""
    rows = [(code, lead_time, first + dt.timedelta(i), q) for i, q in enumerate(quantities) if q is not None]
    return spark.createDataFrame(rows, "code string, lead_time bigint, day date, quantity bigint")


def plain_backtest(quantities, lead_time, level):
    totals = [sum(q or 0 for q in quantities[i:i + lead_time]) for i in range(len(quantities) - lead_time + 1)]
    return len(totals), max(totals, default=None), sum(t > level for t in totals)


def test_backtest_equals_a_loop_over_all_windows(spark):
    quantities = [5, None, None, 9, -3, 40, None, 1, 1, None, None, None, 700, 2, None, 30] + [None] * 40 + [600, 8, None, 4]
    for lead_time in (1, 2, 3, 7, 30, len(quantities), len(quantities) + 1):
        row = backtest.reorder_point_backtest(daily(spark, "A", lead_time, quantities)).first()
        windows, most, short = plain_backtest(quantities, lead_time, row["reorder_point"])
        expected = (windows, most, short if windows else None)
        assert (row["windows"], row["max_demand"], row["short_windows"]) == expected, lead_time


def test_backtest_without_lead_time_or_level(spark):
    for lead_time in (None, -2):
        row = backtest.reorder_point_backtest(daily(spark, "A", lead_time, [5, 1])).first()
        assert (row["windows"], row["max_demand"], row["short_windows"], row["coverage"]) == (0, None, None, None)
    one_month = backtest.reorder_point_backtest(daily(spark, "A", 2, [5, 5, None, 1])).first()
    assert (one_month["windows"], one_month["max_demand"], one_month["short_windows"]) == (3, 10, None)


def executed_scans(df, table):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize("name", ["policy_restatements", "demand_forecast", "reorder_point_backtest"])
def test_issue_lines_are_scanned_once(spark, sf001, name):
    assert len(executed_scans(getattr(planning, name)(spark, sf001), "issue_lines")) == 1


def test_late_postings_change_only_the_months_before_them(spark):
    b = ErpBuilder().add("products", product("A", "Late", 1001, 30, 22), product("B", "Punctual", 1001, 30, 22))
    for month, quantity in [(1, 22), (2, 44), (3, 66)]:
        b.issue("A", tenth(2025, month), quantity)
        b.issue("B", tenth(2025, month), quantity)
    late = b.issue("A", tenth(2025, 2), 4400)
    b.rows["issue_headers"][-1] = (late, tenth(2025, 2), tenth(2025, 3))
    found = backtest.policy_restatements(backtest.posted_demand(movements.weighted_movements(b.build(spark))))
    rows = {(r["code"], r["month"].month): r for r in found.collect()}
    assert len(rows) == 6
    for month in (2, 3):  # one known month gives no deviation, so January has no level then
        assert rows["B", month]["reorder_point_then"] == {2: 38, 3: 66}[month]
    assert rows["B", 3]["changed"] is False and rows["A", 3]["changed"] is False
    assert rows["A", 2]["reorder_point_then"] == 38
    assert rows["A", 3]["reorder_point_then"] == rows["A", 3]["reorder_point_now"]
    assert rows["A", 1]["reorder_point_then"] is None and rows["A", 1]["status_then"] is not None


def test_months_known_only_later_have_no_earlier_verdict(spark):
    b = ErpBuilder().add("products", product("A", "Late", 1001, 30, 22))
    late = b.issue("A", tenth(2025, 2), 10)
    b.rows["issue_headers"][-1] = (late, tenth(2025, 2), tenth(2025, 6))
    row = backtest.policy_restatements(backtest.posted_demand(movements.weighted_movements(b.build(spark)))).first()
    assert (row["reorder_point_then"], row["status_then"], row["changed"]) == (None, None, True)


def forecast(spark, *totals):
    rows = [("A", dt.date(2025, i + 1, 1), q) for i, q in enumerate(totals)]
    found = backtest.demand_forecast(spark.createDataFrame(rows, "code string, month date, quantity bigint")).first()
    return found["judged"], found["error_ma3"], found["method"], found["forecast"]


def test_forecast_cases(spark):
    assert forecast(spark, 10, 20, 60) == (2, 27.5, "ma3", 30)
    assert forecast(spark, 10) == (0, None, "ma3", 10)
    totals = [0, 70, 70, 70, 70, 70, 70, 60]
    assert forecast(spark, *totals) == (7, pytest.approx(plain_error(totals, 3)), "ma3", pytest.approx(200 / 3))
    for totals in ([0, 90, 90, 90, 0, 0, 0, 45, 45], [0, 10, 60, 60, 0, 0, 60, 10, 10, 10]):
        errors = [plain_error(totals, n) for n in (3, 6, 99)]
        assert forecast(spark, *totals)[2] == ["ma3", "ma6", "mean"][errors.index(min(errors))]


def plain_error(totals, months):
    """Mean absolute error of forecasting each month by the average of up to ``months`` months before it."""
    errors = []
    for i in range(1, len(totals)):
        known = totals[max(0, i - months):i]
        errors.append(abs(totals[i] - sum(known) / len(known)))
    return sum(errors) / len(errors)


def test_classes_at_the_limits(spark):
    stats = "code string, monthly_sum bigint, monthly_mean double, monthly_stddev double"
    catalogue = "code string, avg_cost decimal(14,4)"

    def letters(*values):
        codes = [f"P{i}" for i in range(len(values))]
        found = classes.abc_xyz_classes(
            spark.createDataFrame([(c, v, 2.0, s) for c, v, s in zip(codes, values, [1.0, 1.0001, 2.0, 2.001, None])], stats),
            spark.createDataFrame([(c, Decimal("1.5")) for c in codes], catalogue),
        ).orderBy("code").collect()
        return "".join(r["abc_class"] for r in found), "".join(r["xyz_class"] for r in found)

    assert letters(90, 6, 4) == ("ABC", "XYY")
    assert letters(80, 15, 5) == ("ABC", "XYY")  # exactly 0.80 and 0.95 of the value is larger
    assert letters(40, 40, 10, 10, -7) == ("AABBC", "XYYZZ")
    assert letters(0, -1) == ("CC", "XY")


def test_every_issue_line_is_accounted_for(spark, sf001):
    audit = planning.issue_line_audit(spark, sf001)
    total = audit.groupBy().sum("lines").first()[0]
    assert total == spark.read.parquet(f"{sf001}/issue_lines.parquet").count()
    kept = audit.where("reason = 'kept'").select("code", "lines")
    expected = jobs.extract_movements_no_fan_out(spark, sf001).groupBy("code").count()
    assert kept.exceptAll(expected).count() == 0 and expected.exceptAll(kept).count() == 0


def test_audit_gives_the_first_reason(spark):
    b = ErpBuilder().add(
        "products", product("A", "a", 1001, 0, 1), product("OFF", "b", 5000, 0, 1, status=1), product("OUT", "c", 5000, 0, 1),
        product("LOST", "d", 7777, 0, 1),
    )
    for code in ("A", "OFF", "OUT", "LOST", "A ", None):
        b.issue(code, tenth(2025, 1), "1.5")
    b.issue("A", None, 1)
    b.issue("A", dt.datetime(2022, 12, 31), 1)
    b.add("issue_lines", (999, "OFF", None))
    found = {(r["code"], r["reason"]): r["quantity"] for r in quality.issue_line_audit(b.build(spark)).collect()}
    assert found == {
        ("A", "kept"): Decimal("1.5"), ("OFF", "inactive"): Decimal("1.5"), ("OUT", "excluded group"): Decimal("1.5"),
        ("LOST", "no group"): Decimal("1.5"), ("A ", "no product"): Decimal("1.5"), (None, "no product"): Decimal("1.5"),
        ("A", "no date"): 1, ("A", "too old"): 1, ("OFF", "no header"): None,
    }


def test_small_open_lines_are_flagged_together(spark):
    from stocklens.operators import purchasing

    line = "code string, balance bigint, line_value decimal(21,2), due_date date"
    due = dt.date(2025, 9, 1)
    staged = spark.createDataFrame([("A", 30, Decimal(3), due), ("A", 30, None, None), (None, 4, None, due)], line)
    profile = spark.createDataFrame([("A", 45)], "code string, reorder_point bigint")
    stats = spark.createDataFrame([("A", 20.0)], "code string, monthly_mean double")
    found = {r["code"]: r for r in purchasing.open_orders_by_product(staged, profile, stats).collect()}
    assert found["A"]["order_check"] == "VERIFICAR ORDEM DE COMPRA" and found["A"]["flagged_lines"] == 0
    assert (found["A"]["lines"], found["A"]["quantity"], found["A"]["months_covered"]) == (2, 60, 3.0)
    assert found[None]["order_check"] == "OK" and found[None]["reorder_point"] == 0


def test_one_typing_error_changes_the_recommendation(spark):
    b = ErpBuilder().add("products", product("A", "a", 1001, 20, 22))
    for month, quantity in [(1, 5), (1, 5), (2, 6), (2, 7), (3, 500)]:
        b.issue("A", tenth(2025, month), quantity)
    row = exceptions.outlier_effect(movements.demand_histogram(movements.weighted_movements(b.build(spark)))).first()
    assert (row["outliers"], row["outlier_quantity"]) == (1, 500)
    # Without it March does not exist: months of 10 and 13, a mean of 12 and so no whole daily demand, deviation 2.1213.
    assert row["reorder_point_without"] == 2 and row["reorder_point"] > 400
    assert (row["status"], row["status_without"]) == ("estoque minimo abaixo do recomendado", "estoque minimo acima do recomendado")


def test_lead_time_from_orders(spark):
    b = ErpBuilder().add("products", product("A", "a", 1001, 20, 5))
    b.issue("A", tenth(2025, 1), 220)
    b.issue("A", tenth(2025, 2), 220)
    b.add("purchase_headers", (1, None, "x", dt.datetime(2025, 3, 10, 23)))
    for due in ("2025-03-07", "2025-03-20 00:00:00", "2025-03-25", "bad"):
        b.add("purchase_lines", (1, "A", "d", "UN", None, None, due, "Baixada", 1))
    tables = b.build(spark)
    row = exceptions.lead_time_check(movements.weighted_movements(tables), tables.purchase_lines, tables.purchase_headers).first()
    assert tuple(row) == ("A", 2, 1, 12.5, 5, 50, 130)


def test_idle_and_moving_products_make_up_the_catalogue(spark, sf001):
    idle = {r["code"] for r in planning.idle_products(spark, sf001).select("code").collect()}
    moving = {r["code"] for r in planning.stock_policy_as_of(spark, sf001).where("month = date'2025-08-01'").select("code").collect()}
    tables = jobs.ErpTables(spark, sf001)
    catalogue = {r["code"] for r in movements.active_catalog(tables.products, tables.product_groups).select("code").collect()}
    assert not idle & moving and idle | moving == catalogue


def test_products_issued_together(spark):
    """Of 100 documents, 10 have A, 20 have B and 6 have both: lift 3. Repeated lines change nothing."""
    b = ErpBuilder().add("products", product("A", "a", 1001, 0, 1), product("B", "b", 1001, 0, 1), product("C", "c", 1001, 0, 1))
    for i in range(1, 101):
        b.issue("C", tenth(2025, 1), None, issue_id=i)
    b.add("issue_lines", *[(i, "A", None) for i in [*range(1, 11), 3, 3]], *[(i, "B", Decimal(1)) for i in range(5, 25)])
    lines = movements.weighted_movements(b.build(spark))
    for part in (1, 2, 1000):
        assert [tuple(r) for r in baskets.issued_together(lines, products_per_part=part).collect()] == [("A", "B", 6, 10, 20, 3.0)]
    assert baskets.issued_together(lines, min_documents=7).count() == 0


def test_documents_are_paired_by_as_many_tasks_as_there_are_pairs(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 10)
    rows = [(i, code) for i in range(12) for code in ("ABC" if i < 6 else "C")]  # 18 pairs
    found = baskets.issued_together(spark.createDataFrame(rows, "issue_id long, code string"))
    assert sorted(tuple(r) for r in found.collect()) == [("A", "B", 6, 6, 6, 2.0)]
    assert "part#" in (plan := found._jdf.queryExecution().toString()) and "2), REPARTITION_BY_NUM" in plan


def test_one_product_under_several_codes(spark):
    b = ErpBuilder().add(
        "products", product("P2", "Caixa de papelão", 1001, 0, 0), product("P1", " CAIXA  DE\tPAPELAO ", 1002, 0, 22),
        product("P3", "caixa de papelao", 1001, 0, None), product("P4", "caixa  grande", 1001, 0, 1), product("P5", " ", 1001, 0, 1),
        product("P6", "", 1001, 0, 1), product("P7", None, 1001, 0, 1), product("P8", None, 1001, 0, 1),
    )
    for code, month, quantity in [("P2", 1, 22), ("P2", 2, 44), ("P1", 2, 22), ("P1", 3, 44)]:
        b.issue(code, tenth(2025, month), quantity)
    tables = b.build(spark)
    catalog = movements.active_catalog(tables.products, tables.product_groups)
    monthly = demand.monthly_demand(movements.weighted_movements(tables))
    rows = baskets.duplicate_products(catalog, monthly).collect()
    # Each alone: mean 33, deviation 15.5563, one a day: 1 + 15.56 = 17 and 22 + 15.56 = 38. Together 22, 66 and 44: 2 * 22 + 22.
    assert [tuple(r) for r in rows] == [("P1", " CAIXA  DE\tPAPELAO ", ["P1", "P2", "P3"], 2, 55, 66)]


def sales_rows(spark, *rows):
    schema = "code string, issued_at timestamp_ntz, quantity decimal(18,4), price decimal(14,4), discount_pct decimal(5,2)"
    made = [(c, when and dt.datetime(*when), q and Decimal(q), p and Decimal(p), d and Decimal(d)) for c, when, q, p, d in rows]
    return spark.createDataFrame(made, schema)


def test_revenue_change_by_cause(spark):
    lines = sales_rows(
        spark, ("A", (2023, 1, 1), "10", "10", None), ("A", (2024, 12, 31, 23, 59), "12", "10", "10.00"),
        ("A", (2025, 1, 1), "99", "1", None), ("A", None, "99", "1", None), ("A", (2024, 5, 1), None, "1", None),
        ("NEW", (2024, 5, 1), "3", "1.005", None), ("RETURNED", (2023, 5, 1), "5", "2", None), ("RETURNED", (2024, 5, 1), "-1", "2", None),
        ("TIE", (2023, 5, 1), "8", "0.0050", None), ("TIE", (2024, 5, 1), "7", "1", None), ("OLD", (2022, 12, 31), "1", "1", None),
    )
    found = {r["code"]: tuple(map(str, r[3:])) for r in sales.revenue_change(lines).collect()}
    assert found == {
        "A": ("100.00", "108.00", "20.00", "-12.00"), "NEW": ("0.00", "3.02", "3.02", "0.00"),
        "RETURNED": ("10.00", "-2.00", "-12.00", "0.00"), "TIE": ("0.04", "7.00", "-0.01", "6.97"),
    }
