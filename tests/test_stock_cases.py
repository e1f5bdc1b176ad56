"""Hand-sized demand and stock policy cases, worked out by hand from the rules."""

import datetime as dt

import pytest

from stocklens.config import MIN_STOCK_SUFFICIENT as OK_MIN, MIN_STOCK_TOO_LOW as LOW, PolicySettings
from stocklens.operators import demand, frequency, movements, policy
from stocklens.plans.jobs import StockModel
from tests.erp import ErpBuilder, product, tenth

AS_OF = dt.date(2025, 8, 15)


@pytest.fixture(scope="module")
def model(spark):
    b = ErpBuilder()
    b.add(
        "products",
        product("00001", "Bracket", 1001, 100, 10),
        product("00002", "Carton", 1004, 5, 0),
        product("00003", "Primer", 1005, 0, 5),
        product("00004", "Washer", 1003, 30, 22),
        product("00005", "Gasket", 1002, 15, 10),
        product("00006", "Hinge", 5009, 1, 0),
    )
    for month, qty in [(1, 10), (2, 20), (3, 30), (4, 40), (5, 50), (6, 60), (7, 30), (7, 40), (8, 80)]:
        b.issue("00001", tenth(2025, month), qty)
    b.issue("00002", tenth(2025, 6), 2)
    b.issue("00002", tenth(2025, 7), 3)
    b.issue("00003", tenth(2025, 7), 500)
    b.issue("00004", tenth(2025, 1), 43)
    b.issue("00004", tenth(2025, 7), 43)
    b.issue("00005", tenth(2025, 7), 44)
    b.issue("00005", tenth(2025, 8), 44)
    b.issue("00006", tenth(2024, 6), 100)
    b.issue("00006", tenth(2024, 12), 300)
    return StockModel(b.build(spark))


def by_code(df):
    return {r["code"]: r.asDict() for r in df.collect()}


def test_monthly_statistics(model):
    stats = by_code(demand.stage_stats(model.monthly_stats, "monthly"))
    assert float(stats["00001"]["monthly_mean"]) == 45
    assert float(stats["00001"]["monthly_stddev"]) == pytest.approx(24.4949)
    assert [float(stats["00001"][k]) for k in ("monthly_q1", "monthly_median", "monthly_q3")] == [27.5, 45, 62.5]
    assert float(stats["00002"]["monthly_stddev"]) == pytest.approx(0.7071)
    assert stats["00003"]["monthly_stddev"] is None
    assert float(stats["00006"]["monthly_stddev"]) == pytest.approx(141.4214)


def test_line_statistics_count_every_line(model):
    line = by_code(model.line_stats)["00001"]
    assert (line["line_count"], line["line_sum"], line["line_mean"]) == (9, 360, 40.0)
    assert round(line["line_stddev"], 4) == 21.2132
    assert (line["line_q1"], line["line_median"], line["line_q3"]) == (30.0, 40.0, 50.0)


def test_profile_reorder_point_is_fractional(model):
    profile = by_code(model.profile())
    expected = {"00001": 45, "00002": 1, "00003": None, "00004": 43, "00005": 20, "00006": 141}
    assert {c: profile[c]["reorder_point"] for c in expected} == expected
    assert profile["00006"]["year"] == 2024 and profile["00006"]["month"] == 12


def test_previous_month_group_reports(model):
    expected = {
        "00001": (10, 45, 60, 45, 44, OK_MIN),
        "00002": (1, 3, 2, 2, 1, OK_MIN),
        "00003": (5, 500, 500, 500, None, OK_MIN),
        "00004": (22, 43, 43, 43, 22, OK_MIN),
        "00005": (10, 44, 44, 44, 20, LOW),
    }
    report = by_code(model.policy(AS_OF, previous=True, wrap_year=True, with_stddev=True))
    assert set(report) == set(expected)
    for code, (lead, mean, ma3, ma6, point, status) in expected.items():
        row = report[code]
        assert (row["lead_time"], row["monthly_mean"], row["ma3"], row["ma6"], row["reorder_point"], row["stock_status"]) == (
            lead, mean, ma3, ma6, point, status,
        ), code


def test_group_filters_overlap_for_painting(model):
    other = by_code(model.policy(AS_OF, previous=True, exclude=("INJETADO", "ALMOXARIFADO ELABORACAO", "SUSEPE", "EMBALAGEM")))
    painting = by_code(model.policy(AS_OF, previous=True, include=("PINTURA",)))
    assert set(other) == {"00003"} and set(painting) == {"00003"}


def test_current_month_and_30_day_status(model):
    current = by_code(model.policy(AS_OF))
    assert set(current) == {"00001", "00005"}
    assert (current["00001"]["ma3"], current["00001"]["ma6"], current["00001"]["stock_status"]) == (70, 55, OK_MIN)
    assert current["00005"]["stock_status"] == LOW
    thirty = by_code(model.policy(AS_OF, settings=PolicySettings(status_days=30)))
    assert thirty["00005"]["reorder_point"] == 20 and thirty["00005"]["stock_status"] == OK_MIN


def test_january_reports_nothing_unless_the_year_wraps(model):
    january = dt.date(2025, 1, 15)
    assert model.policy(january, previous=True).count() == 0
    wrapped = by_code(model.policy(january, previous=True, wrap_year=True))
    assert set(wrapped) == {"00006"}
    assert wrapped["00006"]["reorder_point"] == 150 and wrapped["00006"]["stock_status"] == LOW


def test_history_restricted_to_a_month_equals_the_report(model):
    history = policy.policy_history(policy.monthly_with_attributes(model.weighted))
    july = by_code(history.where("month = date'2025-07-01'").drop("month"))
    report = by_code(model.policy(dt.date(2025, 7, 20)))
    assert july == report


def test_group_frequency_ties_share_one_cumulative_value(model):
    rows = {r["group_name"]: r for r in frequency.group_frequency(model.weighted).collect()}
    assert rows["INJETADO"]["line_count"] == 9 and rows["INJETADO"]["total"] == 18
    assert float(rows["INJETADO"]["cumulative_share"]) == 0.50
    for tied in ("EMBALAGEM", "SUSEPE", "ALMOXARIFADO ELABORACAO", "FINISHED"):
        assert (float(rows[tied]["share"]), float(rows[tied]["cumulative_share"])) == (0.11, 0.94)
    assert (float(rows["PINTURA"]["share"]), float(rows["PINTURA"]["cumulative_share"])) == (0.06, 1.00)


def test_product_share_within_group(spark):
    b = ErpBuilder().add("products", product("00001", "Bracket", 1001, 1, 1), product("00002", "Carton", 1001, 1, 1))
    for i in range(9):
        b.issue("00001", tenth(2025, 1 + i % 6), 1)
    for i in range(2):
        b.issue("00002", tenth(2025, 1 + i), 1)
    weighted = movements.weighted_movements(b.build(spark))
    shares = {r["code"]: float(r["share"]) for r in frequency.product_frequency(weighted).collect()}
    assert shares == {"00001": 0.818182, "00002": 0.181818}
