"""Physical-plan checks and laws that tie the reports together."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from stocklens.plans import jobs


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "name",
    ["stock_policy", "demand_profile", "purchase_review", "product_statistics", "monthly_policy_history", "extract_line_stats"],
)
def test_plans_stay_in_the_jvm_and_push_the_date_filter(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "GreaterThanOrEqual(moved_at,2023-01-01T00:00)" in plan
    assert "ReadSchema: struct<issue_id:bigint,code:string,quantity:decimal(18,4)>" in plan


def test_flagship_scans_the_issue_lines_once(spark, sf001):
    import datetime as dt

    plan = _plan(jobs.stock_policy(spark, sf001, as_of=dt.date(2025, 8, 15)))
    assert plan.count("issue_lines.parquet") == 1
    assert "SortAggregate" not in plan


def test_group_reports_partition_the_previous_month(spark, sf001):
    def keys(df):
        return [r["code"] for r in df.select("code").collect()]

    parts = [
        keys(jobs.stock_policy_moulded(spark, sf001)),
        keys(jobs.stock_policy_preparation(spark, sf001)),
        keys(jobs.stock_policy_susepe(spark, sf001)),
        keys(jobs.stock_policy_packaging(spark, sf001)),
        keys(jobs.stock_policy_other(spark, sf001)),
    ]
    flat = [code for part in parts for code in part]
    assert len(flat) == len(set(flat))
    assert set(flat) == set(keys(jobs.stock_policy_previous_month(spark, sf001)))
    painting = jobs.stock_policy_painting(spark, sf001).drop("monthly_stddev")
    other = jobs.stock_policy_other(spark, sf001)
    assert painting.count() > 0 and painting.exceptAll(other).count() == 0


def test_statistics_laws(spark, sf001):
    combined = jobs.combined_stats(spark, sf001)
    assert combined.where("line_sum != monthly_sum or monthly_count > line_count").count() == 0
    ordered = "line_min <= line_q1 and line_q1 <= line_median and line_median <= line_q3 and line_q3 <= line_max"
    assert combined.where(f"not ({ordered})").count() == 0
    inflation = jobs.demand_inflation_by_product(spark, sf001)
    assert inflation.where("rows < base_rows or inflation < 1").count() == 0
    frequency = jobs.group_frequency(spark, sf001)
    assert float(frequency.agg(F.max("cumulative_share")).first()[0]) == 1.0
    assert frequency.select("total").distinct().first()[0] == jobs.extract_movements(spark, sf001).count()


def test_repartitioning_the_input_changes_nothing(spark, sf001):
    from stocklens.operators import movements, policy
    from stocklens.sources.tables import ErpTables

    tables = ErpTables(spark, sf001)
    shuffled = tables.with_table("issue_lines", tables.issue_lines.repartition(7, "code"))
    import datetime as dt

    a = policy.stock_policy(policy.monthly_with_attributes(movements.weighted_movements(tables)), dt.date(2025, 8, 15))
    b = policy.stock_policy(policy.monthly_with_attributes(movements.weighted_movements(shuffled)), dt.date(2025, 8, 15))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["product_statistics", "product_frequency", "reorder_points_compare"])
def test_reports_with_several_branches_scan_the_issue_lines_once(spark, sf001, name):
    report = getattr(jobs, name)(spark, sf001)
    report.collect()
    executed = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in executed.splitlines() if "FileScan" in line and "quantity" in line and "issue_id" in line]
    assert len(scans) == 1, scans
