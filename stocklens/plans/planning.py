"""Jobs that check and refine the stock recommendations: backtests, forecasts, classes and audits.

Like the reports in ``jobs``, each takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.config import MovementSettings
from stocklens.functions.dates import previous_month
from stocklens.operators import backtest, baskets, classes, demand, exceptions, movements, policy, purchasing, quality, sales
from stocklens.plans import jobs
from stocklens.sources.tables import ErpTables

REPORTING_DATE = dt.date(2025, 8, 24)


def _movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.weighted_movements(ErpTables(spark, source_dir))


def stock_policy_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    """Stock policy of the reporting date's month and of the month before, with the date on every row."""
    months = [dt.date(as_of.year, as_of.month, 1), previous_month(as_of, wrap_year=True)]
    levels = policy.policy_levels(policy.monthly_with_attributes(_movements(spark, source_dir)))
    return levels.where(F.col("month").isin(months)).select(
        F.lit(as_of).alias("as_of"), "month", *policy.POLICY_COLUMNS, "monthly_stddev", "stock_status"
    )


def reorder_point_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, in how many past lead times demand exceeded the recommended stock level."""
    return backtest.reorder_point_backtest(backtest.daily_demand(_movements(spark, source_dir)))


def policy_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's recommendation and verdict as known at its end, beside those of today."""
    return backtest.policy_restatements(backtest.posted_demand(_movements(spark, source_dir)))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, a forecast of its next active month by the average with the least past error."""
    return backtest.demand_forecast(demand.monthly_demand(_movements(spark, source_dir)))


def abc_xyz_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moved products classed by share of consumption value and by steadiness of demand."""
    tables = ErpTables(spark, source_dir)
    monthly = demand.monthly_demand(movements.weighted_movements(tables))
    return classes.abc_xyz_classes(demand.monthly_stats(monthly), tables.products)


def issue_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, how many issue lines reach the movement table, and why the others do not."""
    return quality.issue_line_audit(ErpTables(spark, source_dir))


def open_orders_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, its open purchase lines judged together against the reorder point."""
    base = movements.demand_histogram(_movements(spark, source_dir))
    monthly_stats = demand.monthly_stats(demand.monthly_demand(base))
    return purchasing.open_orders_by_product(jobs.staged_purchases(spark, source_dir), demand.demand_profile(base), monthly_stats)


def idle_products(spark: SparkSession, source_dir: str, as_of: dt.date = REPORTING_DATE) -> DataFrame:
    """Active products that did not move in the month, with tied-up value and open orders."""
    tables = ErpTables(spark, source_dir)
    monthly = demand.monthly_demand(movements.weighted_movements(tables))
    return exceptions.idle_products(tables.products, tables.product_groups, monthly, jobs.staged_purchases(spark, source_dir), as_of)


def lead_time_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue lead times beside the days that purchase orders allow for delivery."""
    tables = ErpTables(spark, source_dir)
    return exceptions.lead_time_check(movements.weighted_movements(tables), tables.purchase_lines, tables.purchase_headers)


def outlier_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issues of unusual size, and the products whose recommended stock rests on them."""
    return exceptions.outlier_effect(movements.demand_histogram(_movements(spark, source_dir)))


def issued_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that leave stock on the same documents more often than chance explains."""
    lines = movements.weighted_movements(ErpTables(spark, source_dir), MovementSettings(fan_out=False))
    return baskets.issued_together(lines)


def duplicate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptions registered under several codes, with the stock needed separately and together."""
    tables = ErpTables(spark, source_dir)
    catalog = movements.active_catalog(tables.products, tables.product_groups)
    return baskets.duplicate_products(catalog, demand.monthly_demand(movements.weighted_movements(tables)))


def revenue_change(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """Each product's change in net sales from the year before, split into volume and price."""
    return sales.revenue_change(jobs.sales_lines(spark, source_dir), year)
