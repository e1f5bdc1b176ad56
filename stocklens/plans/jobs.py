"""Jobs from the ERP tables in a folder to one report each.

Every job takes ``(spark, source_dir)`` and returns a lazy DataFrame. Jobs that
report on a month take ``as_of``; without one they report as of the latest month
with demand in the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.config import (
    DEDICATED_GROUPS,
    GROUP_MOULDED,
    GROUP_PACKAGING,
    GROUP_PAINTING,
    GROUP_PREPARATION,
    GROUP_SUSEPE,
    REPORT_TABS,
    MovementSettings,
    PolicySettings,
    SalesScope,
)
from stocklens.operators import demand, frequency, movements, policy, purchasing, quality, sales
from stocklens.sources.tables import ErpTables


class StockModel:
    """The shared intermediate results of the stock reports, built lazily from one set of tables."""

    def __init__(self, tables: ErpTables, settings: MovementSettings = MovementSettings(), shared: bool = False):
        """With ``shared``, every statistic derives from one compact histogram of the
        movements, so a report with several branches reads and shuffles the fact rows
        once (Spark reuses the histogram's exchange). A single-branch report is cheaper
        without it: it aggregates the movement rows directly.
        """
        self.tables = tables
        self.weighted = movements.weighted_movements(tables, settings)
        self.histogram = movements.demand_histogram(self.weighted)
        self.base = self.histogram if shared else self.weighted
        self.monthly = demand.monthly_demand(self.base)
        self.monthly_stats = demand.monthly_stats(self.monthly)
        self.line_stats = demand.line_stats(self.base)
        self.attributes = movements.product_attributes(self.base)
        self.dimension = movements.product_dimension(self.base)

    def profile(self) -> DataFrame:
        return demand.demand_profile(self.base)

    def policy(self, as_of: dt.date | None, **kwargs) -> DataFrame:
        return policy.stock_policy(policy.monthly_with_attributes(self.base), as_of, **kwargs)


def _stock(spark: SparkSession, source_dir: str, fan_out: bool = True, shared: bool = False) -> StockModel:
    return StockModel(ErpTables(spark, source_dir), MovementSettings(fan_out=fan_out), shared=shared)


def _by(df: DataFrame, *columns) -> DataFrame:
    return df.orderBy(*[c if not isinstance(c, str) else F.asc_nulls_last(c) for c in columns])


# Movement fact table and its views


def extract_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movement fact table: dated issue lines of active products, once per attended requisition line."""
    return movements.expand(_stock(spark, source_dir).weighted)


def extract_movements_no_fan_out(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movement fact table without the requisition repeats: one row per qualifying issue line."""
    return movements.expand(_stock(spark, source_dir, fan_out=False).weighted)


def staged_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed view of the movements: date as a day, quantity as a double."""
    return movements.stage_movements(extract_movements(spark, source_dir))


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per moved product: least description, minimum stock, lead time (0 read as 1), group."""
    tables = movements.one_line_per_product(ErpTables(spark, source_dir))
    return _by(StockModel(tables).dimension, "code")


def demand_inflation_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, rows and quantity with and without the requisition repeats."""
    return movements.demand_inflation(_stock(spark, source_dir).weighted)


def late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of movement, lines and quantity posted after the month had closed."""
    return movements.late_postings(_stock(spark, source_dir).weighted).orderBy("month")


def movement_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: NULL counts of code, description, date and quantity in the staged movements."""
    staged = movements.stage_movements(_stock(spark, source_dir).weighted)
    return quality.null_report(staged)


def catalog_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: product codes and group ids that occur more than once."""
    tables = ErpTables(spark, source_dir)
    return quality.catalog_key_check(tables.products, tables.product_groups)


# Demand series and statistics


def extract_line_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: sum, extremes, mean, sample deviation, quartiles and count of single movements."""
    return _stock(spark, source_dir).line_stats


def extract_monthly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: the same distribution over its month totals."""
    return _stock(spark, source_dir).monthly_stats


def staged_line_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line statistics as decimals: 10 places, deviation to 4, median to 2."""
    return demand.stage_stats(_stock(spark, source_dir).line_stats, "line")


def staged_monthly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statistics as decimals: 10 places, deviation to 4, median to 2."""
    return demand.stage_stats(_stock(spark, source_dir).monthly_stats, "monthly")


def combined_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged line and monthly statistics side by side, one row per product."""
    model = _stock(spark, source_dir, shared=True)
    return demand.combined_stats(
        demand.stage_stats(model.line_stats, "line"), demand.stage_stats(model.monthly_stats, "monthly")
    )


def monthly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total quantity per product and calendar month with movement."""
    return _stock(spark, source_dir).monthly


def demand_moving_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly demand with 3- and 6-month moving averages, expanding mean and running total."""
    return demand.with_moving_averages(_stock(spark, source_dir).monthly)


def latest_active_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's most recent month with movement and its total."""
    return demand.latest_active_month(_stock(spark, source_dir).monthly)


def demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product at its last active month: averages, spread and the fractional reorder point."""
    return _stock(spark, source_dir).profile()


def approx_line_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line statistics with approximate quartiles (1% rank error) for very large volumes."""
    return demand.approx_line_stats(_stock(spark, source_dir).weighted)


# Stock policy reports


def stock_policy(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Flagship: reorder point and minimum-stock verdict of every product that moved in the month."""
    return _by(_stock(spark, source_dir).policy(as_of), "description", "code")


def stock_policy_30_day(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The flagship report with the verdict worked out on a 30-day month."""
    report = _stock(spark, source_dir).policy(as_of, settings=PolicySettings(status_days=30))
    return _by(report, "group_name", F.desc_nulls_last("monthly_mean"), "code")


def _group_report(spark, source_dir, as_of, group):
    report = _stock(spark, source_dir).policy(as_of, previous=True, include=(group,), with_stddev=True)
    return _by(report, "description", "code")


def stock_policy_moulded(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Previous-month policy for moulded parts, with the monthly deviation."""
    return _group_report(spark, source_dir, as_of, GROUP_MOULDED)


def stock_policy_preparation(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Previous-month policy for preparation stores, with the monthly deviation."""
    return _group_report(spark, source_dir, as_of, GROUP_PREPARATION)


def stock_policy_susepe(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Previous-month policy for the SUSEPE group, with the monthly deviation."""
    return _group_report(spark, source_dir, as_of, GROUP_SUSEPE)


def stock_policy_packaging(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Previous-month policy for packaging, with the monthly deviation."""
    return _group_report(spark, source_dir, as_of, GROUP_PACKAGING)


def stock_policy_painting(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Previous-month policy for painting, with the monthly deviation."""
    return _group_report(spark, source_dir, as_of, GROUP_PAINTING)


def stock_policy_other(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Previous-month policy of every group but the four dedicated ones (painting included)."""
    report = _stock(spark, source_dir).policy(as_of, previous=True, exclude=DEDICATED_GROUPS)
    return _by(report, "group_name", "description", "code")


def stock_policy_previous_month(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Previous calendar month across all groups, wrapping to December in January."""
    report = _stock(spark, source_dir).policy(as_of, previous=True, wrap_year=True, with_stddev=True)
    return _by(report, "group_name", "description", "code")


def stock_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, tab: str = "injetado") -> DataFrame:
    """Dashboard tab of one group report: nine columns."""
    report = _group_report(spark, source_dir, as_of, REPORT_TABS[tab])
    return report.select(
        "code", "description", "min_stock", "lead_time", "reorder_point", "monthly_mean", "ma3", "ma6", "stock_status"
    )


def stock_report_other(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Dashboard tab of the catch-all report, with its group column."""
    return stock_policy_other(spark, source_dir, as_of).select(
        "code", "description", "group_name", "min_stock", "lead_time", "reorder_point",
        "monthly_mean", "ma3", "ma6", "stock_status",
    )


def stock_status_by_group(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per group, products in the flagship report and those whose minimum stock is too low."""
    summary = policy.status_by_group(_stock(spark, source_dir).policy(as_of))
    return summary.orderBy(F.desc("minimum_too_low"), F.asc_nulls_last("group_name"))


def monthly_policy_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship row of every product for every month it moved, as if run then."""
    model = _stock(spark, source_dir)
    return policy.policy_history(policy.monthly_with_attributes(model.base))


def reorder_points_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-number and fractional reorder points side by side, and whether they differ."""
    model = _stock(spark, source_dir, shared=True)
    return policy.reorder_points_compare(model.profile(), model.monthly_stats, model.attributes)


# Frequency tables


def group_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movement lines per group, share and Pareto cumulative share."""
    return frequency.group_frequency(_stock(spark, source_dir).base)


def product_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's share of its group's movement lines."""
    report = frequency.product_frequency(_stock(spark, source_dir, shared=True).base)
    return report.orderBy(
        F.desc_nulls_last("group_count"), F.desc_nulls_last("item_count"), F.asc_nulls_last("group_name"), "code"
    )


def product_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide product profile: dimension, line and monthly statistics, share of the group."""
    model = _stock(spark, source_dir, shared=True)
    combined = demand.combined_stats(
        demand.stage_stats(model.line_stats, "line"), demand.stage_stats(model.monthly_stats, "monthly")
    ).drop("monthly_sum")
    shares = frequency.product_frequency(model.base).select("code", "group_count", "item_count", "share")
    joined = model.dimension.select("code", "description", "group_name").join(combined, "code").join(shares, "code")
    return joined.orderBy(F.desc_nulls_last("group_count"), F.desc_nulls_last("share"), "code")


# Purchases


def _purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return purchasing.extract_purchases(t.purchase_lines, t.purchase_headers, t.suppliers)


def extract_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open purchase table: pending lines in planning states, units converted, supplier attached."""
    return _purchases(spark, source_dir)


def staged_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed view of the purchases: whole balance (ties to even), value to 2 places, due day."""
    return purchasing.stage_purchases(_purchases(spark, source_dir))


def purchase_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open lines as a delivery schedule by supplier and due date."""
    return purchasing.purchase_schedule(staged_purchases(spark, source_dir))


def unparseable_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine list: open lines whose due-date text is not a real date."""
    t = ErpTables(spark, source_dir)
    return purchasing.unparseable_due_dates(t.purchase_lines, t.purchase_headers)


def _review(spark: SparkSession, source_dir: str, more: tuple[str, ...] = ()) -> DataFrame:
    profile = _stock(spark, source_dir).profile()
    return purchasing.purchase_review(staged_purchases(spark, source_dir), profile, more=more)


def purchase_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open lines whose quantity exceeds 1.2 times the product's reorder point."""
    return purchasing.order_review(_review(spark, source_dir))


def review_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open purchase lines and lines to review per supplier, by review value."""
    summary = purchasing.review_by_supplier(_review(spark, source_dir, ("supplier_id",)))
    names = [F.asc_nulls_last(c) for c in ("supplier_name", "supplier_id")]
    return summary.orderBy(F.desc("review_value"), *names)


def purchase_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard view of the purchase review, without supplier and value."""
    return purchasing.purchase_report(_review(spark, source_dir))


# Sales


def _sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ErpTables(spark, source_dir)
    return sales.sales_lines(t.invoices, t.invoice_lines, t.products, t.brands)


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines with invoice date, product attributes and brand."""
    return _sales_lines(spark, source_dir)


def invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and gross value per invoice, date, product and discount rate."""
    return sales.invoice_totals(_sales_lines(spark, source_dir))


def monthly_net_sales(spark: SparkSession, source_dir: str, scope: SalesScope = SalesScope()) -> DataFrame:
    """Monthly quantity and net revenue after discounts for one brand, group and range."""
    totals = sales.invoice_totals(_sales_lines(spark, source_dir), scope)
    return sales.order_net_sales(sales.monthly_net_sales(totals, scope))


def sales_variability(spark: SparkSession, source_dir: str, scope: SalesScope = SalesScope()) -> DataFrame:
    """Spread of monthly sold quantity per product for one brand, group and range."""
    return sales.sales_variability(_sales_lines(spark, source_dir), scope)


def sales_report_export(spark: SparkSession, source_dir: str, scope: SalesScope = SalesScope()) -> DataFrame:
    """The variability report as the text fields of its pipe-separated file."""
    return sales.sales_report_lines(sales_variability(spark, source_dir, scope))


def sales_variability_all_scopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly sales spread for every product and calendar year."""
    return sales.sales_variability_all_scopes(_sales_lines(spark, source_dir))


# Full refresh


def refresh_all(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Rebuild every output under the session's shared folder; rows written per output."""
    from stocklens.plans.refresh import refresh_all as run

    return run(spark, source_dir, as_of)
