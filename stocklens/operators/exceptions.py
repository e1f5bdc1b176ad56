"""Products whose stock data deserve a second look: idle ones, wrong lead times, and issues of unusual size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.config import MovementSettings
from stocklens.functions.dates import parse_due_date
from stocklens.functions.numeric import half_away, square
from stocklens.operators.backtest import level_and_verdict
from stocklens.operators.demand import line_stats, month_totals
from stocklens.operators.policy import days_of_lead, whole_reorder_point


def idle_products(products: DataFrame, product_groups: DataFrame, monthly: DataFrame, staged_purchases: DataFrame, as_of: dt.date,
                  settings: MovementSettings = MovementSettings()) -> DataFrame:
    """Active products without demand in the month of ``as_of``: what their minimum stock ties up and what is on order.

    Months after the reported one are ignored. Demand and open orders are summed up per product before they meet the
    catalogue.
    """
    month = F.lit(dt.date(as_of.year, as_of.month, 1))
    active = products.where(
        (F.col("status") == settings.active_status) & ~F.col("group_id").isin(list(settings.excluded_groups))
    ).join(product_groups.select("group_id", "group_name"), "group_id")
    moved = monthly.where(F.col("month") <= month).groupBy("code").agg(
        F.max(F.when(F.col("month") < month, F.col("month"))).alias("last_month"), F.max(F.col("month") == month).alias("moves")
    )
    ordered = staged_purchases.groupBy("code").agg(F.sum("balance").alias("on_order"))
    idle = active.join(moved, "code", "left").where(~F.coalesce("moves", F.lit(False))).join(ordered, "code", "left")
    return idle.select(
        "code", "description", "group_name", "min_stock", "last_month",
        F.months_between(month, F.col("last_month")).cast("int").alias("idle_months"),
        (F.col("min_stock") * F.col("avg_cost")).cast("decimal(33,8)").alias("tied_value"),
        F.coalesce("on_order", F.lit(0)).cast("bigint").alias("on_order"),
    )


def lead_time_check(weighted: DataFrame, purchase_lines: DataFrame, purchase_headers: DataFrame) -> DataFrame:
    """The catalogue's lead time beside the days that purchase orders allow, and the reorder point each one gives.

    Lines of any status count if their order has a header and their due date can be read. Lines due before their order
    was entered are only counted. The median comes from the number of lines per distinct day count.
    """
    headers = purchase_headers.select("order_id", F.col("issued_at").cast("date").alias("issued"))
    due = parse_due_date(F.col("due_date")).cast("date")
    allowed = purchase_lines.select("order_id", "code", due.alias("due")).where("due is not null").join(headers, "order_id")
    days = F.col("days")
    counted = allowed.groupBy("code", F.datediff("due", "issued").alias("days")).agg(F.count(F.lit(1)).alias("lines"))
    orders = counted.where(days.isNotNull()).groupBy("code").agg(
        F.sum(F.when(days >= 0, F.col("lines")).otherwise(0)).alias("lines"),
        F.sum(F.when(days < 0, F.col("lines")).otherwise(0)).alias("backdated"),
        F.percentile(F.when(days >= 0, days), F.lit(0.5), F.col("lines")).alias("median_days"),
    )
    q = F.col("quantity")
    moments = month_totals(weighted, "code", "lead_time").groupBy("code", "lead_time").agg(
        F.count(q).alias("n"), F.sum(q).alias("total"), F.sum(square(q)).alias("total_sq")
    )

    def level(lead_time):
        return whole_reorder_point(F.col("n"), F.col("total"), F.col("total_sq"), days_of_lead(lead_time))

    return moments.join(orders, "code").select(
        "code", "lines", "backdated", "median_days", "lead_time", level(F.col("lead_time")).alias("reorder_point"),
        level(half_away(F.col("median_days"))).alias("reorder_point_ordered"),
    )


def outlier_effect(histogram: DataFrame, spread: float = 3.0) -> DataFrame:
    """Issues of unusual size per product, and its reorder point and verdict with and without them.

    An issue is unusual if it lies more than ``spread`` times the interquartile range outside the quartiles. Everything is
    worked out from ``demand_histogram``, so the movements are read once.
    """
    q, w = F.col("quantity"), F.col("weight")
    quartiles = line_stats(histogram).select("code", "line_q1", "line_q3")
    margin = (F.col("line_q3") - F.col("line_q1")) * spread
    unusual = (q < F.col("line_q1") - margin) | (q > F.col("line_q3") + margin)
    months = histogram.join(quartiles, "code").groupBy("code", "lead_time", "min_stock", "month").agg(
        F.sum(F.when(unusual, w).otherwise(0)).alias("outliers"),
        F.sum(F.when(unusual, q * w).otherwise(0)).alias("outlier_quantity"),
        F.sum(q * w).cast("bigint").alias("every"),
        F.sum(F.when(~unusual, q * w)).cast("bigint").alias("usual"),
    )
    moments = [
        f(F.col(c)).alias(f"{c}_{name}")
        for c in ("every", "usual") for name, f in (("n", F.count), ("total", F.sum), ("sq", lambda x: F.sum(square(x))))
    ]
    products = months.groupBy("code", "lead_time", "min_stock").agg(
        F.sum("outliers").alias("outliers"), F.sum("outlier_quantity").cast("bigint").alias("outlier_quantity"), *moments
    )
    level, status, level_without, status_without = [
        column for c in ("every", "usual")
        for column in level_and_verdict(*[F.col(f"{c}_{name}") for name in ("n", "total", "sq")])
    ]
    return products.select(
        "code", "outliers", "outlier_quantity", level.alias("reorder_point"), level_without.alias("reorder_point_without"),
        status.alias("status"), status_without.alias("status_without"),
    )
