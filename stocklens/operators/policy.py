"""Stock policy: recommended stock level and minimum-stock verdict per product and month.

All the group reports are one function with different arguments. Means and
deviations use every month of a product, before and after the reported one; the
reported month is selected only after the moving-average window has run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.config import MIN_STOCK_SUFFICIENT, MIN_STOCK_TOO_LOW, PolicySettings
from stocklens.functions.dates import previous_month
from stocklens.functions.numeric import DEC_STDDEV, half_away, half_even, ratio, sample_stddev, square
from stocklens.operators.demand import month_totals

POLICY_COLUMNS = (
    "code", "description", "group_name", "min_stock", "lead_time", "reorder_point",
    "monthly_mean", "ma3", "ma6",
)


def days_of_lead(lead_time: Column) -> Column:
    """The lead time the stock reports calculate with: 0 reads as 1 day."""
    return F.when(lead_time == 0, F.lit(1).cast("bigint")).otherwise(lead_time)


def whole_mean(total: Column, months: Column) -> Column:
    """Mean month total as a whole number, ties away from zero."""
    return F.round(ratio(total, months), 0).cast("bigint")


def stock_level(mean: Column, lead_days: Column, deviation: Column, days: int = 22) -> Column:
    """Whole daily demand over the lead time plus the deviation, before rounding.

    The mean is divided by the ``days`` of a month with truncation; NULL when any part is.
    """
    return F.call_function("div", mean, F.lit(days)) * lead_days + deviation


def whole_reorder_point(n: Column, total: Column, total_sq: Column, lead_days: Column, settings: PolicySettings = PolicySettings()) -> Column:
    """The stock reports' reorder point from the number, sum and sum of squares of the month totals."""
    safety = sample_stddev(n, total, total_sq).cast(DEC_STDDEV) * F.lit(settings.safety)
    return half_away(stock_level(whole_mean(total, n), lead_days, safety, settings.working_days))


def minimum_verdict(level: Column, min_stock: Column) -> Column:
    """Whether the configured minimum is below the recommended level; sufficient when either is unknown."""
    return F.when(level > min_stock, F.lit(MIN_STOCK_TOO_LOW)).otherwise(F.lit(MIN_STOCK_SUFFICIENT))


def monthly_with_attributes(weighted: DataFrame) -> DataFrame:
    """Month totals per code with the product's attributes, in one aggregate.

    The attributes ride along as grouping keys (they depend on the code alone), so no
    join back to a dimension is needed and the aggregate combines map-side.
    """
    return month_totals(weighted, "code", "description", "group_name", "min_stock", "lead_time")


def monthly_from_tables(monthly: DataFrame, dimension: DataFrame) -> DataFrame:
    """The same rows from a stored monthly demand table and product dimension."""
    return monthly.join(dimension, "code")


def monthly_levels(monthly: DataFrame) -> DataFrame:
    """Adds the moving averages and the moments of all the code's month totals in one window pass."""
    q = F.col("quantity")
    whole = Window.partitionBy("code")
    ordered = Window.partitionBy("code").orderBy("month")
    return monthly.select(
        "code", "month", "quantity", "description", "group_name", "min_stock", "lead_time",
        F.avg(q).over(ordered.rowsBetween(-2, 0)).alias("ma3"),
        F.avg(q).over(ordered.rowsBetween(-5, 0)).alias("ma6"),
        F.count(q).over(whole).alias("_n"),
        F.sum(q).over(whole).alias("_total"),
        F.sum(square(q)).over(whole).alias("_total_sq"),
    )


def policy_levels(monthly: DataFrame, settings: PolicySettings = PolicySettings()) -> DataFrame:
    """Stock policy of every code for every month in which it moved.

    ``monthly`` holds month totals with product attributes (``monthly_with_attributes``).
    Columns: code, month, the policy columns, monthly_stddev and stock_status.
    """
    levels = monthly_levels(monthly)
    n, total = F.col("_n"), F.col("_total")
    s = sample_stddev(n, total, F.col("_total_sq")).cast(DEC_STDDEV)
    staged = levels.select(
        "code", "month", "description", "group_name", "min_stock", days_of_lead(F.col("lead_time")).alias("lead_time"),
        "ma3", "ma6", whole_mean(total, n).alias("monthly_mean"), s.alias("monthly_stddev"),
    )
    safety = F.col("monthly_stddev") * F.lit(settings.safety)
    mean, lead = F.col("monthly_mean"), F.col("lead_time")
    shown = stock_level(mean, lead, safety, settings.working_days)
    status = minimum_verdict(stock_level(mean, lead, safety, settings.status_days), F.col("min_stock"))
    return staged.select(
        "code", "month", "description", "group_name", "min_stock", "lead_time",
        half_away(shown).alias("reorder_point"),
        "monthly_mean",
        half_even(F.col("ma3")).alias("ma3"),
        half_even(F.col("ma6")).alias("ma6"),
        "monthly_stddev",
        status.alias("stock_status"),
    )


def stock_policy(
    monthly: DataFrame,
    as_of: dt.date | None = None,
    *,
    previous: bool = False,
    wrap_year: bool = False,
    include: tuple[str, ...] | None = None,
    exclude: tuple[str, ...] | None = None,
    with_stddev: bool = False,
    settings: PolicySettings = PolicySettings(),
) -> DataFrame:
    """Policy rows of the codes that moved in the reported month.

    ``monthly`` holds month totals with product attributes (``monthly_with_attributes``).
    The reported month is ``as_of``'s, or with ``previous`` the one before it: within the
    same year unless ``wrap_year``, so January then reports nothing. Without ``as_of``
    the report is as of the latest month with demand. ``include`` keeps only those
    group names and ``exclude`` drops them (NULL groups stay), compared exactly.
    """
    groups = F.lit(True)
    if include is not None:
        groups = groups & F.col("group_name").isin(list(include))
    if exclude is not None:
        groups = groups & (F.col("group_name").isNull() | ~F.col("group_name").isin(list(exclude)))
    columns = [*POLICY_COLUMNS, *(["monthly_stddev"] if with_stddev else []), "stock_status"]
    if as_of is not None:
        month = previous_month(as_of, wrap_year) if previous else dt.date(as_of.year, as_of.month, 1)
        in_month = F.col("month") == F.lit(month) if month is not None else F.lit(False)
        # The group depends on the code alone, so it can be filtered before the window.
        return policy_levels(monthly.where(groups), settings).where(in_month).select(*columns)
    reported = latest_reported_month(monthly, previous, wrap_year)
    levels = policy_levels(monthly, settings)
    chosen = levels.join(F.broadcast(reported), levels["month"] == reported["_reported"])
    return chosen.where(groups).select(*columns)


def latest_reported_month(monthly: DataFrame, previous: bool = False, wrap_year: bool = False) -> DataFrame:
    """One row: the latest month with demand, or the month before it.

    It is an aggregate of the same monthly rows the report reads, so Spark reuses their
    exchange; being a single row, it is broadcast. ``previous`` without ``wrap_year``
    gives no row in January.
    """
    latest = monthly.agg(F.max("month").alias("_latest"))
    if not previous:
        return latest.select(F.col("_latest").alias("_reported"))
    if not wrap_year:
        latest = latest.where(F.month("_latest") > 1)
    return latest.select(F.add_months("_latest", -1).alias("_reported"))


def policy_history(monthly: DataFrame, settings: PolicySettings = PolicySettings()) -> DataFrame:
    """The flagship policy row of every code for every month it moved, as if run then."""
    return policy_levels(monthly, settings).select(
        "code", "month", *POLICY_COLUMNS[1:], "stock_status"
    )


def reorder_points_compare(profile: DataFrame, stats: DataFrame, attributes: DataFrame, working_days: int = 22) -> DataFrame:
    """Whole-number (stock report) and fractional (demand profile) reorder points side by side."""
    moments = stats.select(
        "code",
        whole_mean(F.col("monthly_sum"), F.col("monthly_count")).alias("__mean"),
        F.col("monthly_stddev").cast(DEC_STDDEV).alias("__s"),
    )
    joined = profile.select("code", F.col("reorder_point").alias("fractional")).join(moments, "code").join(
        attributes.select("code", "lead_time"), "code"
    )
    whole = half_away(stock_level(F.col("__mean"), days_of_lead(F.col("lead_time")), F.col("__s"), working_days))
    frac = F.col("fractional")
    return joined.select(
        "code",
        "lead_time",
        whole.alias("whole"),
        frac,
        F.when(whole.isNotNull() & frac.isNotNull(), whole != frac).alias("differs"),
    )


def status_by_group(report: DataFrame) -> DataFrame:
    """Per group of a policy report: products reported and those whose minimum is too low."""
    low = F.col("stock_status") == MIN_STOCK_TOO_LOW
    return report.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(low, True)).alias("minimum_too_low"),
    )
