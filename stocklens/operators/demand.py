"""Demand series and distribution statistics per product.

Line statistics treat every movement row as one observation; monthly statistics
treat every month total as one. Idle months do not exist: they are never filled
with zero, and moving-average frames count existing months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.dates import month_of
from stocklens.functions.numeric import (
    DEC_MEAN,
    DEC_MEDIAN,
    DEC_STDDEV,
    distribution_aggs,
    distribution_columns,
    half_away,
    half_even,
    sample_stddev,
    square,
)


def _by_month():
    return Window.partitionBy("code").orderBy("month")


def month_totals(weighted: DataFrame, *keys: str) -> DataFrame:
    """Total quantity per ``keys`` and calendar month, for months with a non-NULL quantity.

    NULL quantities are dropped by the aggregate itself and empty months after it, so
    the input plan is the same for every report built on the demand histogram and
    Spark reuses its exchange instead of recomputing it.
    """
    q = F.col("quantity")
    return (
        weighted.groupBy(*keys, month_of(weighted).alias("month"))
        .agg(F.sum(q * F.col("weight")).cast("bigint").alias("quantity"))
        .where(F.col("quantity").isNotNull())
    )


def monthly_demand(weighted: DataFrame) -> DataFrame:
    """Total quantity per code and calendar month that had a non-NULL quantity.

    Partial aggregation runs before the shuffle, so a product holding a large share
    of all lines reaches the exchange as a few rows per month.
    """
    return month_totals(weighted, "code")


def line_stats(weighted: DataFrame) -> DataFrame:
    """Distribution of single movement quantities per code (each copy counts).

    NULL quantities are ignored by every aggregate; codes without any value drop out. Lines are counted per distinct
    quantity first: that combines before the shuffle, and the exact quantiles, which sort what they are given once there
    are many products, then see distinct quantities instead of every line.
    """
    counted = weighted.groupBy("code", "quantity").agg(F.sum("weight").alias("weight"))
    aggs = counted.groupBy("code").agg(*distribution_aggs("quantity", "weight", "d"))
    return aggs.where(F.col("d_n").isNotNull()).select("code", *distribution_columns("d", "line"))


def monthly_stats(monthly: DataFrame) -> DataFrame:
    """Distribution of month totals per code."""
    aggs = monthly.groupBy("code").agg(*distribution_aggs("quantity", None, "d"))
    return aggs.select("code", *distribution_columns("d", "monthly"))


def stage_stats(stats: DataFrame, prefix: str) -> DataFrame:
    """Decimal view of a statistics table: mean and quartiles to 10 places,
    deviation to 4 and median to 2, each rounded half away from zero."""

    def c(name: str):
        return F.col(f"{prefix}_{name}")

    return stats.select(
        "code",
        c("sum").cast("bigint").alias(f"{prefix}_sum"),
        c("max").cast("bigint").alias(f"{prefix}_max"),
        c("min").cast("bigint").alias(f"{prefix}_min"),
        c("mean").cast(DEC_MEAN).alias(f"{prefix}_mean"),
        c("stddev").cast(DEC_STDDEV).alias(f"{prefix}_stddev"),
        c("median").cast(DEC_MEDIAN).alias(f"{prefix}_median"),
        c("count").cast("bigint").alias(f"{prefix}_count"),
        c("q1").cast(DEC_MEAN).alias(f"{prefix}_q1"),
        c("q3").cast(DEC_MEAN).alias(f"{prefix}_q3"),
    )


def combined_stats(staged_line: DataFrame, staged_monthly: DataFrame) -> DataFrame:
    """Both sets of staged statistics side by side, one row per code in both."""
    return staged_line.join(staged_monthly, "code")


def with_moving_averages(monthly: DataFrame) -> DataFrame:
    """Adds ma3, ma6, expanding_mean and running_total over each code's existing months.

    All four frames share one ordering, so Spark evaluates them in one window pass.
    """
    q = F.col("quantity")
    by_month = _by_month()
    return monthly.select(
        "code",
        "month",
        "quantity",
        F.avg(q).over(by_month.rowsBetween(-2, 0)).alias("ma3"),
        F.avg(q).over(by_month.rowsBetween(-5, 0)).alias("ma6"),
        F.avg(q).over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("expanding_mean"),
        F.sum(q).over(by_month.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_total"),
    )


def latest_active_month(monthly: DataFrame) -> DataFrame:
    """Each code's most recent month with movement and its total, however old."""
    return monthly.groupBy("code").agg(
        F.max("month").alias("month"),
        F.max_by("quantity", "month").alias("quantity"),
    )


def demand_profile(weighted: DataFrame, working_days: int = 22) -> DataFrame:
    """Moving averages, mean, spread and a fractional reorder point at each code's last month.

    reorder_point = bround(mean / working_days * lead_time + stddev) in floating point,
    with the stored lead time (0 kept) and the deviation already rounded to 4 places.
    One aggregate to months, then one window pass per code computes both the moving
    averages and the whole-history statistics.
    """
    q = F.col("quantity")
    monthly = month_totals(weighted, "code", "lead_time")
    whole = Window.partitionBy("code")
    ordered = _by_month()
    quartiles = F.percentile(q, F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75)]))
    framed = monthly.select(
        "code", "month", "lead_time",
        F.avg(q).over(ordered.rowsBetween(-2, 0)).alias("ma3"),
        F.avg(q).over(ordered.rowsBetween(-5, 0)).alias("ma6"),
        F.max("month").over(whole).alias("_latest"),
        F.count(q).over(whole).alias("_n"),
        F.sum(q).over(whole).alias("_total"),
        F.sum(square(q)).over(whole).alias("_total_sq"),
        quartiles.over(whole).alias("_quartiles"),
    ).where(F.col("month") == F.col("_latest"))
    n, total = F.col("_n"), F.col("_total")
    mean = total.cast("double") / n.cast("double")
    s = sample_stddev(n, total, F.col("_total_sq")).cast(DEC_STDDEV)
    level = mean / F.lit(float(working_days)) * F.col("lead_time").cast("double") + s.cast("double")
    quart = F.col("_quartiles")
    return framed.select(
        "code",
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        half_even(level).alias("reorder_point"),
        half_even(mean).alias("monthly_mean"),
        half_even(F.col("ma3")).alias("ma3"),
        half_even(F.col("ma6")).alias("ma6"),
        half_away(s).alias("monthly_stddev"),
        half_away(quart[1].cast(DEC_MEDIAN)).alias("monthly_median"),
        quart[0].cast(DEC_MEAN).alias("monthly_q1"),
        quart[2].cast(DEC_MEAN).alias("monthly_q3"),
    )


def approx_line_stats(weighted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Line statistics with approximate quartiles (rank error about 1/accuracy of n).

    Sums, extremes, mean, deviation and count stay exact. The quantile sketch needs
    one input row per observation, so the repeated copies are expanded first (a narrow
    step); the sketches then merge map-side before the shuffle, in one aggregate.
    """
    copies = F.explode(F.array_repeat(F.lit(True), F.col("weight").cast("int")))
    expanded = weighted.where(F.col("quantity").isNotNull()).select("code", "quantity", copies.alias("_copy"))
    quantiles = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75)])
    aggs = distribution_aggs("quantity", None, "d")[:5]
    summary = expanded.groupBy("code").agg(*aggs, F.percentile_approx("quantity", quantiles, accuracy).alias("a"))
    exact = {c: col for c, col in zip(
        ("sum", "min", "max", "mean", "stddev"),
        distribution_columns("d", "line")[:5],
    )}
    n = F.col("d_n")
    return summary.select(
        "code", exact["sum"], exact["min"], exact["max"], exact["mean"], exact["stddev"],
        F.col("a")[1].cast("bigint").alias("line_median"),
        n.cast("bigint").alias("line_count"),
        F.col("a")[0].cast("bigint").alias("line_q1"),
        F.col("a")[2].cast("bigint").alias("line_q3"),
    )
