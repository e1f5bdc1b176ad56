"""Judging the stock recommendations against what happened.

``reorder_point_backtest`` asks how often the demand of one lead time exceeded the recommended level,
``policy_restatements`` which verdicts changed through later postings, and ``demand_forecast`` which moving average
has predicted a product's months best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.config import PolicySettings
from stocklens.functions.dates import month_start
from stocklens.functions.numeric import DEC_STDDEV, DEC_WIDE, sample_stddev, square
from stocklens.operators.demand import with_moving_averages
from stocklens.operators.policy import days_of_lead, minimum_verdict, stock_level, whole_mean, whole_reorder_point


def daily_demand(weighted: DataFrame) -> DataFrame:
    """Total quantity per code and calendar day that had a non-NULL quantity."""
    return (
        weighted.groupBy("code", "lead_time", F.col("moved_at").cast("date").alias("day"))
        .agg(F.sum(F.col("quantity") * F.col("weight")).cast("bigint").alias("quantity"))
        .where(F.col("quantity").isNotNull())
    )


def with_recommended_level(daily: DataFrame, settings: PolicySettings = PolicySettings()) -> DataFrame:
    """Adds to each day the code's whole reorder point, and its first and last day with demand.

    Month totals stand on each month's last day, so windows over one partitioning by code give everything.
    """
    within_month = Window.partitionBy("code", month_start(F.col("day")))
    is_last = F.lead("day").over(within_month.orderBy("day")).isNull()
    whole = Window.partitionBy("code")
    days = daily.repartition("code").withColumn("month_total", F.when(is_last, F.sum("quantity").over(within_month)))
    moments = days.select(
        "code", "day", "quantity", days_of_lead(F.col("lead_time")).alias("lead_time"),
        F.min("day").over(whole).alias("first_day"), F.max("day").over(whole).alias("last_day"),
        F.count("month_total").over(whole).alias("n"), F.sum("month_total").over(whole).alias("total"),
        F.sum(square(F.col("month_total"))).over(whole).alias("total_sq"),
    )
    level = whole_reorder_point(F.col("n"), F.col("total"), F.col("total_sq"), F.col("lead_time"), settings)
    return moments.select("code", "day", "quantity", "lead_time", "first_day", "last_day", level.alias("reorder_point"))


def reorder_point_backtest(daily: DataFrame, settings: PolicySettings = PolicySettings()) -> DataFrame:
    """How often the demand of one lead time would have exceeded the recommended level.

    A window is ``lead_time`` consecutive days within the code's first and last day with demand, one starting on every
    day where it fits. Its total changes only on the days when a day with demand enters or leaves it. The totals are
    therefore swept over those days, each standing for the windows up to the next; idle days are never created, and a
    code's rows are bounded by twice its days with demand.
    """
    lead, day = F.col("lead_time"), F.datediff("day", "first_day")  # days counted from the first
    starts = F.greatest(F.datediff("last_day", "first_day") - lead + 2, F.lit(0))  # windows that fit
    changes = F.array(
        F.struct(F.greatest(day - lead + 1, F.lit(0)).cast("bigint").alias("start"), F.col("quantity").alias("change")),
        F.struct((day + 1).cast("bigint").alias("start"), (-F.col("quantity")).alias("change")),
    )
    in_order = Window.partitionBy("code").orderBy("start")
    # Of several changes on one day only the last spans any windows; the others have length 0.
    until = F.least(F.coalesce(F.lead("start").over(in_order), F.col("starts")), F.col("starts"))
    swept = (
        with_recommended_level(daily, settings)
        .select("code", "lead_time", "reorder_point", F.when(lead > 0, starts).otherwise(0).alias("starts"), F.inline(changes))
        .select(
            "code", "lead_time", "reorder_point",
            F.sum("change").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("demand"),
            F.greatest(until - F.col("start"), F.lit(0)).alias("length"),
        )
    )
    demand, length = F.col("demand"), F.col("length")
    judged = swept.groupBy("code", "lead_time", "reorder_point").agg(
        F.sum("length").alias("windows"),
        F.max(F.when(length > 0, demand)).alias("max_demand"),
        F.sum(F.when(demand > F.col("reorder_point"), length).otherwise(0)).alias("short"),
    )
    short = F.when((F.col("windows") > 0) & F.col("reorder_point").isNotNull(), F.col("short"))
    return judged.select(
        "code", "lead_time", "reorder_point", "windows", "max_demand", short.alias("short_windows"),
        (1 - short / F.col("windows")).alias("coverage"),
    )


def posted_demand(weighted: DataFrame) -> DataFrame:
    """Quantity per code, month of movement and month in which the document was entered."""
    return (
        weighted.groupBy(
            "code", "min_stock", "lead_time", month_start(F.col("moved_at")).alias("month"),
            month_start(F.col("posted_at")).alias("posted"),
        )
        .agg(F.sum(F.col("quantity") * F.col("weight")).cast("bigint").alias("quantity"))
        .where(F.col("quantity").isNotNull())
    )


def level_and_verdict(n: Column, total: Column, total_sq: Column, settings: PolicySettings = PolicySettings()) -> tuple[Column, Column]:
    """Reorder point and minimum-stock verdict from the number, sum and sum of squares of the month totals.

    Reads ``lead_time`` and ``min_stock`` beside them.
    """
    mean, lead = whole_mean(total, n), days_of_lead(F.col("lead_time"))
    safety = sample_stddev(n, total, total_sq).cast(DEC_STDDEV) * F.lit(settings.safety)
    return whole_reorder_point(n, total, total_sq, lead, settings), minimum_verdict(stock_level(mean, lead, safety, settings.status_days), F.col("min_stock"))


def policy_restatements(posted: DataFrame, settings: PolicySettings = PolicySettings()) -> DataFrame:
    """Each month's reorder point and verdict as known at its end, beside today's.

    ``posted`` is ``posted_demand``. A posting changes a month total by its quantity, and so the number, sum and sum of
    squares of all month totals by known amounts. Adding those up in order of posting gives the figures of any past
    month end in one pass over the movements. A code's rows are bounded by pairs of calendar months.
    """
    within_month = Window.partitionBy("code", "month").orderBy(F.asc_nulls_last("posted"))
    total = F.sum("quantity").over(within_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Partitioned by code once: every window below works on that partitioning.
    cells = posted.repartition("code").select(
        "code", "min_stock", "lead_time", "month", "posted", "quantity",
        total.alias("after"),
        F.row_number().over(within_month).alias("position"),
        F.min("posted").over(Window.partitionBy("code", "month")).alias("first_posted"),
        F.lead(F.lit(True), 1, False).over(within_month).alias("followed"),
    )
    before = F.col("after") - F.col("quantity")
    is_first = F.col("position") == 1
    posting = F.struct(
        F.col("posted").alias("at"),
        F.when(is_first, 1).otherwise(0).alias("months"),
        F.col("quantity").alias("change"),
        (square(F.col("after")) - F.when(is_first, F.lit(0)).otherwise(square(before))).cast(DEC_WIDE).alias("change_sq"),
        F.lit(None).cast("bigint").alias("month_total"),
    )
    month_end = F.struct(
        F.col("month").alias("at"), F.lit(0).alias("months"), F.lit(0).cast("bigint").alias("change"),
        F.lit(0).cast(DEC_WIDE).alias("change_sq"), F.col("after").alias("month_total"),
    )
    events = F.when(F.col("followed"), F.array(posting)).otherwise(F.array(posting, month_end))
    timeline = cells.select("code", "min_stock", "lead_time", "month", "first_posted", F.inline(events)).where("at is not null")
    until = Window.partitionBy("code").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("code")
    figures = timeline.select(
        "code", "month", "min_stock", "lead_time", "month_total",
        (F.col("first_posted") <= F.col("month")).alias("known"),
        F.sum("months").over(until).alias("n_then"),
        F.sum("change").over(until).alias("total_then"),
        F.sum("change_sq").over(until).cast(DEC_WIDE).alias("total_sq_then"),
        F.count("month_total").over(whole).alias("n_now"),
        F.sum("month_total").over(whole).alias("total_now"),
        F.sum(square(F.col("month_total"))).over(whole).cast(DEC_WIDE).alias("total_sq_now"),
    ).where(F.col("month_total").isNotNull())
    level_then, status_then = level_and_verdict(F.col("n_then"), F.col("total_then"), F.col("total_sq_then"), settings)
    level_now, status_now = level_and_verdict(F.col("n_now"), F.col("total_now"), F.col("total_sq_now"), settings)
    report = figures.select(
        "code", "month",
        F.when(F.col("known"), level_then).alias("reorder_point_then"),
        F.when(F.col("known"), status_then).alias("status_then"),
        level_now.alias("reorder_point_now"),
        status_now.alias("status_now"),
    )
    return report.withColumn("changed", ~F.col("status_then").eqNullSafe(F.col("status_now")))


FORECASTS = {"ma3": "error_ma3", "ma6": "error_ma6", "expanding_mean": "error_mean"}


def demand_forecast(monthly: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Forecast of each code's next active month by the average that has predicted its past months best.

    Every month's averages are judged on the month that follows it, so no forecast has seen what it is judged on.
    Errors within ``tolerance`` of the least count as equal; the shorter average then wins.
    """
    following = F.lead("quantity").over(Window.partitionBy("code").orderBy("month"))
    judged = with_moving_averages(monthly).withColumn("next_quantity", following)
    scores = judged.groupBy("code").agg(
        F.max("month").alias("last_month"),
        F.count("next_quantity").alias("judged"),
        *[F.avg(F.abs(F.col("next_quantity") - F.col(average))).alias(error) for average, error in FORECASTS.items()],
        F.max_by(F.struct(*FORECASTS), "month").alias("latest"),
    )
    limit = F.least(*FORECASTS.values()) * (1 + tolerance)
    method = (
        F.when((F.col("judged") == 0) | (F.col("error_ma3") <= limit), "ma3")
        .when(F.col("error_ma6") <= limit, "ma6")
        .otherwise("mean")
    )
    latest = F.col("latest")
    forecast = F.when(method == "ma3", latest["ma3"]).when(method == "ma6", latest["ma6"]).otherwise(latest["expanding_mean"])
    return scores.select("code", "last_month", "judged", *FORECASTS.values(), method.alias("method"), forecast.alias("forecast"))
