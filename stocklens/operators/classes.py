"""ABC and XYZ classes of the moved products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.running import running_total

VALUE_TYPE = "decimal(35,4)"
TOTAL_TYPE = "decimal(38,4)"


def abc_xyz_classes(monthly_stats: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95,
                    x_limit: float = 0.5, y_limit: float = 1.0) -> DataFrame:
    """Class of each moved product by its share of consumption value (ABC) and by steadiness of demand (XYZ).

    A product is in class A while products of strictly larger value make up less than ``a_percent`` of all positive
    values, in B below ``b_percent``, else in C. Products of equal value share a class, so the running total is formed
    over distinct values. All comparisons with the limits are exact.
    """
    value = (F.col("monthly_sum").cast("decimal(20,0)") * F.col("avg_cost")).cast(VALUE_TYPE)
    valued = monthly_stats.join(products.select("code", "avg_cost"), "code", "left").select(
        "code", value.alias("value"), "monthly_mean", "monthly_stddev"
    )
    steps = valued.where(F.col("value") > 0).groupBy("value").agg(F.sum("value").cast(TOTAL_TYPE).alias("step"))
    running = running_total(steps, [F.desc("value")], "step", "up_to")
    total = F.lit(running.agg(F.max("up_to")).first()[0]).cast(TOTAL_TYPE)
    larger = (F.col("up_to") - F.col("step")) * 100
    variation = F.when(F.col("monthly_mean") > 0, F.col("monthly_stddev") / F.col("monthly_mean"))
    steadiness = F.round(variation, 4)
    return valued.join(running, "value", "left").select(
        "code", "value",
        (F.col("up_to").cast("double") / total.cast("double")).alias("cumulative_share"),
        F.when(larger < total * a_percent, "A").when(larger < total * b_percent, "B").otherwise("C").alias("abc_class"),
        variation.alias("variation"),
        F.when(steadiness <= x_limit, "X").when(steadiness <= y_limit, "Y").otherwise("Z").alias("xyz_class"),
    )
