"""How movement lines spread over groups and products (counts of lines, not quantities)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.numeric import ratio, rounded_ratio
from stocklens.operators.movements import least_description


def group_frequency(weighted: DataFrame) -> DataFrame:
    """Movement lines per group, share of all lines and Pareto cumulative share.

    Groups with equal counts share one cumulative value (a RANGE frame over the
    count). The windows run over one row per group, after aggregation.
    """
    counts = weighted.groupBy("group_name").agg(F.sum("weight").cast("bigint").alias("line_count"))
    everything = Window.partitionBy()
    pareto = Window.orderBy(F.desc("line_count")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    framed = counts.select(
        "group_name",
        "line_count",
        F.sum("line_count").over(everything).cast("bigint").alias("total"),
        F.sum("line_count").over(pareto).cast("bigint").alias("_cumulative"),
    )
    return framed.select(
        "group_name",
        "line_count",
        "total",
        F.round(ratio(F.col("line_count"), F.col("total")), 2).cast("decimal(5,2)").alias("share"),
        F.round(ratio(F.col("_cumulative"), F.col("total")), 2).cast("decimal(5,2)").alias("cumulative_share"),
    )


def product_descriptions(weighted: DataFrame) -> DataFrame:
    """The least non-NULL description of each code, comparing bytes."""
    return least_description(weighted, ["code"])


def product_frequency(weighted: DataFrame) -> DataFrame:
    """Each product's share of its group's movement lines (NULL is a group of its own).

    Group totals come from a second, tiny aggregate joined back on the group, so no
    single task has to hold a whole group's products.
    """
    items = weighted.groupBy("group_name", "code").agg(F.sum("weight").cast("bigint").alias("item_count"))
    groups = items.groupBy("group_name").agg(F.sum("item_count").cast("bigint").alias("group_count"))
    descriptions = product_descriptions(weighted)
    joined = items.join(groups, items.group_name.eqNullSafe(groups.group_name)).drop(groups.group_name)
    joined = joined.join(descriptions, "code", "left")
    return joined.select(
        "group_name",
        "code",
        "description",
        "group_count",
        "item_count",
        rounded_ratio(F.col("item_count"), F.col("group_count"), 6, "decimal(10,6)").alias("share"),
    )
