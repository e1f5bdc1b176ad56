"""Data tests: NULL counts, uniqueness of catalogue keys, and an account of every issue line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.config import MovementSettings
from stocklens.functions.dates import timestamp_literal

CHECKED_COLUMNS = ("code", "description", "moved_at", "quantity")


def null_report(staged: DataFrame, columns=CHECKED_COLUMNS, weight: str | None = "weight") -> DataFrame:
    """One row per checked column with the number of rows where it is NULL (zeros included)."""
    w = F.col(weight) if weight else F.lit(1)
    counts = staged.agg(
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), w).otherwise(0)), F.lit(0)).cast("bigint").alias(c) for c in columns]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)")


def catalog_key_check(products: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Every product code or group id that occurs more than once (NULL keys are not reported)."""

    def repeats(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "key", "occurrences")
        )

    return repeats(products, "products", "code").unionByName(repeats(product_groups, "product_groups", "group_id"))


def issue_line_audit(tables, settings: MovementSettings = MovementSettings()) -> DataFrame:
    """Lines and quantity per code and outcome: kept in the movement table, or the first reason why not.

    Every issue line counts once, whatever it joins to, so the lines add up to the input. The joins keep unmatched
    lines; the lookups carry a marker, because a matched row may hold NULLs itself.
    """
    headers = tables.issue_headers.select("issue_id", "moved_at", F.lit(True).alias("has_header"))
    products = tables.products.select("code", "status", "group_id", F.lit(True).alias("has_product"))
    groups = tables.product_groups.select("group_id", F.lit(True).alias("has_group"))
    lines = (
        tables.issue_lines.select("issue_id", "code", "quantity")
        .join(products.join(groups, "group_id", "left"), "code", "left")
        .join(headers, "issue_id", "left")
    )
    too_old = F.col("moved_at") < timestamp_literal(dt.datetime(settings.min_year, 1, 1))
    reason = (
        F.when(F.col("has_header").isNull(), "no header")
        .when(F.col("moved_at").isNull(), "no date")
        .when(too_old, "too old")
        .when(F.col("has_product").isNull(), "no product")
        .when(~F.col("status").eqNullSafe(settings.active_status), "inactive")
        .when(F.col("group_id").isin(list(settings.excluded_groups)), "excluded group")
        .when(F.col("has_group").isNull(), "no group")
        .otherwise("kept")
    )
    return lines.groupBy("code", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("decimal(28,4)").alias("quantity")
    )
