"""The stock movement fact table and the views derived from it.

A qualifying issue line is repeated once per attended requisition line that shares
its document number. Downstream aggregates do not need the copies: the repeat count
travels as a ``weight`` column, and only the published fact table expands it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.config import MovementSettings
from stocklens.functions.dates import month_start, timestamp_literal
from stocklens.functions.numeric import truncate

MOVEMENT_COLUMNS = ("code", "description", "moved_at", "quantity", "group_name", "min_stock", "lead_time")


def active_catalog(products: DataFrame, product_groups: DataFrame, settings: MovementSettings = MovementSettings()) -> DataFrame:
    """Active products outside the excluded groups, with their group name.

    Products whose group is NULL or unknown drop out. min_stock is truncated toward zero.
    """
    active = products.where(
        (F.col("status") == settings.active_status) & ~F.col("group_id").isin(list(settings.excluded_groups))
    )
    return active.join(product_groups.select("group_id", "group_name"), "group_id").select(
        "code",
        "description",
        "group_name",
        truncate(F.col("min_stock")).alias("min_stock"),
        F.col("lead_time").cast("bigint").alias("lead_time"),
    )


def attended_requisition_counts(requisitions: DataFrame, requisition_lines: DataFrame, attended_status: int = 2) -> DataFrame:
    """Number of attended lines per requisition that has a header.

    Counting before the join keeps a requisition of hundreds of lines to one row, so
    the issue side never meets a many-to-many join.
    """
    counts = (
        requisition_lines.where(F.col("status") == attended_status)
        .groupBy("requisition_id")
        .agg(F.count(F.lit(1)).alias("attended_lines"))
    )
    return counts.join(requisitions.select("requisition_id"), "requisition_id", "left_semi")


def weighted_movements(tables, settings: MovementSettings = MovementSettings()) -> DataFrame:
    """One row per qualifying issue line, with ``weight`` = the number of copies it stands for.

    Columns: the movement columns plus ``issue_id``, ``posted_at`` and ``weight``. Without fan-out every
    weight is 1. Products and groups are joined one at a time, so Spark can broadcast
    each on its measured size; the header and requisition joins on the document number
    share one partitioning. When the tables are stored bucketed by document number,
    the document joins come first and need no shuffle at all.
    """
    headers = tables.issue_headers.where(
        F.col("moved_at") >= timestamp_literal(dt.datetime(settings.min_year, 1, 1))
    ).select("issue_id", "moved_at", "posted_at")
    products = tables.products.where(
        (F.col("status") == settings.active_status) & ~F.col("group_id").isin(list(settings.excluded_groups))
    ).select("code", "description", "group_id", "min_stock", "lead_time")
    groups = tables.product_groups.select("group_id", "group_name")
    lines = tables.issue_lines.select("issue_id", "code", "quantity")
    if not getattr(tables, "bucketed_documents", False):
        # Drop other products' lines first, through lookups Spark broadcasts when small.
        lines = lines.join(products, "code").join(groups, "group_id")
    issues = lines.join(headers, "issue_id")
    if settings.fan_out:
        counts = attended_requisition_counts(tables.requisitions, tables.requisition_lines, settings.attended_status)
        issues = issues.join(counts.withColumnRenamed("requisition_id", "issue_id"), "issue_id", "left")
        weight = F.coalesce(F.col("attended_lines"), F.lit(1)).cast("bigint")
    else:
        weight = F.lit(1).cast("bigint")
    if getattr(tables, "bucketed_documents", False):
        # Co-located document joins first; a lookup join by code would re-partition the lines.
        issues = issues.join(products, "code").join(groups, "group_id")
    return issues.select(
        "code",
        "description",
        "moved_at",
        truncate(F.col("quantity")).alias("quantity"),
        "group_name",
        truncate(F.col("min_stock")).alias("min_stock"),
        F.col("lead_time").cast("bigint").alias("lead_time"),
        "issue_id",
        "posted_at",
        weight.alias("weight"),
    )


def one_line_per_product(tables, settings: MovementSettings = MovementSettings()):
    """``tables`` with a single dated issue line for each code that has any.

    What does not depend on how much or how often a product moved can be worked out from these. Only the two numbers of
    each line meet the headers, not the product's texts, so that the largest join moves narrow rows.
    """
    headers = tables.issue_headers.where(F.col("moved_at") >= timestamp_literal(dt.datetime(settings.min_year, 1, 1)))
    documents = headers.select("issue_id").hint("shuffle_hash")  # far fewer than the lines, which then need no sort
    dated = tables.issue_lines.select("issue_id", "code").join(documents, "issue_id", "left_semi")
    lines = dated.groupBy("code").agg(F.min("issue_id").alias("issue_id"))
    return tables.with_table("issue_lines", lines.select("issue_id", "code", F.lit(None).cast("decimal(18,4)").alias("quantity")))


def demand_histogram(weighted: DataFrame) -> DataFrame:
    """Copies per product, month and quantity: the compact form of the movements.

    Every demand statistic (sums, moments, exact quantiles, counts per group) can be
    computed from it, so the large fact side is read and shuffled once; its size is
    bounded by products x months x distinct quantities, not by the number of lines.
    Columns: the product attributes, ``month``, ``quantity`` and ``weight``.
    """
    return weighted.groupBy(
        "code", "description", "group_name", "min_stock", "lead_time",
        month_start(F.col("moved_at")).alias("month"), "quantity",
    ).agg(F.sum("weight").cast("bigint").alias("weight"))


def expand(weighted: DataFrame) -> DataFrame:
    """The movement fact table: each weighted row repeated ``weight`` times (no shuffle)."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("weight").cast("int")))
    return weighted.select(*MOVEMENT_COLUMNS, copies.alias("_copy")).drop("_copy")


def extract_movements(tables, settings: MovementSettings = MovementSettings()) -> DataFrame:
    """Dated issue lines of active products, repeated per attended requisition line."""
    return expand(weighted_movements(tables, settings))


def stage_movements(movements: DataFrame) -> DataFrame:
    """Typed view: movement date as a calendar day and quantity as a double.

    Extra columns such as ``weight`` pass through unchanged.
    """
    extra = [c for c in movements.columns if c not in MOVEMENT_COLUMNS]
    return movements.select(
        "code",
        "description",
        F.col("moved_at").cast("date").alias("moved_at"),
        F.col("quantity").cast("double").alias("quantity"),
        "group_name",
        F.col("min_stock").cast("int").alias("min_stock"),
        "lead_time",
        *extra,
    )


def least_description(weighted: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the least non-NULL description, comparing bytes (NULL when all are NULL).

    Rows are first combined per description with a hash aggregate that counts them,
    then a window over those few rows picks the least; a plain ``min`` on text would
    sort every input row instead. The count is always positive. Testing it keeps it in
    the plan, so that the branch reads the same shared histogram as a report's others.
    """
    combined = weighted.groupBy(*keys, "description").agg(F.sum("weight").alias("_rows")).where(F.col("_rows") > 0)
    first = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("description"))
    return combined.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).select(*keys, "description")


def product_attributes(weighted: DataFrame) -> DataFrame:
    """One row per code, group, minimum stock and lead time of the movements.

    description is the least non-NULL one, comparing bytes. Lead time is as stored.
    """
    return least_description(weighted, ["code", "group_name", "min_stock", "lead_time"])


def product_dimension(weighted: DataFrame) -> DataFrame:
    """Product dimension of the moved products; a lead time of 0 reads as 1 day."""
    attrs = product_attributes(weighted)
    return attrs.select(
        "code",
        "description",
        "min_stock",
        F.when(F.col("lead_time") == 0, F.lit(1).cast("bigint")).otherwise(F.col("lead_time")).alias("lead_time"),
        "group_name",
    )


def demand_inflation(weighted: DataFrame) -> DataFrame:
    """Per code, rows and quantity with and without the requisition repeats.

    A weighted row is one input line (base side) standing for ``weight`` copies
    (repeated side), so a single aggregate yields both.
    """
    q = F.col("quantity")
    stats = weighted.groupBy("code").agg(
        F.count(F.lit(1)).alias("base_rows"),
        F.sum("weight").alias("rows"),
        F.sum(q).alias("base_quantity"),
        F.sum(q * F.col("weight")).alias("quantity"),
    )
    return stats.select(
        "code",
        F.col("base_rows").cast("bigint"),
        F.col("rows").cast("bigint"),
        F.col("base_quantity").cast("bigint"),
        F.col("quantity").cast("bigint"),
        (F.col("rows").cast("double") / F.col("base_rows").cast("double")).alias("inflation"),
    )


def late_postings(weighted: DataFrame) -> DataFrame:
    """Per month of movement: demand posted after the month had closed.

    A line is late when its document was entered on or after the first day of the
    following month, so it changed that month's totals after month-end reports ran.
    """
    month = month_start(F.col("moved_at"))
    late = F.col("posted_at") >= F.add_months(month, 1).cast("timestamp_ntz")
    w, q = F.col("weight"), F.col("quantity")
    return weighted.groupBy(month.alias("month")).agg(
        F.sum(w).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(late, w)), F.lit(0)).cast("bigint").alias("late_lines"),
        F.sum(q * w).cast("bigint").alias("quantity"),
        F.sum(F.when(late, q * w)).cast("bigint").alias("late_quantity"),
        F.max(F.when(late, F.datediff(F.col("posted_at").cast("date"), F.col("moved_at").cast("date")))).alias("max_delay_days"),
    )
