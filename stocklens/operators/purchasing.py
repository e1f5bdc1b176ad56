"""Open purchase orders: extract, staging, delivery schedule and oversize review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.config import ORDER_OK, REVIEW_ORDER, PurchaseSettings
from stocklens.functions.dates import parse_due_date
from stocklens.functions.numeric import half_even

LINE_VALUE_TYPE = "decimal(21,2)"


def pending_lines(purchase_lines: DataFrame, settings: PurchaseSettings = PurchaseSettings()) -> DataFrame:
    """Pending lines in the planning states."""
    return purchase_lines.where(
        (F.col("status") == settings.open_status) & F.col("mrp_status").isin(list(settings.planning_states))
    )


def open_purchase_lines(purchase_lines: DataFrame, purchase_headers: DataFrame, settings: PurchaseSettings = PurchaseSettings()) -> DataFrame:
    """Pending lines in the planning states whose order has a header, with the header's supplier id."""
    headers = purchase_headers.select("order_id", F.col("supplier_id").alias("header_supplier_id"))
    return pending_lines(purchase_lines, settings).join(headers, "order_id")


def extract_purchases(purchase_lines: DataFrame, purchase_headers: DataFrame, suppliers: DataFrame, settings: PurchaseSettings = PurchaseSettings()) -> DataFrame:
    """The open purchase table, from the raw tables."""
    return value_purchases(open_purchase_lines(purchase_lines, purchase_headers, settings), suppliers, settings)


def value_purchases(lines: DataFrame, suppliers: DataFrame, settings: PurchaseSettings = PurchaseSettings()) -> DataFrame:
    """The open purchase table from open lines with their header's supplier id.

    balance is converted to base units (a box of 100 counts 100); line_value is the
    stored balance times price, never converted. The supplier comes from the suppliers
    table, so an unknown supplier gives a NULL id and name.
    """
    supplier = suppliers.select(
        F.col("supplier_id").alias("header_supplier_id"), "supplier_name", "supplier_id"
    )
    joined = lines.join(supplier, "header_supplier_id", "left")
    factor = F.lit(1)
    for unit, multiple in settings.unit_factors.items():
        factor = F.when(F.col("unit") == unit, F.lit(multiple)).otherwise(factor)
    return joined.select(
        "order_id",
        "code",
        "description",
        "unit",
        (F.col("balance") * factor).cast("double").alias("balance"),
        F.col("price").cast("double").alias("price"),
        (F.col("balance") * F.col("price")).cast("double").alias("line_value"),
        parse_due_date(F.col("due_date")).alias("due_date"),
        "supplier_name",
        "supplier_id",
    )


def unparseable_due_dates(purchase_lines: DataFrame, purchase_headers: DataFrame, settings: PurchaseSettings = PurchaseSettings()) -> DataFrame:
    """Open lines whose due-date text is present but not a real ISO date."""
    lines = open_purchase_lines(purchase_lines, purchase_headers, settings)
    bad = F.col("due_date").isNotNull() & parse_due_date(F.col("due_date")).isNull()
    return lines.where(bad).select("order_id", "code", F.col("due_date").alias("due_text"))


def _two_places_at_15_digits(value):
    # The double read at 15 significant digits, then rounded half away from zero.
    digits = F.format_string("%.14e", value).cast("decimal(38,12)")
    return F.when(value.isNotNull(), F.round(digits, 2)).cast(LINE_VALUE_TYPE)


def stage_purchases(purchases: DataFrame) -> DataFrame:
    """Whole-number balance (ties to even), value to 2 places, due date as a day."""
    return purchases.select(
        "order_id",
        "code",
        "description",
        "unit",
        half_even(F.col("balance")).alias("balance"),
        "price",
        _two_places_at_15_digits(F.col("line_value")).alias("line_value"),
        F.col("due_date").cast("date").alias("due_date"),
        "supplier_name",
        "supplier_id",
    )


def _schedule_columns(staged: DataFrame, *more: str) -> DataFrame:
    return staged.select(
        "due_date", "supplier_name", "order_id", "code", "description",
        F.col("balance").alias("quantity"), "line_value", *more,
    )


def purchase_schedule(staged: DataFrame) -> DataFrame:
    """Delivery schedule by supplier, then due date; NULLs last.

    Order and code break ties, so a supplier with many lines on one date still spreads
    over several range partitions of the sort.
    """
    return _schedule_columns(staged).orderBy(
        F.asc_nulls_last("supplier_name"), F.asc_nulls_last("due_date"), F.asc_nulls_last("order_id"),
        F.asc_nulls_last("code"), F.asc_nulls_last("quantity"), F.asc_nulls_last("line_value"),
    )


def _exceeds(quantity: Column, reorder_point: Column, settings: PurchaseSettings) -> Column:
    """Whether a quantity is above the tolerated multiple of the reorder point; never without one."""
    return reorder_point.isNotNull() & (quantity * settings.tolerance_den > reorder_point * settings.tolerance_num)


def purchase_review(staged: DataFrame, profile: DataFrame, settings: PurchaseSettings = PurchaseSettings(),
                    more: tuple[str, ...] = ()) -> DataFrame:
    """Flags each open line (on its own) whose quantity exceeds 1.2 times the reorder point.

    The test is exact integer arithmetic; a missing reorder point is shown as 0 and
    never flags the line. ``more`` names further columns of ``staged`` to keep.
    """
    points = profile.select("code", F.col("reorder_point").alias("_r"))
    joined = _schedule_columns(staged, *more).join(points, "code", "left")
    r = F.col("_r")
    oversized = _exceeds(F.col("quantity"), r, settings)
    return joined.select(
        "due_date", "supplier_name", "order_id", "code", "description", "quantity", "line_value",
        F.coalesce(r, F.lit(0).cast("bigint")).alias("reorder_point"),
        F.when(oversized, F.lit(REVIEW_ORDER)).otherwise(F.lit(ORDER_OK)).alias("order_check"),
        *more,
    )


def order_review(review: DataFrame) -> DataFrame:
    """The published order of the review: supplier, due date, code, NULLs last."""
    return review.orderBy(
        F.asc_nulls_last("supplier_name"), F.asc_nulls_last("due_date"), F.asc_nulls_last("code"),
        F.asc_nulls_last("order_id"), F.asc_nulls_last("quantity"), F.asc_nulls_last("line_value"),
    )


def purchase_report(review: DataFrame) -> DataFrame:
    """Dashboard columns of the review, without supplier and value."""
    return review.select("due_date", "order_id", "code", "description", "order_check", "quantity", "reorder_point")


def review_by_supplier(review: DataFrame) -> DataFrame:
    """Per supplier id (some have no name, or share one): open lines, lines to review, and their values."""
    flagged = F.col("order_check") == REVIEW_ORDER
    return review.groupBy("supplier_id", "supplier_name").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.count(F.when(flagged, True)).alias("review_lines"),
        F.sum("line_value").cast("decimal(38,2)").alias("open_value"),
        F.coalesce(F.sum(F.when(flagged, F.col("line_value"))), F.lit(0)).cast("decimal(38,2)").alias("review_value"),
    )


def open_orders_by_product(staged: DataFrame, profile: DataFrame, monthly_stats: DataFrame,
                           settings: PurchaseSettings = PurchaseSettings()) -> DataFrame:
    """Per code, all its open lines judged together against the reorder point, and how many months they cover.

    The lines are added up per code and quantity first, which is all the test of single lines needs. So a product
    ordered on very many lines reaches the joins as a few rows. Lines without a code share one row.
    """
    value = F.col("line_value")
    sizes = staged.groupBy("code", F.col("balance").alias("quantity")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(value).alias("line_value"),
        F.min("due_date").alias("first_due"), F.max("due_date").alias("last_due"),
    )
    points = profile.select("code", F.col("reorder_point").alias("r"))
    means = monthly_stats.select("code", F.col("monthly_mean").alias("mean"))
    flagged = F.when(_exceeds(F.col("quantity"), F.col("r"), settings), F.col("lines")).otherwise(0)
    products = sizes.join(points, "code", "left").groupBy("code", "r").agg(
        F.sum("lines").alias("lines"), F.sum(F.col("quantity") * F.col("lines")).alias("quantity"),
        F.sum("line_value").cast("decimal(31,2)").alias("line_value"), F.min("first_due").alias("first_due"),
        F.max("last_due").alias("last_due"), F.sum(flagged).alias("flagged_lines"),
    )
    quantity, mean = F.col("quantity"), F.col("mean")
    return products.join(means, "code", "left").select(
        "code", "lines", "quantity", "line_value", "first_due", "last_due", "flagged_lines",
        F.coalesce("r", F.lit(0)).cast("bigint").alias("reorder_point"),
        F.when(mean > 0, quantity / mean).alias("months_covered"),
        F.when(_exceeds(quantity, F.col("r"), settings), F.lit(REVIEW_ORDER)).otherwise(F.lit(ORDER_OK)).alias("order_check"),
    )
