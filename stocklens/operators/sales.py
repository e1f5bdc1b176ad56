"""Sales facts, invoice totals, monthly net sales and the variability report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.config import SalesScope
from stocklens.functions.dates import timestamp_literal
from stocklens.functions.numeric import distribution_aggs, sample_stddev, sample_variance, scaled_amount, truncate
from stocklens.functions.text import decimal_comma, plain_integer

VARIABILITY_COLUMNS = (
    "code", "product_ref", "qty_min", "qty_max", "qty_sum", "qty_mean", "qty_variance", "qty_stddev", "qty_range",
)


def sales_lines(invoices: DataFrame, invoice_lines: DataFrame, products: DataFrame, brands: DataFrame) -> DataFrame:
    """Invoice lines with invoice date, product attributes and brand; unmatched lines drop."""
    product = products.select("code", "description", "product_ref", "group_id", "brand_id")
    return (
        invoice_lines.join(invoices.select("invoice_id", "issued_at"), "invoice_id")
        .join(product, "code")
        .join(brands.select("brand_id", "brand_name"), "brand_id")
        .select(
            "invoice_id", "issued_at", "code", "quantity", "price", "discount_pct",
            "description", "product_ref", "group_id", "brand_name",
        )
    )


def invoice_totals(lines: DataFrame, scope: SalesScope = SalesScope()) -> DataFrame:
    """Quantity and gross value per invoice, date, product and discount rate."""
    recent = lines.where(F.col("issued_at") >= timestamp_literal(scope.history_start))
    totals = recent.groupBy(
        "issued_at", "invoice_id", "code", "discount_pct", "product_ref", "group_id", "brand_name"
    ).agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("price")).alias("gross"),
    )
    return totals.select(
        "issued_at", "invoice_id", "code", "discount_pct",
        F.col("quantity").cast("decimal(28,4)"), F.col("gross").cast("decimal(38,8)"),
        "product_ref", "group_id", "brand_name",
        F.month("issued_at").alias("month"), F.year("issued_at").alias("year"),
    )


def in_scope(df: DataFrame, scope: SalesScope) -> DataFrame:
    return df.where(
        F.col("issued_at").between(timestamp_literal(scope.start), timestamp_literal(scope.end))
        & (F.col("brand_name") == scope.brand)
        & (F.col("group_id") == scope.group_id)
    )


def monthly_net_sales(totals: DataFrame, scope: SalesScope = SalesScope()) -> DataFrame:
    """Quantity and net revenue per brand, month number, code and reference.

    net = sum(gross) - sum(gross * discount / 100), computed exactly and rounded once;
    a term with a NULL discount is skipped, and if all are NULL the result is NULL.
    Years with the same month number merge.
    """
    scoped = in_scope(totals, scope)
    gross = F.col("gross").cast("decimal(24,8)")
    discount = gross * F.col("discount_pct") * F.lit(0.01).cast("decimal(3,2)")
    sums = scoped.groupBy("brand_name", "month", "code", "product_ref").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(gross).alias("_gross"),
        F.sum(discount).alias("_discount"),
    )
    net = F.col("_gross").cast("decimal(30,12)") - F.col("_discount").cast("decimal(30,12)")
    return sums.select(
        "brand_name", "month", "code", "product_ref",
        F.col("quantity").cast("decimal(38,4)"),
        F.round(net, 2).cast("decimal(38,2)").alias("net_revenue"),
    )


def order_net_sales(net_sales: DataFrame) -> DataFrame:
    return net_sales.orderBy(F.asc_nulls_last("product_ref"), F.desc_nulls_last("code"), F.asc_nulls_last("month"))


def _spread(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """min, max, sum, mean, sample variance and deviation, range of month quantities."""
    aggs = monthly.groupBy(*keys).agg(*distribution_aggs("quantity", None, "d")[:5])
    n, total, sq = F.col("d_n"), F.col("d_sum"), F.col("d_sumsq")
    return aggs.select(
        *keys,
        F.col("d_min").cast("bigint").alias("qty_min"),
        F.col("d_max").cast("bigint").alias("qty_max"),
        total.cast("bigint").alias("qty_sum"),
        (total.cast("double") / n.cast("double")).alias("qty_mean"),
        sample_variance(n, total, sq).alias("qty_variance"),
        sample_stddev(n, total, sq).alias("qty_stddev"),
        (F.col("d_max") - F.col("d_min")).cast("bigint").alias("qty_range"),
    )


def sales_variability(lines: DataFrame, scope: SalesScope = SalesScope()) -> DataFrame:
    """Spread of monthly sold quantity per product for one brand, group and date range.

    A month quantity is the sum of the month's quantities truncated toward zero;
    month numbers of different years merge.
    """
    scoped = in_scope(lines, scope).where(F.col("quantity").isNotNull())
    monthly = scoped.groupBy("code", "product_ref", F.month("issued_at").alias("month")).agg(
        truncate(F.sum("quantity")).alias("quantity")
    )
    return _spread(monthly, ["code", "product_ref"]).select(*VARIABILITY_COLUMNS)


def sales_variability_all_scopes(lines: DataFrame) -> DataFrame:
    """The monthly spread for every product and calendar year, all brands and groups."""
    dated = lines.where(F.col("issued_at").isNotNull() & F.col("quantity").isNotNull())
    monthly = dated.groupBy(
        "code", F.year("issued_at").alias("year"), F.month("issued_at").alias("month"),
        "brand_name", "group_id", "product_ref",
    ).agg(truncate(F.sum("quantity")).alias("quantity"))
    spread = _spread(monthly, ["year", "code", "brand_name", "group_id", "product_ref"])
    return spread.select(
        "year", "code", "brand_name", "group_id", "product_ref",
        "qty_min", "qty_max", "qty_sum", "qty_mean", "qty_variance", "qty_stddev", "qty_range",
    )


def revenue_change(lines: DataFrame, year: int = 2024) -> DataFrame:
    """Change of each product's net sales from the year before to ``year``, split by cause.

    The volume effect is what the change in quantity would have brought at the earlier year's average net price; the rest
    is due to prices and discounts. A product not sold, or only returned, in one of the years has no price to compare:
    all of its change is volume. Both years are summed up in one pass.
    """
    start, change, end = [timestamp_literal(dt.datetime(y, 1, 1)) for y in (year - 1, year, year + 1)]
    sold = lines.where(
        (F.col("issued_at") >= start) & (F.col("issued_at") < end) & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    )
    kept_share = 1 - F.coalesce("discount_pct", F.lit(0).cast("decimal(5,2)")) * F.lit(0.01).cast("decimal(3,2)")
    net = (F.col("quantity") * F.col("price")).cast("decimal(26,8)") * kept_share.cast("decimal(7,4)")
    after = F.col("issued_at") >= change

    def total(amount, chosen):
        return F.coalesce(F.sum(F.when(chosen, amount)), F.lit(0))

    sums = sold.groupBy("code").agg(*[
        column
        for name, chosen in (("before", ~after), ("after", after))
        for column in (
            total(F.col("quantity"), chosen).cast("decimal(28,4)").alias(f"quantity_{name}"),
            F.round(total(net, chosen), 2).cast("decimal(38,2)").alias(f"revenue_{name}"),
        )
    ])
    before, now = F.col("quantity_before"), F.col("quantity_after")
    difference = F.col("revenue_after") - F.col("revenue_before")
    by_volume = F.when((before > 0) & (now > 0), scaled_amount(F.col("revenue_before"), now - before, before)).otherwise(difference)
    return sums.withColumn("volume_effect", by_volume.cast("decimal(38,2)")).select(
        "code", "quantity_before", "quantity_after", "revenue_before", "revenue_after", "volume_effect",
        (difference - F.col("volume_effect")).cast("decimal(38,2)").alias("price_effect"),
    )


def sales_report_lines(report: DataFrame) -> DataFrame:
    """The report as the text fields of its pipe-separated file, in file order."""
    text = report.select(
        "code",
        F.coalesce(F.col("product_ref"), F.lit("")).alias("product_ref"),
        plain_integer(F.col("qty_min")).alias("qty_min"),
        plain_integer(F.col("qty_max")).alias("qty_max"),
        plain_integer(F.col("qty_sum")).alias("qty_sum"),
        decimal_comma(F.col("qty_mean")).alias("qty_mean"),
        decimal_comma(F.col("qty_variance")).alias("qty_variance"),
        decimal_comma(F.col("qty_stddev")).alias("qty_stddev"),
        plain_integer(F.col("qty_range")).alias("qty_range"),
        F.col("product_ref").alias("_ref"),
    )
    return text.orderBy(F.asc_nulls_last("_ref"), F.desc_nulls_last("code")).drop("_ref")
