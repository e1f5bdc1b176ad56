"""Rounding rules and exact statistics as built-in Column expressions.

Three ways of making a whole number meet in these reports: truncation toward zero
(``cast``), ties to even (``bround``) and ties away from zero (``round``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC_WIDE = "decimal(38,0)"
DEC_MEAN = "decimal(28,10)"
DEC_STDDEV = "decimal(23,4)"
DEC_MEDIAN = "decimal(21,2)"
QUARTILES = (0.25, 0.5, 0.75)


def truncate(col: Column) -> Column:
    """Whole number toward zero: 2.7 gives 2 and -2.7 gives -2."""
    return col.cast("bigint")


def half_even(col: Column) -> Column:
    """Whole number, ties to even (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(col, 0).cast("bigint")


def half_away(col: Column) -> Column:
    """Whole number, ties away from zero (2.5 gives 3, -2.5 gives -3)."""
    return F.round(col, 0).cast("bigint")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Exact quotient of two whole numbers as decimal(38,18).

    Eighteen places make rounding the result to six places or fewer exact.
    """
    return numerator.cast("decimal(20,0)") / denominator.cast("decimal(20,0)")


def rounded_ratio(numerator: Column, denominator: Column, places: int, decimal_type: str) -> Column:
    """numerator / denominator rounded half away from zero to ``places``."""
    return F.round(ratio(numerator, denominator), places).cast(decimal_type)


def scaled_amount(amount: Column, numerator: Column, denominator: Column) -> Column:
    """amount * numerator / denominator in cents, ties away from zero; NULL unless the denominator is positive.

    The whole part and the cents are divided separately, so every digit is exact for very large amounts too.
    """
    product = amount.cast("decimal(19,2)") * numerator.cast("decimal(18,4)")
    divisor = F.when(denominator > 0, denominator).cast("decimal(18,4)")
    size = F.abs(product)
    whole = F.call_function("div", size, divisor).cast("decimal(19,0)")
    rest = (size % divisor).cast("decimal(20,6)")
    cents = F.call_function("div", rest * 200 + divisor, divisor * 2).cast("decimal(3,0)")
    scaled = whole + cents * F.lit(0.01).cast("decimal(3,2)")
    return F.when(product < 0, -scaled).otherwise(scaled)


def sample_variance(n: Column, total: Column, total_sq: Column) -> Column:
    """Sample variance (divisor n - 1) from the count, sum and sum of squares.

    The numerator n * sum(x^2) - sum(x)^2 is formed exactly in decimals, so the only
    rounding is the final division; NULL when n < 2.
    """
    wide_n = n.cast(DEC_WIDE)
    numerator = wide_n * total_sq.cast(DEC_WIDE) - total.cast(DEC_WIDE) * total.cast(DEC_WIDE)
    denominator = n.cast("double") * (n - F.lit(1)).cast("double")
    return F.when(n > 1, numerator.cast("double") / denominator)


def sample_stddev(n: Column, total: Column, total_sq: Column) -> Column:
    return F.sqrt(sample_variance(n, total, total_sq))


def square(col: Column) -> Column:
    wide = col.cast("decimal(19,0)")
    return (wide * wide).cast(DEC_WIDE)


def distribution_aggs(value: str, weight: str | None, prefix: str) -> list[Column]:
    """Aggregates describing a whole-number distribution per group.

    ``weight`` counts how many times each row occurs; the exact quantiles
    interpolate linearly between neighbours (1, 2, 4, 10 give a first quartile of 1.75).
    Output columns: <prefix>_n, _sum, _sumsq, _min, _max, _quantiles.
    """
    x = F.col(value)
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    quantiles = F.array(*[F.lit(q) for q in QUARTILES])
    pct = F.percentile(x, quantiles, w) if weight else F.percentile(x, quantiles)
    return [
        F.sum(F.when(x.isNotNull(), w)).alias(f"{prefix}_n"),
        F.sum(x * w).alias(f"{prefix}_sum"),
        F.sum((square(x) * w.cast(DEC_WIDE)).cast(DEC_WIDE)).alias(f"{prefix}_sumsq"),
        F.min(x).alias(f"{prefix}_min"),
        F.max(x).alias(f"{prefix}_max"),
        pct.alias(f"{prefix}_quantiles"),
    ]


def distribution_columns(prefix: str, out: str) -> list[Column]:
    """Turn ``distribution_aggs`` output into sum, min, max, mean, stddev, median, count, q1, q3."""
    n, total = F.col(f"{prefix}_n"), F.col(f"{prefix}_sum")
    q = F.col(f"{prefix}_quantiles")
    return [
        total.cast("bigint").alias(f"{out}_sum"),
        F.col(f"{prefix}_min").cast("bigint").alias(f"{out}_min"),
        F.col(f"{prefix}_max").cast("bigint").alias(f"{out}_max"),
        (total.cast("double") / n.cast("double")).alias(f"{out}_mean"),
        sample_stddev(n, total, F.col(f"{prefix}_sumsq")).alias(f"{out}_stddev"),
        q[1].alias(f"{out}_median"),
        n.cast("bigint").alias(f"{out}_count"),
        q[0].alias(f"{out}_q1"),
        q[2].alias(f"{out}_q3"),
    ]
