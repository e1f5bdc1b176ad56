"""Running totals over a whole table, without one task that sees every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.sources.snapshot import stored


def running_total(rows: DataFrame, order: list[Column], amount: str, name: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Adds column ``name``: the sum of ``amount`` up to and including each row, in ``order``.

    With ``within``, totals start anew for each combination of those columns (NULL is a value). ``order`` should leave no
    ties, or tied rows get their sums in any order.

    The rows are dealt into sorted ranges and stored, so that every later step sees the same ranges. Each range adds
    up its own rows; what earlier ranges carry over comes from one row per range and group. No task holds more than
    a range, however large a group is.
    """
    ranges = stored(
        rows.repartitionByRange(*[F.col(c) for c in within], *order).withColumn("_range", F.spark_partition_id()), "ranges"
    )
    earlier = Window.partitionBy(*(within or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranges.groupBy("_range", *within).agg(F.sum(amount).alias("_sum"))
        .select(F.struct("_range", *within).alias("_key"), F.sum("_sum").over(earlier).alias("_carried"))
    )
    here = Window.partitionBy("_range", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranges.withColumn("_here", F.sum(amount).over(here))
    same = F.struct("_range", *within).eqNullSafe(F.col("_key"))
    total = F.col("_here") + F.coalesce("_carried", F.lit(0))
    return summed.join(carried, same).select(*rows.columns, total.alias(name))
