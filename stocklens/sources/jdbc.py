"""Relational database source and sink through Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of the largest ERP table; codes stay text.
ISSUE_LINES_SCHEMA = "issue_id BIGINT, code STRING, quantity DECIMAL(18,4)"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: str,
    partition_column: str | None = None,
    num_partitions: int = 64,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in parallel slices of ``partition_column`` with declared column types.

    The slice bounds come from the table's own minimum and maximum; Spark's first and
    last slices are open-ended and the first also takes NULL keys, so every row is
    read exactly once, whatever its value.
    """
    options = {"url": url, "customSchema": schema, **(properties or {})}
    rows = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if partition_column is None:
        return rows.load()
    # A reader keeps its options, and a query and a table exclude each other: the bounds need a reader of their own.
    bounds = (
        spark.read.format("jdbc").options(**options)
        .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
        .option("customSchema", "lo BIGINT, hi BIGINT")
        .load()
        .first()
    )
    if bounds["lo"] is None:
        return rows.load()
    return (
        rows.option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"] + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def write_jdbc_snapshot(
    df: DataFrame,
    url: str,
    table: str,
    namespace: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace ``namespace.table`` with ``df`` and return the table as read back.

    The rows go to a staging table first, so a failed write leaves the target as it
    was. The target is then truncated and refilled from the staged copy instead of
    dropped, which keeps dependent views; a stop during the refill leaves it incomplete,
    with all rows in the staging table. Text columns get the database's own text type.
    """
    options = {"url": url, **(properties or {})}
    staging = f"{namespace}.{table}__staging"
    target = f"{namespace}.{table}"

    def writer(frame: DataFrame):
        return frame.write.format("jdbc").options(**options)

    writer(df).option("dbtable", staging).mode("overwrite").save()
    staged = df.sparkSession.read.format("jdbc").options(**options).option("dbtable", staging).load()
    # Databases may fold names to upper case; Spark resolves them case-insensitively.
    staged = staged.select(*[F.col(c).alias(c) for c in df.columns])
    writer(staged).option("dbtable", target).option("truncate", "true").mode("overwrite").save()
    return df.sparkSession.read.format("jdbc").options(**options).option("dbtable", target).load()
