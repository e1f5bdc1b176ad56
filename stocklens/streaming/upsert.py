"""Keyed upsert into a versioned Parquet table.

Rows are grouped by a partition column such as the month. A batch merges its changes with the stored rows of the
partitions it touches and writes these partitions anew under ``rows``, as a new version. A small file under ``commits``
then says which version of each partition counts. Until it is there, readers see the partitions as they were, so a batch
that stops half-way loses nothing and can be run again. Replaced versions stay until the table's owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.sources.snapshot import read_existing

VERSION, PART = "_version", "_part"
COMMIT_SCHEMA = f"sequence bigint, {PART} string, {VERSION} string"


def _commits(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the last commit, and the version that counts for each partition."""
    commits = read_existing(spark, f"{path}/commits", COMMIT_SCHEMA)
    if commits is None:
        return 0, {}
    latest = commits.groupBy(PART).agg(F.max_by(VERSION, "sequence").alias(VERSION), F.max("sequence").alias("sequence"))
    rows = latest.collect()  # one row per partition
    return max((r["sequence"] for r in rows), default=0), {r[PART]: r[VERSION] for r in rows}


def _read_parts(spark: SparkSession, path: str, versions: dict[str, str]) -> DataFrame:
    """The stored rows of the given partitions; folders of other versions are not opened."""
    folders = [f"{path}/rows/{VERSION}={v}" for v in sorted(set(versions.values()))]
    rows = spark.read.option("basePath", f"{path}/rows").parquet(*folders)
    return rows.where(F.concat_ws("/", PART, VERSION).isin([f"{p}/{v}" for p, v in versions.items()]))


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The upserted table, or an empty one with ``schema`` before the first batch."""
    path = path.rstrip("/")
    empty = spark.createDataFrame([], schema)
    _, versions = _commits(spark, path)
    return _read_parts(spark, path, versions).select(*empty.columns) if versions else empty


def upsert(changed: DataFrame, path: str, keys: list[str], partition: str = "month") -> None:
    """Replace the rows of ``keys`` found in ``changed`` and keep all others.

    A key must always fall in the same partition. The months touched by one batch are few (the current one and those
    of late postings), so only their partitions are read and rewritten.
    """
    part = F.concat(F.lit("p"), F.coalesce(F.col(partition).cast("string"), F.lit("")))
    changed = changed.withColumn(PART, part).persist()  # read twice: for its partitions and for the merge
    try:
        _merge(changed, path.rstrip("/"), keys)
    finally:
        changed.unpersist()


def _merge(changed: DataFrame, path: str, keys: list[str]) -> None:
    spark = changed.sparkSession
    touched = [row[0] for row in changed.select(PART).distinct().collect()]
    if not touched:
        return
    last, versions = _commits(spark, path)
    merged = changed
    if before := {p: versions[p] for p in touched if p in versions}:
        stored = _read_parts(spark, path, before).select(*changed.columns)
        kept = stored.join(changed.select(*keys), [stored[k].eqNullSafe(changed[k]) for k in keys], "left_anti")
        merged = kept.unionByName(changed)
    version = f"v{uuid.uuid4().hex}"
    merged = merged.hint("rebalance", PART)  # few files per partition, and several tasks for a large one
    merged.withColumn(VERSION, F.lit(version)).write.mode("append").partitionBy(VERSION, PART).parquet(f"{path}/rows")
    _commit(spark, path, [(last + 1, p, version) for p in touched])


def _commit(spark: SparkSession, path: str, rows: list[tuple[int, str, str]]) -> None:
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/commits")
