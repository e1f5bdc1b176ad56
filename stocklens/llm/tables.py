"""Reading the corpus and keeping intermediate tables where every executor can see them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.session import shared_dir


# A key that holds more than one in this many rows is joined by broadcast.
COMMON = 1000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    several later steps can use the rows without computing them again.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` with a lookup that has one row per key, however many rows share a key.

    The lookup's column ``copies`` says how many of the ``n_rows`` rows have its key. Fewer than ``COMMON`` keys can hold
    more than their part of all rows each. Those few are broadcast, so that their rows stay where they are; the others
    are shuffled, and none of them fills a task.
    """
    is_common = F.col("copies") * COMMON > n_rows
    common = lookup.where(is_common).drop("copies")
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(lookup.where(~is_common).drop("copies"), key)
    return rows.join(F.broadcast(common), key).unionByName(others)
