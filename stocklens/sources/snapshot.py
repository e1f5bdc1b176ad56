"""Publishing results: full snapshots, session views and the delimited report file."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stocklens.session import shared_dir


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and several later steps can use the
    rows without computing them again.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_existing(spark: SparkSession, path: str, schema: str | None = None, kind: str = "parquet") -> DataFrame | None:
    """The files under ``path``, or None if the path does not exist. Any other fault is an error, not an empty table."""
    reader = spark.read.format(kind).option("mode", "FAILFAST")
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazily evaluated result under a session view name."""
    df.createOrReplaceTempView(name)
    return df


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write text with a header row and no index column, keeping spaces in fields.

    The output is a folder of part files in the DataFrame's order; each part starts
    with the header, as Spark's CSV reader expects with ``header=True``.
    """
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read a file written by ``write_delimited`` back, every column as text."""
    return (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def materialize(df: DataFrame, name: str, kind: str = "table", folder: str | None = None) -> DataFrame:
    """Publish ``df`` as a session view (``kind='view'``) or as a fully rebuilt table
    under ``folder/name`` (``kind='table'``); returns what readers will see."""
    if kind == "view":
        return publish_view(df, name)
    if kind != "table" or folder is None:
        raise ValueError("a table needs a folder; kind is 'table' or 'view'")
    path = f"{folder.rstrip('/')}/{name}"
    write_snapshot(df, path)
    return read_snapshot(df.sparkSession, path)
