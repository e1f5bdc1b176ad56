"""Load the ERP tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklens.schemas import ERP_SCHEMAS


class ErpTables:
    """Lazy access to the ERP tables stored as ``<folder>/<name>.parquet``.

    Each table is read with its declared schema, so codes stay text and Catalyst
    prunes columns and pushes filters into the Parquet scan. Text compares byte for
    byte; a source whose database ignored case and trailing spaces can pass a Spark
    collation such as ``UTF8_LCASE_RTRIM``, which then governs every comparison,
    join, grouping and minimum on its text columns.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None,
                 collation: str | None = None, bucketed_documents: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.collation = collation
        # True when lines and headers are stored bucketed by document number.
        self.bucketed_documents = bucketed_documents
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            df = self._overrides[name]
        else:
            df = self.spark.read.schema(ERP_SCHEMAS[name]).parquet(f"{self.folder}/{name}.parquet")
        if self.collation is None:
            return df
        return df.select(*[
            F.collate(F.col(f.name), self.collation).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ])

    def with_table(self, name: str, df: DataFrame) -> "ErpTables":
        """The same tables with one replaced, e.g. by a streamed or JDBC-read version."""
        return ErpTables(self.spark, self.folder, {**self._overrides, name: df}, self.collation, self.bucketed_documents)

    def for_documents(self, documents: DataFrame, key: str) -> "ErpTables":
        """Tables that hold at least everything about ``documents``; tables stored by document read less for it."""
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name in ERP_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def erp_tables(spark: SparkSession, folder: str) -> ErpTables:
    return ErpTables(spark, folder)
