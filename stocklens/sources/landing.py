"""Land the ERP extracts by document number: in buckets for full runs, in blocks for incremental ones.

The largest joins pair document lines with their headers (and issue documents with
requisitions, which share the numbering). Stored with the same number of buckets on
the document number, those joins and the per-document counts need no shuffle; the
first exchange left in the stock reports is the month aggregate, after map-side
combining.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.schemas import ERP_SCHEMAS
from stocklens.sources.tables import ErpTables

# Document number of each bucketed table; lines and headers of a kind share it.
BUCKET_KEYS = {
    "issue_lines": "issue_id",
    "issue_headers": "issue_id",
    "requisition_lines": "requisition_id",
    "requisitions": "requisition_id",
    "purchase_lines": "order_id",
    "purchase_headers": "order_id",
    "invoice_lines": "invoice_id",
    "invoices": "invoice_id",
}


def land_bucketed(spark: SparkSession, source_dir: str, target_dir: str, database: str, buckets: int) -> ErpTables:
    """Copy every ERP table to ``target_dir`` as a catalog table in ``database``.

    Document tables are bucketed (and sorted) by document number into ``buckets``
    files each; choose about the size of the largest table / 256 MB. Returns the
    tables read through the catalog, so Spark knows their bucketing.
    """
    source = ErpTables(spark, source_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    landed = {}
    for name in ERP_SCHEMAS:
        writer = source.table(name).write.mode("overwrite").format("parquet").option("path", f"{target_dir}/{name}")
        key = BUCKET_KEYS.get(name)
        if key:
            writer = writer.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")
        landed[name] = spark.table(f"{database}.{name}")
    return ErpTables(spark, source_dir, landed, bucketed_documents=True)


def catalog_tables(spark: SparkSession, database: str) -> ErpTables:
    """ERP tables landed earlier by ``land_bucketed``, read through the catalog."""
    tables = {name: spark.table(f"{database}.{name}") for name in ERP_SCHEMAS}
    return ErpTables(spark, "", tables, bucketed_documents=True)


# What the stock movements are made from.
MOVEMENT_TABLES = ("issue_lines", "issue_headers", "requisitions", "requisition_lines", "products", "product_groups")

BLOCK = "_block"
DOCUMENTS_PER_BLOCK = 1_000_000


def block_of(key: str, size: int = DOCUMENTS_PER_BLOCK) -> Column:
    """The block of consecutive document numbers that a document belongs to."""
    return F.floor(F.col(key) / size).cast("bigint").alias(BLOCK)


def touched_blocks(documents: DataFrame, key: str, size: int = DOCUMENTS_PER_BLOCK) -> list[int]:
    """The blocks of some documents; one value per ``size`` document numbers at most."""
    return sorted(row[0] for row in documents.where(F.col(key).isNotNull()).select(block_of(key, size)).distinct().collect())


class BlockedTables(ErpTables):
    """ERP tables whose document tables lie in one folder per block of document numbers.

    Documents are numbered as they are entered, so those of the last minute share a block or two, and late corrections
    add a few. A job for some documents opens only their blocks.
    """

    def __init__(self, spark: SparkSession, folder: str, size: int = DOCUMENTS_PER_BLOCK, blocks: list[int] | None = None,
                 names: Iterable[str] = tuple(ERP_SCHEMAS)):
        super().__init__(spark, folder)
        self.size, self.blocks, self.names = size, blocks, tuple(names)

    def table(self, name: str) -> DataFrame:
        if name not in BUCKET_KEYS:
            return super().table(name)
        schema = ERP_SCHEMAS[name].simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
        rows = self.spark.read.schema(f"{schema}, {BLOCK} bigint").parquet(f"{self.folder}/{name}.parquet")
        return (rows if self.blocks is None else rows.where(F.col(BLOCK).isin(self.blocks))).drop(BLOCK)

    def for_documents(self, documents: DataFrame, key: str) -> ErpTables:
        blocks = touched_blocks(documents, key, self.size)
        found = BlockedTables(self.spark, self.folder, self.size, blocks)
        return ErpTables(self.spark, self.folder, {name: found.table(name) for name in self.names if name in BUCKET_KEYS})


def land_in_blocks(source: ErpTables, target_dir: str, size: int = DOCUMENTS_PER_BLOCK,
                   names: Iterable[str] = tuple(ERP_SCHEMAS)) -> BlockedTables:
    """Add the rows of ``source`` to tables in ``target_dir`` that are stored by block of document numbers.

    The first call copies the history, later calls append new extracts. Tables without documents are replaced. With
    ``names``, such as ``MOVEMENT_TABLES``, only these tables are copied and can be read.
    """
    names = tuple(names)
    for name in names:
        rows, path, key = source.table(name), f"{target_dir}/{name}.parquet", BUCKET_KEYS.get(name)
        if key:
            # A few files per block, however many tasks hold rows of it.
            rows.withColumn(BLOCK, block_of(key, size)).hint("rebalance", BLOCK).write.mode("append").partitionBy(BLOCK).parquet(path)
        else:
            rows.write.mode("overwrite").parquet(path)
    return BlockedTables(source.spark, target_dir, size, names=names)
