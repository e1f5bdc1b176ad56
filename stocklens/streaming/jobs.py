"""Streaming jobs over landing folders of newly posted documents."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocklens.config import MovementSettings, PurchaseSettings, SalesScope
from stocklens.functions.dates import month_start, timestamp_literal
from stocklens.functions.numeric import truncate
from stocklens.operators import movements, purchasing
from stocklens.schemas import ERP_SCHEMAS
from stocklens.sources.tables import ErpTables
from stocklens.streaming.documents import join_documents
from stocklens.streaming.upsert import upsert

# The state of documents can grow large; RocksDB keeps it off the JVM heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """A stream of the rows of ``table`` as Parquet files appear in ``folder``."""
    return spark.readStream.schema(ERP_SCHEMAS[table]).parquet(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _stored(df: DataFrame, folder: str | None) -> DataFrame:
    """The static side of a stream-static join, written once per run when a folder is given.

    Spark re-executes a static side on every micro-batch; a stored copy turns that into
    a plain scan.
    """
    if folder is None:
        return df
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def movement_stream(spark: SparkSession, headers: DataFrame, lines: DataFrame, tables: ErpTables,
                    settings: MovementSettings = MovementSettings(), lookup_dir: str | None = None) -> DataFrame:
    """Qualifying movement rows (with ``weight``) from streams of headers and lines.

    Lines and headers meet by document number, whichever arrives first; requisition counts and the catalogue are static
    tables, stored under ``lookup_dir`` for the run when it is given.
    """
    _use_rocksdb(spark)
    documents = join_documents(lines.select("issue_id", "code", "quantity"), headers.select("issue_id", "moved_at"), "issue_id")
    dated = documents.where(F.col("moved_at") >= timestamp_literal(dt.datetime(settings.min_year, 1, 1)))
    if settings.fan_out:
        counts = movements.attended_requisition_counts(tables.requisitions, tables.requisition_lines, settings.attended_status)
        counts = _stored(counts, lookup_dir and f"{lookup_dir}/requisition_counts")
        dated = dated.join(counts.withColumnRenamed("requisition_id", "issue_id"), "issue_id", "left")
        weight = F.coalesce(F.col("attended_lines"), F.lit(1)).cast("bigint")
    else:
        weight = F.lit(1).cast("bigint")
    catalog = _stored(
        movements.active_catalog(tables.products, tables.product_groups, settings),
        lookup_dir and f"{lookup_dir}/catalog",
    )
    return dated.join(catalog, "code").select(
        "code", "description", "moved_at", truncate(F.col("quantity")).alias("quantity"),
        "group_name", "min_stock", "lead_time", "issue_id", weight.alias("weight"),
    )


def start_movements(spark: SparkSession, header_folder: str, line_folder: str, tables: ErpTables,
                    output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append movement rows (expanded per requisition line) to the Parquet table ``output``.

    Requisition counts and the catalogue are read once per start, next to the checkpoint,
    so a restart picks up catalogue changes.
    """
    lookups = f"{checkpoint.rstrip('/')}-lookups/{uuid.uuid4().hex}"
    weighted = movement_stream(
        spark, read_landing(spark, "issue_headers", header_folder), read_landing(spark, "issue_lines", line_folder),
        tables, lookup_dir=lookups,
    )
    return _run(movements.expand(weighted).writeStream.format("parquet").option("path", output), checkpoint, available_now)


def start_monthly_demand(spark: SparkSession, movement_folder: str, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per code and month demand current from the movement table as it grows.

    A late document changes the total of its own month, however old; changed
    (code, month) rows are upserted.
    """
    schema = "code string, description string, moved_at timestamp_ntz, quantity bigint, group_name string, min_stock bigint, lead_time bigint"
    rows = spark.readStream.schema(schema).parquet(movement_folder)
    totals = (
        rows.where(F.col("quantity").isNotNull())
        .groupBy("code", month_start(F.col("moved_at")).alias("month"))
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert(batch, output, ["code", "month"])
    )
    return _run(writer, checkpoint, available_now)


def scoped_sales_stream(invoices: DataFrame, lines: DataFrame, tables: ErpTables, scope: SalesScope = SalesScope()) -> DataFrame:
    """Invoice lines in the report's scope from streams of invoices and lines.

    Lines of other products are dropped as they arrive, so that they neither pass through the state nor wait in it.
    """
    products = tables.products.where(F.col("group_id") == scope.group_id).select("code", "product_ref", "brand_id")
    brands = tables.brands.where(F.col("brand_name") == scope.brand).select("brand_id", "brand_name")
    scoped = lines.join(products, "code").join(brands, "brand_id")
    documents = join_documents(scoped, invoices.select("invoice_id", "issued_at"), "invoice_id")
    return documents.where(F.col("issued_at").between(timestamp_literal(scope.start), timestamp_literal(scope.end)))


def start_scoped_sales(spark: SparkSession, invoice_folder: str, line_folder: str, tables: ErpTables,
                       output: str, checkpoint: str, scope: SalesScope = SalesScope(), available_now: bool = True) -> StreamingQuery:
    """Append in-scope invoice lines to ``output`` as invoices and lines arrive."""
    _use_rocksdb(spark)
    scoped = scoped_sales_stream(
        read_landing(spark, "invoices", invoice_folder), read_landing(spark, "invoice_lines", line_folder), tables, scope
    ).select("invoice_id", "issued_at", "code", "quantity", "price", "discount_pct", "product_ref", "brand_name")
    return _run(scoped.writeStream.format("parquet").option("path", output), checkpoint, available_now)


def start_monthly_net_sales(spark: SparkSession, scoped_folder: str, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep monthly net sales current; exact sums live in the state, rounding only on output."""
    schema = (
        "invoice_id bigint, issued_at timestamp_ntz, code string, quantity decimal(18,4), price decimal(14,4), "
        "discount_pct decimal(5,2), product_ref string, brand_name string"
    )
    rows = spark.readStream.schema(schema).parquet(scoped_folder)
    gross = (F.col("quantity") * F.col("price")).cast("decimal(24,8)")
    sums = rows.groupBy("brand_name", F.month("issued_at").alias("month"), "code", "product_ref").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(gross).alias("_gross"),
        F.sum(gross * F.col("discount_pct") * F.lit(0.01).cast("decimal(3,2)")).alias("_discount"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        net = batch.select(
            "brand_name", "month", "code", "product_ref",
            F.col("quantity").cast("decimal(38,4)"),
            F.round(F.col("_gross").cast("decimal(30,12)") - F.col("_discount").cast("decimal(30,12)"), 2)
            .cast("decimal(38,2)").alias("net_revenue"),
        )
        upsert(net, output, ["brand_name", "month", "code", "product_ref"])

    return _run(sums.writeStream.outputMode("update").foreachBatch(publish), checkpoint, available_now)


def start_purchase_review(spark: SparkSession, header_folder: str, line_folder: str, tables: ErpTables,
                          profile: DataFrame, output: str, checkpoint: str,
                          settings: PurchaseSettings = PurchaseSettings(), available_now: bool = True) -> StreamingQuery:
    """Review open purchase lines as orders arrive, against a demand profile fixed for the run."""
    _use_rocksdb(spark)
    headers = read_landing(spark, "purchase_headers", header_folder)
    lines = read_landing(spark, "purchase_lines", line_folder)
    documents = join_documents(
        purchasing.pending_lines(lines, settings), headers.select("order_id", F.col("supplier_id").alias("header_supplier_id")), "order_id"
    )
    extracted = purchasing.value_purchases(documents, tables.suppliers, settings)
    review = purchasing.purchase_review(purchasing.stage_purchases(extracted), profile, settings)
    return _run(review.writeStream.format("parquet").option("path", output), checkpoint, available_now)
