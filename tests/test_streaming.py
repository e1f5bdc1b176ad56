"""Streaming jobs: documents arrive in pieces, the job restarts, and the result equals the batch one."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa

from stocklens.operators import movements
from stocklens.schemas import ERP_SCHEMAS
from stocklens.streaming import jobs as streams
from stocklens.streaming.documents import join_documents, pack_by_entry, unpack
from stocklens.streaming.upsert import read_current
from tests.erp import ErpBuilder, product, tenth


def _land(spark, table, rows, folder):
    spark.createDataFrame(rows, ERP_SCHEMAS[table]).write.mode("append").parquet(folder)


def _rows(df, columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_movements_and_monthly_demand_survive_restarts_and_late_headers(spark):
    b = ErpBuilder().add("products", product("00001", "Bracket", 1001, 1, 1), product("00002", "Carton", 1004, 1, 1))
    b.add("requisitions", (2, None)).add("requisition_lines", (2, "X", None, 2), (2, "Y", None, 2))
    tables = b.build(spark)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    heads, lines, out, demand = (os.path.join(root, p) for p in ("heads", "lines", "out", "demand"))
    posted = dt.datetime(2025, 9, 1)
    batches = [
        # Lines of document 2 arrive before its header; document 1 is complete.
        ([(1, tenth(2025, 7), posted)], [(1, "00001", Decimal("4")), (2, "00002", Decimal("3"))]),
        # Header of document 2 arrives late; a late posting for an old month of document 3.
        ([(2, tenth(2025, 8), posted), (3, tenth(2025, 1), posted)], [(3, "00001", Decimal("5"))]),
        # One more line for document 1 after its header.
        ([], [(1, "00001", Decimal("6"))]),
    ]
    for header_rows, line_rows in batches:
        if header_rows:
            _land(spark, "issue_headers", header_rows, heads)
        _land(spark, "issue_lines", line_rows, lines)
        if not os.path.exists(heads):
            _land(spark, "issue_headers", [], heads)
        streams.start_movements(spark, heads, lines, tables, out, os.path.join(root, "ck-m")).awaitTermination()
        streams.start_monthly_demand(spark, out, demand, os.path.join(root, "ck-d")).awaitTermination()

    all_headers = [h for hs, _ in batches for h in hs]
    all_lines = [ln for _, ls in batches for ln in ls]
    batch_tables = tables.with_table("issue_headers", spark.createDataFrame(all_headers, ERP_SCHEMAS["issue_headers"])).with_table(
        "issue_lines", spark.createDataFrame(all_lines, ERP_SCHEMAS["issue_lines"])
    )
    cols = list(movements.MOVEMENT_COLUMNS)
    expected = _rows(movements.extract_movements(batch_tables), cols)
    assert _rows(spark.read.parquet(out), cols) == expected
    assert len(expected) == 5  # document 2's line is repeated by its two attended requisition lines
    monthly = _rows(read_current(spark, demand, "code string, month date, quantity bigint"), ["code", "month", "quantity"])
    assert monthly == [
        ("00001", dt.date(2025, 1, 1), 5),
        ("00001", dt.date(2025, 7, 1), 10),
        ("00002", dt.date(2025, 8, 1), 6),
    ]


def test_matched_lines_leave_the_state_and_no_document_is_too_late(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    heads, lines, out, checkpoint = (os.path.join(root, p) for p in ("heads", "lines", "out", "ck"))
    lined, headed = "order_id long, code string, price decimal(14,4)", "order_id long, moved_at timestamp_ntz"
    moment = dt.datetime(2020, 2, 29, 23, 59, 59, 123456)

    def arrive(new_heads, new_lines):
        spark.createDataFrame(new_heads, headed).write.mode("append").parquet(heads)
        spark.createDataFrame(new_lines, lined).write.mode("append").parquet(lines)
        joined = join_documents(spark.readStream.schema(lined).parquet(lines), spark.readStream.schema(headed).parquet(heads), "order_id")
        joined.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        waiting = spark.read.format("statestore").option("stateVarName", "waiting").load(checkpoint)
        return waiting.select("key").distinct().count()

    streams._use_rocksdb(spark)
    price = Decimal("12345678.0001")
    assert arrive([(1, moment)], [(1, 'a "quoted"', price), (2, None, None), (2, "é", price), (3, "x", price), (None, "n", price)]) == 2
    assert arrive([(2, None), (None, moment)], [(3, "y", price), (1, "b", None)]) == 1
    assert arrive([(2, None)], [(2, "z", price)]) == 1  # a header delivered again repeats nothing
    assert arrive([(3, moment)], []) == 0
    found = sorted((r["order_id"], r["code"] or "", r["price"], r["moved_at"]) for r in spark.read.parquet(out).collect())
    assert found == [
        (1, 'a "quoted"', price, moment), (1, "b", None, moment), (2, "", None, None), (2, "z", price, None), (2, "é", price, None),
        (3, "x", price, moment), (3, "y", price, moment),
    ]


def test_documents_share_entries_of_the_state(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    heads, lines, out, checkpoint = (os.path.join(root, p) for p in ("heads", "lines", "out", "ck"))
    lined, headed = "order_id long, code string", "order_id long, moved_at timestamp_ntz"
    streams._use_rocksdb(spark)

    def arrive(headers, first, last):
        documents = spark.range(first, last)
        headers.selectExpr("id order_id", "timestamp_ntz'2025-01-01 00:00:00' moved_at").write.mode("append").parquet(heads)
        documents.selectExpr("id order_id", "explode(array('a', 'b')) code").write.mode("append").parquet(lines)
        joined = join_documents(spark.readStream.schema(lined).parquet(lines), spark.readStream.schema(headed).parquet(heads), "order_id")
        joined.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        return spark.read.parquet(out)

    # 6,000 documents, every other one without its header at first.
    assert arrive(spark.range(0, 6000, 2), 0, 6000).count() == 6000
    entries = spark.read.format("statestore").option("stateVarName", "headers").load(checkpoint).select("key").distinct().count()
    assert entries <= 1024
    found = arrive(spark.range(1, 6000, 2), 6000, 6001)
    assert found.count() == found.distinct().count() == 12000


def test_rows_travel_to_the_state_in_one_pack_per_entry():
    rows = [(i % 3, i, None if i % 5 == 0 else f"é{i}", None if i % 7 == 0 else Decimal(i)) for i in range(3000)]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.decimal128(14, 4)))]
    table = pa.table(columns, names=["entry", "document", "code", "price"])
    packs = list(pack_by_entry(iter(table.to_batches(max_chunksize=100))))
    assert [entry for batch in packs for entry in batch.column("entry").to_pylist()] == [0, 1, 2]
    back = pa.Table.from_batches(unpack(batch.select(["pack"]) for batch in packs))
    assert sorted(back.to_pylist(), key=lambda r: r["document"]) == table.drop_columns("entry").to_pylist()
    assert list(pack_by_entry(iter(table.slice(0, 0).to_batches()))) == []


def test_sales_lines_of_other_products_do_not_wait(spark):
    b = ErpBuilder().add("brands", (1, "INFINITY"), (2, "OTHER"))
    b.add("products", product("A", "a", 5009, 0, 1), product("B", "b", 1001, 0, 1), product("C", "c", 5009, 0, 1, brand_id=2))
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    heads, lines, out, checkpoint = (os.path.join(root, p) for p in ("heads", "lines", "out", "ck"))

    def arrive(invoices, invoice_lines):
        _land(spark, "invoices", invoices, heads)
        _land(spark, "invoice_lines", invoice_lines, lines)
        streams.start_scoped_sales(spark, heads, lines, b.build(spark), out, checkpoint).awaitTermination()
        return spark.read.format("statestore").option("stateVarName", "waiting").load(checkpoint).select("key").distinct().count()

    one, moment = Decimal(1), dt.datetime(2024, 5, 1)
    assert arrive([], [(1, "A", one, one, None), (2, "B", one, one, None), (3, "C", one, one, None)]) == 1
    assert arrive([(i, moment, moment) for i in (1, 2, 3)], [(2, "A", None, one, one)]) == 0
    found = spark.read.parquet(out).select("invoice_id", "code", "quantity", "discount_pct", "issued_at", "brand_name")
    assert sorted(map(tuple, found.collect())) == [(1, "A", one, None, moment, "INFINITY"), (2, "A", None, one, moment, "INFINITY")]
