"""Full refresh guarantees, the delimited report file and approximate quartiles."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stocklens.operators import demand, movements, sales
from stocklens.plans import refresh
from stocklens.schemas import ERP_SCHEMAS
from stocklens.sources.snapshot import read_delimited, write_delimited
from tests.erp import ErpBuilder, product, tenth


def _write_tables(spark, builder, folder):
    tables = builder.build(spark)
    for name in ERP_SCHEMAS:
        tables.table(name).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _small_erp():
    b = ErpBuilder().add("products", product("00001", "Bracket", 1001, 10, 5), product("00002", "Carton", 1004, 1, 0))
    for month, qty in [(1, 10), (2, 20), (3, 30)]:
        b.issue("00001", tenth(2025, month), qty)
        b.issue("00002", tenth(2025, month), qty + 1)
    return b


def test_refresh_is_repeatable_and_moves_the_pointer_last(spark):
    source = tempfile.mkdtemp(prefix="erp-", dir="/tmp")
    _write_tables(spark, _small_erp(), source)
    target = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    first = {r["output"]: r["row_count"] for r in refresh.refresh_all(spark, source, target=target).collect()}
    run_one = refresh.current_run(spark, target)
    second = {r["output"]: r["row_count"] for r in refresh.refresh_all(spark, source, target=target).collect()}
    run_two = refresh.current_run(spark, target)
    assert first == second and run_one != run_two
    for name in ("stock_policy", "extract_movements", "product_statistics"):
        a = spark.read.parquet(f"{run_one}/{name}")
        b = spark.read.parquet(f"{run_two}/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    report = read_delimited(spark, f"{run_two}/sales_report")
    assert report.columns[:2] == ["code", "product_ref"]


def test_refresh_stops_on_repeated_keys_without_writing(spark):
    source = tempfile.mkdtemp(prefix="erp-", dir="/tmp")
    _write_tables(spark, _small_erp().add("products", product("00001", "Copy", 1001, 1, 1)), source)
    target = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    with pytest.raises(refresh.CatalogKeyError):
        refresh.refresh_all(spark, source, target=target)
    assert os.listdir(target) == []
    assert refresh.current_run(spark, target) is None


def test_delimited_report_keeps_spaces_and_header(spark):
    folder = tempfile.mkdtemp(prefix="report-", dir="/tmp")
    # Made-up report rows with padded text and a missing value.
    df = spark.createDataFrame([("001", " padded ref ", "1,5"), ("002", "", "nan")], "code string, product_ref string, qty_mean string")
    write_delimited(df, f"{folder}/out")
    text = "".join(open(os.path.join(f"{folder}/out", f)).read() for f in sorted(os.listdir(f"{folder}/out")) if f.endswith(".csv"))
    lines = [line for line in text.splitlines() if line]
    assert lines[0] == "code|product_ref|qty_mean"
    assert "001| padded ref |1,5" in lines
    assert "002||nan" in lines


def test_approximate_quartiles_stay_within_one_percent_of_rank(spark):
    b = ErpBuilder().add("products", product("00001", "Bracket", 1001, 1, 1), product("00002", "Single", 1001, 1, 1))
    values = [(i * 37) % 1000 - 100 for i in range(3000)]
    doc = None
    for i, v in enumerate(values):
        doc = b.issue("00001", tenth(2025, 1 + i % 12), v)
    b.add("requisitions", (doc, None)).add("requisition_lines", (doc, "X", None, 2), (doc, "Y", None, 2))
    b.issue("00002", tenth(2025, 1), 7)
    weighted = movements.weighted_movements(b.build(spark))
    approx = {r["code"]: r for r in demand.approx_line_stats(weighted).collect()}
    exact = {r["code"]: r for r in demand.line_stats(weighted).collect()}
    observed = sorted(values + [values[-1]])  # the last line is repeated by its two requisition lines
    n = len(observed)
    for p, column in ((0.25, "line_q1"), (0.5, "line_median"), (0.75, "line_q3")):
        v = approx["00001"][column]
        below = sum(1 for x in observed if x < v)
        at_or_below = sum(1 for x in observed if x <= v)
        assert v in observed and below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n
    for column in ("line_sum", "line_min", "line_max", "line_count", "line_mean"):
        assert approx["00001"][column] == exact["00001"][column]
    assert (approx["00002"]["line_q1"], approx["00002"]["line_median"], approx["00002"]["line_q3"]) == (7, 7, 7)


def test_sales_variability_all_scopes_matches_the_scoped_report_for_its_year(spark, sf001):
    from stocklens.plans import jobs

    scoped = jobs.sales_variability(spark, sf001)
    every = jobs.sales_variability_all_scopes(spark, sf001).where(
        (F.col("year") == 2024) & (F.col("brand_name") == "INFINITY") & (F.col("group_id") == 5009)
    )
    late = sales.sales_lines(*[jobs.ErpTables(spark, sf001).table(t) for t in ("invoices", "invoice_lines", "products", "brands")])
    late_codes = {r["code"] for r in late.where("issued_at > timestamp_ntz'2024-12-31 00:00:00' and issued_at < timestamp_ntz'2025-01-01 00:00:00'").collect()}
    a = {r["code"]: r["qty_sum"] for r in scoped.collect() if r["code"] not in late_codes}
    b = {r["code"]: r["qty_sum"] for r in every.collect() if r["code"] not in late_codes}
    assert a == b and a


def test_incremental_refresh_replaces_a_reposted_document(spark):
    import datetime as dt
    from decimal import Decimal

    from stocklens.plans import incremental
    from stocklens.schemas import ERP_SCHEMAS as S

    b = _small_erp()
    tables = b.build(spark)
    target = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    first = incremental.refresh_movements(spark, tables, target, until=dt.datetime(2025, 6, 1))
    assert first is not None and first.count() == 6
    assert incremental.refresh_movements(spark, tables, target, until=dt.datetime(2025, 6, 1)) is None
    # Document 1 is posted again later with a new quantity; its earlier rows must go.
    headers = spark.createDataFrame(b.rows["issue_headers"] + [(1, tenth(2025, 1), dt.datetime(2025, 7, 1))], S["issue_headers"])
    lines = [r for r in b.rows["issue_lines"] if r[0] != 1] + [(1, "00001", Decimal("99"))]
    reposted = tables.with_table("issue_headers", headers.where("posted_at > timestamp_ntz'2025-06-01 00:00:00' or issue_id != 1")).with_table(
        "issue_lines", spark.createDataFrame(lines, S["issue_lines"])
    )
    assert incremental.refresh_movements(spark, reposted, target) is not None
    current = incremental.current_movements(spark, target)
    quantities = sorted(r["quantity"] for r in current.where("code = '00001'").collect())
    assert quantities == [20, 30, 99]


def test_materialize_as_view_and_table(spark):
    from stocklens.sources.snapshot import materialize

    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert materialize(df, "tiny_view", "view").count() == 2
    assert spark.table("tiny_view").count() == 2
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    assert sorted(r["k"] for r in materialize(df, "tiny", "table", folder).collect()) == ["a", "b"]
    with pytest.raises(ValueError):
        materialize(df, "tiny", "table")
