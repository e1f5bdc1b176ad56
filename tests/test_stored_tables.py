"""Tables kept between runs: nothing is lost or repeated when a write stops or a file is damaged."""

import datetime as dt
import re
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from stocklens.operators import demand, movements
from stocklens.plans import incremental, refresh
from stocklens.schemas import ERP_SCHEMAS
from stocklens.sources import landing
from stocklens.streaming import upsert as table
from tests.erp import ErpBuilder, product, tenth
from tests.test_refresh_and_io import _small_erp, _write_tables

SCHEMA = "code string, month date, quantity bigint"
JULY, AUGUST = dt.date(2025, 7, 1), dt.date(2025, 8, 1)


def _rows(spark, path):
    return sorted(tuple(r) for r in table.read_current(spark, path, SCHEMA).collect())


def test_upsert_that_stops_before_its_commit_changes_nothing_and_can_be_replayed(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    first = [("a", JULY, 1), ("b", JULY, 2), ("c", AUGUST, 3)]
    table.upsert(spark.createDataFrame(first, SCHEMA), path, ["code", "month"])
    change = spark.createDataFrame([("a", JULY, 9), ("d", JULY, 4)], SCHEMA)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(table, "_commit", stop)
        table.upsert(change, path, ["code", "month"])
    assert _rows(spark, path) == first
    for _ in range(2):
        table.upsert(change, path, ["code", "month"])
        assert _rows(spark, path) == [("a", JULY, 9), ("b", JULY, 2), ("c", AUGUST, 3), ("d", JULY, 4)]


def test_upsert_beside_a_damaged_file_raises(spark):
    path = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    table.upsert(spark.createDataFrame([("a", JULY, 1)], SCHEMA), path, ["code", "month"])
    part = next(Path(path, "rows").rglob("part-*.parquet")).parent
    # Deliberately damaged for the test.
    (part / "part-damaged.parquet").write_bytes(b"not a table")
    commits = len(list(Path(path, "commits").glob("part-*")))
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        table.upsert(spark.createDataFrame([("b", JULY, 2)], SCHEMA), path, ["code", "month"])
    assert len(list(Path(path, "commits").glob("part-*"))) == commits


def test_monthly_stats_follow_replaced_documents_and_catch_up(spark):
    b = ErpBuilder().add("products", *[product(c, c, 1001, 1, 1) for c in ("A", "B", "C")])
    b.issue("A", tenth(2025, 1), 10)
    b.issue("A", tenth(2025, 2), 20)
    b.issue("C", tenth(2025, 2), 5)
    tables = b.build(spark)
    target = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    incremental.refresh_movements(spark, tables, target)
    incremental.refresh_monthly_stats(spark, target)
    # Documents 1 and 3 are posted again, now with product B only: A loses a month, C all its movements.
    again = dt.datetime(2025, 7, 1)
    headers = [(1, tenth(2025, 1), again), (2, tenth(2025, 2), tenth(2025, 2)), (3, tenth(2025, 2), again)]
    lines = [(1, "B", Decimal(7)), (2, "A", Decimal(20)), (3, "B", Decimal(8))]
    tables = tables.with_table("issue_headers", spark.createDataFrame(headers, ERP_SCHEMAS["issue_headers"])).with_table(
        "issue_lines", spark.createDataFrame(lines, ERP_SCHEMAS["issue_lines"])
    )
    incremental.refresh_movements(spark, tables, target)
    # The run stopped before its statistics; the next one finds no new document and still brings them up to date.
    assert incremental.refresh_movements(spark, tables, target) is None
    incremental.refresh_monthly_stats(spark, target)
    found = incremental.current_monthly_stats(spark, target)
    assert {r["code"]: (r["monthly_sum"], r["monthly_count"]) for r in found.collect()} == {"A": (20, 1), "B": (15, 2)}
    batch = demand.monthly_stats(demand.monthly_demand(movements.weighted_movements(tables)))
    assert sorted(found.collect()) == sorted(batch.select(found.columns).collect())


def test_failed_refresh_leaves_views_and_pointer(spark, monkeypatch):
    source, target = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("erp-", "refresh-"))
    _write_tables(spark, _small_erp(), source)
    refresh.refresh_all(spark, source, target=target)
    run, rows = refresh.current_run(spark, target), spark.table("staged_movements").count()
    larger = tempfile.mkdtemp(prefix="erp-", dir="/tmp")
    more = _small_erp()
    more.issue("00001", tenth(2025, 4), 40)
    _write_tables(spark, more, larger)

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh.sales, "sales_variability", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_all(spark, larger, target=target)
    assert refresh.current_run(spark, target) == run
    assert spark.table("staged_movements").count() == rows


def _opened(df):
    """The blocks that the scan of ``df`` is limited to."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    (limit,) = re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)
    return [int(n) for n in re.findall(r"\d+", re.sub(r"#\d+L?", "", limit))]


def test_runs_open_only_the_blocks_of_their_documents(spark, monkeypatch):
    monkeypatch.setattr(incremental, "block_of", lambda key: landing.block_of(key, 10))
    monkeypatch.setattr(incremental, "touched_blocks", lambda documents, key: landing.touched_blocks(documents, key, 10))
    b = ErpBuilder().add("products", product("A", "a", 1001, 1, 1), product("B", "b", 1001, 1, 1))
    for i in range(1, 41):
        b.issue("A", dt.datetime(2025, 1, 1) + dt.timedelta(days=i), i)
    folder, target = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("blocks-", "incremental-"))
    tables = landing.land_in_blocks(b.build(spark), folder, size=10)
    scanned, opened = [], []
    weigh, store = movements.weighted_movements, incremental.stored_movements

    def watched(scoped, settings):
        scanned.append(_opened(scoped.issue_lines))
        return weigh(scoped, settings)

    monkeypatch.setattr(incremental.movements, "weighted_movements", watched)
    monkeypatch.setattr(incremental, "stored_movements", lambda spark, target, blocks=None: (opened.append(blocks), store(spark, target, blocks))[1])
    for day in (31, 35, 36):
        incremental.refresh_movements(spark, tables, target, until=dt.datetime(2025, 1, 1) + dt.timedelta(days=day))
    assert scanned == [[0, 1, 2, 3], [3], [3]]
    assert opened == [[3], [3]]
    # Document 5 is corrected long after: its block is opened again, beside that of the latest documents.
    correction = ErpBuilder().add("products", product("A", "a", 1001, 1, 1), product("B", "b", 1001, 1, 1))
    correction.add("issue_headers", (5, dt.datetime(2025, 1, 6), dt.datetime(2025, 3, 1))).add("issue_lines", (5, "B", Decimal(500)))
    landing.land_in_blocks(correction.build(spark), folder, size=10)
    incremental.refresh_movements(spark, tables, target)
    assert scanned[-1] == [0, 3, 4] and opened[-1] == [0, 3, 4]


def test_combined_runs_hold_the_same_rows(spark):
    b = ErpBuilder().add("products", product("A", "a", 1001, 1, 1))
    for day in range(1, 6):
        b.issue("A", dt.datetime(2025, 1, day), day)
    tables, target = b.build(spark), tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    assert incremental.combine_runs(spark, target) == []
    for day in range(1, 5):
        incremental.refresh_movements(spark, tables, target, until=dt.datetime(2025, 1, day))
    again = tables.with_table("issue_headers", spark.createDataFrame([(2, dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 5))], ERP_SCHEMAS["issue_headers"]))
    again = again.with_table("issue_lines", spark.createDataFrame([(2, "A", Decimal(70))], ERP_SCHEMAS["issue_lines"]))
    incremental.refresh_movements(spark, again, target)
    incremental.refresh_monthly_stats(spark, target)

    def quantities():
        return sorted(r["quantity"] for r in incremental.current_movements(spark, target).collect())

    def runs():
        return incremental.stored_movements(spark, target).select("_run").distinct().count()

    assert (quantities(), runs()) == ([1, 3, 4, 70], 4)
    assert incremental.combine_runs(spark, target, more_than=4) == []
    assert incremental.combine_runs(spark, target, more_than=3) == [0]
    assert (quantities(), runs()) == ([1, 3, 4, 70], 1)
    # Later runs replace combined rows as any others.
    later = again.with_table("issue_headers", spark.createDataFrame([(2, dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 6))], ERP_SCHEMAS["issue_headers"]))
    incremental.refresh_movements(spark, later, target)
    incremental.refresh_monthly_stats(spark, target)
    assert (quantities(), runs()) == ([1, 3, 4, 70], 2)
    assert incremental.current_monthly_stats(spark, target).first()["monthly_sum"] == 78


def test_rows_of_a_run_that_failed_never_count(spark, monkeypatch):
    b = ErpBuilder().add("products", product("A", "a", 1001, 1, 1))
    b.issue("A", dt.datetime(2025, 1, 1), 1)
    b.issue("A", dt.datetime(2025, 1, 2), 2)
    tables, target = b.build(spark), tempfile.mkdtemp(prefix="incremental-", dir="/tmp")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(incremental, "_commit", stop)
        incremental.refresh_movements(spark, tables, target)
    assert incremental.current_movements(spark, target).count() == 0
    incremental.refresh_movements(spark, tables, target, until=dt.datetime(2025, 1, 1))
    assert [r["quantity"] for r in incremental.current_movements(spark, target).collect()] == [1]


def test_reading_movements_shuffles_no_history(spark):
    b = ErpBuilder().add("products", product("A", "a", 1001, 1, 1))
    b.issue("A", dt.datetime(2025, 1, 1), 1)
    target = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    incremental.refresh_movements(spark, b.build(spark), target)
    found = incremental.current_movements(spark, target)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r["quantity"] for r in found.collect()] == [1]


def test_landing_copies_only_the_named_tables(spark):
    b = ErpBuilder().add("products", product("A", "a", 1001, 1, 1))
    b.issue("A", dt.datetime(2025, 1, 1), 1)
    folder, target = (tempfile.mkdtemp(prefix=p, dir="/tmp") for p in ("blocks-", "incremental-"))
    tables = landing.land_in_blocks(b.build(spark), folder, names=landing.MOVEMENT_TABLES)
    assert {p.stem for p in Path(folder).iterdir()} == set(landing.MOVEMENT_TABLES)
    assert incremental.refresh_movements(spark, tables, target).count() == 1
