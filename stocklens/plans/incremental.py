"""Incremental refresh of the movement table and of the monthly statistics.

Instead of reloading everything every minute, a run merges only the issue documents posted after the high-water mark of
the last committed run. Movements are stored by block of document numbers and, within a block, by the run that wrote
them, so a run opens only the blocks of its documents. When it carries a document that an earlier run already stored, it
records the earlier (document, run) pair as superseded, and readers drop those rows. A run writes its rows first and
commits its mark last: readers never see a failed run, and the next one starts from the previous mark.
``combine_runs`` turns the many small runs of a block into one.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.config import MovementSettings
from stocklens.operators import demand, movements
from stocklens.sources.landing import BLOCK, block_of, touched_blocks
from stocklens.sources.snapshot import read_existing
from stocklens.sources.tables import ErpTables
from stocklens.streaming.upsert import read_current, upsert

RUN = "_run"
MOVEMENT_SCHEMA = (
    "code string, description string, moved_at timestamp_ntz, quantity bigint, group_name string, min_stock bigint, "
    f"lead_time bigint, issue_id bigint, {BLOCK} bigint, {RUN} bigint"
)
SUPERSEDED_SCHEMA = f"issue_id bigint, {RUN} bigint, {BLOCK} bigint, _by_run bigint"
COMBINED_SCHEMA = f"{BLOCK} bigint, _from_run bigint"
MARK_SCHEMA = "run bigint, mark string, merged boolean"
STATS_SCHEMA = (
    "code string, monthly_sum bigint, monthly_min bigint, monthly_max bigint, monthly_mean double, "
    "monthly_stddev double, monthly_median double, monthly_count bigint, monthly_q1 double, monthly_q3 double"
)


def _marks(spark: SparkSession, target: str) -> DataFrame:
    marks = read_existing(spark, f"{target}/_marks", MARK_SCHEMA, "json")
    return spark.createDataFrame([], MARK_SCHEMA) if marks is None else marks


def last_commit(spark: SparkSession, target: str) -> tuple[int, dt.datetime | None]:
    """Number and posted_at high-water mark of the last committed run (0, None before any)."""
    row = _marks(spark, target).orderBy(F.desc("run")).first()
    return (int(row["run"]), dt.datetime.fromisoformat(row["mark"])) if row else (0, None)


def _next_run(last: int) -> int:
    """A number above every earlier run's, failed ones included, whose files must not count with this run's."""
    return max(last + 1, time.time_ns() // 1000)


def _commit(spark: SparkSession, target: str, run: int, mark: dt.datetime, merged: bool) -> None:
    spark.createDataFrame([(run, mark.isoformat(), merged)], MARK_SCHEMA).coalesce(1).write.mode("append").json(f"{target}/_marks")


def _committed(spark: SparkSession, target: str, part: str, column: str, schema: str, blocks: list[int] | None) -> DataFrame:
    """Rows under ``target/part`` that committed runs wrote, of all blocks or of some."""
    rows = read_existing(spark, f"{target}/{part}", schema)
    if rows is None:
        return spark.createDataFrame([], schema).limit(0)  # known to be empty, so that joins with it move no rows
    runs = _marks(spark, target).select(F.col("run").alias(column))
    return (rows if blocks is None else rows.where(F.col(BLOCK).isin(blocks))).join(runs, column, "left_semi")


def stored_movements(spark: SparkSession, target: str, blocks: list[int] | None = None) -> DataFrame:
    """Movement rows with their document, block and run: each document's from the latest run that merged it."""
    rows = _committed(spark, target, "movements", RUN, MOVEMENT_SCHEMA, blocks)
    combined = _committed(spark, target, "_combined", "_from_run", COMBINED_SCHEMA, blocks)
    start = combined.groupBy(BLOCK).agg(F.max("_from_run").alias("_from_run"))
    replaced = _committed(spark, target, "_superseded", "_by_run", SUPERSEDED_SCHEMA, blocks).select("issue_id", RUN)
    valid = rows.join(F.broadcast(start), BLOCK, "left").where(F.col("_from_run").isNull() | (F.col(RUN) >= F.col("_from_run"))).drop("_from_run")
    return valid.join(replaced, ["issue_id", RUN], "left_anti")


def current_movements(spark: SparkSession, target: str) -> DataFrame:
    """The stored movement table."""
    return stored_movements(spark, target).select(*movements.MOVEMENT_COLUMNS)


def _write_run(rows: DataFrame, target: str, run: int) -> None:
    by_block = rows.hint("rebalance", BLOCK)  # a few files per block
    by_block.withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(BLOCK, RUN).parquet(f"{target}/movements")


def refresh_movements(spark: SparkSession, tables: ErpTables, target: str, until: dt.datetime | None = None,
                      settings: MovementSettings = MovementSettings()) -> DataFrame | None:
    """Merge the documents posted after the last mark (and up to ``until``, when given).

    With ``tables`` stored by block of document numbers, only the blocks of these documents are read. Returns the merged
    movement rows of this run, or None when nothing was new.
    """
    last, mark = last_commit(spark, target)
    window = F.lit(True) if mark is None else F.col("posted_at") > F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")
    if until is not None:
        window = window & (F.col("posted_at") <= F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz"))
    new_headers = tables.issue_headers.where(window)
    new_mark = new_headers.agg(F.max("posted_at")).first()[0]
    if new_mark is None:
        return None
    run = _next_run(last)
    scoped = tables.for_documents(new_headers, "issue_id")
    weighted = movements.weighted_movements(scoped.with_table("issue_headers", new_headers), settings)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("weight").cast("int")))
    rows = weighted.select(*movements.MOVEMENT_COLUMNS, "issue_id", block_of("issue_id"), copies.alias("_copy")).drop("_copy")
    if last:
        _record_superseded(spark, target, new_headers.select("issue_id"), run)
    _write_run(rows, target, run)
    _commit(spark, target, run, new_mark, merged=True)
    written = _committed(spark, target, "movements", RUN, MOVEMENT_SCHEMA, None)
    return written.where(F.col(RUN) == run).drop(RUN, BLOCK)


def _record_superseded(spark: SparkSession, target: str, documents: DataFrame, run: int) -> None:
    """Mark earlier stored rows of ``documents`` as replaced by ``run``, reading only their blocks."""
    stored = stored_movements(spark, target, touched_blocks(documents, "issue_id")).select("issue_id", RUN, BLOCK)
    pairs = stored.join(documents, "issue_id", "left_semi").distinct()
    pairs.withColumn("_by_run", F.lit(run)).write.mode("append").partitionBy(BLOCK, "_by_run").parquet(f"{target}/_superseded")


def combine_runs(spark: SparkSession, target: str, more_than: int = 60) -> list[int]:
    """Rewrite every block that holds more than ``more_than`` runs as one run; returns these blocks.

    Readers switch to the combined rows when the run is committed. Call it between refreshes, such as once an hour; the
    files of the replaced runs stay until the table's owner deletes them.
    """
    last, mark = last_commit(spark, target)
    if not last:
        return []
    runs = stored_movements(spark, target).groupBy(BLOCK).agg(F.count_distinct(RUN).alias("runs"))
    blocks = sorted(row[BLOCK] for row in runs.where(F.col("runs") > more_than).collect())  # one row per block
    if blocks:
        run = _next_run(last)
        _write_run(stored_movements(spark, target, blocks).drop(RUN), target, run)
        starts = spark.createDataFrame([(block, run) for block in blocks], COMBINED_SCHEMA)
        starts.coalesce(1).write.mode("append").parquet(f"{target}/_combined")
        _commit(spark, target, run, mark, merged=False)
    return blocks


def refresh_monthly_stats(spark: SparkSession, target: str) -> None:
    """Bring the monthly statistics up to the last committed movement run.

    The statistics have a mark of their own, so runs whose statistics failed are caught up by the next call. Codes of
    new rows and of the rows they replaced are worked out again. A code without movements left keeps a row of NULLs,
    which readers skip.
    """
    merged = _marks(spark, target).where("merged")  # combining runs changes no rows
    committed = merged.agg(F.max("run")).first()[0] or 0
    marks = read_existing(spark, f"{target}/_stats_marks", "run bigint", "json")
    done = (marks.agg(F.max("run")).first()[0] if marks is not None else None) or 0
    if done == committed:
        return
    rows = _committed(spark, target, "movements", RUN, MOVEMENT_SCHEMA, None)
    new_runs = merged.where(F.col("run") > done).select(F.col("run").alias(RUN))
    superseded = _committed(spark, target, "_superseded", "_by_run", SUPERSEDED_SCHEMA, None)
    replaced = superseded.where(F.col("_by_run") > done).select("issue_id", RUN)
    touched = rows.join(new_runs, RUN, "left_semi").select("code").union(
        rows.join(replaced, ["issue_id", RUN], "left_semi").select("code")
    ).distinct()
    history = current_movements(spark, target).join(touched, "code", "left_semi")
    weighted = history.withColumn("weight", F.lit(1).cast("bigint"))
    stats = touched.join(demand.monthly_stats(demand.monthly_demand(weighted)), "code", "left")
    bucket = F.pmod(F.hash("code"), F.lit(64))
    upsert(stats.withColumn("code_bucket", bucket), f"{target}/monthly_stats", ["code"], "code_bucket")
    spark.createDataFrame([(committed,)], "run bigint").write.mode("append").json(f"{target}/_stats_marks")


def current_monthly_stats(spark: SparkSession, target: str) -> DataFrame:
    """The upserted monthly statistics, one row per code that has movements."""
    return read_current(spark, f"{target}/monthly_stats", STATS_SCHEMA).where(F.col("monthly_count").isNotNull())
