"""One repeatable batch run that rebuilds every landing table, staged view and report.

The run checks catalogue keys first and stops before writing anything when a code
or group id repeats. Outputs go to a new run folder under the target; the
``current`` pointer moves to it only after every output is written, so readers keep
seeing the previous complete run when a check or a write fails. The movement facts
and the monthly demand are written once and read back by every report that needs
them, which also cuts the lineage of the later stages.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.config import DEDICATED_GROUPS, GROUP_MOULDED, GROUP_PACKAGING, GROUP_PAINTING, GROUP_PREPARATION, GROUP_SUSEPE, PolicySettings
from stocklens.operators import demand, frequency, movements, policy, purchasing, quality, sales
from stocklens.session import shared_dir
from stocklens.sources.snapshot import publish_view, read_existing, write_delimited, write_snapshot
from stocklens.sources.tables import ErpTables


POINTER_SCHEMA = "run_dir string, finished_at string, as_of string"


class CatalogKeyError(RuntimeError):
    """Raised when product codes or group ids repeat; nothing has been written."""


def current_run(spark: SparkSession, target: str) -> str | None:
    """Folder of the last complete run under ``target``, or None."""
    runs = read_existing(spark, f"{target}/current", POINTER_SCHEMA, "json")
    row = runs.orderBy(F.desc("finished_at")).first() if runs is not None else None
    return row["run_dir"] if row else None


def read_output(spark: SparkSession, target: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{current_run(spark, target)}/{name}")


def refresh_all(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Rebuild everything from the ERP tables in ``source_dir``; returns rows written per output."""
    tables = ErpTables(spark, source_dir)
    repeats = quality.catalog_key_check(tables.products, tables.product_groups).count()
    if repeats:
        raise CatalogKeyError(f"{repeats} catalogue keys repeat; catalog_key_check lists them")

    target = (target or f"{shared_dir(spark)}/refresh").rstrip("/")
    run_dir = f"{target}/runs/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    counts: dict[str, int] = {}
    views: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        write_snapshot(df, f"{run_dir}/{name}")
        stored = spark.read.parquet(f"{run_dir}/{name}")
        counts[name] = stored.count()
        return stored

    def view(name: str, df: DataFrame) -> None:
        views[name] = df  # published when the run is complete
        counts[name] = df.count()

    weighted = store("_weighted_movements", movements.weighted_movements(tables))
    del counts["_weighted_movements"]
    store("extract_movements", movements.expand(weighted))
    monthly = store("monthly_demand", demand.monthly_demand(weighted))
    line = store("extract_line_stats", demand.line_stats(weighted))
    month_stats = store("extract_monthly_stats", demand.monthly_stats(monthly))
    attributes = movements.product_attributes(weighted)
    dimension = store("product_dimension", movements.product_dimension(weighted).orderBy("code"))
    staged_line = store("staged_line_stats", demand.stage_stats(line, "line"))
    staged_month = store("staged_monthly_stats", demand.stage_stats(month_stats, "monthly"))
    combined = store("combined_stats", demand.combined_stats(staged_line, staged_month))
    profile = store("demand_profile", demand.demand_profile(weighted))
    view("staged_movements", movements.stage_movements(spark.read.parquet(f"{run_dir}/extract_movements")))

    if as_of is None:
        # The latest month with demand, as the reports default to.
        as_of = monthly.agg(F.max("month")).first()[0] or dt.date.today()

    def report(**kwargs) -> DataFrame:
        return policy.stock_policy(policy.monthly_from_tables(monthly, dimension), as_of, **kwargs)

    store("stock_policy", report().orderBy(F.asc_nulls_last("description"), "code"))
    store(
        "stock_policy_30_day",
        report(settings=PolicySettings(status_days=30)).orderBy(
            F.asc_nulls_last("group_name"), F.desc_nulls_last("monthly_mean"), "code"
        ),
    )
    for name, group in (
        ("stock_policy_moulded", GROUP_MOULDED),
        ("stock_policy_preparation", GROUP_PREPARATION),
        ("stock_policy_susepe", GROUP_SUSEPE),
        ("stock_policy_packaging", GROUP_PACKAGING),
        ("stock_policy_painting", GROUP_PAINTING),
    ):
        grouped = report(previous=True, include=(group,), with_stddev=True)
        store(name, grouped.orderBy(F.asc_nulls_last("description"), "code"))
    store(
        "stock_policy_other",
        report(previous=True, exclude=DEDICATED_GROUPS).orderBy(
            F.asc_nulls_last("group_name"), F.asc_nulls_last("description"), "code"
        ),
    )

    purchases = store(
        "extract_purchases",
        purchasing.extract_purchases(tables.purchase_lines, tables.purchase_headers, tables.suppliers),
    )
    staged_purchases = purchasing.stage_purchases(purchases)
    view("staged_purchases", staged_purchases)
    store("purchase_schedule", purchasing.purchase_schedule(staged_purchases))
    store("purchase_review", purchasing.order_review(purchasing.purchase_review(staged_purchases, profile)))

    store("group_frequency", frequency.group_frequency(weighted))
    shares = store(
        "product_frequency",
        frequency.product_frequency(weighted).orderBy(F.desc_nulls_last("group_count"), F.desc_nulls_last("item_count")),
    )
    store(
        "product_statistics",
        dimension.select("code", "description", "group_name")
        .join(combined.drop("monthly_sum"), "code")
        .join(shares.select("code", "group_count", "item_count", "share"), "code")
        .orderBy(F.desc_nulls_last("group_count"), F.desc_nulls_last("share"), "code"),
    )
    store("movement_null_report", quality.null_report(movements.stage_movements(weighted)))

    lines = sales.sales_lines(tables.invoices, tables.invoice_lines, tables.products, tables.brands)
    variability = store("sales_variability", sales.sales_variability(lines))
    write_delimited(sales.sales_report_lines(variability), f"{run_dir}/sales_report")

    finished = dt.datetime.now(dt.timezone.utc).isoformat()
    pointer = spark.createDataFrame([(run_dir, finished, as_of.isoformat())], POINTER_SCHEMA)
    pointer.write.mode("append").json(f"{target}/current")
    for name, df in views.items():
        publish_view(df, name)
    return spark.createDataFrame(sorted(counts.items()), "output string, row_count bigint")
