"""Bucketed landing: the document joins run without a shuffle and give the same rows."""

import contextlib
import io
import tempfile

from stocklens.operators import movements, policy
from stocklens.sources.landing import land_bucketed
from stocklens.sources.tables import ErpTables


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_bucketed_tables_join_documents_without_exchange(spark, sf0001):
    target = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    landed = land_bucketed(spark, sf0001, target, "erp_landing_test", buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        monthly = policy.monthly_with_attributes(movements.weighted_movements(landed))
        plan = _plan(monthly)
        assert "Exchange hashpartitioning(issue_id" not in plan
        assert "Exchange hashpartitioning(requisition_id" not in plan
        plain = policy.monthly_with_attributes(movements.weighted_movements(ErpTables(spark, sf0001)))
        assert monthly.exceptAll(plain).count() == 0 and plain.exceptAll(monthly).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
