"""Every batch job against its reference SQL on the same Parquet files."""

import os

import pytest

from stocklens.plans import jobs
from stocklens.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    rows = assert_same_rows(df, sf001, REFERENCE_SQL[name])
    if name != "catalog_key_check":
        assert rows > 0


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    # The odd tables carry NULLs, repeated rows and repeated keys.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, REFERENCE_SQL[name])


ORDERED = (
    "stock_policy", "stock_policy_30_day", "stock_policy_moulded", "stock_policy_other", "product_dimension",
    "product_frequency", "product_statistics", "purchase_schedule", "purchase_review", "monthly_net_sales",
    "sales_report_export", "late_postings", "review_by_supplier",
)


@pytest.mark.parametrize("name", ORDERED)
def test_published_order_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, REFERENCE_SQL[name], ordered=True)
