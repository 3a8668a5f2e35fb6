"""Dimensions, fact grains and management reports against equivalent SQL."""

import datetime as dt

import pytest
from tallyhouse.plans import facts as F
from tallyhouse.plans import reports as R
from tests.oracle import assert_same_bag

AS_OF = dt.date(2025, 3, 1)


@pytest.mark.parametrize("fn,sql", [
    (R.report_last_purchase_recency, R.LAST_PURCHASE_RECENCY_SQL),
    (R.report_last_purchase_recency_exact, R.LAST_PURCHASE_RECENCY_EXACT_SQL),
])
def test_recency_reports(spark, sf001, fn, sql):
    fixed = sql.replace("CURRENT_DATE", "DATE '2025-03-01'")
    assert_same_bag(fn(spark, sf001, as_of=AS_OF), sf001, fixed)


def test_stacked_fact_written_and_replaced(spark, sf001, scratch):
    target = f"{scratch}/fact_sales"
    first = F.load_fact_sales(spark, sf001, target=target)
    assert_same_bag(first, sf001, F.FACT_SALES_SQL)
    rows = first.count()
    again = F.load_fact_sales(spark, sf001, target=target)
    assert again.count() == rows
    grains = {r["grain"] for r in spark.read.parquet(target).select("grain").distinct().collect()}
    assert grains == {"product", "customer", "employee_store", "store_day", "last_purchase"}


def test_grain_filter_prunes_other_branches(spark, sf001):
    plan = R.report_customer_spend(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Union" not in plan and "Window" not in plan
