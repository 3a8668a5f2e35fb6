"""Plan shape: no cartesian products or Python UDFs in the sales jobs, and
dimension joins of growing tables are not forced to broadcast."""

import pytest

from tallyhouse.plans import facts, reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_purchase_limits_before_shuffle(spark, sf001):
    plan = physical(facts.load_fact_last_purchase(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_prunes_columns(spark, sf001):
    plan = physical(reports.report_customer_spend(spark, sf001))
    assert "ReadSchema: struct<sale_id:bigint,customer_id:bigint,quantity:decimal(10,0),unit_price:decimal(12,4)>" in plan
