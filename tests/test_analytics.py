"""Analytical reports against equivalent SQL."""

import datetime as dt

import pytest

from tallyhouse.plans import analytics as A
from tests.oracle import assert_same_bag, duck_rows, rows_of

AS_OF = dt.date(2025, 3, 1)

CASES = [
    (A.monthly_sales_by_store, A.MONTHLY_SALES_BY_STORE_SQL),
    (A.sales_by_state_month, A.SALES_BY_STATE_MONTH_SQL),
    (A.employee_rank_within_store, A.EMPLOYEE_RANK_WITHIN_STORE_SQL),
    (A.top_products_per_category, A.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (A.customer_cohort_retention, A.CUSTOMER_COHORT_RETENTION_SQL),
    (A.top_customers_per_month, A.TOP_CUSTOMERS_PER_MONTH_SQL),
    (A.store_hourly_traffic, A.STORE_HOURLY_TRAFFIC_SQL),
    (A.store_cumulative_daily_revenue, A.STORE_CUMULATIVE_DAILY_REVENUE_SQL),
    (A.visits_rollup_store_calendar, A.VISITS_ROLLUP_STORE_CALENDAR_SQL),
    (A.sales_rollup_type_category_product, A.SALES_ROLLUP_TYPE_CATEGORY_PRODUCT_SQL),
    (A.category_year_over_year, A.CATEGORY_YEAR_OVER_YEAR_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_analytics_against_sql(spark, data_root, fn, sql, sf):
    src = f"{data_root}/{sf}"
    assert_same_bag(fn(spark, src), src, sql)


@pytest.mark.parametrize("fn,sql", [
    (A.customer_rfm, A.CUSTOMER_RFM_SQL),
    (A.lapsed_customers, A.LAPSED_CUSTOMERS_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_as_of_reports(spark, data_root, fn, sql, sf):
    src = f"{data_root}/{sf}"
    fixed = sql.replace("CURRENT_DATE", "DATE '2025-03-01'")
    assert_same_bag(fn(spark, src, as_of=AS_OF), src, fixed)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spend_ranking_is_ordered(spark, data_root, sf):
    src = f"{data_root}/{sf}"
    got = rows_of(A.rank_customers_by_spend(spark, src))
    assert got == duck_rows(src, A.RANK_CUSTOMERS_BY_SPEND_SQL)
