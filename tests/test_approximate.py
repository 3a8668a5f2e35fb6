"""Approximate jobs checked against exact answers computed by brute force."""

import math

import pytest

from tallyhouse.plans import approximate as X
from tests.oracle import duck_rows

EXACT_BUYERS = """
WITH lines AS (SELECT DISTINCT * FROM sale_records)
SELECT e.store_id, CAST(date_trunc('month', l.sold_at) AS DATE) AS month, COUNT(*) AS lines,
       COUNT(DISTINCT l.customer_id) AS buyers
FROM lines l JOIN employees e ON l.employee_id = e.employee_id GROUP BY 1, 2"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_buyers_within_bounds(spark, data_root, sf):
    src = f"{data_root}/{sf}"
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck_rows(src, EXACT_BUYERS)}
    got = {(r["store_id"], r["month"]): (r["lines"], r["approx_buyers"])
           for r in X.approx_distinct_buyers_per_store_month(spark, src).collect()}
    assert got.keys() == want.keys()
    for k, (lines, exact) in want.items():
        g_lines, est = got[k]
        assert g_lines == lines
        assert abs(est - exact) <= (1 if exact < 20 else 0.05 * exact), (k, est, exact)


PRICES = """
WITH lines AS (SELECT DISTINCT * FROM sale_records)
SELECT p.category_id, l.unit_price FROM lines l JOIN products p ON l.product_id = p.product_id
WHERE l.unit_price IS NOT NULL"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_price_quantiles_rank_error(spark, data_root, sf):
    src = f"{data_root}/{sf}"
    by_cat = {}
    for cat, price in duck_rows(src, PRICES):
        by_cat.setdefault(cat, []).append(price)
    got = X.approx_price_quantiles_by_category(spark, src).collect()
    assert {r["category_id"] for r in got} == set(by_cat)
    for r in got:
        prices = sorted(by_cat[r["category_id"]])
        n = len(prices)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks, (col, v)
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n), (r["category_id"], col)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_root, sf):
    src = f"{data_root}/{sf}"
    rows = duck_rows(src, "SELECT product_id, COUNT(DISTINCT sale_id) FROM sale_records GROUP BY 1")
    n = duck_rows(src, "SELECT COUNT(DISTINCT sale_id) FROM sale_records")[0][0]
    got = {r["product_id"]: r for r in X.approx_top_products(spark, src).collect()}
    for pid, c in rows:
        if c >= 0.01 * n:
            assert pid in got and abs(got[pid]["est_lines"] - c) <= 0.001 * n
            assert abs(got[pid]["share"] - c / n) <= 0.001
        if c < 0.009 * n:
            assert pid not in got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sample_sizes_and_membership(spark, data_root, sf):
    src = f"{data_root}/{sf}"
    sizes = dict(duck_rows(src, """WITH lines AS (SELECT DISTINCT * FROM sale_records)
        SELECT e.store_id, COUNT(*) FROM lines l JOIN employees e USING (employee_id) GROUP BY 1"""))
    source = {r[0]: r for r in duck_rows(src, "SELECT DISTINCT * FROM sale_records")}
    emp_store = dict(duck_rows(src, "SELECT employee_id, store_id FROM employees"))
    got = X.sample_sales_per_store(spark, src, seed=7).collect()
    per_store = {}
    for r in got:
        per_store[r["store_id"]] = per_store.get(r["store_id"], 0) + 1
        s = source[r["sale_id"]]
        assert (r["customer_id"], r["product_id"], r["employee_id"], r["sold_at"], r["quantity"], r["unit_price"]) == s[1:]
        assert emp_store[r["employee_id"]] == r["store_id"]
    assert per_store == {k: math.ceil(v / 100) for k, v in sizes.items()}
    assert len({r["sale_id"] for r in got}) == len(got)
    again = {r["sale_id"] for r in X.sample_sales_per_store(spark, src, seed=7).collect()}
    assert again == {r["sale_id"] for r in got}


def test_sample_fallback_for_tiny_strata(spark):
    rows = [(i, 1, 1, 1, 10 if i % 2 else 20, None, None, None) for i in range(1, 40)]
    lines = spark.createDataFrame(rows, "sale_id long, customer_id long, product_id long, x long, employee_id long, "
                                        "sold_at timestamp_ntz, quantity decimal(10,0), unit_price decimal(12,4)").drop("x")
    emps = spark.createDataFrame([(10, 1), (20, 2)], "employee_id long, store_id long")
    got = X.stratified_sample(lines, emps, fraction=0.5, seed=1).collect()
    counts = {}
    for r in got:
        counts[r["store_id"]] = counts.get(r["store_id"], 0) + 1
    assert counts == {1: 10, 2: 10}
