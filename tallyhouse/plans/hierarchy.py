"""Store parent chains and sales rolled up to the top store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import line_amount, round_money
from tallyhouse.operators.graph import resolve_chains
from tallyhouse.operators.lines import sale_lines
from tallyhouse.sources import open_source


def hierarchy_roots(stores: DataFrame) -> DataFrame:
    chains = resolve_chains(stores.select("store_id", "parent_store_id"), "store_id", "parent_store_id")
    return chains.select("store_id", F.col("kind").alias("status"), F.col("end").alias("root_store_id"), "depth")


def store_hierarchy_roots(spark, source_dir):
    return hierarchy_roots(open_source(spark, source_dir).table("stores"))


def hierarchy_rollup(lines: DataFrame, employees: DataFrame, roots: DataFrame) -> DataFrame:
    """Lines placed at the employee's store, then at that store's top store;
    unknown stores and stores in loops roll up to a null top store."""
    per_emp = lines.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_n"), F.sum(line_amount()).alias("_raw"))
    per_store = per_emp.join(employees.select("employee_id", "store_id"), "employee_id").groupBy("store_id").agg(
        F.sum("_n").alias("_n"), F.sum("_raw").alias("_raw"))
    placed = per_store.join(roots.select("store_id", "root_store_id"), "store_id", "left")
    return placed.groupBy("root_store_id").agg(
        F.count_distinct("store_id").alias("stores"), F.sum("_n").alias("lines"),
        round_money(F.sum("_raw")).alias("amount"))


def store_hierarchy_sales_rollup(spark, source_dir):
    src = open_source(spark, source_dir)
    lines = sale_lines(src.table("sale_records"), ["employee_id", "quantity", "unit_price"])
    return hierarchy_rollup(lines, src.table("employees"), hierarchy_roots(src.table("stores")))


# Equivalent SQL (DuckDB dialect): a recursive walk, one step per row -----------

STORE_HIERARCHY_ROOTS_SQL = """
WITH RECURSIVE walk(start, cur, depth, path) AS (
  SELECT store_id, store_id, 0, [store_id] FROM stores
  UNION ALL
  SELECT w.start, s.parent_store_id, w.depth + 1, list_append(w.path, s.parent_store_id)
  FROM walk w JOIN stores s ON s.store_id = w.cur
  JOIN stores p ON p.store_id = s.parent_store_id
  WHERE NOT list_contains(w.path, s.parent_store_id)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start),
judged AS (
  SELECT l.start AS store_id, s0.parent_store_id AS own_parent, l.cur, l.depth, e.parent_store_id AS end_parent,
         (SELECT COUNT(*) FROM stores x WHERE x.store_id = e.parent_store_id) AS parent_exists
  FROM last l JOIN stores s0 ON s0.store_id = l.start JOIN stores e ON e.store_id = l.cur)
SELECT store_id,
  CASE WHEN own_parent IS NULL THEN 'root' WHEN end_parent IS NULL THEN 'ok'
       WHEN parent_exists = 0 THEN 'dangling' ELSE 'cycle' END AS status,
  CASE WHEN end_parent IS NULL OR parent_exists = 0 THEN cur END AS root_store_id,
  CAST(CASE WHEN end_parent IS NULL OR parent_exists = 0 THEN depth END AS INTEGER) AS depth
FROM judged
"""

STORE_HIERARCHY_SALES_ROLLUP_SQL = f"""
WITH roots AS ({STORE_HIERARCHY_ROOTS_SQL}),
lines AS (SELECT DISTINCT * FROM sale_records),
placed AS (SELECT e.store_id, r.root_store_id, l.unit_price * l.quantity AS amt
           FROM lines l JOIN employees e ON l.employee_id = e.employee_id
           LEFT JOIN roots r ON e.store_id = r.store_id)
SELECT root_store_id, COUNT(DISTINCT store_id) AS stores, COUNT(*) AS lines,
       CAST(ROUND(SUM(amt), 2) AS DECIMAL(18,2)) AS amount
FROM placed GROUP BY root_store_id
"""
