"""A warehouse load that sets rows aside instead of stopping at them.

`build_warehouse` publishes nothing while a row breaks a constraint.  This load
takes such rows out of the dimensions, and with them the sale lines that refer
to them, keeps both in a quarantine, and publishes the rest.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_CALENDAR, Calendar, source_tag, stable_location
from tallyhouse.operators.joins import join_small
from tallyhouse.operators.lines import sale_lines
from tallyhouse.plans.facts import LINE_COLUMNS
from tallyhouse.plans.reports import published_reports
from tallyhouse.plans.warehouse import build_tables, publish_tables, stage_tables
from tallyhouse.schemas import LOAD_TABLES, WAREHOUSE_KEYS, WAREHOUSE_MAX_LENGTH, WAREHOUSE_UNIQUE
from tallyhouse.sources import RunStore, open_source
from tallyhouse.sources.sinks import store_once

# The columns that each report adds up: a quantity and an amount.
REPORT_TOTALS = {
    "sales_by_type_category": ("total_quantity", "total_amount"),
    "customer_spend": (None, "total_amount"),
    "sales_by_employee_store": ("total_quantity", "total_amount"),
    "visits_by_store_day": ("visits", None),
    "last_purchase_recency": (None, "amount"),
}


def with_reason(name: str, dim: DataFrame) -> DataFrame:
    """A dimension with `reason`: why a row is set aside, or null.

    Reasons are a missing name, a text longer than its column, and a value that
    must be unique but already belongs to a row with a smaller key.
    """
    key = WAREHOUSE_KEYS[name][0]
    reasons = [F.when(F.col(c).isNull(), f"{c} is missing") for c in dim.columns if c.endswith("_name")]
    reasons += [F.when(F.length(c) > most, f"{c} is too long") for c, most in WAREHOUSE_MAX_LENGTH.get(name, {}).items()]
    out = dim
    for c in WAREHOUSE_UNIQUE.get(name, ()):
        repeated = dim.where(F.col(c).isNotNull()).groupBy(c).agg(F.min(key).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
        out = out.join(repeated.select(c, F.col("_first").alias(f"_first_{c}")), c, "left")
        reasons.append(F.when(F.col(key) > F.col(f"_first_{c}"), f"{c} is taken"))
    return out.select(*dim.columns, (F.coalesce(*reasons) if reasons else F.lit(None).cast("string")).alias("reason"))


def lines_with_reason(lines: DataFrame, employees: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """Sale lines with `reason`: which of their product, customer, employee and store was not kept.

    The keys that were not kept are found among the distinct keys of the lines,
    so the lines themselves are not shuffled to meet a dimension.
    """
    customers = kept["dim_customer"].select(F.col("customer_id").cast("long").alias("customer_id"))
    at_kept_store = employees.select("employee_id", "store_id").join(kept["dim_store"].select("store_id"), "store_id", "left_semi")
    known = {
        "product": ("product_id", kept["dim_product"]), "customer": ("customer_id", customers),
        "employee": ("employee_id", kept["dim_employee"]), "store": ("employee_id", at_kept_store),
    }
    out = lines
    for what, (key, parents) in known.items():
        lost = lines.select(key).distinct().join(parents.select(key), key, "left_anti").withColumn(f"_no_{what}", F.lit(f"{what} was not kept"))
        out = join_small(out, lost, key, "left")
    return out.select(*lines.columns, F.coalesce(*[F.col(f"_no_{what}") for what in known]).alias("reason"))


def load_accepted(spark: SparkSession, source_dir: str, root: str | None = None, calendar: Calendar = DEFAULT_CALENDAR) -> RunStore:
    """Stage the source once, set rows aside, and publish a warehouse from the others.

    The run's folder also holds the quarantine: `_set_aside/<dimension>` and
    `_set_aside/sale_lines`, each row with its reason.
    """
    store = RunStore(spark, root or stable_location(spark, "accepted_warehouse", source_tag(source_dir)))
    run_id = store.new_run()
    staged = store.table_path(run_id, "_staged")
    stage_tables(open_source(spark, source_dir), staged, LOAD_TABLES)
    copies = open_source(spark, staged)
    tables = build_tables(copies, sale_lines(copies.table("sale_records"), LINE_COLUMNS), calendar, "day")
    kept = {}
    for name in WAREHOUSE_KEYS:
        store.write(run_id, f"_judged/{name}", with_reason(name, tables[name]))
        judged = store.read(run_id, f"_judged/{name}")
        store.write(run_id, f"_set_aside/{name}", judged.where("reason is not null"))
        kept[name] = judged.where("reason is null").drop("reason")
    lines = store_once(sale_lines(copies.table("sale_records"), LINE_COLUMNS), "staged-lines")
    store.write(run_id, "_judged/sale_lines", lines_with_reason(lines, copies.table("employees"), kept))
    judged = store.read(run_id, "_judged/sale_lines")
    store.write(run_id, "_set_aside/sale_lines", judged.where("reason is not null"))
    lines = judged.where("reason is null").drop("reason")
    fact = build_tables(copies, lines, calendar, "day")["fact_sales"]
    counts, published = publish_tables(store, run_id, kept | {"fact_sales": fact}, lines, copies)
    if not published:
        raise RuntimeError(f"rows that break a constraint were not set aside: {counts}")
    return store


def report_totals(store: RunStore, as_of: dt.date | None = None) -> DataFrame:
    """Rows, quantity and amount of each management report over the published warehouse.

    The reports' rows are written to the run's folder, `_reports/<report>`.
    """
    run_id = store.latest_run()
    totals = []
    for name, report in published_reports(store, as_of).items():
        store.write(run_id, f"_reports/{name}", report)
        quantity, amount = REPORT_TOTALS[name]
        totals.append(store.read(run_id, f"_reports/{name}").agg(
            F.count("*").alias("row_count"),
            (F.sum(quantity) if quantity else F.lit(None)).cast("bigint").alias("total_quantity"),
            (F.sum(amount) if amount else F.lit(None)).cast("decimal(18,2)").alias("total_amount"),
        ).select(F.lit(f"report_{name}").alias("report"), "row_count", "total_quantity", "total_amount"))
    return reduce(DataFrame.unionByName, totals)


def report_from_published_warehouse(spark: SparkSession, source_dir: str, root: str | None = None,
                                    as_of: dt.date | None = None) -> DataFrame:
    """Load what the constraints accept, publish it, and total the five reports over it."""
    return report_totals(load_accepted(spark, source_dir, root), as_of)


# Equivalent SQL (DuckDB dialect), straight from the source tables -----------------

REPORT_FROM_PUBLISHED_WAREHOUSE_SQL = """
WITH stores_kept AS (
  SELECT store_id, address FROM (
    SELECT store_id, concat(state_name, ', ', city_name, ', ', district, ', ', street, ' ', complement) AS address,
           row_number() OVER (PARTITION BY s.tax_id ORDER BY store_id) AS nth
    FROM stores s JOIN addresses USING (address_id) JOIN cities USING (city_id, state_code) JOIN states USING (state_code))
  WHERE nth = 1 AND length(address) <= 255),
staff AS (
  SELECT employee_id, store_id FROM employees WHERE length(employee_name) <= 100
  QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY employee_id) = 1),
first_holders AS (SELECT min(employee_id) AS employee_id FROM employees GROUP BY tax_id),
buyers AS (
  SELECT customer_id FROM customers WHERE length(customer_name) <= 100 AND customer_id < 100000000000
  UNION SELECT customer_id FROM legacy_customers ANTI JOIN customers USING (customer_id)
  WHERE length(customer_name) <= 100 AND customer_id < 100000000000),
sold AS (
  SELECT DISTINCT r.*, store_id, category_id, unit_price * quantity AS worth
  FROM sale_records r JOIN buyers USING (customer_id) JOIN products USING (product_id) JOIN staff USING (employee_id)
  SEMI JOIN first_holders h ON r.employee_id = h.employee_id
  WHERE category_id BETWEEN 1 AND 8 AND product_name IS NOT NULL AND store_id IN (SELECT store_id FROM stores_kept)),
by_product AS (SELECT category_id, product_id, sum(quantity) AS n, round(sum(worth), 2) AS worth FROM sold GROUP BY ALL),
by_category AS (SELECT category_id, sum(n) AS n, sum(worth) AS worth FROM by_product GROUP BY ALL),
by_customer AS (SELECT round(sum(worth), 2) AS worth FROM sold GROUP BY customer_id),
by_employee AS (SELECT sum(quantity) AS n, round(sum(worth), 2) AS worth FROM sold GROUP BY employee_id),
by_day AS (SELECT count(*) AS n FROM sold GROUP BY store_id, sold_at::DATE),
latest AS (SELECT round(worth, 2) AS worth, sold_at FROM sold QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY sold_at DESC) = 1)
SELECT 'report_sales_by_type_category' AS report, count(*) AS row_count, sum(n)::BIGINT AS total_quantity,
       sum(worth)::DECIMAL(18,2) AS total_amount FROM by_category
UNION ALL SELECT 'report_customer_spend', count(*), NULL, sum(worth) FROM by_customer
UNION ALL SELECT 'report_sales_by_employee_store', count(*), sum(n), sum(worth) FROM by_employee
UNION ALL SELECT 'report_visits_by_store_day', count(*), sum(n), NULL FROM by_day
UNION ALL SELECT 'report_last_purchase_recency', count(*), NULL, sum(worth) FROM latest WHERE year(sold_at) IN (2023, 2024)
"""
