"""What employees earn from their sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import line_amount, month_start, round_money
from tallyhouse.operators.asof import latest_before
from tallyhouse.plans.facts import source_lines
from tallyhouse.sources import open_source


def sales_commission(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Lines, amount and commission of each employee and month.

    A line earns the rate of the role that its employee held when it was sold;
    of roles taken at the same time the best paid one counts.  Sales before the
    first role earn nothing, and returns take their commission back.
    """
    checkouts = lines.groupBy("employee_id", "sold_at").agg(
        F.count("*").alias("lines"), F.sum(line_amount()).cast("decimal(30,4)").alias("amount"))
    rates = roles.withColumnRenamed("promoted_at", "sold_at").groupBy("employee_id", "sold_at").agg(
        F.max("commission_rate").alias("commission_rate"))
    rated = latest_before(checkouts, rates, "employee_id", "sold_at", "commission_rate", "rate")
    return rated.groupBy("employee_id", month_start("sold_at").alias("month")).agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount"), F.sum(F.col("amount") * F.col("rate")).alias("commission"),
    ).select("employee_id", "month", "lines", *[round_money(F.coalesce(c, F.lit(0))).alias(c) for c in ("amount", "commission")])


def employee_sales_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly commission of every employee with sales."""
    src = open_source(spark, source_dir)
    return sales_commission(source_lines(src, ["employee_id", "sold_at", "quantity", "unit_price"]), src.table("employee_roles"))


# Equivalent SQL (DuckDB dialect) ----------------------------------------------

EMPLOYEE_SALES_COMMISSION_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sale_records),
held AS (SELECT employee_id, promoted_at, max(commission_rate) AS rate FROM employee_roles GROUP BY ALL)
SELECT l.employee_id, date_trunc('month', l.sold_at)::DATE AS month, count(*) AS lines,
       coalesce(round(sum(l.unit_price * l.quantity), 2), 0)::DECIMAL(18,2) AS amount,
       coalesce(round(sum(l.unit_price * l.quantity * h.rate), 2), 0)::DECIMAL(18,2) AS commission
FROM lines l ASOF LEFT JOIN held h ON l.employee_id = h.employee_id AND l.sold_at >= h.promoted_at
GROUP BY ALL
"""
