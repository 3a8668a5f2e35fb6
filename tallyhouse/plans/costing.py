"""Gross profit with the oldest stock used first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import line_amount, month_start, round_money
from tallyhouse.plans.facts import source_lines
from tallyhouse.sources import open_source

# Purchases without a date are grouped by runs of this many purchase ids (as a power of two).
UNDATED_BITS = 16


def stock_lots(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchases in the order they are used up, and what each hour's purchases begin with.

    The first result is (product_id, lot, before, quantity, unit_cost), where
    `lot` is an hour of purchases and `before` the units bought earlier in it.
    The second is (product_id, lot, units_before, cost_before, units): totals of
    all earlier lots, and the units of this one.  A best-selling product thus
    spreads over its hours, and only one row per hour is added up in sequence.
    """
    bought = purchases.where("quantity > 0 and unit_cost is not null").dropDuplicates(["purchase_id"])
    lot = F.struct(
        F.col("purchased_at").isNull().alias("undated"), F.date_trunc("hour", "purchased_at").cast("timestamp_ntz").alias("hour"),
        F.when(F.col("purchased_at").isNull(), F.shiftright("purchase_id", UNDATED_BITS)).alias("run"))
    dealt = bought.select("product_id", lot.alias("lot"), "purchased_at", "purchase_id", "quantity", "unit_cost")
    earlier = Window.unboundedPreceding, -1
    within = Window.partitionBy("product_id", "lot").orderBy("purchased_at", "purchase_id").rowsBetween(*earlier)
    lots = dealt.select("product_id", "lot", F.coalesce(F.sum("quantity").over(within), F.lit(0)).alias("before"), "quantity", "unit_cost")
    totals = dealt.groupBy("product_id", "lot").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_cost")).alias("cost"))
    across = Window.partitionBy("product_id").orderBy("lot").rowsBetween(*earlier)
    return lots, totals.select(
        "product_id", "lot", F.coalesce(F.sum("units").over(across), F.lit(0)).alias("units_before"),
        F.coalesce(F.sum("cost").over(across), F.lit(0)).alias("cost_before"), "units")


def cost_of_units(needs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Adds `cost` and `beyond` to needs (product_id, units, ...): the cost of the first `units`
    units of stock, and how many of them exceed all stock.

    Each need is matched with the one lot in which it ends, and only with that lot's purchases.
    """
    lots, openings = stock_lots(purchases)
    openings = openings.withColumn("opening", F.struct("lot", "units_before", "cost_before", F.col("units").alias("held"))).select(
        "product_id", F.col("units_before").alias("units"), "opening")
    by_units = Window.partitionBy("product_id").orderBy("units", F.col("opening").isNull())
    ending = needs.withColumn("_need", F.lit(True)).unionByName(openings, allowMissingColumns=True).withColumn(
        "opening", F.last("opening", ignorenulls=True).over(by_units.rowsBetween(Window.unboundedPreceding, 0))).where("_need")
    ending = ending.select(*needs.columns, "opening.*").withColumn("_rest", F.col("units") - F.col("units_before"))
    used = F.greatest(F.lit(0), F.least(F.col("quantity"), F.col("_rest") - F.col("before")))
    parts = ending.select("product_id", "lot", "_rest").where("_rest > 0").distinct().join(lots, ["product_id", "lot"]).groupBy(
        "product_id", "lot", "_rest").agg(F.sum(used * F.col("unit_cost")).alias("_part"))
    return ending.join(parts, ["product_id", "lot", "_rest"], "left").select(
        *needs.columns, (F.coalesce("cost_before", F.lit(0)) + F.coalesce("_part", F.lit(0))).alias("cost"),
        F.greatest(F.lit(0), F.coalesce(F.col("_rest") - F.col("held"), F.col("units"))).alias("beyond"))


def gross_profit(lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit of each product and month with sales.

    The first unit sold costs what the oldest purchase cost, whenever it was
    made.  Returned units go back to the stock they came from.  Units beyond all
    stock cost nothing and are counted as uncosted.
    """
    months = lines.where("quantity is not null and unit_price is not null").groupBy(
        "product_id", month_start("sold_at").alias("month")).agg(
        F.sum("quantity").alias("sold"), F.sum(line_amount()).alias("revenue"))
    so_far = Window.partitionBy("product_id").orderBy("month")
    needs = months.withColumn("units", F.greatest(F.lit(0), F.sum("sold").over(so_far)).cast("decimal(30,0)"))
    costed = cost_of_units(needs, purchases)

    def added(column):
        return F.col(column) - F.coalesce(F.lag(column).over(so_far), F.lit(0))

    return costed.select(
        "product_id", "month", F.col("sold").cast("bigint").alias("units"), round_money(F.col("revenue")).alias("revenue"),
        round_money(added("cost")).alias("cost"), added("beyond").cast("bigint").alias("uncosted_units"),
    ).withColumn("profit", round_money(F.col("revenue") - F.col("cost")))


def monthly_gross_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross profit per product and month, first stock in first out."""
    src = open_source(spark, source_dir)
    return gross_profit(source_lines(src, ["product_id", "sold_at", "quantity", "unit_price"]), src.table("purchases"))


# Equivalent SQL (DuckDB dialect): every lot meets every month of its product --

MONTHLY_GROSS_PROFIT_SQL = """
WITH stock AS (
  SELECT product_id, quantity, unit_cost,
         sum(quantity) OVER (PARTITION BY product_id ORDER BY purchased_at NULLS LAST, purchase_id) - quantity AS before
  FROM (SELECT DISTINCT * FROM purchases) WHERE quantity > 0 AND unit_cost IS NOT NULL),
months AS (
  SELECT product_id, date_trunc('month', sold_at)::DATE AS month, sum(quantity) AS units, sum(unit_price * quantity) AS revenue
  FROM (SELECT DISTINCT * FROM sale_records) WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
needs AS (
  SELECT *, greatest(0, sum(units) OVER w) AS upto, greatest(0, coalesce(sum(units) OVER w - units, 0)) AS since
  FROM months WINDOW w AS (PARTITION BY product_id ORDER BY month)),
costs AS (
  SELECT n.product_id, n.month,
         sum(unit_cost * (greatest(0, least(quantity, upto - before)) - greatest(0, least(quantity, since - before)))) AS cost,
         sum(quantity) AS held
  FROM needs n JOIN stock USING (product_id) GROUP BY ALL)
SELECT product_id, month, units::BIGINT AS units, round(revenue, 2)::DECIMAL(18,2) AS revenue,
       coalesce(cost, 0)::DECIMAL(18,2) AS cost,
       (greatest(0, upto - coalesce(held, 0)) - greatest(0, since - coalesce(held, 0)))::BIGINT AS uncosted_units,
       (round(revenue, 2) - coalesce(cost, 0))::DECIMAL(18,2) AS profit
FROM needs LEFT JOIN costs USING (product_id, month)
"""
