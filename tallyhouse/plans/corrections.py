"""Keeping the sales fact right when sale lines are corrected or cancelled later.

The fact is stored as exact totals per product, per customer and per employee
and day, and as each customer's latest lines.  A batch of corrections takes the
lines it names out of the totals as they were and puts them back as they are
now.  Nothing is read again of the other lines, except for customers whose
latest purchase was cancelled: they fall back to the latest that remains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_CALENDAR, Calendar, new_location
from tallyhouse.functions import calendar_key, line_amount, round_money, sale_day
from tallyhouse.operators.grains import stack_grains
from tallyhouse.operators.joins import join_small, latest_per_key
from tallyhouse.operators.lines import employee_stores
from tallyhouse.plans.facts import LINE_COLUMNS, STACKED_FACT_CTES, source_lines
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.sources import open_source, refresh_table, transfer
from tallyhouse.sources.batches import batch_is_written, read_batches, write_batch

TOTALS = ("per string, key long, day date, lines long, quantities long, quantity decimal(38,0), "
          "amounts long, amount decimal(38,4)")
LATEST = "customer_id long, sale_id long, sold_at timestamp_ntz, amount decimal(38,4)"
CORRECTIONS = "correction_id long, sale_id long, cancelled boolean, quantity decimal(10,0), unit_price decimal(12,4)"


def signed_totals(lines: DataFrame) -> DataFrame:
    """Totals of lines with a `sign`: 1 for lines to add, -1 for lines to take away.

    How many values each total has tells later whether anything is left of it.
    """
    amount = line_amount().alias("amount")
    parts = []
    for per, key, day in (("product", "product_id", F.lit(None).cast("date")), ("customer", "customer_id", F.lit(None).cast("date")),
                          ("employee", "employee_id", sale_day("sold_at"))):
        rows = lines.select(F.lit(per).alias("per"), F.col(key).alias("key"), day.alias("day"), "sign", "quantity", amount)
        parts.append(rows.groupBy("per", "key", "day").agg(
            F.sum("sign").alias("lines"), F.sum(F.when(F.col("quantity").isNotNull(), F.col("sign"))).alias("quantities"),
            F.sum(F.col("quantity") * F.col("sign")).alias("quantity"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("amounts"),
            F.sum(F.col("amount") * F.col("sign")).alias("amount")))
    return reduce(DataFrame.unionByName, parts).select(
        *[F.col(name).cast(kind).alias(name) for name, kind in (column.split() for column in TOTALS.split(", "))])


def corrected(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """The lines after all their corrections, without cancelled ones.

    The last quantity and the last price that a correction gives count, in the
    order of correction_id.  A cancelled line stays cancelled.
    """
    def last(column):
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("correction_id"))).alias(f"_{column}")

    final = corrections.groupBy("sale_id").agg(F.bool_or("cancelled").alias("_cancelled"), last("quantity"), last("unit_price"))
    return lines.join(final, "sale_id", "left").where("not coalesce(_cancelled, false)").select(
        *[F.coalesce(f"_{c}", c).alias(c) if c in ("quantity", "unit_price") else c for c in lines.columns])


def _latest(lines: DataFrame) -> DataFrame:
    return latest_per_key(lines.select("customer_id", "sale_id", "sold_at", line_amount().alias("amount")), "customer_id", "sold_at")


def _current_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Each customer's latest lines as of the newest batch that changed them; without a sale_id nothing is left."""
    return latest_per_key(read_batches(spark, root, "latest", LATEST, before), "customer_id", "batch").drop("batch").where("sale_id is not null")


def start_fact(lines: DataFrame, root: str) -> None:
    """Store the sale lines and the fact without corrections, as batch 0."""
    spark = lines.sparkSession
    if batch_is_written(spark, root, "latest", 0):
        return
    refresh_table(lines.select(*LINE_COLUMNS), root, "lines", SOURCE_SCHEMAS["sale_records"])
    stored = spark.read.schema(SOURCE_SCHEMAS["sale_records"]).parquet(f"{root}/lines")
    transfer(stored.withColumn("sign", F.lit(1)), root, "totals/batch=0", signed_totals, "overwrite")
    write_batch(_latest(stored), root, "latest", 0)


def apply_corrections(corrections: DataFrame, root: str, batch: int) -> None:
    """Apply one batch of corrections (numbered from 1) to the stored fact.

    Batches must be applied in order of their numbers.  One that was applied to
    the end is skipped, and one that stopped half-way is done again and
    overwrites what it left.
    """
    spark = corrections.sparkSession
    if batch_is_written(spark, root, "latest", batch):
        return
    write_batch(corrections, root, "corrections", batch)
    lines = spark.read.schema(SOURCE_SCHEMAS["sale_records"]).parquet(f"{root}/lines")
    known = read_batches(spark, root, "corrections", CORRECTIONS).where(F.col("batch") <= batch)
    named = known.where(F.col("batch") == batch).select("sale_id").distinct()
    touched = join_small(lines, named, "sale_id", "left_semi")
    history = known.join(named, "sale_id", "left_semi")
    before, after = corrected(touched, history.where(F.col("batch") < batch)), corrected(touched, history)
    write_batch(signed_totals(before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))), root, "totals", batch)

    # Only customers with a corrected line among their latest ones need a new answer.
    customers = _current_latest(spark, root, batch).join(named, "sale_id", "left_semi").select("customer_id").distinct()
    theirs = corrected(join_small(lines, customers, "customer_id", "left_semi"), known)
    write_batch(customers.join(_latest(theirs), "customer_id", "left"), root, "latest", batch)


def current_fact(spark: SparkSession, root: str, products: DataFrame, employees: DataFrame,
                 calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The sales fact after all batches so far, in the columns and grains of `facts.fact_sales`."""
    def left(*keys, of):
        """Totals with lines left; a total without values is null."""
        rows = read_batches(spark, root, "totals", TOTALS).where(F.col("per") == of)
        summed = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("lines", "quantities", "quantity", "amounts", "amount")])
        return summed.where("lines > 0").select(
            *keys, "lines", F.when(F.col("quantities") > 0, F.col("quantity")).cast("bigint").alias("quantity"),
            round_money(F.when(F.col("amounts") > 0, F.col("amount"))).alias("amount"))

    placed = employee_stores(employees)
    days = left("key", "day", of="employee").withColumnRenamed("key", "employee_id").join(placed, "employee_id").groupBy("store_id", "day").agg(
        F.sum("lines").alias("visits"))
    grains = {
        "product": left("key", of="product").withColumnRenamed("key", "product_id").join(
            products.select("product_id").distinct(), "product_id").select("product_id", "quantity", "amount"),
        "customer": left("key", of="customer").select(F.col("key").cast("string").alias("customer_id"), "amount"),
        "employee_store": left("key", of="employee").withColumnRenamed("key", "employee_id").join(placed, "employee_id").select(
            "employee_id", "store_id", "quantity", "amount"),
        "store_day": days.select("store_id", calendar_key("day", calendar).alias("date_key"), "visits"),
        "last_purchase": _current_latest(spark, root).select(
            F.col("customer_id").cast("string").alias("customer_id"), round_money(F.col("amount")).alias("amount"),
            calendar_key(sale_day("sold_at"), calendar).alias("date_key")),
    }
    return stack_grains(grains)


def apply_sale_corrections(spark: SparkSession, source_dir: str, root: str | None = None, batches: int = 4) -> DataFrame:
    """Load the fact, apply the source's corrections to it in arrival order, and return it.

    Called again with the same `root`, it goes on where an earlier call stopped.
    """
    root = root or new_location(spark, "corrected-fact")
    src = open_source(spark, source_dir)
    start_fact(source_lines(src), root)
    corrections = src.table("sale_corrections")
    cuts = corrections.approxQuantile("correction_id", [k / batches for k in range(1, batches)], 0.01)
    for number, (low, high) in enumerate(zip([float("-inf"), *cuts], [*cuts, float("inf")]), 1):
        apply_corrections(corrections.where((F.col("correction_id") > low) & (F.col("correction_id") <= high)), root, number)
    return current_fact(spark, root, src.table("products"), src.table("employees"))


# Equivalent SQL (DuckDB dialect): the stacked fact over the corrected lines --------

CORRECTED_LINES_CTE = """sale_records AS (
  SELECT sale_id, customer_id, product_id, employee_id, sold_at, coalesce(q, quantity) AS quantity, coalesce(p, unit_price) AS unit_price
  FROM (SELECT DISTINCT * FROM main.sale_records) LEFT JOIN (
    SELECT sale_id, bool_or(cancelled) AS gone, arg_max(quantity, correction_id) FILTER (quantity IS NOT NULL) AS q,
           arg_max(unit_price, correction_id) FILTER (unit_price IS NOT NULL) AS p
    FROM sale_corrections GROUP BY sale_id) USING (sale_id)
  WHERE gone IS DISTINCT FROM true)"""

APPLY_SALE_CORRECTIONS_SQL = f"WITH {CORRECTED_LINES_CTE}, {STACKED_FACT_CTES}\nSELECT * FROM fact"
