"""The five grains of the sales fact and the stacked fact table.

Every grain starts from deduplicated sale lines and aggregates before it
joins: lines are grouped by product or employee first, so dimension joins see
one row per key rather than one per line.  Amounts are exact sums rounded to
cents once per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_CALENDAR, Calendar, new_location, remove_location, source_tag, stable_location, work_root
from tallyhouse.functions import (
    calendar_key,
    exact_calendar_key,
    line_amount,
    money_sum,
    round_money,
    sale_day,
    unit_sum,
)
from tallyhouse.operators.grains import stack_grains
from tallyhouse.operators.joins import latest_per_key
from tallyhouse.operators.lines import employee_stores, sale_lines
from tallyhouse.sources import open_source

LINE_COLUMNS = ["sale_id", "customer_id", "product_id", "employee_id", "sold_at", "quantity", "unit_price"]


def fact_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and amount per product known to the catalogue.

    The catalogue is joined after aggregating (an inner join to its distinct
    ids, which the optimizer keeps above the aggregate), so the lines are
    never shuffled by product, whose popular ids are heavily skewed."""
    per_product = lines.groupBy("product_id").agg(
        unit_sum().alias("quantity"), money_sum().alias("amount")
    )
    return per_product.join(products.select("product_id").distinct(), "product_id", "inner")


def fact_customer(lines: DataFrame) -> DataFrame:
    """All-time amount per buying customer, known or not."""
    return lines.groupBy("customer_id").agg(money_sum().alias("amount")).select(
        F.col("customer_id").cast("string").alias("customer_id"), "amount"
    )


def fact_employee_store(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Units and amount per employee, at the employee's current store."""
    per_employee = lines.groupBy("employee_id").agg(
        unit_sum().alias("quantity"), F.sum(line_amount()).alias("_raw")
    )
    return per_employee.join(employee_stores(employees), "employee_id", "inner").select(
        "employee_id", "store_id", "quantity", round_money(F.col("_raw")).alias("amount")
    )


def fact_store_day(lines: DataFrame, employees: DataFrame, calendar: Calendar = DEFAULT_CALENDAR,
                   match: str = "day") -> DataFrame:
    """Sale-line counts per store and day (match="day") or per store and
    full timestamp (match="exact", keyed only at midnight)."""
    if match == "day":
        bucket, key = sale_day("sold_at").alias("sale_date"), "sale_date"
    elif match == "exact":
        bucket, key = F.col("sold_at"), "sold_at"
    else:
        raise ValueError(f"match must be 'day' or 'exact', not {match!r}")
    per_employee = lines.groupBy("employee_id", bucket).agg(F.count(F.lit(1)).alias("_n"))
    per_store = (
        per_employee.join(employee_stores(employees), "employee_id", "inner")
        .groupBy("store_id", key).agg(F.sum("_n").alias("visits"))
    )
    date_key = calendar_key(key, calendar) if match == "day" else exact_calendar_key(key, calendar)
    return per_store.select("store_id", key, date_key.alias("date_key"), "visits")


def fact_last_purchase(lines: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, match: str = "day") -> DataFrame:
    """Every line at each customer's latest purchase time, ties kept."""
    latest = latest_per_key(lines.select("sale_id", "customer_id", "sold_at", "quantity", "unit_price"),
                            "customer_id", "sold_at")
    if match == "day":
        date_key = calendar_key(sale_day("sold_at"), calendar)
    elif match == "exact":
        date_key = exact_calendar_key("sold_at", calendar)
    else:
        raise ValueError(f"match must be 'day' or 'exact', not {match!r}")
    return latest.select(
        "sale_id", F.col("customer_id").cast("string").alias("customer_id"), "sold_at",
        round_money(line_amount()).alias("amount"), date_key.alias("date_key"),
    )


def fact_grains(lines: DataFrame, products: DataFrame, employees: DataFrame,
                calendar: Calendar = DEFAULT_CALENDAR, match: str = "day") -> dict[str, DataFrame]:
    return {
        "product": fact_product(lines, products),
        "customer": fact_customer(lines),
        "employee_store": fact_employee_store(lines, employees),
        "store_day": fact_store_day(lines, employees, calendar, match),
        "last_purchase": fact_last_purchase(lines, calendar, match),
    }


def fact_sales(lines: DataFrame, products: DataFrame, employees: DataFrame,
               calendar: Calendar = DEFAULT_CALENDAR, match: str = "day") -> DataFrame:
    """The five grains stacked into one table, tagged by `grain`."""
    return stack_grains(fact_grains(lines, products, employees, calendar, match))


def source_lines(src, columns=LINE_COLUMNS) -> DataFrame:
    return sale_lines(src.table("sale_records"), columns)


def lazy_fact(spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR,
              match: str = "day", staged: bool = False) -> DataFrame:
    """The stacked fact as a plan over the source.

    Filtering it on `grain` prunes the other union branches, so a report
    only computes its grain.  Jobs that need every grain pass staged=True:
    the deduplicated lines are then checkpointed once to the shared folder
    and all five grains read them, instead of each grain shuffling the raw
    sale records again."""
    src = open_source(spark, source_dir)
    lines = source_lines(src)
    if staged:
        work_root(spark)
        lines = lines.checkpoint(eager=True)
    return fact_sales(lines, src.table("products"), src.table("employees"), calendar, match)


# Query functions ---------------------------------------------------------

def load_fact_product(spark, source_dir):
    src = open_source(spark, source_dir)
    return fact_product(source_lines(src, ["product_id", "quantity", "unit_price"]), src.table("products"))


def load_fact_customer(spark, source_dir):
    src = open_source(spark, source_dir)
    return fact_customer(source_lines(src, ["customer_id", "quantity", "unit_price"]))


def load_fact_employee_store(spark, source_dir):
    src = open_source(spark, source_dir)
    return fact_employee_store(source_lines(src, ["employee_id", "quantity", "unit_price"]),
                               src.table("employees"))


def load_fact_store_day(spark, source_dir, calendar: Calendar = DEFAULT_CALENDAR):
    src = open_source(spark, source_dir)
    return fact_store_day(source_lines(src, ["employee_id", "sold_at"]), src.table("employees"), calendar, "day")


def load_fact_store_day_exact(spark, source_dir, calendar: Calendar = DEFAULT_CALENDAR):
    src = open_source(spark, source_dir)
    return fact_store_day(source_lines(src, ["employee_id", "sold_at"]), src.table("employees"), calendar, "exact")


def load_fact_last_purchase(spark, source_dir, calendar: Calendar = DEFAULT_CALENDAR):
    src = open_source(spark, source_dir)
    return fact_last_purchase(source_lines(src, ["customer_id", "sold_at", "quantity", "unit_price"]),
                              calendar, "day")


def load_fact_last_purchase_exact(spark, source_dir, calendar: Calendar = DEFAULT_CALENDAR):
    src = open_source(spark, source_dir)
    return fact_last_purchase(source_lines(src, ["customer_id", "sold_at", "quantity", "unit_price"]),
                              calendar, "exact")


def load_fact_sales(spark, source_dir, target: str | None = None, calendar: Calendar = DEFAULT_CALENDAR):
    """Build the stacked fact and write it partitioned by grain, replacing
    any earlier fact table at `target`; returns the table as written.

    The deduplicated sale lines are stored while the five grains read them."""
    target = target or stable_location(spark, "fact_sales", source_tag(source_dir))
    src = open_source(spark, source_dir)
    path = new_location(spark, "sale-lines")
    source_lines(src).write.parquet(path)
    fact = fact_sales(spark.read.parquet(path), src.table("products"), src.table("employees"), calendar)
    fact.write.mode("overwrite").partitionBy("grain").parquet(target)
    remove_location(spark, path)
    written = spark.read.parquet(target)
    return written.select([c for c in fact.columns])


# Equivalent SQL (DuckDB dialect) ----------------------------------------------
# `lines` is the deduplicated sale table; copies of a sale_id are identical.

LINES_CTE = "lines AS (SELECT DISTINCT * FROM sale_records)"
_KEY = "CAST(strftime(CAST({t} AS DATE), '%Y%m%d') AS INTEGER)"
_IN_CAL = "CAST({t} AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"
DAY_KEY_SQL = f"CASE WHEN {_IN_CAL} THEN {_KEY} END"
EXACT_KEY_SQL = f"CASE WHEN {{t}} = CAST(CAST({{t}} AS DATE) AS TIMESTAMP) AND {_IN_CAL} THEN {_KEY} END"

_PRODUCT = """SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(ROUND(SUM(unit_price * quantity), 2) AS DECIMAL(18,2)) AS amount
FROM lines WHERE product_id IN (SELECT product_id FROM products)
GROUP BY product_id"""

_CUSTOMER = """SELECT CAST(customer_id AS VARCHAR) AS customer_id,
       CAST(ROUND(SUM(unit_price * quantity), 2) AS DECIMAL(18,2)) AS amount
FROM lines GROUP BY customer_id"""

_EMPLOYEE_STORE = """SELECT l.employee_id, e.store_id, CAST(SUM(l.quantity) AS BIGINT) AS quantity,
       CAST(ROUND(SUM(l.unit_price * l.quantity), 2) AS DECIMAL(18,2)) AS amount
FROM lines l JOIN employees e ON l.employee_id = e.employee_id
GROUP BY l.employee_id, e.store_id"""

_STORE_DAY = f"""SELECT e.store_id, CAST(l.sold_at AS DATE) AS sale_date,
       {DAY_KEY_SQL.format(t="l.sold_at")} AS date_key, COUNT(*) AS visits
FROM lines l JOIN employees e ON l.employee_id = e.employee_id
GROUP BY e.store_id, CAST(l.sold_at AS DATE)"""

_STORE_DAY_EXACT = f"""SELECT e.store_id, l.sold_at,
       {EXACT_KEY_SQL.format(t="l.sold_at")} AS date_key, COUNT(*) AS visits
FROM lines l JOIN employees e ON l.employee_id = e.employee_id
GROUP BY e.store_id, l.sold_at"""

LATEST_CTE = "latest AS (SELECT customer_id, MAX(sold_at) AS ts FROM lines GROUP BY customer_id)"

_LAST = """SELECT l.sale_id, CAST(l.customer_id AS VARCHAR) AS customer_id, l.sold_at,
       CAST(ROUND(l.unit_price * l.quantity, 2) AS DECIMAL(18,2)) AS amount, {key} AS date_key
FROM lines l JOIN latest m ON l.customer_id = m.customer_id AND l.sold_at = m.ts"""
_LAST_PURCHASE = _LAST.format(key=DAY_KEY_SQL.format(t="l.sold_at"))
_LAST_PURCHASE_EXACT = _LAST.format(key=EXACT_KEY_SQL.format(t="l.sold_at"))

FACT_PRODUCT_SQL = f"WITH {LINES_CTE}\n{_PRODUCT}"
FACT_CUSTOMER_SQL = f"WITH {LINES_CTE}\n{_CUSTOMER}"
FACT_EMPLOYEE_STORE_SQL = f"WITH {LINES_CTE}\n{_EMPLOYEE_STORE}"
FACT_STORE_DAY_SQL = f"WITH {LINES_CTE}\n{_STORE_DAY}"
FACT_STORE_DAY_EXACT_SQL = f"WITH {LINES_CTE}\n{_STORE_DAY_EXACT}"
FACT_LAST_PURCHASE_SQL = f"WITH {LINES_CTE}, {LATEST_CTE}\n{_LAST_PURCHASE}"
FACT_LAST_PURCHASE_EXACT_SQL = f"WITH {LINES_CTE}, {LATEST_CTE}\n{_LAST_PURCHASE_EXACT}"


def stacked_fact_sql(store_day: str, last_purchase: str) -> str:
    """CTEs `fact` (the five grains stacked) for the given store-day and
    last-purchase variants."""
    return f"""{LINES_CTE}, {LATEST_CTE},
fp AS ({_PRODUCT}), fc AS ({_CUSTOMER}), fe AS ({_EMPLOYEE_STORE}),
fs AS ({store_day}), fl AS ({last_purchase}),
fact AS (
SELECT quantity, amount, product_id, NULL::BIGINT AS store_id, NULL::INTEGER AS date_key,
       NULL::VARCHAR AS customer_id, NULL::BIGINT AS employee_id, 'product' AS grain FROM fp
UNION ALL SELECT NULL, amount, NULL, NULL, NULL, customer_id, NULL, 'customer' FROM fc
UNION ALL SELECT quantity, amount, NULL, store_id, NULL, NULL, employee_id, 'employee_store' FROM fe
UNION ALL SELECT visits, NULL, NULL, store_id, date_key, NULL, NULL, 'store_day' FROM fs
UNION ALL SELECT NULL, amount, NULL, NULL, date_key, customer_id, NULL, 'last_purchase' FROM fl)"""


STACKED_FACT_CTES = stacked_fact_sql(_STORE_DAY, _LAST_PURCHASE)
STACKED_FACT_EXACT_CTES = stacked_fact_sql(_STORE_DAY_EXACT, _LAST_PURCHASE_EXACT)
FACT_SALES_SQL = f"WITH {STACKED_FACT_CTES}\nSELECT * FROM fact"
