"""Analytical reports over the sale lines.

Pattern used throughout: deduplicate lines, aggregate by employee (or product)
and the report's time bucket first, then join to the store (or catalogue), and
re-aggregate.  The joins then see one row per employee and bucket instead of
one per line, and exact decimal sums are rounded to cents only at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_CALENDAR, Calendar, as_date, work_root
from tallyhouse.functions import line_amount, money_sum, month_start, round_money, sale_day
from tallyhouse.operators.joins import merge_with_precedence
from tallyhouse.operators.lines import identified, place_at_store, sale_lines
from tallyhouse.operators.ranking import count_beyond
from tallyhouse.plans.dimensions import dim_product
from tallyhouse.plans.facts import fact_customer, fact_employee_store, fact_product
from tallyhouse.schemas import MONEY
from tallyhouse.sources import open_source


def _as_of(as_of) -> Column:
    return F.lit(as_date(as_of)) if as_of is not None else F.current_date()


def _lines(src, columns, where: Column | None = None) -> DataFrame:
    raw = src.table("sale_records")
    if where is not None:
        raw = raw.where(where)  # copies share every value, so filtering first is exact
    return sale_lines(raw, columns)


# Store and state by month ----------------------------------------------------

def store_month_sales(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """One pass: lines collapse to (employee, month, customer) totals, which
    carry both the sums and the buyers, before meeting the employees."""
    month = month_start("sold_at").alias("month")
    per = lines.groupBy("employee_id", month, "customer_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
        F.sum(line_amount()).alias("_raw"))
    return place_at_store(per, employees).groupBy("store_id", "month").agg(
        F.sum("_lines").alias("lines"), F.sum("_units").cast("bigint").alias("units"),
        round_money(F.sum("_raw")).alias("amount"), F.count_distinct("customer_id").alias("buyers"))


def monthly_sales_by_store(spark, source_dir):
    src = open_source(spark, source_dir)
    return store_month_sales(_lines(src, ["employee_id", "customer_id", "sold_at", "quantity", "unit_price"]),
                             src.table("employees"))


def state_month_sales(lines: DataFrame, employees: DataFrame, stores: DataFrame, addresses: DataFrame,
                      states: DataFrame) -> DataFrame:
    month = month_start("sold_at").alias("month")
    per_emp = lines.groupBy("employee_id", month).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(line_amount()).alias("_raw"))
    placed = (
        per_emp.join(employees.select("employee_id", "store_id"), "employee_id", "left")
        .join(stores.select("store_id", "address_id"), "store_id", "left")
        .join(addresses.select("address_id", "state_code"), "address_id", "left")
        .join(F.broadcast(states.select("state_code", "state_name")), "state_code", "left")
    )
    return placed.groupBy("state_code", "month").agg(
        F.first("state_name", ignorenulls=True).alias("state_name"),
        F.sum("_lines").alias("lines"), round_money(F.sum("_raw")).alias("amount"))


def sales_by_state_month(spark, source_dir):
    src = open_source(spark, source_dir)
    return state_month_sales(_lines(src, ["employee_id", "sold_at", "quantity", "unit_price"]),
                             src.table("employees"), src.table("stores"), src.table("addresses"),
                             src.table("states"))


# Ranks -----------------------------------------------------------------------

def rank_employees_in_store(grain: DataFrame) -> DataFrame:
    """store_rank = 1 + employees of the store with a larger amount; null
    amounts rank after all others."""
    work_root(grain.sparkSession)
    grain = grain.checkpoint(eager=True)  # read three times below; one row per employee
    ranked = count_beyond(grain, "amount", ["store_id"], "above", out="_above")
    stats = grain.groupBy("store_id").agg(F.sum("amount").alias("_total"), F.count("amount").alias("_valued"))
    ranked = ranked.join(stats, "store_id", "left")
    rank = F.when(F.col("amount").isNull(), F.col("_valued") + 1).otherwise(F.col("_above") + 1)
    share = F.when(F.col("_total") != 0, F.col("amount").cast("double") / F.col("_total").cast("double"))
    return ranked.select("store_id", "employee_id", "amount", "quantity",
                         rank.cast("int").alias("store_rank"), share.alias("store_share"))


def employee_rank_within_store(spark, source_dir):
    src = open_source(spark, source_dir)
    grain = fact_employee_store(_lines(src, ["employee_id", "quantity", "unit_price"]), src.table("employees"))
    return rank_employees_in_store(grain)


def top_products(grain: DataFrame, products: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products by amount per category, ties at k kept.

    rank() <= k is planned with a partial group limit before the shuffle."""
    rows = grain.join(products.select("product_id", "category_id", "product_name"), "product_id").join(
        F.broadcast(categories.select("category_id", "category_name")), "category_id", "left")
    w = Window.partitionBy("category_id").orderBy(F.col("amount").desc())
    ranked = rows.where(F.col("amount").isNotNull()).withColumn("category_rank", F.rank().over(w))
    return ranked.where(F.col("category_rank") <= k).select(
        "category_id", "category_name", "product_id", "product_name", "amount", "quantity",
        F.col("category_rank").cast("int"))


def top_products_per_category(spark, source_dir, k: int = 5):
    src = open_source(spark, source_dir)
    grain = fact_product(_lines(src, ["product_id", "quantity", "unit_price"]), src.table("products"))
    return top_products(grain, src.table("products"), src.table("categories"), k)


def spend_ranking(grain: DataFrame) -> DataFrame:
    """Customers by total spend with a shared rank for equal totals; null
    totals rank last.  Rows come ordered by spend, then id."""
    work_root(grain.sparkSession)
    grain = grain.checkpoint(eager=True)  # read three times below; one row per customer
    ranked = count_beyond(grain, "amount", (), "above", out="_above")
    valued = grain.select(F.count("amount")).scalar()
    rank = F.when(F.col("amount").isNull(), valued + 1).otherwise(F.col("_above") + 1)
    out = ranked.select("customer_id", F.col("amount").alias("total_amount"), rank.cast("bigint").alias("spend_rank"))
    return out.orderBy(F.col("total_amount").desc_nulls_last(), F.col("customer_id").cast("decimal(38,0)").asc())


def rank_customers_by_spend(spark, source_dir):
    src = open_source(spark, source_dir)
    return spend_ranking(fact_customer(_lines(src, ["customer_id", "quantity", "unit_price"])))


# Customers -------------------------------------------------------------------

def rfm(lines: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value with quintile scores 1-5."""
    day = sale_day("sold_at")
    per = identified(lines).groupBy("customer_id").agg(
        F.max(day).alias("last_day"), F.count_distinct(day).alias("frequency"), money_sum().alias("monetary"))
    per = per.withColumn("recency_days", F.datediff(_as_of(as_of), F.col("last_day")).cast("int"))
    work_root(lines.sparkSession)
    per = per.checkpoint(eager=True)  # one row per customer, read by every score below
    n = per.select(F.count(F.lit(1))).scalar()
    nulls_m = per.select(F.count_if(F.col("monetary").isNull())).scalar()
    scored = count_beyond(per, "recency_days", (), "above", out="_wr")
    scored = count_beyond(scored, "frequency", (), "below", out="_wf")
    scored = count_beyond(scored, "monetary", (), "below", out="_wm")

    def score(worse):
        return F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * worse / n)).cast("int")

    m_score = F.when(F.col("monetary").isNull(), F.lit(1)).otherwise(score(F.col("_wm") + nulls_m))
    return scored.select(
        "customer_id", "last_day", "recency_days", "frequency", "monetary",
        score(F.col("_wr")).alias("r_score"), score(F.col("_wf")).alias("f_score"), m_score.cast("int").alias("m_score"))


def customer_rfm(spark, source_dir, as_of=None):
    src = open_source(spark, source_dir)
    return rfm(_lines(src, ["customer_id", "sold_at", "quantity", "unit_price"]), as_of)


def cohort_retention(lines: DataFrame) -> DataFrame:
    month = month_start("sold_at")
    active = identified(lines).select("customer_id", month.alias("month")).distinct()
    work_root(lines.sparkSession)
    active = active.checkpoint(eager=True)  # one row per customer and month, read twice
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_after = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = active.join(cohorts, "customer_id").groupBy("cohort_month", months_after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("active"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"))


def customer_cohort_retention(spark, source_dir):
    src = open_source(spark, source_dir)
    return cohort_retention(_lines(src, ["customer_id", "sold_at"]))


def lapsed(lines: DataFrame, customers: DataFrame, legacy_customers: DataFrame, as_of=None,
           window_days: int = 180) -> DataFrame:
    as_of_col = _as_of(as_of)
    per = identified(lines).groupBy("customer_id").agg(
        F.max(sale_day("sold_at")).alias("last_day"), money_sum().alias("lifetime_amount"))
    gone = per.where(F.col("last_day") < F.date_sub(as_of_col, window_days))
    names = merge_with_precedence(customers.select("customer_id", "customer_name"),
                                  legacy_customers.select("customer_id", "customer_name"), "customer_id")
    return gone.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "last_day",
        F.datediff(as_of_col, F.col("last_day")).cast("int").alias("days_since"), "lifetime_amount")


def lapsed_customers(spark, source_dir, as_of=None, window_days: int = 180):
    src = open_source(spark, source_dir)
    return lapsed(_lines(src, ["customer_id", "sold_at", "quantity", "unit_price"]), src.table("customers"),
                  src.table("legacy_customers"), as_of, window_days)


def top_customers_month(lines: DataFrame, k: int = 10) -> DataFrame:
    valued = identified(lines).where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    per = valued.groupBy("customer_id", month_start("sold_at").alias("month")).agg(money_sum().alias("month_amount"))
    running = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("running_amount", F.sum("month_amount").over(running).cast(MONEY))
    ranked = per.withColumn("month_rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("month_amount").desc())))
    return ranked.where(F.col("month_rank") <= k).select(
        "month", F.col("customer_id").cast("string").alias("customer_id"), "month_amount", "running_amount",
        F.col("month_rank").cast("int"))


def top_customers_per_month(spark, source_dir, k: int = 10):
    src = open_source(spark, source_dir)
    return top_customers_month(_lines(src, ["customer_id", "sold_at", "quantity", "unit_price"]), k)


# Stores over time ----------------------------------------------------------------

def hourly_traffic(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """One pass: lines collapse to (store, day, hour) counts; the number of
    active days per store and weekday comes from a window over those counts
    (at most a few thousand rows per store and weekday)."""
    per = lines.groupBy("employee_id", sale_day("sold_at").alias("day"), F.hour("sold_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"))
    per = place_at_store(per, employees).groupBy("store_id", "day", "hour").agg(F.sum("_n").alias("_n"))
    per = per.withColumn("weekday", (F.weekday("day") + 1).cast("int"))
    days = F.size(F.collect_set("day").over(Window.partitionBy("store_id", "weekday")))
    per = per.withColumn("_days", days)
    return per.groupBy("store_id", "weekday", F.col("hour").cast("int").alias("hour")).agg(
        F.sum("_n").alias("lines"), (F.sum("_n") / F.first("_days")).alias("avg_lines_per_day"))


def store_hourly_traffic(spark, source_dir):
    src = open_source(spark, source_dir)
    return hourly_traffic(_lines(src, ["employee_id", "sold_at"]), src.table("employees"))


def cumulative_daily_revenue(lines: DataFrame, employees: DataFrame) -> DataFrame:
    day = sale_day("sold_at").alias("day")
    per_emp = lines.groupBy("employee_id", day).agg(F.sum(line_amount()).alias("_raw"))
    daily = place_at_store(per_emp, employees).groupBy("store_id", "day").agg(
        F.coalesce(round_money(F.sum("_raw")), F.lit(0).cast(MONEY)).alias("day_amount"))
    ytd = Window.partitionBy("store_id", F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    week = Window.partitionBy("store_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "store_id", "day", "day_amount",
        F.sum("day_amount").over(ytd).cast(MONEY).alias("year_to_date"),
        F.sum("day_amount").over(week).cast(MONEY).alias("last_7_days"))


def store_cumulative_daily_revenue(spark, source_dir):
    src = open_source(spark, source_dir)
    return cumulative_daily_revenue(_lines(src, ["employee_id", "sold_at", "quantity", "unit_price"]),
                                    src.table("employees"))


def visits_rollup(lines: DataFrame, employees: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    day = sale_day("sold_at").alias("day")
    per_emp = lines.groupBy("employee_id", day).agg(F.count(F.lit(1)).alias("_n"))
    daily = place_at_store(per_emp, employees).where(F.col("day").between(F.lit(calendar.start), F.lit(calendar.end)))
    daily = daily.select("store_id", F.year("day").alias("year"), F.month("day").alias("month"),
                         F.dayofmonth("day").alias("day"), "_n")
    rolled = daily.rollup("store_id", "year", "month", "day").agg(
        F.sum("_n").alias("visits"), F.grouping("store_id").alias("_gs"))
    return rolled.where(F.col("_gs") == 0).select(
        "store_id", F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"), "visits")


def visits_rollup_store_calendar(spark, source_dir, calendar: Calendar = DEFAULT_CALENDAR):
    src = open_source(spark, source_dir)
    lo = dt.datetime.combine(calendar.start, dt.time())
    hi = dt.datetime.combine(calendar.end + dt.timedelta(days=1), dt.time())
    where = (F.col("sold_at") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("sold_at") < F.lit(hi).cast("timestamp_ntz"))
    return visits_rollup(_lines(src, ["employee_id", "sold_at"], where), src.table("employees"), calendar)


# Catalogue -------------------------------------------------------------------

def sales_rollup(grain: DataFrame, products: DataFrame) -> DataFrame:
    rows = grain.join(dim_product(products).select("product_id", "category_id", "type_id"), "product_id")
    rolled = rows.rollup("type_id", "category_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "product").when(F.col("_g") == 1, "category")
             .when(F.col("_g") == 3, "type").otherwise("total"))
    return rolled.select(level.alias("level"), "type_id", "category_id", "product_id", "total_quantity", "total_amount")


def sales_rollup_type_category_product(spark, source_dir):
    src = open_source(spark, source_dir)
    grain = fact_product(_lines(src, ["product_id", "quantity", "unit_price"]), src.table("products"))
    return sales_rollup(grain, src.table("products"))


def year_over_year(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    year = F.year("sold_at").alias("year")
    per = lines.groupBy("product_id", year).agg(F.sum(line_amount()).alias("_raw"))
    per = per.join(products.select("product_id", "category_id"), "product_id")

    def year_amount(y):
        return F.coalesce(round_money(F.sum(F.when(F.col("year") == y, F.col("_raw")))), F.lit(0).cast(MONEY))

    cats = per.groupBy("category_id").agg(year_amount(2023).alias("amount_2023"), year_amount(2024).alias("amount_2024"))
    change = (F.col("amount_2024") - F.col("amount_2023")).cast(MONEY)
    growth = F.when(F.col("amount_2023") != 0, change.cast("double") / F.col("amount_2023").cast("double"))
    return cats.join(F.broadcast(categories.select("category_id", "category_name")), "category_id", "left").select(
        "category_id", "category_name", "amount_2023", "amount_2024", change.alias("change"), growth.alias("growth"))


def category_year_over_year(spark, source_dir):
    src = open_source(spark, source_dir)
    where = (F.col("sold_at") >= F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")) & (
        F.col("sold_at") < F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"))
    return year_over_year(_lines(src, ["product_id", "sold_at", "quantity", "unit_price"], where),
                          src.table("products"), src.table("categories"))


# Equivalent SQL (DuckDB dialect) ------------------------------------------------

_L = "lines AS (SELECT DISTINCT * FROM sale_records)"
_PLACED = f"{_L}, placed AS (SELECT l.*, e.store_id FROM lines l JOIN employees e ON l.employee_id = e.employee_id)"
_MONEY = "CAST(ROUND(SUM(unit_price * quantity), 2) AS DECIMAL(18,2))"
_MONTH = "CAST(date_trunc('month', sold_at) AS DATE)"

MONTHLY_SALES_BY_STORE_SQL = f"""WITH {_PLACED}
SELECT store_id, {_MONTH} AS month, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       {_MONEY} AS amount, COUNT(DISTINCT customer_id) AS buyers
FROM placed GROUP BY store_id, {_MONTH}"""

SALES_BY_STATE_MONTH_SQL = f"""WITH {_L}
SELECT a.state_code, {_MONTH.replace('sold_at', 'l.sold_at')} AS month, st.state_name, COUNT(*) AS lines,
       CAST(ROUND(SUM(l.unit_price * l.quantity), 2) AS DECIMAL(18,2)) AS amount
FROM lines l LEFT JOIN employees e ON l.employee_id = e.employee_id
LEFT JOIN stores s ON e.store_id = s.store_id LEFT JOIN addresses a ON s.address_id = a.address_id
LEFT JOIN states st ON a.state_code = st.state_code
GROUP BY a.state_code, 2, st.state_name"""

EMPLOYEE_RANK_WITHIN_STORE_SQL = f"""WITH {_PLACED},
g AS (SELECT employee_id, store_id, {_MONEY} AS amount, CAST(SUM(quantity) AS BIGINT) AS quantity
      FROM placed GROUP BY employee_id, store_id)
SELECT store_id, employee_id, amount, quantity,
  CAST(CASE WHEN amount IS NULL THEN 1 + COUNT(amount) OVER (PARTITION BY store_id)
       ELSE RANK() OVER (PARTITION BY store_id ORDER BY amount DESC NULLS LAST) END AS INTEGER) AS store_rank,
  CASE WHEN SUM(amount) OVER (PARTITION BY store_id) <> 0
       THEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER (PARTITION BY store_id) AS DOUBLE) END AS store_share
FROM g"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {_L},
g AS (SELECT product_id, {_MONEY} AS amount, CAST(SUM(quantity) AS BIGINT) AS quantity
      FROM lines WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id),
r AS (SELECT p.category_id, c.category_name, g.product_id, p.product_name, g.amount, g.quantity,
             CAST(RANK() OVER (PARTITION BY p.category_id ORDER BY g.amount DESC) AS INTEGER) AS category_rank
      FROM g JOIN products p ON g.product_id = p.product_id LEFT JOIN categories c ON p.category_id = c.category_id
      WHERE g.amount IS NOT NULL)
SELECT * FROM r WHERE category_rank <= 5"""

RANK_CUSTOMERS_BY_SPEND_SQL = f"""WITH {_L},
g AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, {_MONEY} AS total_amount FROM lines GROUP BY customer_id)
SELECT customer_id, total_amount,
  CAST(CASE WHEN total_amount IS NULL THEN 1 + (SELECT COUNT(total_amount) FROM g)
       ELSE RANK() OVER (ORDER BY total_amount DESC NULLS LAST) END AS BIGINT) AS spend_rank
FROM g ORDER BY total_amount DESC NULLS LAST, CAST(customer_id AS HUGEINT)"""

CUSTOMER_RFM_SQL = f"""WITH {_L},
g AS (SELECT customer_id, MAX(CAST(sold_at AS DATE)) AS last_day,
             CAST(CURRENT_DATE - MAX(CAST(sold_at AS DATE)) AS INTEGER) AS recency_days,
             COUNT(DISTINCT CAST(sold_at AS DATE)) AS frequency, {_MONEY} AS monetary
      FROM lines WHERE customer_id <> 99999999999 GROUP BY customer_id),
n AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE monetary IS NULL) AS nm FROM g)
SELECT customer_id, last_day, recency_days, frequency, monetary,
  CAST(LEAST(5, 1 + floor(5.0 * (SELECT COUNT(*) FROM g h WHERE h.recency_days > g.recency_days) / n.n)) AS INTEGER) AS r_score,
  CAST(LEAST(5, 1 + floor(5.0 * (SELECT COUNT(*) FROM g h WHERE h.frequency < g.frequency) / n.n)) AS INTEGER) AS f_score,
  CAST(CASE WHEN monetary IS NULL THEN 1 ELSE
       LEAST(5, 1 + floor(5.0 * ((SELECT COUNT(*) FROM g h WHERE h.monetary < g.monetary) + n.nm) / n.n)) END AS INTEGER) AS m_score
FROM g, n"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {_L},
act AS (SELECT DISTINCT customer_id, {_MONTH} AS month FROM lines WHERE customer_id <> 99999999999),
coh AS (SELECT customer_id, MIN(month) AS cohort_month FROM act GROUP BY customer_id),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM coh GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_after,
       sz.cohort_size, COUNT(*) AS active, COUNT(*) / sz.cohort_size AS retention
FROM act a JOIN coh c USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY c.cohort_month, 2, sz.cohort_size"""

LAPSED_CUSTOMERS_SQL = f"""WITH {_L},
g AS (SELECT customer_id, MAX(CAST(sold_at AS DATE)) AS last_day, {_MONEY} AS lifetime_amount
      FROM lines WHERE customer_id <> 99999999999 GROUP BY customer_id),
names AS (SELECT customer_id, customer_name FROM customers UNION ALL
          SELECT customer_id, customer_name FROM legacy_customers
          WHERE customer_id NOT IN (SELECT customer_id FROM customers))
SELECT g.customer_id, names.customer_name, g.last_day, CAST(CURRENT_DATE - g.last_day AS INTEGER) AS days_since,
       g.lifetime_amount
FROM g LEFT JOIN names USING (customer_id) WHERE g.last_day < CURRENT_DATE - INTERVAL 180 DAY"""

TOP_CUSTOMERS_PER_MONTH_SQL = f"""WITH {_L},
g AS (SELECT customer_id, {_MONTH} AS month, {_MONEY} AS month_amount FROM lines
      WHERE customer_id <> 99999999999 AND quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, CAST(customer_id AS VARCHAR) AS customer_id, month_amount,
             CAST(SUM(month_amount) OVER (PARTITION BY customer_id ORDER BY month) AS DECIMAL(18,2)) AS running_amount,
             CAST(RANK() OVER (PARTITION BY month ORDER BY month_amount DESC) AS INTEGER) AS month_rank FROM g)
SELECT * FROM r WHERE month_rank <= 10"""

STORE_HOURLY_TRAFFIC_SQL = f"""WITH {_PLACED},
c AS (SELECT store_id, CAST(isodow(sold_at) AS INTEGER) AS weekday, CAST(hour(sold_at) AS INTEGER) AS hour,
             COUNT(*) AS lines FROM placed GROUP BY 1, 2, 3),
d AS (SELECT store_id, CAST(isodow(day) AS INTEGER) AS weekday, COUNT(*) AS days FROM
      (SELECT DISTINCT store_id, CAST(sold_at AS DATE) AS day FROM placed) GROUP BY 1, 2)
SELECT c.store_id, c.weekday, c.hour, c.lines, c.lines / d.days AS avg_lines_per_day
FROM c JOIN d USING (store_id, weekday)"""

STORE_CUMULATIVE_DAILY_REVENUE_SQL = f"""WITH {_PLACED},
d AS (SELECT store_id, CAST(sold_at AS DATE) AS day, COALESCE({_MONEY}, 0) AS day_amount FROM placed GROUP BY 1, 2)
SELECT store_id, day, CAST(day_amount AS DECIMAL(18,2)) AS day_amount,
  CAST(SUM(day_amount) OVER (PARTITION BY store_id, year(day) ORDER BY day) AS DECIMAL(18,2)) AS year_to_date,
  CAST(SUM(day_amount) OVER (PARTITION BY store_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
       AS DECIMAL(18,2)) AS last_7_days
FROM d"""

VISITS_ROLLUP_STORE_CALENDAR_SQL = f"""WITH {_PLACED},
d AS (SELECT store_id, CAST(year(sold_at) AS INTEGER) AS year, CAST(month(sold_at) AS INTEGER) AS month,
             CAST(day(sold_at) AS INTEGER) AS day FROM placed
      WHERE CAST(sold_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
SELECT store_id, year, month, day, COUNT(*) AS visits FROM d
GROUP BY ROLLUP (store_id, year, month, day) HAVING GROUPING(store_id) = 0"""

SALES_ROLLUP_TYPE_CATEGORY_PRODUCT_SQL = f"""WITH {_L},
g AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS quantity, {_MONEY} AS amount
      FROM lines WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id),
p AS (SELECT product_id, category_id, CAST(CASE WHEN category_id IN (1, 2) THEN 1 WHEN category_id IN (3, 4, 5) THEN 2
      WHEN category_id IN (6, 7, 8) THEN 3 END AS INTEGER) AS type_id FROM products WHERE category_id BETWEEN 1 AND 8)
SELECT CASE GROUPING(p.type_id, p.category_id, g.product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'category'
            WHEN 3 THEN 'type' ELSE 'total' END AS level,
       p.type_id, p.category_id, g.product_id, CAST(SUM(g.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(g.amount) AS DECIMAL(18,2)) AS total_amount
FROM g JOIN p ON g.product_id = p.product_id
GROUP BY ROLLUP (p.type_id, p.category_id, g.product_id)"""

CATEGORY_YEAR_OVER_YEAR_SQL = f"""WITH {_L},
y AS (SELECT p.category_id, year(l.sold_at) AS yr, l.unit_price * l.quantity AS amt
      FROM lines l JOIN products p ON l.product_id = p.product_id WHERE year(l.sold_at) IN (2023, 2024)),
c AS (SELECT category_id,
        COALESCE(ROUND(SUM(amt) FILTER (WHERE yr = 2023), 2), 0)::DECIMAL(18,2) AS amount_2023,
        COALESCE(ROUND(SUM(amt) FILTER (WHERE yr = 2024), 2), 0)::DECIMAL(18,2) AS amount_2024
      FROM y GROUP BY category_id)
SELECT c.category_id, k.category_name, amount_2023, amount_2024, CAST(amount_2024 - amount_2023 AS DECIMAL(18,2)) AS change,
       CASE WHEN amount_2023 <> 0 THEN CAST(amount_2024 - amount_2023 AS DOUBLE) / CAST(amount_2023 AS DOUBLE) END AS growth
FROM c LEFT JOIN categories k ON c.category_id = k.category_id"""
