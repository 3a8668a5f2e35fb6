"""Data-quality jobs over the source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_CALENDAR, Calendar, source_tag, stable_location, work_root
from tallyhouse.functions import fold_name, is_midnight, month_start, parse_mdy, sale_day
from tallyhouse.operators.joins import join_small
from tallyhouse.operators.lines import sale_lines
from tallyhouse.operators.ranking import assign_identity
from tallyhouse.operators.sequential import running_max_before
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.sources import open_source
from tallyhouse.sources.sinks import store_once

SALE_COLUMNS = [f.name for f in SOURCE_SCHEMAS["sale_records"].fields]


# Sale validation -----------------------------------------------------------

def _flag_unknown(df: DataFrame, lines: DataFrame, parent: DataFrame, col: str, flag: str) -> DataFrame:
    """Adds `flag` to df, made from `lines`: the line's `col` is null or missing from `parent`.

    The missing keys are found among the lines' distinct keys first; that
    set is usually tiny, so `join_small` broadcasts it after checking its
    size and the lines are not shuffled for this lookup."""
    missing = lines.select(col).distinct().join(parent.select(col), col, "left_anti").withColumn("_m", F.lit(True))
    out = join_small(df, missing, col, "left")
    return out.withColumn(flag, F.col("_m").isNotNull() | F.col(col).isNull()).drop("_m")


def sale_status(lines: DataFrame, customers: DataFrame, products: DataFrame, employees: DataFrame,
                calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The first rule each (deduplicated) line breaks, or 'accepted'."""
    df = _flag_unknown(lines, lines, customers, "customer_id", "_uc")
    df = _flag_unknown(df, lines, products, "product_id", "_up")
    df = _flag_unknown(df, lines, employees, "employee_id", "_ue")
    day = sale_day("sold_at")
    status = (
        F.when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "null_value")
        .when(F.col("_uc"), "unknown_customer")
        .when(F.col("_up"), "unknown_product")
        .when(F.col("_ue"), "unknown_employee")
        .when(~day.between(F.lit(calendar.start), F.lit(calendar.end)), "outside_calendar")
        .otherwise("accepted")
    )
    return df.withColumn("status", status).drop("_uc", "_up", "_ue")


def split_sale_records(sale_records: DataFrame, customers: DataFrame, products: DataFrame,
                       employees: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> tuple[DataFrame, DataFrame]:
    """(accepted lines, quarantined rows with their status).

    Copies of a sale_id are counted while deduplicating; one copy is judged
    and each further copy is quarantined as 'duplicate'.
    """
    others = [c for c in SALE_COLUMNS if c != "sale_id"]
    counted = store_once(sale_records.groupBy("sale_id").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("_copies")), "counted-lines")
    judged = sale_status(counted, customers, products, employees, calendar)
    accepted = judged.where(F.col("status") == "accepted").select(*SALE_COLUMNS)
    rejected = judged.where(F.col("status") != "accepted").select(*SALE_COLUMNS, "status")
    copies = (
        counted.where(F.col("_copies") > 1)
        .withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int"))))
        .select(*SALE_COLUMNS, F.lit("duplicate").alias("status"))
    )
    return accepted, rejected.unionByName(copies)


def validate_sale_records(spark: SparkSession, source_dir: str, target: str | None = None,
                          calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Write accepted lines to a clean table and the rest, with the rule they
    break, to a quarantine table (both replaced on a rerun); returns the
    number of rows per status."""
    src = open_source(spark, source_dir)
    target = target or stable_location(spark, "validated_sales", source_tag(source_dir))
    accepted, quarantined = split_sale_records(
        src.table("sale_records"), src.table("customers"), src.table("products"), src.table("employees"), calendar)
    accepted.write.mode("overwrite").parquet(f"{target}/clean_sale_records")
    quarantined.write.mode("overwrite").parquet(f"{target}/quarantined_sale_records")
    clean = spark.read.parquet(f"{target}/clean_sale_records").agg(F.count(F.lit(1)).alias("lines")).select(
        F.lit("accepted").alias("status"), "lines")
    bad = spark.read.parquet(f"{target}/quarantined_sale_records").groupBy("status").agg(
        F.count(F.lit(1)).alias("lines"))
    return clean.unionByName(bad).where(F.col("lines") > 0)


# Legacy customers ----------------------------------------------------------

def reconcile_legacy(customers: DataFrame, legacy_customers: DataFrame) -> DataFrame:
    """Compare each legacy record with the current one of the same id."""
    cur = customers.select("customer_id", F.col("customer_name").alias("current_name"))
    cur = cur.withColumn("_known", F.lit(True))
    joined = legacy_customers.select("customer_id", F.col("customer_name").alias("legacy_name")).join(
        cur, "customer_id", "left")
    status = (
        F.when(F.col("_known").isNull(), "legacy_only")
        .when(F.col("legacy_name").isNull(), "legacy_name_null")
        .when(fold_name("current_name") == fold_name("legacy_name"), "same_name")
        .otherwise("name_differs")
    )
    return joined.select("customer_id", status.alias("status"), "current_name", "legacy_name")


def legacy_customer_reconciliation(spark, source_dir):
    src = open_source(spark, source_dir)
    return reconcile_legacy(src.table("customers"), src.table("legacy_customers"))


# Late arrivals -------------------------------------------------------------

def late_lines(lines: DataFrame, allowed_delay: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Lines whose sold_at is more than `allowed_delay` behind the latest
    sold_at of all lines with a smaller sale_id (arrival order)."""
    hw = running_max_before(lines.select("sale_id", "sold_at"), "sale_id", "sold_at", "high_water")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("high_water"))
    limit_us = int(allowed_delay / dt.timedelta(microseconds=1))
    return hw.where(lag_us > F.lit(limit_us)).select(
        "sale_id", "sold_at", "high_water",
        F.timestamp_diff("SECOND", F.col("sold_at"), F.col("high_water")).cast("bigint").alias("delay_seconds"),
    )


def late_arriving_sales(spark, source_dir, allowed_delay: dt.timedelta = dt.timedelta(days=1)):
    src = open_source(spark, source_dir)
    work_root(spark)
    lines = sale_lines(src.table("sale_records"), ["sold_at"]).checkpoint(eager=True)  # read by several branches
    return late_lines(lines, allowed_delay)


# Employee dates ------------------------------------------------------------

def employee_dates(employees: DataFrame) -> DataFrame:
    """Month-first text dates parsed; invalid_dates counts non-null texts
    that are not real dates in that reading."""
    cols = {"born_at": "born_on", "hired_at": "hired_on", "left_at": "left_on"}
    parsed = employees.select("employee_id", *[parse_mdy(c).alias(o) for c, o in cols.items()], *cols)
    invalid = sum(
        (F.col(c).isNotNull() & F.col(o).isNull()).cast("int") for c, o in cols.items()
    )
    return parsed.select("employee_id", *cols.values(), invalid.cast("int").alias("invalid_dates"))


def parse_employee_dates(spark, source_dir):
    return employee_dates(open_source(spark, source_dir).table("employees"))


def lines_after_exit(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Lines credited to an employee on a day after the employee's exit date."""
    exits = employee_dates(employees).where(F.col("left_on").isNotNull()).select("employee_id", "left_on")
    day = sale_day("sold_at")
    joined = join_small(lines.select("sale_id", "employee_id", "sold_at"), exits, "employee_id")
    return joined.where(day > F.col("left_on")).select(
        "sale_id", "employee_id", "left_on", "sold_at", F.datediff(day, F.col("left_on")).cast("int").alias("days_after"))


def sales_after_employee_exit(spark, source_dir):
    src = open_source(spark, source_dir)
    return lines_after_exit(sale_lines(src.table("sale_records"), ["employee_id", "sold_at"]), src.table("employees"))


# Calendar coverage ---------------------------------------------------------

def coverage_by_month(lines: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    inside = sale_day("sold_at").between(F.lit(calendar.start), F.lit(calendar.end))
    return lines.groupBy(month_start("sold_at").alias("month")).agg(
        F.count_if(inside).alias("in_calendar"), F.count_if(~inside).alias("outside"),
        F.count_if(is_midnight("sold_at")).alias("midnight_only"),
    )


def calendar_coverage(spark, source_dir, calendar: Calendar = DEFAULT_CALENDAR):
    src = open_source(spark, source_dir)
    return coverage_by_month(sale_lines(src.table("sale_records"), ["sold_at"]), calendar)


# Surrogate numbering -------------------------------------------------------

def assign_sale_line_numbers(spark, source_dir, start: int = 1, step: int = 1):
    """Consecutive line numbers in (sold_at, sale_id) order."""
    src = open_source(spark, source_dir)
    lines = sale_lines(src.table("sale_records"), ["sold_at"])
    return assign_identity(lines, ["sold_at", "sale_id"], start, step).select("sale_id", "line_no")


# Equivalent SQL (DuckDB dialect) --------------------------------------------

VALIDATE_SALE_RECORDS_SQL = """
WITH counted AS (SELECT sale_id, any_value(customer_id) customer_id, any_value(product_id) product_id,
                        any_value(employee_id) employee_id, any_value(sold_at) sold_at,
                        any_value(quantity) quantity, any_value(unit_price) unit_price, COUNT(*) AS copies
                 FROM sale_records GROUP BY sale_id),
judged AS (SELECT CASE
    WHEN quantity IS NULL OR unit_price IS NULL THEN 'null_value'
    WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
    WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
    WHEN employee_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_employee'
    WHEN CAST(sold_at AS DATE) NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' THEN 'outside_calendar'
    ELSE 'accepted' END AS status, copies FROM counted)
SELECT status, SUM(n) AS lines FROM (
  SELECT status, COUNT(*) AS n FROM judged GROUP BY status
  UNION ALL SELECT 'duplicate', SUM(copies - 1) FROM counted WHERE copies > 1)
GROUP BY status HAVING SUM(n) > 0
"""

LEGACY_RECONCILIATION_SQL = """
SELECT l.customer_id,
  CASE WHEN c.customer_id IS NULL THEN 'legacy_only'
       WHEN l.customer_name IS NULL THEN 'legacy_name_null'
       WHEN regexp_replace(trim(lower(nfc_normalize(c.customer_name))), '\\s+', ' ', 'g')
          = regexp_replace(trim(lower(nfc_normalize(l.customer_name))), '\\s+', ' ', 'g') THEN 'same_name'
       ELSE 'name_differs' END AS status,
  c.customer_name AS current_name, l.customer_name AS legacy_name
FROM legacy_customers l LEFT JOIN customers c ON l.customer_id = c.customer_id
"""

LATE_ARRIVING_SALES_SQL = """
WITH lines AS (SELECT DISTINCT sale_id, sold_at FROM sale_records),
hw AS (SELECT sale_id, sold_at, MAX(sold_at) OVER (ORDER BY sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water FROM lines)
SELECT sale_id, sold_at, high_water, CAST(floor(epoch_us(high_water - sold_at) / 1000000) AS BIGINT) AS delay_seconds
FROM hw WHERE sold_at < high_water - INTERVAL 1 DAY
"""

_MDY = """CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
  THEN try_strptime({c}, '%m/%d/%Y')::DATE END"""

PARSE_EMPLOYEE_DATES_SQL = f"""
SELECT employee_id, {_MDY.format(c='born_at')} AS born_on, {_MDY.format(c='hired_at')} AS hired_on,
       {_MDY.format(c='left_at')} AS left_on,
       CAST((born_at IS NOT NULL AND born_on IS NULL)::INT + (hired_at IS NOT NULL AND hired_on IS NULL)::INT
            + (left_at IS NOT NULL AND left_on IS NULL)::INT AS INTEGER) AS invalid_dates
FROM employees
"""

SALES_AFTER_EMPLOYEE_EXIT_SQL = f"""
WITH lines AS (SELECT DISTINCT sale_id, employee_id, sold_at FROM sale_records),
ex AS (SELECT employee_id, {_MDY.format(c='left_at')} AS left_on FROM employees)
SELECT l.sale_id, l.employee_id, ex.left_on, l.sold_at, CAST(CAST(l.sold_at AS DATE) - ex.left_on AS INTEGER) AS days_after
FROM lines l JOIN ex ON l.employee_id = ex.employee_id
WHERE ex.left_on IS NOT NULL AND CAST(l.sold_at AS DATE) > ex.left_on
"""

CALENDAR_COVERAGE_SQL = """
WITH lines AS (SELECT DISTINCT sale_id, sold_at FROM sale_records)
SELECT CAST(date_trunc('month', sold_at) AS DATE) AS month,
  COUNT(*) FILTER (WHERE CAST(sold_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31') AS in_calendar,
  COUNT(*) FILTER (WHERE NOT CAST(sold_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31') AS outside,
  COUNT(*) FILTER (WHERE sold_at = CAST(CAST(sold_at AS DATE) AS TIMESTAMP)) AS midnight_only
FROM lines GROUP BY 1
"""

ASSIGN_SALE_LINE_NUMBERS_SQL = """
WITH lines AS (SELECT DISTINCT sale_id, sold_at FROM sale_records)
SELECT sale_id, CAST(ROW_NUMBER() OVER (ORDER BY sold_at, sale_id) AS BIGINT) AS line_no FROM lines
"""
