"""The five management reports over the warehouse.

Each report takes the stacked fact and the dimensions it needs.  `by` picks
how a grain is recognised: by its tag (the default) or by the null pattern of
its columns, which can admit rows of other grains whose calendar key is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_CALENDAR, Calendar, as_date
from tallyhouse.operators.grains import NULL_PATTERNS, select_grain
from tallyhouse.plans import dimensions as dims
from tallyhouse.plans.dimensions import DIM_STORE_SQL
from tallyhouse.plans.facts import STACKED_FACT_CTES, STACKED_FACT_EXACT_CTES, lazy_fact
from tallyhouse.schemas import MONEY
from tallyhouse.sources import RunStore, open_source


def sales_by_type_category(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                           dim_product_type: DataFrame, by: str = "tag") -> DataFrame:
    """Units and amount per product type and category from the product grain."""
    rows = select_grain(fact, "product", by).select("product_id", "quantity", "amount")
    joined = (
        rows.join(dim_product.select("product_id", "category_id", "type_id"), "product_id")
        .join(F.broadcast(dim_category.select("category_id", "category_name")), "category_id")
        .join(F.broadcast(dim_product_type.select("type_id", "type_name")), "type_id")
    )
    return joined.groupBy("type_id", "type_name", "category_id", "category_name").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
    ).select("type_id", "type_name", "category_id", "category_name", "total_quantity", "total_amount")


def customer_spend(fact: DataFrame, by: str = "tag") -> DataFrame:
    """Amount per buying customer, all time, as stored in the customer grain."""
    return select_grain(fact, "customer", by).select(
        "customer_id", F.col("amount").alias("total_amount")
    )


def sales_by_employee_store(fact: DataFrame, dim_store: DataFrame, by: str = "tag") -> DataFrame:
    """Amount and units per employee and store with the store's address."""
    rows = select_grain(fact, "employee_store", by)
    return rows.join(dim_store.select("store_id", "address"), "store_id", "left").select(
        "employee_id", "store_id", "address",
        F.col("amount").alias("total_amount"), F.col("quantity").alias("total_quantity"),
    )


def visits_by_store_day(fact: DataFrame, dim_store: DataFrame, dim_date: DataFrame, by: str = "tag") -> DataFrame:
    """Sale lines per store address and day as stored, not regrouped."""
    rows = select_grain(fact, "store_day", by)
    cal = F.broadcast(dim_date.select("date_key", "date"))
    return (
        rows.join(dim_store.select("store_id", "address"), "store_id", "left")
        .join(cal, "date_key", "left")
        .select("address", F.col("quantity").alias("visits"), "date")
    )


def last_purchase_recency(fact: DataFrame, dim_date: DataFrame, as_of: dt.date | None = None,
                          by: str = "tag") -> DataFrame:
    """Each customer's last purchase lines with days elapsed up to `as_of`
    (today when not given); lines whose day is not in the calendar drop out."""
    as_of_col = F.lit(as_date(as_of)) if as_of is not None else F.current_date()
    rows = select_grain(fact, "last_purchase", by)
    cal = F.broadcast(dim_date.select("date_key", F.col("date").alias("last_purchase_date")))
    return rows.join(cal, "date_key", "inner").select(
        "last_purchase_date", "amount", "customer_id",
        F.datediff(as_of_col, F.col("last_purchase_date")).cast("int").alias("days_elapsed"),
    )


def published_reports(store: RunStore, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """The five reports over the newest published warehouse, by name.

    All tables come from one run, so a load that publishes meanwhile does not
    mix in.  A report reads only its grain's partition of the stored fact.
    """
    run_id = store.latest_run()
    if run_id is None:
        raise LookupError(f"nothing published under {store.root}")
    fact, stores, dates, products, categories, types = (store.read(run_id, t) for t in (
        "fact_sales", "dim_store", "dim_date", "dim_product", "dim_category", "dim_product_type"))
    return {
        "sales_by_type_category": sales_by_type_category(fact, products, categories, types),
        "customer_spend": customer_spend(fact),
        "sales_by_employee_store": sales_by_employee_store(fact, stores),
        "visits_by_store_day": visits_by_store_day(fact, stores, dates),
        "last_purchase_recency": last_purchase_recency(fact, dates, as_of),
    }


# Query functions ---------------------------------------------------------

def report_sales_by_type_category(spark, source_dir):
    src = open_source(spark, source_dir)
    return sales_by_type_category(
        lazy_fact(spark, source_dir), dims.dim_product(src.table("products")),
        dims.dim_category(src.table("categories")), dims.dim_product_type(spark),
    )


def report_customer_spend(spark, source_dir):
    return customer_spend(lazy_fact(spark, source_dir))


def report_customer_spend_by_nulls(spark, source_dir):
    return customer_spend(lazy_fact(spark, source_dir, staged=True), by="nulls")


def _dim_store(spark, source_dir):
    return dims.load_dim_store(spark, source_dir)


def report_sales_by_employee_store(spark, source_dir):
    return sales_by_employee_store(lazy_fact(spark, source_dir), _dim_store(spark, source_dir))


def report_sales_by_employee_store_by_nulls(spark, source_dir):
    fact = lazy_fact(spark, source_dir, match="exact", staged=True)
    return sales_by_employee_store(fact, _dim_store(spark, source_dir), by="nulls")


def report_visits_by_store_day(spark, source_dir, calendar: Calendar = DEFAULT_CALENDAR):
    return visits_by_store_day(lazy_fact(spark, source_dir, calendar), _dim_store(spark, source_dir),
                               dims.dim_date(spark, calendar))


def report_visits_by_store_day_exact(spark, source_dir, calendar: Calendar = DEFAULT_CALENDAR):
    fact = lazy_fact(spark, source_dir, calendar, match="exact")
    return visits_by_store_day(fact, _dim_store(spark, source_dir), dims.dim_date(spark, calendar))


def report_last_purchase_recency(spark, source_dir, as_of=None, calendar: Calendar = DEFAULT_CALENDAR):
    return last_purchase_recency(lazy_fact(spark, source_dir, calendar), dims.dim_date(spark, calendar), as_of)


def report_last_purchase_recency_exact(spark, source_dir, as_of=None, calendar: Calendar = DEFAULT_CALENDAR):
    fact = lazy_fact(spark, source_dir, calendar, match="exact")
    return last_purchase_recency(fact, dims.dim_date(spark, calendar), as_of)


# Equivalent SQL (DuckDB dialect) over the stacked fact CTEs ---------------------


_DIM_STORE_CTE = f"dim_store AS ({DIM_STORE_SQL})"
# A fact row's calendar key spells its day.
_DAY = "strptime(date_key::VARCHAR, '%Y%m%d')::DATE"


def _grain_by_nulls(grain: str) -> str:
    """The rows that `select_grain` takes for a grain when it goes by nulls."""
    return " AND ".join(f"{column} IS NULL" for column in NULL_PATTERNS[grain])


# The product grain is added up per category; the category alone decides the type.
SALES_BY_TYPE_CATEGORY_SQL = f"""WITH {STACKED_FACT_CTES},
sold AS (SELECT category_id, SUM(quantity)::BIGINT AS total_quantity, SUM(amount)::DECIMAL(18,2) AS total_amount
  FROM (FROM fact WHERE grain = 'product') JOIN products USING (product_id) GROUP BY ALL),
kinds AS (SELECT type_id, type_name, unnest(members) AS category_id FROM (VALUES
  (1, 'Alimento', [1, 2]), (2, 'Eletrodoméstico', [3, 4, 5]), (3, 'Vestuário', [6, 7, 8])) k(type_id, type_name, members))
SELECT type_id, type_name, category_id, category_name, total_quantity, total_amount
FROM sold JOIN kinds USING (category_id) JOIN categories USING (category_id)"""

_SPEND = "SELECT customer_id, amount AS total_amount FROM fact"
CUSTOMER_SPEND_SQL = f"WITH {STACKED_FACT_CTES}\n{_SPEND} WHERE grain = 'customer'"
CUSTOMER_SPEND_BY_NULLS_SQL = f"WITH {STACKED_FACT_CTES}\n{_SPEND} WHERE {_grain_by_nulls('customer')}"


def _staff_sql(fact: str, rows: str) -> str:
    return f"""WITH {fact}, {_DIM_STORE_CTE}
SELECT employee_id, store_id, address, amount AS total_amount, quantity AS total_quantity
FROM (FROM fact WHERE {rows}) LEFT JOIN dim_store USING (store_id)"""


SALES_BY_EMPLOYEE_STORE_SQL = _staff_sql(STACKED_FACT_CTES, "grain = 'employee_store'")
SALES_BY_EMPLOYEE_STORE_BY_NULLS_SQL = _staff_sql(STACKED_FACT_EXACT_CTES, _grain_by_nulls("employee_store"))

_VISITS = f"""addresses_of AS (SELECT map_from_entries(list((store_id, address))) AS known FROM ({DIM_STORE_SQL}))
SELECT known[store_id] AS address, quantity AS visits, {_DAY} AS date FROM fact, addresses_of WHERE grain = 'store_day'"""
VISITS_BY_STORE_DAY_SQL = f"WITH {STACKED_FACT_CTES}, {_VISITS}"
VISITS_BY_STORE_DAY_EXACT_SQL = f"WITH {STACKED_FACT_EXACT_CTES}, {_VISITS}"

# `as_of` defaults to today, as in the query functions.
_RECENCY = f"""SELECT {_DAY} AS last_purchase_date, amount, customer_id, date_diff('day', {_DAY}, CURRENT_DATE)::INTEGER AS days_elapsed
FROM fact WHERE grain = 'last_purchase' AND date_key > 0"""
LAST_PURCHASE_RECENCY_SQL = f"WITH {STACKED_FACT_CTES}\n{_RECENCY}"
LAST_PURCHASE_RECENCY_EXACT_SQL = f"WITH {STACKED_FACT_EXACT_CTES}\n{_RECENCY}"
