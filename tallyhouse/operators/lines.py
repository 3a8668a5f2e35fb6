"""Sale lines: the deduplicated sale records every sales job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import WALK_IN_CUSTOMER_ID


def sale_lines(sale_records: DataFrame, columns=None) -> DataFrame:
    """One row per sale_id.

    Copies of a sale_id are identical, so any copy may go on.  Spark plans this
    as a partial aggregate (local copies collapse before the shuffle) and a
    final one on sale_id, whose values are nearly unique, so the shuffle is
    never skewed.  Pass `columns` to prune before the shuffle.
    """
    df = sale_records
    if columns is not None:
        cols = ["sale_id"] + [c for c in columns if c != "sale_id"]
        df = df.select(*cols)
    return df.dropDuplicates(["sale_id"])


def identified(lines: DataFrame) -> DataFrame:
    """Lines of identified customers, without the walk-in id."""
    return lines.where(F.col("customer_id") != F.lit(WALK_IN_CUSTOMER_ID))


def employee_stores(employees: DataFrame) -> DataFrame:
    """employee_id -> store_id, the store an employee belongs to now."""
    return employees.select("employee_id", "store_id")


def place_at_store(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach each row's store through its employee; rows of unknown employees
    drop out.  Aggregate `df` by employee first where possible, so the join
    sees one row per employee and group instead of one per line."""
    return df.join(employee_stores(employees), "employee_id", "inner")
