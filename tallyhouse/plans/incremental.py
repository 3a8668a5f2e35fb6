"""Batch-by-batch maintenance: merging sale batches into a staged table and
keeping the product grain of the fact current without a full rebuild."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import line_amount, round_money
from tallyhouse.operators.joins import latest_per_key
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.sources.batches import batch_is_written, read_batches, write_batch, write_new_lines

SALE_COLUMNS = [f.name for f in SOURCE_SCHEMAS["sale_records"].fields]
SALE_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS["sale_records"].fields)
TOTALS_SCHEMA = "product_id long, quantity decimal(38,0), amount decimal(38,4)"


def merge_sale_batches(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], root: str) -> DataFrame:
    """Merge numbered batches of sale lines into the staged table by sale_id.

    A line that arrives again replaces the one of the earlier batch.  Batches
    already stored are skipped, so a stopped run resumes where it was."""
    for number, batch in batches:
        if not batch_is_written(spark, root, "sale_records", number):
            write_batch(batch.select(*SALE_COLUMNS).dropDuplicates(["sale_id"]), root, "sale_records", number)
    return latest_per_key(read_batches(spark, root, "sale_records", SALE_SCHEMA), "sale_id", "batch").select(*SALE_COLUMNS)


def apply_product_batches(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], products: DataFrame,
                          root: str) -> DataFrame:
    """Keep per-product totals current batch by batch.

    Each batch adds its own totals, without the lines that an earlier batch
    already had.  Totals keep the exact sum and are rounded to cents only when
    read."""
    for number, batch in batches:
        if batch_is_written(spark, root, "totals", number):
            continue
        fresh = write_new_lines(batch.select("sale_id", "product_id", "quantity", "unit_price"), root, "applied", number)
        write_batch(fresh.groupBy("product_id").agg(
            F.sum("quantity").alias("quantity"), F.sum(line_amount()).alias("amount")), root, "totals", number)
    totals = read_batches(spark, root, "totals", TOTALS_SCHEMA).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), round_money(F.sum("amount")).alias("amount"))
    return totals.join(products.select("product_id"), "product_id", "left_semi")
