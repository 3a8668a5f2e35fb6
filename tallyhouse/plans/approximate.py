"""Approximate counting, quantiles, heavy hitters and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import work_root
from tallyhouse.functions import month_start
from tallyhouse.operators.lines import place_at_store, sale_lines
from tallyhouse.operators.ranking import count_beyond
from tallyhouse.sources import open_source

HLL_LG_K = 14  # 2^14 registers: about 0.8% relative standard error


def approx_buyers(lines: DataFrame, employees: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct buyers per store and month from mergeable HLL sketches.

    Sketches are built per employee and month, then unioned per store and
    month, so the join to employees sees sketches rather than lines.
    """
    month = month_start("sold_at").alias("month")
    per_emp = lines.groupBy("employee_id", month).agg(
        F.count(F.lit(1)).alias("_n"), F.hll_sketch_agg("customer_id", lg_k).alias("_sk"))
    per_store = place_at_store(per_emp, employees).groupBy("store_id", "month").agg(
        F.sum("_n").alias("lines"), F.hll_union_agg("_sk").alias("_sk"))
    return per_store.select("store_id", "month", "lines", F.hll_sketch_estimate("_sk").alias("approx_buyers"))


def approx_distinct_buyers_per_store_month(spark, source_dir):
    src = open_source(spark, source_dir)
    lines = sale_lines(src.table("sale_records"), ["employee_id", "customer_id", "sold_at"])
    return approx_buyers(lines, src.table("employees"))


def price_quantiles(lines: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 selling price per category; each is a price of the
    category with a rank error of at most n / accuracy."""
    priced = lines.where(F.col("unit_price").isNotNull()).join(products.select("product_id", "category_id"), "product_id")
    q = F.percentile_approx("unit_price", [0.5, 0.9, 0.99], accuracy)
    agg = priced.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("category_id", "n", *[F.col("_q")[i].cast("decimal(12,4)").alias(n)
                                           for i, n in enumerate(["p50", "p90", "p99"])])


def approx_price_quantiles_by_category(spark, source_dir):
    src = open_source(spark, source_dir)
    lines = sale_lines(src.table("sale_records"), ["product_id", "unit_price"])
    return price_quantiles(lines, src.table("products"))


def heavy_hitters(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least `min_share` of all lines.

    Counts are exact: a partial aggregate per product before the shuffle is
    as cheap as a sketch and leaves no error to bound."""
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    work_root(lines.sparkSession)
    counts = counts.checkpoint(eager=True)  # one row per product; gives the total too
    total = counts.select(F.sum("est_lines")).scalar()
    return counts.where(F.col("est_lines") >= F.lit(min_share) * total).select(
        "product_id", "est_lines", (F.col("est_lines") / total).cast("double").alias("share"))


def approx_top_products(spark, source_dir, min_share: float = 0.01):
    src = open_source(spark, source_dir)
    return heavy_hitters(sale_lines(src.table("sale_records"), ["product_id"]), min_share)


def stratified_sample(lines: DataFrame, employees: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ceil(n * fraction) lines of each store, uniformly and repeatably.

    Every line gets a seeded hash; a store's sample is its lines with the
    smallest (hash, sale_id).  A per-store hash threshold first keeps a few
    more candidates than needed (stores it leaves short fall back to all
    their lines), then the candidates are ranked within the store with the
    range-partitioned `count_beyond`, so a huge store is spread over tasks.
    """
    work_root(lines.sparkSession)
    placed = place_at_store(lines, employees).withColumn("_h", F.xxhash64(F.col("sale_id"), F.lit(seed)))
    placed = placed.checkpoint(eager=True)  # read for sizes, candidates and the rare fallback
    sizes = placed.groupBy("store_id").agg(F.count(F.lit(1)).alias("_n"))
    need = F.ceil(F.col("_n") * F.lit(fraction)).cast("long")
    frac = F.least(F.lit(1.0), (need + 10 + 5 * F.sqrt(need.cast("double"))) / F.col("_n"))
    # Hash values are uniform over the signed 64-bit range.
    limit = F.when(frac >= 1.0, F.lit(2 ** 63 - 1)).otherwise(
        (F.lit(-(2.0 ** 63)) + frac * F.lit(2.0 ** 64)).cast("long"))
    sizes = sizes.select("store_id", need.alias("_k"), limit.alias("_lim"))
    cand = placed.join(sizes, "store_id").where(F.col("_h") <= F.col("_lim"))
    short = cand.groupBy("store_id", "_k").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") < F.col("_k"))
    short = short.select("store_id")
    full = placed.join(short, "store_id", "left_semi").join(sizes, "store_id")
    cand = cand.join(short, "store_id", "left_anti").unionByName(full)
    keyed = cand.withColumn("_key", F.struct("_h", "sale_id"))
    ranked = count_beyond(keyed, "_key", ["store_id"], "below", out="_before")
    cols = ["sale_id", "store_id", "customer_id", "product_id", "employee_id", "sold_at", "quantity", "unit_price"]
    return ranked.where(F.col("_before") < F.col("_k")).select(*cols)


def sample_sales_per_store(spark, source_dir, fraction: float = 0.01, seed: int = 42):
    src = open_source(spark, source_dir)
    lines = sale_lines(src.table("sale_records"))
    return stratified_sample(lines, src.table("employees"), fraction, seed)
