"""Global ranks and consecutive numbering that scale out.

`count_beyond` counts, for every row, the rows of its group with a strictly
smaller (or larger) value.  Distinct values are range-partitioned, so a large
group spreads over many tasks and tied values collapse to one row before any
window runs; per-bucket totals (one row per bucket and group) carry the count
across buckets.

`assign_identity` numbers rows 1..n in a total order with no gaps: rows are
range-sorted once and checkpointed, each partition is numbered locally, and
per-partition offsets (one number per partition) shift the local numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.config import work_root


def _buckets(spark: SparkSession, n: int | None) -> int:
    return n or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def count_beyond(df: DataFrame, value_col: str, partition_by=(), direction: str = "below",
                 out: str = "n_beyond", buckets: int | None = None) -> DataFrame:
    """Adds `out` = rows of the same partition whose value is strictly below
    (direction="below") or above ("above") this row's; null for null values."""
    parts = list(partition_by)
    spark = df.sparkSession
    work_root(spark)
    order = F.col(value_col).asc() if direction == "below" else F.col(value_col).desc()
    values = (
        df.where(F.col(value_col).isNotNull()).groupBy(*parts, value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranged = (
        values.repartitionByRange(_buckets(spark, buckets), *[F.col(p) for p in parts], order)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w_in = Window.partitionBy("_bucket", *parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before", F.coalesce(F.sum("_cnt").over(w_in), F.lit(0)))
    totals = ranged.groupBy("_bucket", *parts).agg(F.sum("_cnt").alias("_tot"))
    w_b = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.withColumn("_prior", F.coalesce(F.sum("_tot").over(w_b), F.lit(0))).drop("_tot")
    counted = within.join(prior, ["_bucket", *parts]).select(
        *parts, value_col, (F.col("_prior") + F.col("_before")).cast("bigint").alias(out)
    )
    return df.join(counted, [*parts, value_col], "left")


def assign_identity(df: DataFrame, order_by, start: int = 1, step: int = 1, out: str = "line_no") -> DataFrame:
    """Consecutive numbers start, start+step, ... in the order of `order_by`,
    which must be a total order.  No single-partition window is used."""
    spark = df.sparkSession
    work_root(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in ([order_by] if isinstance(order_by, str) else order_by)]
    ordered = df.orderBy(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ordered.withColumn("_pid", F.shiftright(mid, 33)).withColumn("_idx", mid.bitwiseAND((1 << 33) - 1))
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    offsets, acc = [], 0
    for pid, n in counts:
        offsets.append((pid, acc))
        acc += n
    if not offsets:
        return tagged.drop("_pid", "_idx").withColumn(out, F.lit(None).cast("bigint"))
    offs = spark.createDataFrame(offsets, "_pid long, _off long")
    numbered = tagged.join(F.broadcast(offs), "_pid")
    line = F.lit(start) + (F.col("_off") + F.col("_idx")) * F.lit(step)
    return numbered.withColumn(out, line.cast("bigint")).drop("_pid", "_idx", "_off")
