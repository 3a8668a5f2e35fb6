"""Join patterns: precedence merge, latest row per key, calendar lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import work_root


def merge_with_precedence(primary: DataFrame, fallback: DataFrame, key) -> DataFrame:
    """Every primary row, plus the fallback rows whose key the primary lacks."""
    keys = [key] if isinstance(key, str) else list(key)
    extra = fallback.join(primary.select(*keys), keys, "left_anti")
    return primary.unionByName(extra.select(*primary.columns))


def latest_per_key(df: DataFrame, key, time: str) -> DataFrame:
    """All rows at each key's latest `time`, ties kept.

    `rank() == 1` is planned with a partial group limit before the shuffle:
    each task keeps only its local latest rows per key, so even a key holding
    a large share of the rows sends a handful of rows through the exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def lookup_date_key(df: DataFrame, dim_date: DataFrame, day_col: str, out: str = "date_key") -> DataFrame:
    """Left join to the date dimension on the day: a miss keeps the row with
    a null key.  The calendar is bounded by its configured range, so it is
    broadcast."""
    cal = F.broadcast(dim_date.select(F.col("date").alias("_d"), F.col("date_key").alias(out)))
    return df.join(cal, F.col(day_col) == F.col("_d"), "left").drop("_d")


BROADCAST_ROW_LIMIT = 1_000_000


def join_small(df: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join to a side that is usually small, broadcasting it only after
    checking its size.

    `small` is materialised in the shared checkpoint folder and counted; up
    to `limit` rows it is broadcast (the big side is not shuffled), beyond
    that the join is an ordinary shuffle join."""
    work_root(df.sparkSession)
    side = small.checkpoint(eager=True)
    fits = side.count() <= limit
    return df.join(F.broadcast(side) if fits else side, on, how)
