"""Sharding a corpus with a k-d tree over its metadata.

The tree's points are distinct texts, weighted by the bytes of all their
copies, so equal texts always share a shard.  A node is split at the weighted
median of the metadata dimension in which it spreads widest, until its leaves
hold the wanted bytes or are as many as wanted.  Medians are found exactly by
counting bytes under ever finer key prefixes, so no node's texts are gathered or
sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.config import new_location

# Rows that are numbered together.
RUN_ROWS = 10_000


def _stored(df: DataFrame) -> DataFrame:
    path = new_location(df.sparkSession, "shards")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def weighted_cut(rows: DataFrame, goals: list[tuple[int, int]]) -> dict[int, tuple[int, int, int]]:
    """For each (node, goal), the smallest key with which the node's sizes, added up by key, reach the goal.

    rows: node, key (long, not negative), size.  Returns node -> (key, size
    before it, size at it).  Each pass settles 16 bits of the key.
    """
    spark = rows.sparkSession
    found = [(node, 0, 0, 0, goal) for node, goal in goals]
    for shift in (48, 32, 16, 0):
        if not found:
            break
        state = F.broadcast(spark.createDataFrame(found, "node long, prefix long, before long, at long, goal long"))
        near = rows.join(state, "node")
        if shift < 48:
            near = near.where(F.shiftright("key", shift + 16) == F.col("prefix"))
        sums = near.groupBy("node", "before", "goal", F.shiftright("key", shift).alias("prefix")).agg(F.sum("size").alias("at"))
        upto = F.col("before") + F.sum("at").over(Window.partitionBy("node").orderBy("prefix"))
        found = [tuple(r) for r in sums.withColumn("upto", upto).where("upto >= goal").groupBy("node").agg(
            F.min(F.struct("prefix", (F.col("upto") - F.col("at")).alias("before"), "at", "goal")).alias("m"),
        ).select("node", "m.*").collect()]
    return {node: (key, before, at) for node, key, before, at, _ in found}


def kd_shards(texts: DataFrame, dimensions: list[str], depth: int | None = None, target: int | None = None) -> DataFrame:
    """(text_id, shard) for texts with text_id, size and the dimensions.

    With `depth` there are 2^depth shards.  With `target` a node is split while
    it holds more bytes than that, and more than one text.  Dimensions are
    numeric columns; a null counts as the smallest value.  Texts with equal
    values are told apart by their ids.
    """
    spans = texts.agg(*[f(F.col(d).cast("double")) for d in dimensions for f in (F.min, F.max)]).first()
    unit = []
    for k, d in enumerate(dimensions):
        low, high = spans[2 * k] or 0.0, spans[2 * k + 1] or 0.0
        scaled = (F.col(d).cast("double") - low) / ((high - low) or 1.0) * float((1 << 31) - 1)
        unit.append(F.coalesce(scaled.cast("long"), F.lit(0)).alias(f"_d{k}"))
    tree = _stored(texts.select("text_id", "size", *unit, F.lit(1).cast("long").alias("node")))
    spark = texts.sparkSession
    level = 0
    while depth is None or level < depth:
        widths = [(F.max(f"_d{k}") - F.min(f"_d{k}")).alias(f"w{k}") for k in range(len(dimensions))]
        nodes = tree.where(F.col("node") >= 1 << level).groupBy("node").agg(
            F.sum("size").alias("total"), F.min("text_id").alias("low"), F.max("text_id").alias("high"), *widths).collect()
        total = {r["node"]: r["total"] for r in nodes if depth is not None or r["total"] > target and r["low"] < r["high"]}
        if not total:
            break
        wide = [(r["node"], max(range(len(dimensions)), key=lambda k: (r[f"w{k}"], -k))) for r in nodes if r["node"] in total]
        chosen = F.broadcast(spark.createDataFrame(wide, "node long, _dim int"))
        key = F.shiftleft(F.array(*[f"_d{k}" for k in range(len(dimensions))])[F.col("_dim")], 32) + F.shiftrightunsigned("text_id", 32)
        cuts = weighted_cut(tree.join(chosen, "node").withColumn("key", key), [(n, t // 2) for n, t in total.items()])
        # The text at the median goes to the side that it brings closer to half, but leaves no side empty.
        last = [(n, cut if before == 0 or before + at < total[n] and 2 * (total[n] // 2 - before) >= at else cut - 1)
                for n, (cut, before, at) in cuts.items()]
        plan = chosen.join(F.broadcast(spark.createDataFrame(last, "node long, _last long")), "node")
        tree = _stored(tree.join(F.broadcast(plan), "node", "left").withColumn(
            "node", F.when(F.col("_last").isNull(), F.col("node")).otherwise(F.col("node") * 2 + (key > F.col("_last")).cast("int"))).select(*tree.columns))
        level += 1
    if depth is not None:
        return tree.select("text_id", (F.col("node") - (1 << depth)).cast("int").alias("shard"))
    leaves = sorted((r["node"] for r in tree.select("node").distinct().collect()), key=lambda n: (n << 64 - n.bit_length(), n))
    names = spark.createDataFrame(list(zip(leaves, range(len(leaves)))), "node long, shard int")
    return tree.join(F.broadcast(names), "node").select("text_id", "shard")


def numbered(sharded: DataFrame, n_rows: int) -> DataFrame:
    """Adds `slot`, which counts a shard's rows from 0 without gaps; runs of rows are numbered apart and then shifted."""
    runs = max(1, math.ceil(n_rows / RUN_ROWS))
    cut = sharded.withColumn("_run", F.pmod(F.xxhash64("_row"), F.lit(runs)).cast("int"))
    sizes = cut.groupBy("shard", "_run").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    at = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("_row")) - 1
    return cut.withColumn("_at", at).join(bases, ["shard", "_run"]).withColumn("slot", F.col("_at") + F.col("_base"))


def shard_documents(docs: DataFrame, depth: int | None = None, target: int | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row, in 2^depth shards or in shards of `target` bytes.

    The size is the text's UTF-8 bytes plus one; a null text has none, and its
    checksum is 0, as that of an empty text, which it counts as equal to.
    Language and size are the tree's dimensions; of copies in several languages
    the smallest language counts.  A text whose copies hold more bytes than a
    shard should makes its shard larger.  Repeated rows each get a slot.
    """
    if (depth is None) == (target is None):
        raise ValueError("give either the depth of the tree or the bytes of a shard")
    text = F.coalesce("text", F.lit(""))
    rows = _stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("text_id"), F.crc32(F.encode("lang", "UTF-8")).alias("_lang"),
        F.monotonically_increasing_id().alias("_row")))
    texts = rows.groupBy("text_id").agg(F.sum("size").alias("size"), F.max("size").alias("length"), F.min("_lang").alias("_lang"))
    placed = kd_shards(texts, ["_lang", "length"], depth, target)
    sharded = _stored(rows.join(placed, "text_id"))
    runs = sharded.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    return numbered(sharded, runs).select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a source folder in 16 shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), depth=4)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
