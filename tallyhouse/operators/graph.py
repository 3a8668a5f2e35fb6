"""Iterative graph algorithms written as DataFrame joins.

Each round is a join and an aggregate; the state is written to the shared
work folder every round so the lineage stays short and a lost executor only
recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import new_location, work_root


def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def resolve_chains(nodes: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Follow parent links from every node to the end of its chain.

    Returns node, kind ('root' when its own parent is null, 'ok' when the
    chain ends at a node with a null parent, 'dangling' when it ends at a
    node whose parent does not exist, 'cycle' otherwise), end (the last
    existing node; null for cycles) and depth (links followed; null for
    cycles).

    Pointer doubling: each round every unresolved node jumps to its pointer's
    pointer, so a chain of length d resolves in about log2(d) rounds.  A round
    that resolves no new node proves the rest are on or lead into loops.
    """
    ids = nodes.select(F.col(node).alias("_id")).distinct().withColumn("_exists", F.lit(True))
    base = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p")).join(
        ids, F.col("p") == F.col("_id"), "left").drop("_id")
    terminal_kind = F.when(F.col("p").isNull(), "root").when(F.col("_exists").isNull(), "dangling")
    base = base.withColumn("_term", terminal_kind)
    terminals = base.where(F.col("_term").isNotNull()).select(F.col("n").alias("_t"), F.col("_term").alias("_tk"))
    state = base.select(
        "n", "_term",
        F.when(F.col("_term").isNotNull(), F.col("n")).otherwise(F.col("p")).alias("ptr"),
        F.when(F.col("_term").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
    )
    state = state.join(terminals, F.col("ptr") == F.col("_t"), "left").select(
        "n", "_term", "ptr", "dist", F.col("_tk").alias("end_kind"))
    state = _cut(state)
    resolved = state.where(F.col("end_kind").isNotNull()).count()
    while True:
        nxt = state.alias("s").join(
            state.select(F.col("n").alias("_j"), F.col("ptr").alias("_jptr"), F.col("dist").alias("_jdist")),
            F.col("s.ptr") == F.col("_j"), "left")
        moving = F.col("end_kind").isNull()
        nxt = nxt.select(
            "n", "_term",
            F.when(moving, F.col("_jptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(moving, F.col("dist") + F.col("_jdist")).otherwise(F.col("dist")).alias("dist"),
            "end_kind",
        )
        nxt = nxt.join(terminals, F.col("ptr") == F.col("_t"), "left").select(
            "n", "_term", "ptr", "dist", F.coalesce("end_kind", "_tk").alias("end_kind"))
        nxt = _cut(nxt)
        now = nxt.where(F.col("end_kind").isNotNull()).count()
        state = nxt
        if now == resolved:
            break
        resolved = now
    kind = (F.when(F.col("_term") == "root", "root").when(F.col("end_kind") == "root", "ok")
            .when(F.col("end_kind") == "dangling", "dangling").otherwise("cycle"))
    done = F.col("end_kind").isNotNull()
    return state.select(
        F.col("n").alias(node), kind.alias("kind"), F.when(done, F.col("ptr")).alias("end"),
        F.when(done, F.col("dist")).cast("int").alias("depth"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component, as (node, label).

    nodes: column `node`.  edges: columns `a`, `b` (undirected; loops, repeats
    and nulls are ignored; both ends should be among the nodes).

    Alternates two re-linking steps until the links stop changing.  The large
    star links every larger neighbour of a node to the smallest id near it;
    the small star does the same for the smaller neighbours.  Every component
    ends as a star around its smallest id, in a number of rounds that grows
    with the logarithm of the component's size, however badly its ids lie.
    Each round is written to the shared work folder and read back, so neither
    the plan nor the memory of the driver grows with the rounds.
    """
    spark = edges.sparkSession
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, mark = _stored(spark, links)
    while mark[0]:
        links, now = _stored(spark, _small_star(_large_star(links)))
        if now == mark:
            break
        mark = now
    ids = nodes.select("node").distinct()
    return ids.join(links.select(F.col("a").alias("node"), F.col("b").alias("_low")), "node", "left").select(
        "node", F.coalesce("_low", "node").alias("label"))


def _stored(spark, links: DataFrame):
    """The links written and read back, with their count and checksum."""
    path = new_location(spark, "components")
    links.write.parquet(path)
    back = spark.read.parquet(path)
    row = back.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
    return back, (row[0], row[1])


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node moves to the lowest id around that node."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_low"))
    return links.select(F.col("b").alias("_at"), F.col("a").alias("_up")).join(
        low, F.col("_at") == F.col("a")).select(F.col("_up").alias("a"), F.col("_low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its neighbours below it move to the lowest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("_low"))
    moved = links.join(low, "a").where(F.col("b") != F.col("_low")).select(
        F.col("b").alias("a"), F.col("_low").alias("b"))
    return moved.unionByName(low.select("a", F.col("_low").alias("b"))).distinct()
