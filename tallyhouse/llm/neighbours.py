"""Nearest vectors by cosine, found along space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a
Hilbert curve, once for each of several random projections.  Near vectors tend
to lie near each other on some curve, so a query is compared with the vectors
in a window around its place on each curve, and the best of all windows are
ranked.

How wide the window must be depends on the data.  A bounded sample of queries
is searched exhaustively, and the window is made wide enough to hold the given
share of the neighbours found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.config import new_location
from tallyhouse.operators.ranking import assign_identity

CURVES = 4
AXES, BITS = 8, 7  # of a curve's space; a place on the curve fits in 56 bits
BLOCK = 4096  # neighbours on a curve that are compared together
SAMPLE = 256  # queries that fit the window
RECALL = 0.97  # share of the sample's neighbours that the window must hold


def hilbert_places(cells: np.ndarray) -> np.ndarray:
    """Places along the Hilbert curve of points with integer coordinates below 2^BITS, one row each."""
    x = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    for bit in range(BITS - 1, 0, -1):  # undo the rotations of each level, from the coarsest
        low = (1 << bit) - 1
        for k in range(len(x)):
            flip = (x[k] >> bit) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[k] = x[k] ^ swap if k else x[0]
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(BITS - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for bit in range(BITS - 1, -1, -1):
        for axis in x:
            place = (place << 1) | (((axis ^ turn) >> bit) & 1)
    return place


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1.  Powers of two are taken out first, so that squares of extreme components stay in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, initial=0))
    vectors = np.ldexp(vectors, -exponents[:, None])
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def _places(curve: int):
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            unit = _unit(_matrix(frame["vector"]))
            random = np.random.default_rng(curve)
            axes = random.standard_normal((unit.shape[1], AXES))
            shift = random.uniform(0, 0.5, AXES)
            at = unit @ axes / 6 + 0.25 + shift  # projections of unit vectors rarely leave -1.5 to 1.5
            yield pd.DataFrame({"place": hilbert_places((at * (1 << BITS)).clip(0, (1 << BITS) - 1).astype(np.int64)),
                                "id": frame["id"], "vector": frame["vector"], "asked": frame["asked"]})
    return place


def _best(queries: pd.DataFrame, others: pd.DataFrame, many: int) -> pd.DataFrame:
    """The nearest `many` others of each query, ties to the smaller id."""
    if not len(queries) or not len(others):
        return pd.DataFrame({"query": [], "id": [], "score": []})
    others = others.sort_values("id")
    a, b = _unit(_matrix(queries["vector"])), _unit(_matrix(others["vector"])).T
    found = []
    for first in range(0, len(a), 512):
        scores = a[first:first + 512] @ b
        order = np.argsort(-np.round(scores, 12), axis=1, kind="stable")[:, :many]
        found.append(pd.DataFrame({
            "query": np.repeat(queries["id"].to_numpy()[first:first + 512], order.shape[1]),
            "id": others["id"].to_numpy()[order].reshape(-1), "score": np.take_along_axis(scores, order, 1).reshape(-1)}))
    return pd.concat(found)


def _top(found: DataFrame, many: int) -> DataFrame:
    nearest = Window.partitionBy("query").orderBy(F.round("score", 12).desc(), "id")
    return found.distinct().withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= many).drop("_n")


def _window(vectors: DataFrame, curves: list[DataFrame], many: int) -> int:
    """Places to either side of a query that hold the wanted share of its neighbours on the best curve."""
    sample = vectors.where("asked").orderBy(F.xxhash64("id")).limit(SAMPLE).select("id", "vector").toPandas()
    if not len(sample):
        return 0

    def search(frames):
        for frame in frames:
            yield _best(sample, frame, many)

    pairs = _top(vectors.select("id", "vector").mapInPandas(search, "query long, id long, score double"), many).select("query", "id")
    pairs = F.broadcast(vectors.sparkSession.createDataFrame(pairs.toPandas(), "query long, id long"))
    apart = None
    for curve in curves:
        at = curve.select("id", "at")
        near = pairs.join(at, "id").join(at.select(F.col("id").alias("query"), F.col("at").alias("_at")), "query").select(
            "query", "id", F.abs(F.col("at") - F.col("_at")).alias("apart"))
        apart = near if apart is None else apart.unionByName(near)
    least = apart.groupBy("query", "id").agg(F.min("apart")).toPandas().iloc[:, 2].to_numpy()
    return int(np.quantile(least, RECALL, method="higher")) + 1


def nearest_vectors(vectors: DataFrame, asked: Column, many: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the `many` nearest other vectors of each row for which `asked` holds.

    vectors has vec_id and an array `embedding`.  Rows whose array is null,
    all zero, or holds a null or a value that is not finite take no part, nor
    do those that differ in length from most.  Equal vectors are searched
    once; of these only the smallest ids can be among the nearest.
    """
    spark = vectors.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = new_location(spark, "vectors")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    fine = F.expr("forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    rows = vectors.withColumn("_asked", asked).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("_asked").alias("asked"),
    ).where(fine & F.col("vec_id").isNotNull())
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (usual["n"] if usual else 0))

    def pack(frames):
        for frame in frames:
            yield frame.assign(vector=[np.asarray(v, "<f8").tobytes() for v in frame["embedding"]])[["vec_id", "vector", "asked"]]

    rows = stored(rows.mapInPandas(pack, "vec_id long, vector binary, asked boolean"))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    first = rows.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= many + 1)
    groups = first.groupBy("vector").agg(F.min("vec_id").alias("id"), F.collect_set("vec_id").alias("ids"))
    wanted = rows.where("asked").select("vector", F.lit(True).alias("asked")).distinct()
    groups = stored(groups.join(wanted, "vector", "left").withColumn("asked", F.coalesce("asked", F.lit(False))))

    curves = []
    for curve in range(CURVES):
        placed = groups.select("id", "vector", "asked").mapInPandas(
            _places(curve), "place long, id long, vector binary, asked boolean")
        curves.append(assign_identity(stored(placed), ["place", "id"], start=0, out="at"))
    width = _window(groups, curves, many + 1)

    found = None
    for curve in curves:
        others = curve.select("id", "vector", F.expr(f"at div {BLOCK}").alias("block"))
        queries = curve.where("asked").select(F.col("id").alias("_id"), F.col("vector").alias("_vector"), F.explode(F.expr(
            f"sequence(greatest(0, at - {width}) div {BLOCK}, (at + {width}) div {BLOCK})")).alias("_block"))
        near = queries.groupBy("_block").cogroup(others.groupBy("block")).applyInPandas(
            lambda q, o: _best(q.rename(columns={"_id": "id", "_vector": "vector"}), o, many + 1),
            "query long, id long, score double")
        found = near if found is None else found.unionByName(near)
    best = _top(found, many + 1)
    asked_rows = rows.where("asked").select("vec_id", "vector").join(groups.select("vector", F.col("id").alias("query")), "vector").select(
        F.col("vec_id").alias("query_id"), "query").distinct()
    answers = asked_rows.join(best.join(groups.select("id", "ids"), "id"), "query").select(
        "query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    nearest = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "vec_id")
    return answers.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= many).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding of a source folder."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
