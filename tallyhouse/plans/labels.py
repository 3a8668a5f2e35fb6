"""Products whose shelf labels differ by a typing error or two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import new_location
from tallyhouse.functions import plain_text
from tallyhouse.sources import open_source


def shortened(text: Column, times: int) -> Column:
    """The text and all that is left of it after deleting up to `times` characters, each once."""
    left, last = F.array(text), F.array(text)
    for _ in range(times):
        last = F.array_distinct(F.flatten(F.transform(last, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))))))
        left = F.array_union(left, last)
    return left


def alike_texts(texts: DataFrame, max_distance: int = 2) -> DataFrame:
    """(a, b, distance): pairs of distinct texts, a < b, at most `max_distance` edits apart.

    texts: one column `text` of distinct texts.  Two texts within that distance
    become equal after deleting at most so many characters from each, so texts
    are joined on the hashes of their shortened forms and the candidates are
    measured.  Long common words bring nothing together, since a shortened form
    lacks only a few characters.
    """
    index = texts.select("text", F.explode(F.transform(shortened(F.col("text"), max_distance), lambda t: F.xxhash64(t))).alias("form"))
    path = new_location(texts.sparkSession, "shortened-texts")
    index.write.parquet(path)
    one = texts.sparkSession.read.parquet(path)
    other = one.select(F.col("text").alias("b"), "form")
    pairs = one.withColumnRenamed("text", "a").join(other, "form").where("a < b").select("a", "b").distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", max_distance)).where("distance >= 0")


def alike_labels(labels: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of products whose labels are at most `max_distance` edits apart.

    Labels compare in lower case without extra white space; accents count.
    Equal labels are one text in the search, and all pairs of their products
    have distance 0.
    """
    spark = labels.sparkSession
    path = new_location(spark, "plain-labels")
    labels.select("product_id", "label", plain_text("label").alias("text")).where("text is not null").write.parquet(path)
    plain = spark.read.parquet(path)
    texts = plain.select("text").distinct()
    near = alike_texts(texts, max_distance)
    linked = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance")).unionByName(
        texts.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(0).alias("distance")))
    one = plain.select(F.col("text").alias("a"), F.col("product_id").alias("product_a"), F.col("label").alias("label_a"))
    other = plain.select(F.col("text").alias("b"), F.col("product_id").alias("product_b"), F.col("label").alias("label_b"))
    return linked.join(one, "a").join(other, "b").where("product_a < product_b").select(
        "product_a", "product_b", "label_a", "label_b", F.col("distance").cast("int").alias("distance"))


def products_with_alike_labels(spark: SparkSession, source_dir: str, max_distance: int = 2) -> DataFrame:
    """Products that may have been entered twice."""
    return alike_labels(open_source(spark, source_dir).table("shelf_labels"), max_distance)

