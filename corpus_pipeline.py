"""From raw documents to packed training sequences.

Each stage reads what the one before it kept: poor documents go, then toxic
ones, then all but one of each near-duplicate group, then those that contain
benchmark passages.  The last stage packs the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import new_location
from tallyhouse.llm import decontamination, near_duplicates, packing, text_quality, tokens, toxicity


def _labels(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col(name).alias("label"))


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return text_quality.drop_poor(docs, _labels(spark, source_dir, "quality"))


def keep_clean(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return toxicity.drop_toxic(docs, _labels(spark, source_dir, "toxic"))


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every token piece of the documents with its place in a sequence."""
    return packing.pack_corpus(docs, tokens.read_vocabulary(tokens.default_vocabulary()))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_clean),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of a source folder; each result is written and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_location(spark, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
