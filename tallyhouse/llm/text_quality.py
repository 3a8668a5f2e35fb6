"""Quality of documents, learned from trusted good texts and unlabelled web text.

Features are the shares of each byte in the text and of words that repeat the
word before them, in steps.  They tell running prose from tables, shouting,
junk symbols and stuttering in any language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrow import SPACES, word_hashes, word_spans
from tallyhouse.llm.labels import digest, label_score, learn

STEPS = 32


def style_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each feature, and the feature: a trait and its share of the text, doubled per step.

    Traits are the byte values and, as number 256, words that repeat the one
    before.  A feature stands for "at least this share", so each trait has one
    for every step up to its own.
    """
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    counts = np.zeros((n, 257))
    counts[:, :256] = np.bincount(np.repeat(np.arange(n) * 256, sizes) + data, minlength=n * 256).reshape(n, 256)
    counts /= np.maximum(sizes, 1)[:, None]
    starts, ends, words = word_spans(data, offsets, ~SPACES)
    hashes, text = word_hashes(data, starts, ends), np.repeat(np.arange(n), words)
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    counts[:, 256] = np.bincount(text[1:][again], minlength=n) / np.maximum(words, 1)
    text, trait = np.nonzero(counts)
    step = np.clip(12 + np.log2(counts[text, trait]), 0, 12).astype(np.int64) + 1
    level = np.arange(step.sum()) - np.repeat(np.cumsum(step) - step, step)
    return np.repeat(text, step), np.repeat(trait, step) * STEPS + level


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows that are more likely good than not; labels is (doc_id, label).

    Every row is judged by its text alone: ids may be missing or repeated, and of
    repeated rows all stay or none.  A null text is judged as an empty one.
    Further columns are kept, whatever their names.
    """
    return docs.where(label_score(docs, learn(docs, labels, style_features), style_features) >= threshold)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of the documents of a source folder; a fifth of them is held out from training."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return digest(spark.read.parquet(f"{source_dir}/documents.parquet"), labels, style_features, held_out)
