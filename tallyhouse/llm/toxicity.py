"""Toxicity of documents, learned from confirmed toxic examples and unlabelled text.

Features are words and the first letters of words, so that inflected forms of
an insult are recognised by its stem.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrow import LETTERS_DIGITS, lower, word_hashes, word_spans
from tallyhouse.llm.labels import FEATURES, digest, label_score, learn

STEM_BYTES = (4, 5, 6)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each feature, and the feature: whole words and their stems."""
    data = lower(data)
    starts, ends, counts = word_spans(data, offsets, LETTERS_DIGITS)
    text = np.repeat(np.arange(len(counts)), counts)
    found = [word_hashes(data, starts, ends)]
    found += [word_hashes(data, starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in STEM_BYTES]
    return np.tile(text, len(found)), (np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows that are more likely clean than toxic; labels is (doc_id, label).

    Every row is judged by its text alone: ids may be missing or repeated, and of
    repeated rows all stay or none.  A null text is judged as an empty one.
    Further columns are kept, whatever their names.
    """
    return docs.where(label_score(docs, learn(docs, labels, word_features), word_features) < threshold)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of the documents of a source folder; a quarter of them is held out from training."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return digest(spark.read.parquet(f"{source_dir}/documents.parquet"), labels, word_features, held_out)
