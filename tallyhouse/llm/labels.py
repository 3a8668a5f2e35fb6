"""Learning a text label from trusted positives and unlabelled text.

A linear classifier over text features minimises the non-negative risk for
positive and unlabelled examples: with p the share of positives in the corpus,
the unlabelled examples count as negatives, less what the positives among them
contribute, and that difference is not let below zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import new_location, temporary_locations
from tallyhouse.llm.arrow import binary_column, text_slices, use_small_batches, values_of

# Documents of each kind, positive and unlabelled, that training reads at most.
SAMPLE = 8000
FEATURES = 1 << 20
KEPT = 4096

# Feature numbers of texts: (text of each feature, feature), in any order and with repeats.
Featurizer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class Classifier:
    weights: np.ndarray  # for each feature; most are 0
    bias: float

    def score(self, texts: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Probability of the label for n texts; each feature counts once in a text."""
        used = self.weights[features] != 0
        pairs = np.unique(texts[used].astype(np.int64) * FEATURES + features[used])
        total = np.bincount(pairs // FEATURES, self.weights[pairs % FEATURES], n) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def telling_features(examples: DataFrame, n_p: int, n_u: int) -> np.ndarray:
    """The KEPT features, ascending, whose shares differ most surely between positive and unlabelled examples.

    Examples are (positive, features); there are n_p positive and n_u unlabelled ones.
    Features in fewer than five examples say nothing and are left out.
    """
    def count(batches):
        seen = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            features, offsets = values_of(batch.column(1), "<u4")
            positive = np.repeat(batch.column(0).to_numpy(), np.diff(offsets))
            for k in (0, 1):
                seen[k] += np.bincount(features[positive == k], minlength=FEATURES)
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, seen[1, used], seen[0, used])], ["feature", "in_p", "in_u"])

    share = f"(in_p + in_u + 1) / {n_p + n_u + 2}D"
    lift = F.expr(f"abs(in_p / {n_p}D - in_u / {n_u}D) / sqrt({share} * (1 - {share}) * (1 / {n_p}D + 1 / {n_u}D))")
    counts = examples.mapInArrow(count, "feature long, in_p long, in_u long").groupBy("feature").agg(
        F.sum("in_p").alias("in_p"), F.sum("in_u").alias("in_u"))
    best = counts.where("in_p + in_u >= 5").orderBy(lift.desc(), "feature").limit(KEPT).select("feature")
    return np.sort(np.array([r[0] for r in best.collect()], np.int64))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], kept: np.ndarray, prior: float, steps: int = 400,
        rate: float = 0.05, decay: float = 1e-4) -> Classifier:
    """A classifier over the kept features; examples hold the places of their features among those.

    Without positives or unlabelled texts every text gets the prior.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    bias = float(np.log(prior / (1 - prior)))
    weights = np.zeros(FEATURES, np.float32)
    if not positive or not unlabelled:
        return Classifier(weights, bias)
    n_p, n_u = len(positive), len(unlabelled)
    columns = [*positive, *unlabelled]
    rows, cols = np.repeat(np.arange(n_p + n_u), [len(c) for c in columns]), np.concatenate(columns)
    w, b = np.zeros(len(kept)), bias
    moment = [np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)]
    for step in range(1, steps + 1):
        g = np.bincount(rows, w[cols], n_p + n_u) + b
        p = 1 / (1 + np.exp(-np.clip(g, -50, 50)))
        loss = np.logaddexp(0, g)  # of calling an example negative
        negative_part = loss[n_p:].mean() - prior * loss[:n_p].mean()
        as_negative = np.concatenate([np.full(n_p, -prior / n_p), np.full(n_u, 1 / n_u)]) * p
        if negative_part >= 0:
            slope = as_negative
            slope[:n_p] += prior / n_p * (p[:n_p] - 1)
        else:
            slope = -as_negative
        full = np.append(np.bincount(cols, slope[rows], len(kept)) + decay * w, slope.sum())
        moment[0] = 0.9 * moment[0] + 0.1 * full
        moment[1] = 0.999 * moment[1] + 0.001 * full**2
        move = rate * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
        w -= move[:-1]
        b -= move[-1]
    weights[kept] = w
    return Classifier(weights, float(b))


def learn(docs: DataFrame, labels: DataFrame, features: Featurizer, sample: int = SAMPLE) -> Classifier:
    """Fits a classifier to labels (doc_id, label) with text from docs.

    Only rows with label 1 are used as labelled examples; the unlabelled ones
    are drawn from `docs`, whatever their label.  The share of 1 among all
    labels estimates the prior.  Both samples take the documents with the
    smallest hashes, at most `sample` of each.  Only their KEPT most telling
    features come to the driver.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    prior = known.agg(F.avg("label")).first()[0]
    nth = F.xxhash64("doc_id")
    positive = known.where("label = 1").select("doc_id").distinct().orderBy(nth).limit(sample)
    unlabelled = docs.select("doc_id").where("doc_id is not null").orderBy(nth).limit(sample)
    chosen = positive.withColumn("positive", F.lit(1)).unionByName(unlabelled.withColumn("positive", F.lit(0)))

    def extract(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                text, feature = features(data, offsets)
                pairs = np.unique(text.astype(np.int64) * FEATURES + feature)
                cuts = np.searchsorted(pairs // FEATURES, np.arange(end - row + 1))
                ids = (pairs % FEATURES).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row),
                    pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["positive", "features"])

    with temporary_locations(spark):
        path = new_location(spark, "examples")
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text").mapInArrow(
            extract, "positive int, features binary").write.parquet(path)
        examples = spark.read.schema("positive int, features binary").parquet(path)
        sizes = dict(examples.groupBy("positive").count().collect())
        kept = telling_features(examples, sizes[1], sizes[0]) if len(sizes) == 2 else np.zeros(0, np.int64)
        place = np.full(FEATURES, -1, np.int32)
        place[kept] = np.arange(len(kept))

        def keep(batches):
            for batch in batches:
                features, offsets = values_of(batch.column(1), "<u4")
                places = place[features]
                ends = np.concatenate([[0], np.cumsum(places >= 0)])[offsets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), binary_column(places[places >= 0].astype("<u2"), ends)], ["positive", "places"])

        found = examples.mapInArrow(keep, "positive int, places binary").collect()
    sides = {k: [np.frombuffer(r[1], "<u2") for r in found if r[0] == k] for k in (1, 0)}
    return fit(sides[1], sides[0], kept, 0.5 if prior is None else prior)


def label_score(docs: DataFrame, classifier: Classifier, features: Featurizer) -> Column:
    """The label's probability for each row of docs, from its text; null and empty texts get one too.

    Only texts go to Python, and only scores come back.
    """
    use_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.score(*features(data, offsets), end - row) for row, end, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score(docs["text"])


def digest(docs: DataFrame, labels: DataFrame, features: Featurizer, held_out) -> DataFrame:
    """(doc_id, held_out, score, predicted) for all docs; held-out documents take no part in training."""
    classifier = learn(docs.where(~held_out), labels.where(~held_out), features)
    found = docs.select("doc_id", held_out.alias("held_out"), label_score(docs, classifier, features).alias("score"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
