"""Scoring text with a probabilistic suffix tree over the bytes of its words.

The tree predicts the next byte from the longest context it holds, of up to
five bytes.  A context is kept when it is frequent enough and what follows it
diverges from what follows its own shorter suffix.  Each distribution is
smoothed with that of the shorter context.

The tree grows with the training text, so its levels are tables.  Texts are
scored in blocks: the distinct grams of a block are joined with the tree, and
what is found goes to the block's texts.

Word counts of the same training text give a unigram score to compare with.
Frequent words are looked up where the text is read; their number is bounded
by their frequency.  The others are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.config import new_location
from tallyhouse.llm.arrow import SPACES, lower, ragged, text_slices, word_hashes, word_spans

DEPTH = 5
# A context must occur this often, whatever the size of the training text.
LEAST_COUNT = 2
# Natural-log likelihood that a context must gain for each symbol it distinguishes.
LEAST_GAIN = 0.5
# Words that make up at least this share of the training tokens are looked up in place.
FREQUENT = 1 / (1 << 20)
END_WORD = np.uint64(1)  # stands for a text's end among the words
END = 10
# Bytes of text whose grams are looked up together.
BLOCK_BYTES = 32 << 20


def _symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each next symbol with the DEPTH symbols before it, as one number, and how many each text has.

    A text is its words, each followed by a space, and an end symbol.  What
    comes before a text reads as end symbols.
    """
    sizes = ends - starts + 1
    flat = np.append(data, 32)[ragged(starts, sizes)]
    after = np.cumsum(sizes)
    flat[after - 1] = 32
    cuts = np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(counts)])]
    lengths = np.diff(cuts)
    padded = np.full(len(flat) + (DEPTH + 1) * len(counts), END, np.uint64)
    begin = np.cumsum(lengths + DEPTH + 1) - lengths - 1
    padded[ragged(begin, lengths)] = flat
    grams = padded[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        grams |= padded[DEPTH - back:len(padded) - back] << np.uint64(8 * back)
    return grams[ragged(begin - DEPTH, lengths + 1)], lengths + 1


def _merged(parts: list) -> list:
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return [(keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts)]


def _read(batches):
    """Every text with its number and block (kind 2); then how often each gram (kind 0) and word (kind 1) of the block is learned from.

    Grams that occur only in held-out texts are listed with a count of 0.
    """
    first = row_number = TaskContext.get().partitionId() << 33
    size, kinds = 0, ([], [])

    def rows(kind, keys, n=None, doc_ids=None, held_out=None, texts=None):
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(keys), kind, np.int8)), pa.array(np.full(len(keys), first)), pa.array(keys.view(np.int64)),
            pa.nulls(len(keys), pa.int64()) if n is None else pa.array(n.astype(np.int64)),
            pa.nulls(len(keys), pa.int64()) if doc_ids is None else doc_ids,
            pa.nulls(len(keys), pa.bool_()) if held_out is None else held_out,
            pa.nulls(len(keys), pa.string()) if texts is None else texts], ["kind", "block", "key", "n", "doc_id", "held_out", "text"])

    def counts_of_block():
        for kind, parts in enumerate(kinds):
            for keys, n in _merged(parts) if parts else []:
                for row in range(0, len(keys), 100_000):
                    yield rows(kind, keys[row:row + 100_000], n[row:row + 100_000])

    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1), 2 << 20):
            doc_ids, texts, held_out = (c.slice(row, end - row) for c in batch.columns)
            yield rows(2, row_number + np.arange(end - row), None, doc_ids, held_out, texts)
            row_number += end - row
            size += len(data)
            data = lower(data)
            starts, ends, counts = word_spans(data, offsets, ~SPACES)
            learned = ~held_out.fill_null(False).to_numpy(zero_copy_only=False)
            grams, symbols = _symbols(data, starts, ends, counts)
            of_learned = np.repeat(learned, symbols)
            unseen = np.unique(grams[~of_learned])
            words = np.append(word_hashes(data, starts, ends)[np.repeat(learned, counts)], np.full(learned.sum(), END_WORD))
            kinds[0].extend([np.unique(grams[of_learned], return_counts=True), (unseen, np.zeros(len(unseen), np.int64))])
            kinds[1].append(np.unique(words, return_counts=True))
            for parts in kinds:
                if sum(len(k) for k, _ in parts) > 4_000_000:
                    parts[:] = _merged(parts)
            if size >= BLOCK_BYTES or sum(len(k) for k, _ in kinds[0]) > 4_000_000:
                yield from counts_of_block()
                first, size, kinds = row_number, 0, ([], [])
    yield from counts_of_block()


def predictions(grams: DataFrame) -> DataFrame:
    """(key, p): the probability of each gram's last symbol after the longest context that the tree holds.

    grams has (key, n), the counts of grams of DEPTH + 1 symbols.  Those to
    look up that were never learned from are listed with a count of 0.
    """
    spark = grams.sparkSession
    tables = [grams]
    for depth in range(DEPTH, -1, -1):
        path = new_location(spark, "grams")
        tables[0].selectExpr(f"key & {(1 << 8 * (depth + 1)) - 1} as key", "n").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(path)
        tables.insert(0, spark.read.schema("key long, n long").parquet(path))
    symbols = tables[0].agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = tables[0].select("key", ((F.col("n") + 0.5) / (symbols + 128)).alias("p"))
    # A context has at most 256 grams, so these windows stay small.
    context = Window.partitionBy("context")
    for depth, table in enumerate(tables[1:DEPTH + 1], 1):
        level = table.selectExpr("key", "n", "shiftright(key, 8) as context", f"key & {(1 << 8 * depth) - 1} as suffix").join(
            known.select(F.col("key").alias("suffix"), F.col("p").alias("shorter")), "suffix")
        level = level.select(
            "key", "n", "shorter", F.sum("n").over(context).alias("total"), F.sum(F.expr("int(n > 0)")).over(context).alias("kinds"),
            F.sum(F.expr("if(n > 0, n * ln(n / shorter), 0D)")).over(context).alias("likelihood"))
        known = level.selectExpr("key", f"""if(total >= {LEAST_COUNT} and likelihood - total * ln(total) > {LEAST_GAIN} * kinds,
            (n + kinds * shorter) / (total + kinds), shorter) as p""")
    return known


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all rows under a model of those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (the
    unigram score with one added to each count) and score (the tree's), both as
    log10 probabilities.  A null or empty text has the end token only.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    schema = "kind byte, block long, key long, n long, doc_id long, held_out boolean, text string"
    counts_path = new_location(spark, "corpus-counts")
    docs.mapInArrow(_read, schema).write.option("compression", "zstd").parquet(counts_path)
    stored = spark.read.schema(schema).parquet(counts_path)
    path = new_location(spark, "vocabulary")
    stored.where("kind = 1").groupBy(F.col("key").alias("word")).agg(F.sum("n").alias("n")).write.parquet(path)
    vocabulary = spark.read.schema("word long, n long").parquet(path)
    n_train, n_distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = vocabulary.where(F.col("n") >= n_train * FREQUENT).toArrow()
    words, known = often.column("word").to_numpy().astype(np.int64).view(np.uint64), often.column("n").to_numpy()
    order = np.argsort(words)
    model = spark.sparkContext.broadcast((words[order], np.log10(known[order] + 1.0)))
    names = ["row", "doc_id", "held_out", "n_tokens", "score", "n_often", "often", "rare"]

    def score(texts: pa.Table, chances: pa.Table) -> pa.Table:
        frequent, logs = model.value
        known = chances.column("key").to_numpy()
        order = np.argsort(known)
        known, chance = known[order], chances.column("chance").to_numpy()[order]
        scored = []
        for row, end, data, offsets in text_slices(texts.column("text"), 2 << 20):
            data = lower(data)
            starts, ends, counts = word_spans(data, offsets, ~SPACES)
            grams, symbols = _symbols(data, starts, ends, counts)
            distinct, which = np.unique(grams.view(np.int64), return_inverse=True)
            text = np.repeat(np.arange(len(counts)), symbols)
            total = np.bincount(text, chance[np.searchsorted(known, distinct)][which], len(counts))
            hashes = np.append(word_hashes(data, starts, ends), np.full(len(counts), END_WORD))
            text = np.append(np.repeat(np.arange(len(counts)), counts), np.arange(len(counts)))
            at = np.searchsorted(frequent, hashes).clip(0, max(len(frequent) - 1, 0))
            hit = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            rare = np.flatnonzero(~hit)
            rare = rare[np.argsort(text[rare], kind="stable")]
            cuts = np.searchsorted(text[rare], np.arange(len(counts) + 1)).astype(np.int32)
            part = texts.slice(row, end - row)
            scored.append(pa.table([
                part.column("key"), part.column("doc_id"), part.column("held_out"), pa.array(counts + 1), pa.array(total),
                pa.array(np.bincount(text[hit], minlength=len(counts))),
                pa.array(np.bincount(text[hit], logs[at[hit]] if len(logs) else None, len(counts)).astype(float)),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rare].view(np.int64))),
            ], names))
        return pa.concat_tables(scored)

    grams = stored.where("kind = 0")
    chances = grams.select("block", "key").join(predictions(grams.select("key", "n")), "key").select("block", "key", F.log10("p").alias("chance"))
    texts = spark.read.schema(stored.schema).parquet(counts_path).where("kind = 2").select("block", "key", "doc_id", "held_out", "text")
    schema = "row long, doc_id long, held_out boolean, n_tokens long, score double, n_often long, often double, rare array<long>"
    path = new_location(spark, "text-scores")
    texts.groupBy("block").cogroup(chances.groupBy("block")).applyInArrow(score, schema).write.parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    found = rows.select("row", F.explode("rare").alias("word")).join(vocabulary, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("seldom"))
    below = float(np.log10(n_train + n_distinct + 1))
    return rows.drop("rare").join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_often") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("often") + F.coalesce("seldom", F.lit(0.0)) - F.col("n_tokens") * below).alias("base_score"), "score")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the documents of a source folder; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), held_out)
