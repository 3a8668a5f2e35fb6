"""Finding benchmark passages in training documents by winnowing.

Both sides are cut into words.  Of every 6 neighbouring 5-word grams the one
with the smallest hash is a fingerprint, so any 10 words that a document
shares with a benchmark item hold a fingerprint that both sides keep.  Equal
fingerprints are joined and the match is extended word by word; it counts
when it reaches 10 words.  Items of fewer words match as a whole: all of
their words form the fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import new_location, temporary_locations
from tallyhouse.llm.arrow import LETTERS_DIGITS, gram_hashes, lower, mixed, text_slices, use_small_batches, word_hashes, word_spans
from tallyhouse.llm.rows import with_row_numbers, without_rows

WINDOW = 10
GRAM = 5
SPREAD = WINDOW - GRAM  # words that a match can extend to either side of a gram

# Bits of the filter that a document's fingerprints must pass before they are
# shuffled.  Its size is fixed: a larger benchmark lets more of them through.
FILTER_BITS = 1 << 25

_MARKS = "array<struct<mark:long,position:int,size:int,around:array<long>>>"


def _smallest_nearby(grams: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which grams have the smallest hash of some full window; valid says which windows lie in one text."""
    keep = np.zeros(len(grams), bool)
    n = len(grams) - SPREAD
    if n > 0:
        low = grams[:n].copy()
        for k in range(1, SPREAD + 1):
            np.minimum(low, grams[k:n + k], out=low)
        for k in range(SPREAD + 1):
            keep[k:n + k] |= (grams[k:n + k] == low) & valid[:n]
    return keep


def _marks(data, offsets, short_sizes, passes):
    """Words of each text, and the fingerprints: their text, hash, position, size and surrounding words."""
    starts, ends, counts = word_spans(data, offsets, LETTERS_DIGITS)
    words = word_hashes(lower(data), starts, ends)
    firsts = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(firsts + counts, counts) - np.arange(len(words))  # words from here to the text's end
    found = []
    grams = gram_hashes(words, GRAM)
    keep = _smallest_nearby(grams, left[:len(grams)] >= WINDOW) & passes(grams)
    at = np.flatnonzero(keep)
    if len(at):
        near = at[:, None] + np.arange(-SPREAD, GRAM + SPREAD)
        inside = (near >= firsts[text[at]][:, None]) & (near < (firsts + counts)[text[at]][:, None])
        found.append((at, grams[at], GRAM, np.where(inside, words[near.clip(0, len(words) - 1)], 0)))
    for size in short_sizes:
        whole = mixed(gram_hashes(words, size) + np.uint64(size))
        at = np.flatnonzero(passes(whole) & (left[:len(whole)] >= size))
        found.append((at, whole[at], size, np.zeros((len(at), 0), np.uint64)))
    rows: list[list] = [[] for _ in counts]
    for at, hashes, size, around in found:
        for t, h, p, a in zip(text[at].tolist(), hashes.view(np.int64).tolist(), (at - firsts[text[at]]).tolist(),
                              around.view(np.int64).tolist()):
            rows[t].append({"mark": h, "position": p, "size": size, "around": a})
    return counts, rows


def _marked(batches, short_sizes, passes, whole_only=False):
    task, row = TaskContext.get().partitionId(), 0
    kind = pa.list_(pa.struct([("mark", pa.int64()), ("position", pa.int32()), ("size", pa.int32()),
                               ("around", pa.list_(pa.int64()))]))
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1)):
            counts, rows = _marks(data, offsets, short_sizes, passes)
            if whole_only:
                rows = [[m for m in r if m["around"] or m["size"] == n] for r, n in zip(rows, counts.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array((task << 33) + row + np.arange(end - first)), batch.column(0).slice(first, end - first),
                pa.array(counts), pa.array(rows, kind)], ["row", "id", "n_words", "marks"])
            row += end - first


def benchmark_marks(items: DataFrame) -> DataFrame:
    """(mark, size, around, items): each distinct fingerprint in its surroundings, with the items that hold it."""
    def mark(batches):
        yield from _marked(batches, range(1, WINDOW), lambda h: np.ones(len(h), bool), whole_only=True)

    rows = items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        mark, f"row long, id string, n_words long, marks {_MARKS}")
    return rows.select("id", F.inline("marks")).groupBy("mark", "size", "around").agg(F.collect_set("id").alias("items"))


def _filter(marks: DataFrame) -> np.ndarray:
    """A bitmap of the benchmark's fingerprints, at most FILTER_BITS long however many there are."""
    cells = marks.selectExpr(f"mark & {FILTER_BITS - 1} as bit").groupBy(F.expr("shiftright(bit, 5)").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 31 as int)))").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def _equal_words(sides) -> F.Column:
    """How many words match in a row, going outward."""
    out = F.lit(len(sides))
    for n, k in reversed(list(enumerate(sides))):
        same = (F.col("around")[k] == F.col("_around")[k]) & (F.col("around")[k] != 0)
        out = F.when(~same, n).otherwise(out)
    return out


def contaminated_spans(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document row, and every match in one.

    The first result is (row, doc_id, n_words): a number for each row, so that
    repeated rows and missing ids stay apart.  The second is (row, begin, end,
    items): words of the document that match, as a half-open range.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    path = new_location(spark, "benchmark-marks")
    benchmark_marks(items).write.parquet(path)
    known = spark.read.schema("mark long, size int, around array<long>, items array<string>").parquet(path)
    bitmap = spark.sparkContext.broadcast(_filter(known))
    short_sizes = sorted(r[0] for r in known.where(F.size("around") == 0).select("size").distinct().collect())

    def mark(batches):
        bits = bitmap.value

        def passes(h):
            bit = h & np.uint64(FILTER_BITS - 1)
            return (bits[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1

        yield from _marked(batches, short_sizes, passes)

    path = new_location(spark, "document-marks")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        mark, f"row long, id long, n_words long, marks {_MARKS}").write.parquet(path)
    staged = spark.read.schema(f"row long, id long, n_words long, marks {_MARKS}").parquet(path)
    hits = staged.where(F.size("marks") > 0).select("row", F.inline("marks")).join(
        known.withColumnRenamed("around", "_around"), ["mark", "size"])
    back = _equal_words(range(SPREAD - 1, -1, -1))
    ahead = _equal_words(range(SPREAD + GRAM, WINDOW + SPREAD))
    grams = _equal_words(range(SPREAD, SPREAD + GRAM))
    short = F.size("around") == 0
    spans = hits.where(short | (grams == GRAM)).select(
        "row", "items", short.alias("short"), "position", "size",
        F.when(short, 0).otherwise(back).alias("back"), F.when(short, 0).otherwise(ahead).alias("ahead"),
    ).where("short or back + size + ahead >= " + str(WINDOW)).select(
        "row", F.expr("position - back").alias("begin"), F.expr("position + size + ahead").alias("end"), "items")
    return staged.select("row", F.col("id").alias("doc_id"), "n_words"), spans


_COVERED = """aggregate(array_sort(spans), named_struct('n', 0L, 'upto', 0),
  (a, s) -> named_struct('n', a.n + greatest(0, s.end - greatest(a.upto, s.begin)), 'upto', greatest(a.upto, s.end)),
  a -> a.n)"""


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items): one row for each document row, clean ones included.

    n_hit counts the words that lie in a match and `items` lists the matching
    items, sorted as text.  Null and empty texts, and those of items, have no
    words and match nothing; an item without an id counts for its words only.
    """
    rows, spans = contaminated_spans(docs, items)
    found = spans.groupBy("row").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"), F.flatten(F.collect_set("items")).alias("items")).select(
        "row", F.expr(_COVERED).alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
    return rows.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in the documents of a source folder, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows in which no benchmark passage was found.

    Every row is judged by its text alone: ids may be missing or repeated, and
    of repeated rows all stay or none.  Null and empty texts hold no passage.
    Further columns are kept, whatever their names.
    """
    spark = docs.sparkSession
    docs, row = with_row_numbers(docs)
    path = new_location(spark, "contaminated-rows")
    with temporary_locations(spark):
        rows, spans = contaminated_spans(docs.select(F.col(row).alias("doc_id"), "text"), items)
        rows.join(spans.select("row").distinct(), "row", "left_semi").select(F.col("doc_id").alias(row)).write.parquet(path)
    return without_rows(docs, row, spark.read.schema(f"`{row}` long").parquet(path))
