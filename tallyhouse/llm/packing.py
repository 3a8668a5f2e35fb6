"""Packing token pieces into training sequences of a fixed capacity.

Pieces above a third of the capacity meet at most twice in a sequence, so
they are matched first: each takes the largest partner that still fits.
Smaller pieces then fill the gaps, longest first, each into the tightest gap
that holds it.

Pieces of one length are interchangeable, so the plan is made from the
number of pieces of each length, a table no longer than the capacity, and
covers runs of equal sequences at once.  The corpus itself is only numbered:
the n-th piece of a length takes the n-th place planned for that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.config import new_location
from tallyhouse.llm.arrow import binary_column, use_small_batches
from tallyhouse.llm.rows import free_name
from tallyhouse.llm.tokens import END_ID, default_vocabulary, read_vocabulary, token_batches

CAPACITY = 4096
# Bytes of text that are tokenized at once.
SLICE_BYTES = 2 << 20


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for `counts[length]` pieces of each length, as runs.

    Rows are (length, first, per_sequence, sequence, offset): the pieces of
    that length from number `first` on fill `per_sequence` places in each
    sequence from `sequence` on, beginning at `offset`.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, how many)
    sizes: list[int] = []  # the gaps in use, ascending
    made = 0

    def place(length, count, each, sequence, offset):
        runs.append((length, placed[length], each, sequence, offset))
        placed[length] += count
        left[length] -= count

    def open_gap(gap, first, many):
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, many))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        k = bisect_left(large, min(a, capacity - a) + 1) - 1
        if k >= 0 and large[k] == a and left[a] == 1:
            k -= 1
        if k < 0:
            many = left[a]
            place(a, many, 1, made, 0)
            open_gap(capacity - a, made, many)
        elif large[k] == a:
            many = left[a] // 2
            place(a, 2 * many, 2, made, 0)
            open_gap(capacity - 2 * a, made, many)
        else:
            b = large[k]
            many = min(left[a], left[b])
            place(a, many, 1, made, 0)
            place(b, many, 1, made, a)
            open_gap(capacity - a - b, made, many)
        made += many
        large = [n for n in large if left[n]] if not left[a] or k >= 0 and not left[large[k]] else large

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(sizes, length)
            if k == len(sizes):
                many = -(-left[length] // (capacity // length))
                open_gap(capacity, made, many)
                made += many
                continue
            gap = sizes[k]
            first, many = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[k]
            each = gap // length
            full, rest = min(many, left[length] // each), 0
            if full:
                place(length, full * each, each, first, capacity - gap)
                open_gap(gap - each * length, first, full)
            if full < many and 0 < left[length] < each:
                rest = left[length]
                place(length, rest, rest, first + full, capacity - gap)
                open_gap(gap - rest * length, first + full, 1)
            open_gap(gap, first + full + bool(rest), many - full - bool(rest))
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length` from 1 to the capacity.

    Every row gets a place, whatever its other columns hold; sequences have no
    gap before their last piece ends.  The rows are written once to the shared
    work folder, so that their numbers hold if a task runs again.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    if taken := {"sequence_id", "offset"} & {c.lower() for c in columns}:
        raise ValueError(f"rows already have a column {sorted(taken)}")
    part, nth, base = (free_name(columns, name) for name in ("_part", "_nth", "_base"))

    def number(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length")).to_numpy()
            if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"piece lengths must lie between 1 and {capacity}")
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            numbers = np.empty(len(lengths), np.int64)
            numbers[order] = np.arange(len(lengths)) + np.repeat(seen - np.cumsum(counts) + counts, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(batch), task, np.int32)), pa.array(numbers)], [*columns, part, nth])

    path = new_location(spark, "pieces")
    numbered = T.StructType([*pieces.schema.fields, T.StructField(part, T.IntegerType()), T.StructField(nth, T.LongType())])
    pieces.mapInArrow(number, numbered).write.parquet(path)
    staged = spark.read.schema(numbered).parquet(path)
    held = staged.groupBy("length", part).agg(F.count("*").alias("_n"))
    counts = {int(r[0]): r[1] for r in held.groupBy("length").agg(F.sum("_n")).collect()}
    runs = plan_sequences(counts, capacity)
    keys = (runs[:, 0] << 44) + runs[:, 1]

    def put(batches):
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length")).to_numpy().astype(np.int64)
            nth_of = batch.column(batch.schema.get_field_index(nth)).to_numpy()
            run = runs[np.searchsorted(keys, (lengths << 44) + nth_of, "right") - 1]
            ahead = nth_of - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in columns),
                 pa.array(run[:, 3] + ahead // run[:, 2]), pa.array(run[:, 4] + ahead % run[:, 2] * lengths)],
                [*columns, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = held.withColumn(base, F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    placed = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return staged.join(bases, ["length", part]).select(
        *columns, (F.col(nth) + F.col(base)).alias(nth)).mapInArrow(put, placed)


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): documents' tokens, cut only where they exceed the capacity.

    A null or empty text is one piece that holds the end id.
    """
    def cut(batches):
        for doc_ids, ids, offsets in token_batches(batches, vocabulary, end_id, SLICE_BYTES):
            sizes = np.diff(offsets)
            many = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(sizes)), many)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(many) - many, many)
            start = piece * capacity
            length = np.minimum(sizes[rows] - start, capacity)
            yield pa.RecordBatch.from_arrays([
                doc_ids.take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                binary_column(ids.astype("<u4"), np.concatenate([[0], np.cumsum(length)])),
            ], ["doc_id", "piece", "start", "length", "ids"])

    use_small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of packed pieces that still hold their ids; at most one capacity of tokens a row."""
    return placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p")).select(
        "sequence_id", F.expr("aggregate(p, cast('' as binary), (ids, x) -> concat(ids, x.ids))").alias("ids"))


def pack_corpus(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its checksum and its place in a sequence.

    Pieces are stored without their ids before they are numbered, so that no
    task needs a second Python worker beside the one that holds the vocabulary.
    """
    path = new_location(docs.sparkSession, "document-pieces")
    pieces = document_pieces(docs, vocabulary, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    pieces.write.parquet(path)
    return pack(docs.sparkSession.read.schema(pieces.schema).parquet(path), capacity)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a source folder, packed into sequences of 4096 tokens."""
    return pack_corpus(spark.read.parquet(f"{source_dir}/documents.parquet"), read_vocabulary(default_vocabulary()))
