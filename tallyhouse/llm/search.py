"""Ranked lexical search: the best documents for each item of a query set, exactly.

A document's score is the inner product of two sparse vectors: the weights of
an item's terms, and how strongly the document holds each of them.  Documents
are searched in groups that arrive together in a task.  Each group is split
into a tree of balls.  An item's product with a ball's centre, plus its length
times the radius, bounds the score of every document in the ball, so balls are
opened best first until none can hold a better document.  Bounds are floating
point, rounded up; scores of documents are whole numbers.

Only terms of the query set are kept of each document, and the query set is
searched in blocks of a fixed size, each against all documents.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.config import new_location
from tallyhouse.llm.arrow import LETTERS_DIGITS, binary_column, lower, ragged, text_slices, values_of, word_hashes, word_spans

TOP = 50
LEAF = 32
# Bytes of item texts that are looked for in one pass, and terms in one block of items.
PASS_BYTES = 32 << 20
BLOCK_TERMS = 4096

# Stands for a missing doc_id, after all others.
NO_ID = (1 << 63) - 1

_VECTORS = "id long, size long, terms binary, counts binary"


def _terms(column: pa.Array):
    """For runs of rows: (first row, end row, row of each term, hash of each term)."""
    for row, end, data, offsets in text_slices(column):
        starts, ends, counts = word_spans(data, offsets, LETTERS_DIGITS)
        yield row, end, np.repeat(np.arange(end - row), counts), word_hashes(lower(data), starts, ends)


def _item_terms(items: list[tuple]) -> tuple[list, list[np.ndarray], np.ndarray]:
    """Ids of the items that have terms, the distinct terms of each, and all terms; a term is its place among all."""
    ids = {item_id: k for k, item_id in enumerate(dict.fromkeys(item_id for item_id, _ in items))}
    owner = np.array([ids[item_id] for item_id, _ in items], np.int64)
    found = [(owner[row + text], hashes) for row, _, text, hashes in _terms(pa.array([text for _, text in items], pa.string()))]
    if not found:
        return [], [], np.zeros(0, np.uint64)
    hashes, places = np.unique(np.concatenate([h for _, h in found]), return_inverse=True)
    pairs = np.unique(np.stack([np.concatenate([o for o, _ in found]), places]), axis=1)
    cuts = np.flatnonzero(np.diff(pairs[0])) + 1
    names = list(ids)
    return [names[k] for k in np.unique(pairs[0])], np.split(pairs[1], cuts) if len(hashes) else [], hashes


def _blocks(terms: list[np.ndarray]) -> list[tuple[np.ndarray, list[tuple[int, np.ndarray]]]]:
    """(terms, [(item, places of its terms among them)]) with about BLOCK_TERMS terms each."""
    ends = np.cumsum([len(t) for t in terms]) // BLOCK_TERMS
    out = []
    for block in np.unique(ends):
        items = np.flatnonzero(ends == block).tolist()
        used = np.unique(np.concatenate([terms[k] for k in items]))
        out.append((used, [(k, np.searchsorted(used, terms[k])) for k in items]))
    return out


def _strengths(counts: np.ndarray, sizes: np.ndarray, documents: int, words: int) -> np.ndarray:
    """How strongly each document holds a term, in millionths, from its count and the document's size."""
    if len(sizes) and int(sizes.max()) * 50 * documents >= 1 << 62:
        length = np.array([50 + 50 * int(n) * documents // words for n in sizes], np.int64)
    else:
        length = 50 + 50 * sizes * documents // max(words, 1)
    return 1_000_000_000 * counts // (1000 * counts + 20 * length)


class Balls:
    """A binary tree of balls around sparse document vectors."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int):
        self.columns, self.values, self.n_columns = columns, values, n_columns
        self.starts = np.searchsorted(rows, np.arange(n_rows + 1))
        self.centres, self.radii, self.largest, self.children, self.members = [], [], [], [], []
        self._split(np.flatnonzero(np.diff(self.starts)))
        self.centres, self.radii, self.largest = np.array(self.centres), np.array(self.radii), np.array(self.largest)

    def entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries of some documents, and which of them each belongs to."""
        sizes = self.starts[members + 1] - self.starts[members]
        return ragged(self.starts[members], sizes), np.repeat(np.arange(len(members)), sizes)

    def _split(self, members: np.ndarray) -> int:
        """Adds the ball of these documents and those inside it; returns its number."""
        number = len(self.centres)
        at, owner = self.entries(members)
        columns, values = self.columns[at], self.values[at].astype(np.float64)
        # Strengths are small enough to be exact in four bytes; the radius is measured from the rounded centre.
        centre = (np.bincount(columns, values, self.n_columns) / max(len(members), 1)).astype(np.float32)
        squares = np.bincount(owner, values**2, len(members))

        def distances(point):
            """Squared, and never too small: what rounding may take away is added."""
            own = point @ point
            apart = squares - 2 * np.bincount(owner, values * point[columns], len(members)) + own
            return np.maximum(apart, 0) + 1e-9 * (squares + own)

        apart = distances(centre.astype(np.float64))
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(apart.max(initial=0))))
        self.largest.append(np.zeros(self.n_columns, np.float32))
        self.children.append(None)
        self.members.append(members)
        if len(members) > LEAF:
            one = self._vector(members[int(apart.argmax())])
            from_one = distances(one)
            other = self._vector(members[int(from_one.argmax())])
            order = np.argsort(from_one - distances(other), kind="stable")
            half = len(members) // 2
            one, other = self._split(np.sort(members[order[:half]])), self._split(np.sort(members[order[half:]]))
            self.children[number] = one, other
            np.maximum(self.largest[one], self.largest[other], out=self.largest[number])
        else:
            np.maximum.at(self.largest[number], columns, values.astype(np.float32))
        return number

    def _vector(self, member: int) -> np.ndarray:
        at = slice(self.starts[member], self.starts[member + 1])
        return np.bincount(self.columns[at], self.values[at], self.n_columns)

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The TOP best (-score, id) of `best` and all documents here, in order."""
        dense = np.zeros(self.n_columns, np.int64)
        dense[terms] = weights
        exact = weights.astype(np.float64)
        length = float(np.sqrt(exact @ exact))
        bounds = np.minimum(self.centres[:, terms] @ exact + length * self.radii, self.largest[:, terms] @ exact) * (1 + 1e-9) + 1
        queue, together = [(-bounds[0], 0)], 1
        while queue:
            leaves = []
            while queue and len(leaves) < together and not (len(best) == TOP and -queue[0][0] < -best[-1][0]):
                _, number = heapq.heappop(queue)
                if self.children[number]:
                    for child in self.children[number]:
                        heapq.heappush(queue, (-bounds[child], child))
                else:
                    leaves.append(self.members[number])
            members = np.concatenate(leaves) if leaves else np.zeros(0, np.int64)
            if not len(members):
                break
            at, _ = self.entries(members)
            firsts = np.cumsum(self.starts[members + 1] - self.starts[members])[:-1]
            scores = np.add.reduceat(dense[self.columns[at]] * self.values[at], np.append(0, firsts))
            good = scores > 0 if len(best) < TOP else scores >= -best[-1][0]
            if good.any():
                best = heapq.nsmallest(TOP, best + list(zip((-scores[good]).tolist(), ids[members[good]].tolist())))
            together = min(2 * together, 32)  # one at first, to have scores to beat
        return best


def _vectors(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """(id, size, terms, counts): how many terms each document has, and the places and counts of those looked for."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def extract(batches):
        wanted = shared.value
        for batch in batches:
            for row, end, text, found in _terms(batch.column(1)):
                place = np.searchsorted(wanted, found).clip(0, len(wanted) - 1)
                held = wanted[place] == found
                pairs, counts = np.unique(text[held] * len(wanted) + place[held], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(end - row + 1) * len(wanted))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(np.bincount(text, minlength=end - row)),
                    binary_column((pairs % len(wanted)).astype("<u4"), cuts), binary_column(counts.astype("<u4"), cuts),
                ], ["id", "size", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(extract, _VECTORS)


def _frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term; each task adds up its own documents first."""
    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(values_of(batch.column(0), "<u4")[0], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for term, n in vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _search(docs: DataFrame, items: list[tuple], schema) -> DataFrame:
    """The best documents for items that fit into one pass."""
    spark = docs.sparkSession
    ids, terms, hashes = _item_terms(items)
    names = spark.createDataFrame(list(enumerate(ids)), schema)
    path = new_location(spark, "search-vectors")
    _vectors(docs, hashes if len(hashes) else np.zeros(1, np.uint64)).write.parquet(path)
    vectors = spark.read.schema(_VECTORS).parquet(path)
    documents, words = vectors.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    held_by = _frequencies(vectors, max(len(hashes), 1))
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held_by + 1))).astype(np.int64)
    shared = spark.sparkContext.broadcast((_blocks(terms), weights))

    def find(batches):
        blocks, weights = shared.value
        best: dict[int, list[tuple[int, int]]] = {}
        for batch in batches:
            doc_ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            places, offsets = values_of(batch.column(2), "<u4")
            counts, _ = values_of(batch.column(3), "<u4")
            rows = np.repeat(np.arange(len(doc_ids)), np.diff(offsets))
            sizes = batch.column(1).to_numpy(zero_copy_only=False)
            strengths = _strengths(counts.astype(np.int64), sizes[rows], documents, words)
            for used, queries in blocks:
                column = np.searchsorted(used, places).clip(0, len(used) - 1)
                kept = used[column] == places
                tree = Balls(rows[kept], column[kept], strengths[kept], len(doc_ids), len(used))
                for item, its_terms in queries:
                    best[item] = tree.search(its_terms, weights[used[its_terms]], doc_ids, best.get(item, []))
        found = [(item, doc_id, -score) for item, top in best.items() for score, doc_id in top]
        item, doc_id, score = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            pa.array(item, pa.int64()), pa.array([None if d == NO_ID else d for d in doc_id], pa.int64()),
            pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    nth = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    top = vectors.where("length(terms) > 0").mapInArrow(find, "item long, doc_id long, score long").withColumn(
        "rank", nth).where(F.col("rank") <= TOP)
    return top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, rank, doc_id, score): the TOP documents with the highest scores above 0 for each item.

    docs: doc_id, text; items: item_id, text; further columns are ignored.  Rows
    with the same item_id are one item.  Null and empty texts have no terms: such
    an item finds nothing, and such a document is neither found nor counted.
    Repeated documents are ranked one after the other, as are equal scores, by
    doc_id, with documents without one last.
    """
    spark = docs.sparkSession
    path = new_location(spark, "search-items")
    items.select("item_id", "text").write.parquet(path)
    stored = spark.read.schema(items.select("item_id", "text").schema).parquet(path)
    size = stored.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // PASS_BYTES + 1
    schema = f"item long, item_id {items.schema['item_id'].dataType.simpleString()}"
    found = [_search(docs, [tuple(r) for r in stored.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()], schema)
             for k in range(passes)]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a source folder that rank highest for each benchmark item."""
    return best_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
