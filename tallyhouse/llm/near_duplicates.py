"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

Two documents are linked when their sets of five-word shingles overlap by at
least 80 % of their union.  The join is exact:

* Equal sets become one node.
* Linked sets share a shingle among the first fifth of either set in any fixed
  order.  The order puts common shingles last, so passages that many documents
  share bring few of them together.  The smaller of two linked sets has the
  first shared shingle in its first ninth, so a meeting without such a set is
  dropped, and only pairs with one are compared.
* Sets that meet are points: shingles are hashed into groups and counted.  The
  counts are indexed in a tree of bounding boxes.  The sum of the smaller
  counts of two points bounds their overlap, and that of a point and a box's
  upper corner bounds it for all points in the box.
* Pairs that pass the bound are compared shingle by shingle.

A large meeting is cut into blocks, and each pair of blocks is searched on its
own, so no task has to hold all sets of a meeting.

Large groups are not expanded into pairs.  Sets are first compared with a few
leading sets of each meeting; after that only sets that are not yet connected
need to be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.config import new_location, temporary_locations
from tallyhouse.llm.arrow import SPACES, binary_column, gram_hashes, lower, mixed, text_slices, use_small_batches, values_of, word_hashes, word_spans
from tallyhouse.llm.rows import with_row_numbers, without_rows
from tallyhouse.operators.graph import connected_components

WORDS = 5
PERCENT = 80
GROUPS = 256
LEAF = 16
LEADERS = 4
# Meetings of a set that travel with it, so that a pair that meets often is searched once.
EARLIER = 32
# Sets in a block of a large meeting.
BLOCK = 1024
# Counters of how common shingles are.  They only order shingles, so a fixed number serves a corpus of any size.
COUNTERS = 1 << 18
# Bits of the filter that picks the sets to compare.
FILTER_BITS = 1 << 25


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, and their offsets.  Texts of fewer words have one shingle."""
    starts, ends, counts = word_spans(data, offsets, ~SPACES)
    words = word_hashes(lower(data), starts, ends)
    firsts = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    grams = gram_hashes(words, WORDS)
    whole = text[:len(grams)] == text[WORDS - 1:] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    single = np.array([mixed(gram_hashes(words[firsts[t]:firsts[t] + counts[t]], int(counts[t])) + np.uint64(counts[t]))[0]
                       for t in short], np.uint64)
    hashes, owner = np.concatenate([grams[whole], single]), np.concatenate([text[:len(grams)][whole], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])[offsets])


def _each_set(batches):
    """(document ids, set keys, shingles, offsets); the key of a set depends on its shingles only."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            hashes, cuts = shingle_sets(data, offsets)
            keys = mixed(_sums(mixed(hashes ^ np.uint64(0x5DEECE66D)), cuts) + np.diff(cuts).astype(np.uint64)).view(np.int64)
            yield batch.column(0).slice(row, end - row), keys, hashes, cuts


def _group_counts(hashes: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Each set as a point: how many of its shingles fall into each group."""
    n = len(cuts) - 1
    groups = np.repeat(np.arange(n) * GROUPS, np.diff(cuts)) + (hashes >> np.uint64(40)).astype(np.int64) % GROUPS
    return binary_column(np.bincount(groups, minlength=n * GROUPS).astype("<u4"), np.arange(n + 1) * GROUPS)


def _describe(batches):
    """A row for each document; the task's last row counts its shingles instead."""
    names = ["doc_id", "n_shingles", "key", "common"]
    common = np.zeros(COUNTERS, np.int64)
    for doc_ids, keys, hashes, cuts in _each_set(batches):
        common += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(np.diff(cuts)), pa.array(keys), pa.nulls(len(keys), pa.binary())], names)
    yield pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()) for _ in range(3)), pa.array([common.tobytes()])], names)


def _count(batches):
    total = sum((np.frombuffer(x.as_buffer(), np.int64) for batch in batches for x in batch.column(0)), np.zeros(COUNTERS, np.int64))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["counter", "n"])


def _wanted_sets(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, counts, shingles) of the sets named by keys.

    A bitmap of fixed size drops nearly all other sets where the text is
    read; a join drops the rest.
    """
    cells = keys.selectExpr(f"key & {FILTER_BITS - 1} as bit").groupBy(F.expr("shiftright(bit, 5)").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 31 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def choose(batches):
        seen: set[int] = set()
        for _, keys, hashes, cuts in _each_set(batches):
            bit = keys & (FILTER_BITS - 1)
            listed = np.flatnonzero((shared.value[bit >> 5] >> (bit & 31).astype(np.uint32)) & np.uint32(1))
            rows = pa.array([k for k in listed.tolist() if keys[k] not in seen and not seen.add(keys[k])], pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(keys).take(rows), _group_counts(hashes, cuts).take(rows), binary_column(hashes.astype("<u4"), cuts).take(rows),
            ], ["key", "counts", "shingles"])

    return docs.mapInArrow(choose, "key long, counts binary, shingles binary").join(keys, "key", "left_semi").dropDuplicates(["key"])


def _meetings(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """(shingle, key, early) for the shingles of each set among which a linked set must share one.

    A linked set that is no smaller must share one of the early ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def choose(batches):
        seen: set[int] = set()
        for _, keys, hashes, cuts in _each_set(batches):
            sizes = np.diff(cuts)
            text = np.repeat(np.arange(len(sizes)), sizes)
            rarity = shared.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.argsort((text << 40) + np.minimum(rarity, (1 << 40) - 1), kind="stable")
            fresh = np.array([k not in seen and not seen.add(k) for k in keys.tolist()], bool)
            needed = np.where(fresh & (sizes > 0), sizes - -(-PERCENT * sizes // 100) + 1, 0)
            place = np.arange(len(text)) - cuts[text]
            early = place <= (sizes - -(-2 * PERCENT * sizes // (100 + PERCENT)))[text]
            chosen = place < needed[text]
            kept = order[chosen]
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[kept].view(np.int64)), pa.array(keys[text[kept]]), pa.array(early[chosen])], ["shingle", "key", "early"])

    return docs.mapInArrow(choose, "shingle long, key long, early boolean")


def possible_pairs(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pairs of points with different labels whose overlap may reach the threshold.

    counts has a row of group counts for each point.  Points are sorted by
    size and packed into leaves of a tree; a search descends only into boxes
    whose upper corner still allows the overlap, and whose sizes fit.
    """
    sizes = counts.sum(1)
    order = np.argsort(sizes, kind="stable")
    points, sizes, labels = counts[order], sizes[order], labels[order]
    leaves = np.arange(0, len(points), LEAF)
    levels = [(np.maximum.reduceat(points, leaves), np.minimum.reduceat(sizes, leaves), np.maximum.reduceat(sizes, leaves))]
    while len(levels[-1][0]) > LEAF:
        up = np.arange(0, len(levels[-1][0]), LEAF)
        levels.append(tuple(f.reduceat(x, up) for f, x in zip((np.maximum, np.minimum, np.maximum), levels[-1])))
    found = []
    for k in range(len(points)):
        nodes = np.arange(len(levels[-1][0]))
        for depth in range(len(levels) - 1, -1, -1):
            corner, low, high = (x[nodes] for x in levels[depth])
            fits = (high * 100 >= sizes[k] * PERCENT) & (low <= sizes[k]) & (
                np.minimum(corner, points[k]).sum(1) * (100 + PERCENT) >= PERCENT * (sizes[k] + low))
            below = len(levels[depth - 1][0]) if depth else len(points)
            nodes = (nodes[fits][:, None] * LEAF + np.arange(LEAF)).reshape(-1)
            nodes = nodes[nodes < below]
        nodes = nodes[(nodes < k) & (labels[nodes] != labels[k])]
        near = np.minimum(points[nodes], points[k]).sum(1) * (100 + PERCENT) >= PERCENT * (sizes[k] + sizes[nodes])
        found.append(np.stack([np.full(near.sum(), k), nodes[near]], 1))
    return order[np.concatenate(found)] if found else np.zeros((0, 2), np.int64)


def met_before(shingle: int, earlier: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which pairs also meet at a smaller shingle; earlier has the smallest shingles at which each set meets others."""
    left, right = earlier[pairs[:, 0]], earlier[pairs[:, 1]]
    found = np.zeros(len(pairs), bool)
    for k in range(earlier.shape[1]):
        one = left[:, k]
        found |= (one < shingle) & (right == one[:, None]).any(1)
    return found


def in_blocks(met: DataFrame, most: int = BLOCK) -> DataFrame:
    """Rows of (shingle, key, early) with the pairs of blocks (one, other) to search them in, and their own block.

    Meetings of up to `most` sets are one block.  In others, early sets have
    the first blocks, and blocks without early sets are not paired.
    """
    sizes = met.groupBy("shingle").agg(F.count("*").alias("n"), F.count_if("early").alias("n_early"))
    sizes = sizes.select(
        "shingle", (F.col("n") > most).alias("large"), F.ceil(F.col("n_early") / most).alias("first"),
        F.ceil((F.col("n") - F.col("n_early")) / most).alias("rest"))
    placed = met.join(sizes, "shingle").withColumn("block", F.expr("""case when not large then 0L
        when early then pmod(xxhash64(key), first) else first + pmod(xxhash64(key), rest) end"""))
    partners = F.expr("case when not large then 1L when early then first + rest else first end")
    return placed.where(partners > 0).withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), partners - 1))).select(
        *met.columns, "block", F.least("block", "partner").alias("one"), F.greatest("block", "partner").alias("other"))


def _search(table: pa.Table) -> pa.Table:
    """Possible pairs between two blocks of a meeting, or within one, but for those known to meet at a smaller shingle."""
    keys, early, block = (table.column(c).to_numpy() for c in ("key", "early", "block"))
    counts = values_of(table.column("counts").combine_chunks(), "<u4")[0].reshape(-1, GROUPS).astype(np.int64)
    pairs = possible_pairs(counts, table.column("label").to_numpy())
    wanted = early[pairs].any(1)
    if table.column("one")[0] != table.column("other")[0]:
        wanted &= block[pairs[:, 0]] != block[pairs[:, 1]]
    pairs = pairs[wanted]
    earlier = np.full((len(keys), EARLIER), np.iinfo(np.int64).max)
    for row, shingles in zip(earlier, table.column("earlier").to_pylist()):
        row[:len(shingles)] = shingles
    shingle = table.column("shingle")[0].as_py()
    parts = [pairs[k:k + 100_000] for k in range(0, len(pairs), 100_000)]
    pairs = np.concatenate([pairs[:0], *(part[~met_before(shingle, earlier, part)] for part in parts)])
    ends = np.sort(keys[pairs], axis=1)
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def _bounded(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose summed smaller counts still allow the overlap."""
    def compare(batches):
        for batch in batches:
            left, right = (values_of(c, "<u4")[0].reshape(-1, GROUPS).astype(np.int64) for c in batch.columns[2:])
            fits = np.minimum(left, right).sum(1) * (100 + PERCENT) >= PERCENT * (left.sum(1) + right.sum(1))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(fits))

    left = sets.select(F.col("key").alias("a"), F.col("counts").alias("left"))
    right = sets.select(F.col("key").alias("b"), F.col("counts").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    def compare(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(left.as_buffer(), "<u4"), np.frombuffer(right.as_buffer(), "<u4")
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    component_id is the smallest doc_id that links lead to.  A text without
    words is linked with nothing.  Documents should have distinct ids; rows
    that repeat an id share its group.
    """
    spark = docs.sparkSession
    use_small_batches(spark)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = new_location(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(docs.mapInArrow(_describe, "doc_id long, n_shingles long, key long, common binary"), "shingle-sets")
    rows = described.where("n_shingles is not null").drop("common")
    common = np.zeros(COUNTERS, np.int64)
    counters = described.where("common is not null").select("common").mapInArrow(_count, "counter int, n long")
    for counter, n in counters.groupBy("counter").agg(F.sum("n")).collect():
        common[counter] = n
    # Only shingles at which different sets meet are kept, each with its sets.
    together = Window.partitionBy("shingle")
    met = stored(_meetings(docs, common).select(
        "shingle", "key", "early", F.min("key").over(together).alias("low"), F.max("key").over(together).alias("high"),
        F.max("early").over(together).alias("needed"),
    ).where("low < high and needed").select("shingle", "key", "early").distinct(), "meetings")
    # Copied passages bring the same sets together at many shingles; one of those is enough.
    members = met.groupBy("shingle").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key", "early")).alias("x"), F.bit_xor(F.xxhash64("key", "early", F.lit(1))).alias("y"))
    met = stored(met.join(members.groupBy("n", "x", "y").agg(F.min("shingle").alias("shingle")).select("shingle"), "shingle"), "meetings")
    one_of_each = stored(_wanted_sets(docs, stored(met.select("key").distinct(), "met-keys")), "met-sets")

    leaders = met.select("shingle", "key", F.explode(F.array(*map(F.lit, range(LEADERS)))).alias("turn"))
    leader = leaders.groupBy("shingle", "turn").agg(F.min_by("key", F.xxhash64("key", "turn")).alias("lead"))
    stars = leaders.join(leader, ["shingle", "turn"]).where("key <> lead").select(
        F.least("key", "lead").alias("a"), F.greatest("key", "lead").alias("b")).distinct()
    links = stored(_linked(stored(_bounded(stars, one_of_each), "pairs"), one_of_each), "links")
    nodes = one_of_each.select(F.col("key").alias("node"))
    labels = connected_components(nodes, links).withColumnRenamed("node", "key")

    apart = met.join(labels, "key")
    mixed_up = apart.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("shingle")
    apart = stored(apart.join(mixed_up, "shingle"), "apart")
    # Two sets are sure to be compared where both are early.
    earlier = apart.groupBy("key").agg(F.slice(F.sort_array(F.collect_set(F.when(F.col("early"), F.col("shingle")))), 1, EARLIER).alias("earlier"))
    apart = in_blocks(apart).join(earlier.join(one_of_each.select("key", "counts"), "key"), "key")
    rest = apart.groupBy("shingle", "one", "other").applyInArrow(_search, "a long, b long").distinct()
    rest = rest.join(links, ["a", "b"], "left_anti")
    links = links.unionByName(stored(_linked(stored(rest, "pairs"), one_of_each), "links"))

    labels = connected_components(nodes, links).withColumnRenamed("node", "key")
    filled = rows.where("n_shingles > 0").select("doc_id", "key").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    lowest = filled.groupBy("label").agg(F.min("doc_id").alias("lowest"))
    firsts = filled.select("key", "label").distinct().join(lowest, "label").select("key", "lowest")
    return rows.select("doc_id", "n_shingles", "key").join(firsts, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The first row of each group of near duplicates.

    Every row counts for itself: of repeated rows one stays, and rows without a
    doc_id are treated like others.  Rows whose text is null or without words
    all stay.  Further columns are kept, whatever their names.
    """
    spark = docs.sparkSession
    docs, row = with_row_numbers(docs)
    path = new_location(spark, "repeated-rows")
    with temporary_locations(spark):
        groups = near_duplicate_groups(docs.select(F.col(row).alias("doc_id"), "text"))
        groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row)).write.parquet(path)
    return without_rows(docs, row, spark.read.schema(f"`{row}` long").parquet(path))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups among the documents of a source folder."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
