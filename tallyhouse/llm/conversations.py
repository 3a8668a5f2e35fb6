"""Turns that conversations share from their start, as a prefix trie.

A turn becomes a number of fixed width, and a conversation the string of its
turns' numbers.  Distinct strings are dealt out in sorted ranges.  Each range is
put into an adaptive radix tree, whose depths at whole turns are the trie's
nodes.  Nodes that continue from one range into the next are emitted in part by
both and added up, so a common first turn spreads over many tasks.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import new_location
from tallyhouse.llm.radix import Node, insert, shared_length
from tallyhouse.operators.joins import join_small

# A turn's number: 12 bytes of a digest of role and text, then the text's length in 4 bytes.
DIGEST, WIDTH = 12, 16
# Leading characters of a text that order turns with the same place and role.
TIE = 64
# Distinct conversations in one tree, and conversation ids in one row on their way to a digest.
RANGE, CHUNK = 50_000, 50_000

_NODE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends string")


def conversation_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, sequence): the turns of each conversation in order, WIDTH bytes each.

    turns: conv_id, turn, role, text, and any others.  Turns without a place
    come first; those with the same place are ordered by role, then by text.
    A null role or text is empty.  Rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    number = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 2 * (WIDTH - DIGEST), "0"))
    place = F.struct(F.col("turn"), role.alias("role"), F.left(text, F.lit(TIE)).alias("text"), number.alias("number"))
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), place.alias("place")).groupBy("conv_id").agg(
        F.unhex(F.array_join(F.sort_array(F.collect_list("place"))["number"], "")).alias("sequence"))


def _chunks(batches):
    """Runs of equal sequences in sorted input, each with its ids as text."""
    sequence, ids = None, []

    def row():
        return pa.RecordBatch.from_pylist(
            [{"sequence": sequence, "least": ids[0], "n": len(ids), "ids": ",".join(map(str, ids))}],
            pa.schema([("sequence", pa.binary()), ("least", pa.int64()), ("n", pa.int64()), ("ids", pa.string())]))

    for batch in batches:
        done = []
        for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != sequence or len(ids) == CHUNK:
                if ids:
                    done.append(row())
                sequence, ids = key, []
            ids.append(conv_id)
        yield from done
    if ids:
        yield row()


def _digests(batches):
    """One row for each sequence from its chunks in order; no list of ids is held whole."""
    part = TaskContext.get().partitionId()
    kind = pa.schema([("part", pa.int32()), ("sequence", pa.binary()), ("least", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
    sequence, least, n, digest = None, 0, 0, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if digest and row["sequence"] == sequence:
                digest.update(b",")
            else:
                if digest:
                    done.append({"part": part, "sequence": sequence, "least": least, "n": n, "ends": digest.hexdigest()})
                sequence, least, n, digest = row["sequence"], row["least"], 0, hashlib.sha256()
            digest.update(row["ids"].encode())
            n += row["n"]
        yield pa.RecordBatch.from_pylist(done, kind)
    if digest:
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "sequence": sequence, "least": least, "n": n, "ends": digest.hexdigest()}], kind)


def _names(key: bytes, upto: int) -> dict[int, bytes]:
    """A digest of the first turns of a key, for each number of turns whose bytes lie in the first `upto`."""
    running, names = hashlib.sha256(), {0: b"root"}
    for end in range(WIDTH, upto + 1, WIDTH):
        running.update(key[end - WIDTH:end])
        names[end] = running.digest()
    return names


class _Branch:
    """A node of the radix tree that is being walked, and what was found below it so far."""

    __slots__ = ("node", "begin", "rest", "first", "n", "least", "leaves", "saved", "tops")

    def __init__(self, node: Node, begin: int, first: bool):
        self.node, self.begin, self.rest = node, begin, node.ordered()
        self.first = first  # whether it holds the first sequence
        self.n, self.least, self.leaves, self.saved = 0, None, 0, 0
        self.tops: list[int] = []  # trie nodes that still lack a parent

    def take(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)


def trie_nodes(rows: list[tuple[bytes, int, int, str]], before: bytes | None, after: bytes | None) -> dict[str, list]:
    """The nodes of sorted distinct sequences, as columns of _NODE.

    rows: (sequence, smallest id, number of ids, digest of the ids).  `before`
    and `after` are the sequences next to these in the whole order.  A node that
    one of them shares is named, and what is counted for it adds up with the
    other ranges' counts; its children refer to it by that name.
    """
    root = Node(b"")
    for key, *value in rows:
        insert(root, key, value)
    earlier = _names(rows[0][0], shared_length(rows[0][0], before)) if before is not None else {}
    later = _names(rows[-1][0], shared_length(rows[-1][0], after)) if after is not None else {}
    out: dict[str, list] = {column.split()[0]: [] for column in _NODE.split(", ")}
    new: list[bool] = []  # whether the range before lacks the node
    prefix, seen = bytearray(), 0
    path = [_Branch(root, 0, True)]
    while path:
        top = path[-1]
        node = top.node
        end = top.begin + len(node.path) + (node is not root)
        if node.value is not None and top.least is None:
            top.take(node.value[1], node.value[0])
            seen += 1
        byte, child = next(top.rest, (0, None))
        if child:
            del prefix[end:]
            prefix.append(byte)
            prefix += child.path
            path.append(_Branch(child, end, seen == 0))
            continue
        path.pop()
        ends = node.value[2] if node.value is not None else None
        highest = 0 if node is root else top.begin // WIDTH * WIDTH + WIDTH
        for at in range(end // WIDTH * WIDTH, highest - 1, -WIDTH):
            known = earlier.get(at) if top.first else None
            goes_on = later.get(at) if seen == len(rows) else None
            name = known or goes_on
            size = int.from_bytes(prefix[at - WIDTH + DIGEST:at], "big") if at else 0
            top.leaves += not top.tops and goes_on is None
            top.saved += size * (top.n - (known is None))
            for k in top.tops:
                out["parent"][k], out["parent_conv_id"][k] = name, None if name else top.least
            node_row = (name, None, top.least, at // WIDTH, None, top.n, sum(new[k] for k in top.tops), top.leaves, top.saved, ends)
            for column, value in zip(out.values(), node_row, strict=True):
                column.append(value)
            top.tops, ends = [len(new)], None
            new.append(known is None)
        if path:
            above = path[-1]
            above.take(top.n, top.least)
            above.leaves += top.leaves
            above.saved += top.saved
            above.tops += top.tops
    return out


def shared_prefixes(sequences: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, in whole turns, as a node of their trie.

    sequences: (conv_id, sequence) as `conversation_sequences` returns them, one
    row for each conversation; an empty sequence belongs to the root only.
    Without conversations there are no nodes.

    Returns conv_id (the smallest conversation that begins so), depth (turns),
    parent_conv_id, n_convs, n_children, n_leaves (nodes without children in the
    subtree), saved_tokens (bytes of text in the subtree that need not be stored
    again) and ends_sha256 (a digest of the conversations that end here).
    """
    spark = sequences.sparkSession
    path = new_location(spark, "conversation-sequences")
    sequences.select("conv_id", "sequence").write.parquet(path)
    stored = spark.read.schema("conv_id long, sequence binary").parquet(path)
    ranges = max(spark.sparkContext.defaultParallelism, stored.count() // RANGE + 1)
    runs = stored.repartitionByRange(ranges, "sequence", "conv_id").sortWithinPartitions("sequence", "conv_id").select(
        "sequence", "conv_id").mapInArrow(_chunks, "sequence binary, least long, n long, ids string")
    path = new_location(spark, "conversation-ranges")
    runs.repartitionByRange(ranges, "sequence").sortWithinPartitions("sequence", "least").mapInArrow(
        _digests, "part int, sequence binary, least long, n long, ends string").write.parquet(path)
    distinct = spark.read.schema("part int, sequence binary, least long, n long, ends string").parquet(path)
    limits = sorted(distinct.groupBy("part").agg(F.min("sequence"), F.max("sequence")).collect())
    next_to = {part: (limits[k - 1][2] if k else None, limits[k + 1][1] if k + 1 < len(limits) else None)
               for k, (part, _, _) in enumerate(limits)}
    shared = spark.sparkContext.broadcast({
        part: [None if side is None else bytes(side) for side in sides] for part, sides in next_to.items()})

    def walk(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("sequence", "least", "n", "ends"))))
        nodes = trie_nodes(rows, *shared.value[table.column("part")[0].as_py()])
        kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
        return pa.table({name: pa.array(nodes[name], kinds[kind]) for name, kind in map(str.split, _NODE.split(", "))})

    path = new_location(spark, "conversation-nodes")
    distinct.groupBy("part").applyInArrow(walk, _NODE).write.parquet(path)
    found = spark.read.schema(_NODE).parquet(path)
    whole = found.where("node is null")
    in_parts = found.where("node is not null").groupBy("node", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends").alias("ends"))
    parents = in_parts.select(F.col("node").alias("parent"), F.col("conv_id").alias("named_conv_id"))
    return join_small(whole.unionByName(in_parts), parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "named_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
