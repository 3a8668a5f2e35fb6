"""The conversation trie against a brute-force one, on turns made up for these tests."""

import collections
import hashlib
import random

import pytest

from tallyhouse.llm import conversations
from tallyhouse.llm.radix import Node, insert

TURNS = "conv_id long, turn double, role string, text string, depth string, node int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(rows):
    """Every beginning of every conversation, counted one by one."""
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c, talk in talks.items():
        ends[talk].append(c)
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    children = collections.Counter(start[:-1] for start in members if start)
    leaves, saved = collections.Counter(), collections.Counter()
    for start, who in members.items():
        for d in range(len(start) + 1):
            leaves[start[:d]] += start not in children
            saved[start[:d]] += (len(who) - 1) * len(start[-1][1].encode()) if start else 0
    return sorted((min(who), len(start), min(members[start[:-1]]) if start else -1, len(who), children[start], leaves[start], saved[start],
                   hashlib.sha256(",".join(map(str, sorted(ends[start]))).encode()).hexdigest()) for start, who in members.items())


def found(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.select(*COLUMNS).collect())


@pytest.mark.parametrize("chunk", [2, 50_000])
def test_trie_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "RANGE", 7)
    monkeypatch.setattr(conversations, "CHUNK", chunk)
    draw = random.Random(5)
    rows = [(c, float(t), draw.choice(["user", None]), draw.choice(["a", "b", "é", "", None]), "x", 1)
            for c in range(60) for t in range(draw.choice([1, 2, 3, 9]))]
    rows += [(100 + c, float(t), "user", "again", "x", 1) for c in range(30) for t in range(3)]
    rows += [(200, None, "user", "no place", "x", 1), (200, 1.0, "user", "b", "x", 1), (200, 1.0, "user", "a", "x", 1),
             (200, 1.0, "user", "a", "x", 1), (None, 1.0, "user", "nobody", "x", 1), (201, 0.0, "user", "long " * 5000, "x", 1)]
    nodes = conversations.shared_prefixes(conversations.conversation_sequences(spark.createDataFrame(rows, TURNS)))
    assert found(nodes) == brute_force(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    empty = spark.createDataFrame([(4, b""), (3, b"")], "conv_id long, sequence binary")
    assert found(conversations.shared_prefixes(empty)) == [(3, 0, -1, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    assert found(conversations.shared_prefixes(empty.limit(0))) == []


@pytest.mark.parametrize("fan_out", [3, 16, 17, 48, 49, 256])
def test_radix_tree_keeps_order_at_every_size(fan_out):
    keys = [bytes([b]) + tail for b in range(fan_out) for tail in (b"", b"same", b"sand", b"\xff")]
    shuffled = random.Random(1).sample(keys, len(keys))
    root = Node(b"")
    for key in shuffled:
        insert(root, key, key)

    def walk(node):
        if node.value is not None:
            yield node.value
        for _, child in node.ordered():
            yield from walk(child)

    assert list(walk(root)) == sorted(keys)
