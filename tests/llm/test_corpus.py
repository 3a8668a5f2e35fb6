"""Corpus operators on small rows made up for these tests, against brute force."""

import collections
import functools
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import decontamination, labels, language_model, near_duplicates, neighbours, packing, shards, tokens, toxicity, urls

SCHEMA = "doc_id long, text string, lang string, row int, label string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [
    None, "", "   ", "short", "Short", PASSAGE, PASSAGE + " END", "x " * 3000, PASSAGE.upper(), "don't stop, café.",
    "before " + PASSAGE + " after", " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(61)), "short",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", i, "x") for i, t in enumerate(TEXTS)], SCHEMA).cache()


def _words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").lower())


def test_token_files_round_trip(spark, docs):
    vocabulary = tokens.read_vocabulary(tokens.default_vocabulary())
    direct = Tokenizer.from_str(vocabulary)
    found = tokens.read_tokens(spark, *tokens.store_tokens(docs, vocabulary)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, TEXTS, strict=True):
        ids = [*direct.encode(text or "", add_special_tokens=False).ids, tokens.END_ID]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_numbers_of_every_width_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    offsets = np.array([0, 0, 3, 8])
    control, control_offsets, data, _ = tokens.pack_numbers(values, offsets)
    assert tokens.unpack_numbers(control, control_offsets, data, np.diff(offsets)).tolist() == values.tolist()


def test_packed_sequences_hold_every_token_once(docs):
    vocabulary = tokens.read_vocabulary(tokens.default_vocabulary())
    placed = packing.pack(packing.document_pieces(docs, vocabulary, 100), 100).cache()
    rows = placed.orderBy("sequence_id", "offset").collect()
    for _, group in itertools.groupby(rows, lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end and len(r.ids) == 4 * r.length
            end += r.length
        assert end <= 100
    total = sum(r.length for r in rows)
    assert placed.select("sequence_id").distinct().count() == math.ceil(total / 100)
    assert sum(len(r.ids) // 4 for r in packing.sequences(placed).collect()) == total


def test_contamination_finds_long_and_short_items(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, "short"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert found[0] == found[1] == found[2] == (0, 0, [])
    assert found[3] == found[4] == found[13] == (1, 1, ["2"])
    assert found[5] == found[8] == (12, 12, ["1"]) and found[10] == (14, 12, ["1"])
    assert found[7] == (3000, 0, [])
    assert 3 not in {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()}


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = _words(text)
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), label[i]) for i in sets}


def test_a_pair_is_searched_at_its_smallest_known_meeting():
    none = np.iinfo(np.int64).max
    earlier = np.array([[-5, 3, 9], [3, 9, none], [9, none, none]])
    pairs = np.array([[0, 1], [0, 2], [1, 2]])
    assert near_duplicates.met_before(3, earlier, pairs).tolist() == [False, False, False]
    assert near_duplicates.met_before(9, earlier, pairs).tolist() == [True, False, False]
    assert near_duplicates.met_before(none, earlier[:, 2:], pairs).tolist() == [False, False, False]


def test_shards_are_gapless_and_whole(docs):
    rows = shards.shard_documents(docs, 2).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.text_crc32 == zlib.crc32((TEXTS[r.doc_id] or "").encode()) for r in rows)


@pytest.mark.parametrize("how", [{"depth": 3}, {"target": 6000}])
def test_equal_texts_share_a_shard_and_shards_are_even(spark, how):
    draw = random.Random(6)
    texts = [f"text {k} " * draw.randint(1, 12) for k in range(900)]
    texts += [t for t in texts[:60] for _ in range(3)] + ["common copy"] * 300 + [None, "", None, ""]
    rows = [(k, t, draw.choice(["en", "de", "fr", None]), 1, "x") for k, t in enumerate(texts)]
    found = shards.shard_documents(spark.createDataFrame(rows, SCHEMA), **how).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    shards_of, sizes = collections.defaultdict(set), collections.Counter()
    for r in found:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        shards_of[texts[r.doc_id] or ""].add(r.shard)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in shards_of.values())
    assert sorted(sizes) == list(range(len(sizes)))
    if "depth" in how:
        assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    else:
        assert max(sizes.values()) <= 6000 and min(sizes.values()) > 2000


def test_url_rules(spark):
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    wanted = {
        None: (None, "allow"), "nothing": (None, "allow"), "http://A.Example.ORG/es/x?q#f": ("example.org/es/", "block"),
        "http://example.org": (None, "allow"), "https://x.org/en/1": ("org/", "allow"), "http://notexample.org/es/": ("org/", "allow"),
        "ftp://a.com/de/": ("com/de/", "block"), "http://": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(wanted)], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.filter_pages(pages, rules).collect()}
    assert found == dict(enumerate(wanted.values()))


def test_large_meetings_are_searched_in_blocks(spark):
    rows = [(7, key, key % 10 == 0) for key in range(400)] + [(8, key, False) for key in range(100)] + [(9, 1, True), (9, 2, False)]
    met = spark.createDataFrame(rows, "shingle long, key long, early boolean")
    searches = collections.defaultdict(list)
    for r in near_duplicates.in_blocks(met, 20).collect():
        searches[r.shingle, r.one, r.other].append(r)
    assert max(map(len, searches.values())) <= 100
    compared = collections.Counter(
        (shingle, *sorted((a.key, b.key))) for (shingle, one, other), sets in searches.items()
        for a, b in itertools.combinations(sets, 2) if (a.early or b.early) and (one == other or a.block != b.block))
    wanted = {(7, a, b) for a, b in itertools.combinations(range(400), 2) if a % 10 == 0 or b % 10 == 0} | {(9, 1, 2)}
    assert compared == dict.fromkeys(wanted, 1)


def test_suffix_tree_is_a_distribution(spark):
    text = b"\n" * 5 + b"abracadabra" * 50
    seen = collections.Counter(int.from_bytes(text[k:k + 6]) for k in range(len(text) - 5))
    before = int.from_bytes(b"dabra") << 8
    rows = [(key, n) for key, n in seen.items()] + [(before | symbol, 0) for symbol in range(256)]
    found = {r.key: r.p for r in language_model.predictions(spark.createDataFrame(rows, "key long, n long")).collect()}
    assert sum(found[before | symbol] for symbol in range(256)) == pytest.approx(1)
    assert found[before | ord("a")] > 0.9


def _tree_scores(texts, learned):
    """The log10 probability of each text, from counts of all its contexts."""
    padded = [b"\n" * 5 + b"".join(w.encode() + b" " for w in _words(t)) + b"\n" for t in texts]
    seen = collections.defaultdict(collections.Counter)
    for text in itertools.compress(padded, learned):
        for k in range(5, len(text)):
            for depth in range(6):
                seen[text[k - depth:k]][text[k]] += 1

    def chance(context, symbol):
        follow = seen[context]
        total, kinds = sum(follow.values()), len(follow)
        if not context:
            return (follow[symbol] + 0.5) / (total + 128)
        shorter = chance(context[1:], symbol)
        if total >= 2 and sum(n * math.log(n / total / chance(context[1:], s)) for s, n in follow.items()) > 0.5 * kinds:
            return (follow.get(symbol, 0) + kinds * shorter) / (total + kinds)
        return shorter

    chance = functools.cache(chance)
    return [sum(math.log10(chance(text[k - 5:k], text[k])) for k in range(5, len(text))) for text in padded]


def test_rare_contexts_count_in_a_large_corpus(spark):
    texts = ["quick wizards jump", "quick wizards jump", "quick wizards jump", "quick lizards jump", "ab " * 1_200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id").isin(2, 3)).collect()}
    expected = _tree_scores(texts, [True, True, False, False, True])
    assert [found[i] for i in range(5)] == pytest.approx(expected)


def test_text_scores_match_contexts(docs):
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 3 == 0).collect()}
    assert [found[i] for i in range(len(TEXTS))] == pytest.approx(_tree_scores(TEXTS, [i % 3 > 0 for i in range(len(TEXTS))]))


def test_text_scores_match_word_counts(docs):
    rows = language_model.score_texts(docs, F.col("doc_id") % 3 == 0).collect()
    lists = {i: [*_words(t), None] for i, t in enumerate(TEXTS)}
    train = [w for i, ws in lists.items() if i % 3 for w in ws]
    for r in rows:
        base = sum(math.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in set(lists[r.doc_id]) for _ in range(lists[r.doc_id].count(w)))
        assert (r.n_tokens, r.train_tokens) == (len(lists[r.doc_id]), len(train))
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_neighbours_with_copies_and_unusable_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [draw.standard_normal(6).tolist() for _ in range(60)] + [[1.0] * 6] * 12 + [None, [0.0] * 6, [float("nan")] * 6, [1.0, None] * 3]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(rows, F.col("vec_id") % 10 == 0).collect()
    good = np.array(vectors[:72]) / np.linalg.norm(vectors[:72], axis=1)[:, None]
    hits = 0
    for q in range(0, 72, 10):
        scores = np.round(good @ good[q], 12)
        scores[q] = -2
        hits += len(set(np.lexsort((np.arange(72), -scores))[:5]) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 40 and hits >= 36


def test_vectors_of_any_length_have_exact_cosines():
    vectors = np.array([[1e-170, 2e-170], [1e200, 2e200], [5e-324, 1e-323], [3.0, 4.0], [-1.7e308, 1.7e308]])
    unit = neighbours._unit(vectors)
    assert unit[:3] == pytest.approx(np.tile([1 / 5**0.5, 2 / 5**0.5], (3, 1)))
    assert unit[3].tolist() == [0.6, 0.8] and unit[4] == pytest.approx([-0.5**0.5, 0.5**0.5])


def test_classifier_learns_from_positives_and_unlabelled_text(spark):
    rows = [(i, f"plain words {i % 7} " + ("vile" if i % 5 == 0 else "nice")) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = docs.where("doc_id < 200").select("doc_id", F.expr("int(doc_id % 5 = 0)").alias("label"))
    score = labels.label_score(docs, labels.learn(docs, known, toxicity.word_features), toxicity.word_features)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", score.alias("score")).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == (i % 5 == 0) for i in range(200, 400))


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    vocabulary = tokens.read_vocabulary(tokens.default_vocabulary())
    items = spark.createDataFrame([], "item_id long, text string")
    assert tokens.read_tokens(spark, *tokens.store_tokens(none, vocabulary)).count() == 0
    assert packing.pack_corpus(none, vocabulary).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert shards.shard_documents(none, 4).count() == 0
    assert language_model.score_texts(none, F.lit(False)).count() == 0
    assert decontamination.contamination(docs, items).where("n_hit > 0").count() == 0
    assert neighbours.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
