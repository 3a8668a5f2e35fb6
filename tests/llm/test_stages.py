"""The filters of the corpus pipeline on rows made up for these tests: missing and repeated ids, repeated rows, clashing names."""

import collections

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import decontamination, near_duplicates, text_quality, toxicity

# Names that the filters use themselves.
SCHEMA = ("doc_id long, text string, lang string, score int, positive int, label string, `row` int, _row int, offset int, "
          "sequence_id int, shingle long, key string, node int, piece int, length int, features string")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def table(spark, rows):
    return spark.createDataFrame([(doc_id, text, "en", k, 1, "x", 1, 1, 1, 1, 1, "x", 1, 1, 1, "x") for k, (doc_id, text) in enumerate(rows)], SCHEMA)


def kept(docs, found):
    assert found.columns == docs.columns and found.schema == docs.schema
    return collections.Counter((r.doc_id, r.text) for r in found.collect())


def prose(k):
    return f"The house by the {k} river was quiet, and nobody came to visit it before spring {k}."


def test_contaminated_rows_go_whatever_their_ids(spark):
    rows = [(None, f"see {PASSAGE} there"), (None, prose(1)), (1, prose(2)), (1, PASSAGE), (2, prose(3)), (2, prose(3)), (3, None), (4, "")]
    docs = table(spark, rows)
    items = spark.createDataFrame([(1, PASSAGE), (None, None)], "item_id long, text string")
    assert kept(docs, decontamination.drop_contaminated(docs, items)) == collections.Counter(r for r in rows if PASSAGE not in (r[1] or ""))


def test_one_row_of_each_group_stays(spark):
    rows = [(None, prose(1)), (7, prose(1)), (7, prose(1)), (None, "quite another text about something else"), (8, prose(2) + " x"),
            (9, None), (9, None), (10, ""), (7, "a third text that shares its id with others")]
    docs = table(spark, rows)
    found = kept(docs, near_duplicates.keep_one_of_each(docs))
    assert sum(found[r] for r in {(None, prose(1)), (7, prose(1))}) == 1
    assert found - collections.Counter({(None, prose(1)): 1, (7, prose(1)): 1}) == collections.Counter(
        r for r in rows if r[1] != prose(1))


@pytest.mark.parametrize("drop,bad,label_of_bad", [
    (toxicity.drop_toxic, lambda k: f"{prose(k)} You vile wretch {k}", 1), (text_quality.drop_poor, lambda k: f"%%% {k} ### $$$ &&& *** %%% $$$ ###", 0)])
def test_classifiers_judge_rows_by_their_text(spark, drop, bad, label_of_bad):
    rows = [(k, bad(k) if k % 4 == 0 else prose(k)) for k in range(400)] + [(None, bad(5)), (None, prose(5)), (3, prose(3)), (500, None), (501, "")]
    docs = table(spark, rows)
    labels = spark.createDataFrame([(k, label_of_bad if k % 4 == 0 else 1 - label_of_bad) for k in range(200)] + [(None, 1), (7, None)],
                                   "doc_id long, label int")
    found = kept(docs, drop(docs, labels))
    told = [r for r in rows if r[1]]
    assert {r: found[r] for r in told} == {r: 0 if "vile" in r[1] or "%%%" in r[1] else told.count(r) for r in told}
    assert kept(docs.limit(0), drop(docs.limit(0), labels)) == {}


def test_pipeline_keeps_the_columns_until_it_packs(spark, tmp_path):
    rows = [(k, prose(k)) for k in range(60)] + [(None, prose(61)), (70, prose(1)), (71, f"{PASSAGE} and more"), (72, None)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.select("doc_id").collect()}
    assert 71 not in ids and len(ids & {1, 70}) == 1 and set(range(2, 60)) <= ids and None in ids
    assert packed.select(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
