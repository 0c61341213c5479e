"""The stages on made-up documents that repeat rows or lack ids."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseframe.llm.tables import likely_in, numbered


@pytest.mark.parametrize("from_files", [False, True])
def test_each_row_has_its_own_verdict(spark, make_docs, tmp_path, from_files):
    rng = random.Random(3)
    good = [" ".join("".join(rng.choices("aeioustrn", k=7)) for _ in range(60)) for _ in range(5)]
    texts = [good[0]] * 3 + [good[1]] * 2 + [good[2], "too short", good[3], good[4], "short too"]
    ids = [1, 1, 1, None, None, None, None, 2, 2, 2]
    docs = make_docs(texts, ids=ids)
    stages = dict(corpus_pipeline.STAGES)
    if from_files:
        docs.write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")

    judged = stages["quality rules"](spark, docs, "")
    assert Counter(r.text for r in judged.collect()) == Counter(t for t in texts if t in good)
    for name in ("exact dedup", "near dedup"):
        left = stages[name](spark, judged, "")
        assert left.columns == docs.columns
        assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted(zip(good, [1, None, None, 2, 2]))
    mixed = stages["source mix"](spark, left, "")
    assert all(any(set(r.text.split()) <= set(t.split()) for t in good) for r in mixed.collect())
    packed = stages["packing"](spark, mixed, "").collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in mixed.collect()}


def test_whole_pipeline_over_files_also_without_rows(spark, make_docs, tmp_path, odd_texts):
    rng = random.Random(4)
    texts = [(" ".join("".join(rng.choices("aeioustrn", k=6)) for _ in range(50)), s) for s in ("a", "b", None) for _ in range(4)]
    for name, docs in (("some", make_docs(texts + texts[:3] + odd_texts)), ("none", make_docs(texts).limit(0))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert (packed.count() > 0) == (name == "some")


def test_rows_of_files_are_numbered_once(spark, tmp_path):
    spark.range(500).repartition(7).write.parquet(f"{tmp_path}/ids")
    rows = numbered(spark.read.parquet(f"{tmp_path}/ids"))
    first = {r.id: r["_row"] for r in rows.collect()}
    assert len(set(first.values())) == 500 and first == {r.id: r["_row"] for r in rows.repartition(3).collect()}


def test_likely_in_misses_none(spark):
    ids = spark.range(0, 3000, 3).union(spark.createDataFrame([(None,)], "id long"))
    test = likely_in(ids, bits=1 << 16)
    found = {r.id for r in spark.range(3000).where(test(F.col("id"))).collect()}
    assert set(range(0, 3000, 3)) <= found and len(found) < 1200
