import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm.languages import document_languages, identify, train
from headway.llm.quality import document_quality, isotonic, score_documents
from tests.llm.texts import ODD


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, folder):
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang is not null")
    right, least = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right > 0.98 and least >= 0


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, "12 ...", "the cat"])], "doc_id long, text string, lang_pred string")
    labelled = spark.createDataFrame([("en", "the cat and the dog"), ("de", "die Katze und der Hund"), (None, "x"), ("fr", None)], "lang string, text string")
    found = {r["doc_id"]: r for r in identify(docs, labelled).collect()}
    assert [found[i]["lang_pred"] for i in (0, 1, 2, len(ODD), len(ODD) + 1)] == ["und"] * 4 + ["en"]
    assert all(0 <= r["lang_score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in identify(docs, labelled.limit(0)).collect()} == {"und"}


def test_copies_take_one_place_in_the_sample(spark, monkeypatch):
    learned = []
    monkeypatch.setattr("headway.llm.languages.train", lambda rows: learned.extend(rows) or train(rows))
    texts = [f"text {'abcdefghij'[k]}" for k in range(10)]
    labelled = spark.createDataFrame([("en", t) for t in texts for _ in range(50)] + [("de", texts[0])], "lang string, text string")
    identify(labelled.select("text"), labelled, rows=10)
    assert sorted(learned) == sorted([("de", texts[0]), *(("en", t) for t in texts)])


def test_quality_of_held_out_documents(spark, folder):
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, folder).where("held_out").join(truth, "doc_id").collect()
    good = [r["score"] for r in rows if r["quality"] == 1]
    bad = [r["score"] for r in rows if r["quality"] == 0]
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) > 0.9
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    labels = spark.createDataFrame([(3, 1), (4, 0), (6, None), (99, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        rows = {r["doc_id"]: r["score"] for r in score_documents(docs, given).collect()}
        assert len(rows) == len(ODD) and all(0 <= s <= 1 for s in rows.values())
        assert rows[0] == rows[1]


def test_isotonic_fit():
    assert isotonic(np.array([1, 0, 0.5, 0.7]), np.array([1, 1, 2, 1])).tolist() == [0.5, 0.5, 0.5, 0.7]
