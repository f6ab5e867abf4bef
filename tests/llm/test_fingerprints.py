import hashlib

import numpy as np
from pyspark.sql import functions as F

from headway.llm.fingerprints import PhraseParser, compare_with_next, fingerprint
from headway.llm.neighbours import in_order
from tests.llm.texts import ODD, sentences


def phrases(text):
    seen, start = [], 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            seen.append(text[start:end])
            start = end
    return [len("".join(seen[: k + 1])) for k in range(len(seen))]


def test_phrases_are_the_shortest_new_ones():
    for text in sentences(6, 30):
        parser = PhraseParser()
        parser.feed([ord(c) for c in text[:7]])
        parser.feed([ord(c) for c in text[7:]])
        assert parser.cuts == phrases(text)


def test_documents_are_compared_with_their_edited_text_and_the_next(spark):
    texts = [*ODD, *sentences(9, 40)]
    rows = {i * 37 % 211: t for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(*r, 1) for r in [*rows.items(), (None, "x")]], "doc_id long, text string, place int")
    got = {r["doc_id"]: r for r in compare_with_next(docs).collect()}
    assert len(got) == len(rows)
    ids = sorted(rows, reverse=True)
    for doc, after in zip(ids, [*ids[1:], ids[0]]):
        text, other = rows[doc] or "", rows[after] or ""
        n = len(text) // 3
        edited = text[: len(text) - n] + other[:n]
        assert got[doc]["n_chars"] == len(text)
        assert got[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc]["fingerprint"] == fingerprint(text)
        assert got[doc]["edited_fingerprint"] == fingerprint(edited)
        assert 0 <= got[doc]["near_next"] <= 1 and 0 <= got[doc]["near_edited"] <= 1
    long = [r for r in got.values() if r["n_chars"] > 60]
    assert np.mean([r["near_edited"] for r in long]) > np.mean([r["near_next"] for r in long]) + 0.2


def test_every_range_has_its_neighbours(spark):
    df = spark.createDataFrame([(i * 7 % 1000,) for i in range(1000)], "k long")
    rows = [tuple(r) for r in in_order(df, "k", ring=True, range_rows=50).select("range", "place", "k").collect()]
    assert sorted(k for _, place, k in rows if place == 0) == list(range(1000))
    by_range = {}
    for r, place, k in rows:
        by_range.setdefault(r, []).append((place, k))
    assert len(by_range) > 5
    for r, found in by_range.items():
        own = [k for place, k in found if place == 0]
        assert own == list(range(own[0], own[-1] + 1)) and found == sorted(found)
        assert found[0] == (-1, (own[0] - 1) % 1000)
        assert own[-1] == 999 or found[-1] == (1, own[-1] + 1)
    assert in_order(df.limit(0), "k", ring=True).count() == 0


def test_more_neighbours_and_a_fixed_number_of_ranges(spark, monkeypatch):
    monkeypatch.setattr("headway.llm.neighbours.MOST_RANGES", 5)
    rows = in_order(spark.range(1000).select(F.col("id").alias("k")), "k", range_rows=20, reach=3).select("range", "place", "k").collect()
    assert sorted(r["k"] for r in rows if r["place"] == 0) == list(range(1000))
    assert 1 < len({r["range"] for r in rows}) <= 5
    for wanted in {r["range"] for r in rows}:
        found = [r["k"] for r in sorted(rows, key=lambda r: (r["place"], r["k"])) if r["range"] == wanted]
        own = [r["k"] for r in rows if r["range"] == wanted and r["place"] == 0]
        assert found == list(range(max(0, min(own) - 3), min(1000, max(own) + 4)))
