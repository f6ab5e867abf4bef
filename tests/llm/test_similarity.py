import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from headway.llm import similarity
from headway.llm.components import components
from headway.llm.similarity import keep_one_of_each_group, similar_groups
from tests.llm.texts import ODD


def shingles(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width=3, percent=90):
    sets = [(i, shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                x, y = root[i], root[j]
                root = {k: min(x, y) if v in (x, y) else v for k, v in root.items()}
    return {i: (len(s), root[i]) for i, s in sets}


def edited_copies():
    rng = random.Random(5)
    texts = [*ODD, "a b", "A  b", "b a"]
    for length in (4, 9, 12, 13, 25, 60, 300):
        for _ in range(3):
            original = [f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(length)]
            for _ in range(12):
                copy = list(original)
                for _ in range(rng.randint(0, max(1, length // 25))):
                    copy[rng.randrange(length)] = f"n{rng.randrange(99)}"
                texts.append(" ".join(copy[rng.randint(0, 1) :]))
    rng.shuffle(texts)
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_groups_equal_comparing_all_pairs(spark):
    rows = edited_copies()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string").repartition(4)
    wanted = expected(rows)
    for block in (1500, 5):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, block).collect()}
        assert got == wanted
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in wanted.values()})


def test_crowds_of_sets_with_one_signature(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWD", 3)
    test_groups_equal_comparing_all_pairs(spark)


def test_canopies_in_blocks_of_few_shingles(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 400)
    monkeypatch.setattr(similarity, "PIECE", 7)
    test_groups_equal_comparing_all_pairs(spark)


def most_memory(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_long_batches_are_described_in_little_memory():
    text = " ".join(f"w{k}" for k in range(2000))
    batch = pa.record_batch({"doc_id": pa.array(range(800)), "text": pa.array([text] * 800)})
    assert most_memory(lambda: list(similarity._describe(iter([batch]), 5))) < 120e6


def test_near_copies_are_compared_in_little_memory():
    sets, size = 500, 4000
    shingles = np.tile(np.arange(size), sets)
    found = []
    used = most_memory(lambda: found.append(similarity.spanning_links(np.arange(sets), np.arange(sets + 1) * size, shingles, 80)))
    assert found == [(list(range(1, sets)), [0] * (sets - 1))]
    assert used < 4 * shingles.nbytes


def test_sketches_differ_in_no_more_bits_than_sets():
    rng = np.random.default_rng(2)
    for size in (0, 1, 30, 2000):
        a, b = (np.unique(rng.integers(0, 1 << 63, size + 9, np.uint64)) for _ in range(2))
        b = np.unique(np.concatenate([a[: size // 2], b]))
        one, two = similarity.sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
        assert np.bitwise_count(one ^ two).sum() <= len(np.setxor1d(a, b))


def test_groups_of_another_width_and_percentage(spark):
    rows = edited_copies()
    rows += [(i + 1000, f"{t} " + " ".join(f"more{k}" for k in range(len(t.split()) * 15 // 100))) for i, t in rows if t and t.strip()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    wanted = expected(rows, 5, 80)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, width=5, percent=80).collect()} == wanted
    assert len({c for _, c in wanted.values()}) < len({c for _, c in expected(rows).values()})


def test_no_rows_and_rows_without_id(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in similar_groups(docs).collect()) == [(0, 0), (0, 0), (4, 4)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
