from headway.llm.repeats import COVER, PERIOD, WINDOW, remove_repeats
from tests.llm.texts import ODD, sentences


def expected(rows):
    first = {}
    parts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in parts:
        for at in range(len(words) - WINDOW + 1) if i is not None else ():
            key = tuple(words[at : at + WINDOW])
            first[key] = min(first.get(key, i), i)
    for i, words in parts:
        gone = set()
        for at in range(len(words) - WINDOW + 1) if i is not None else ():
            if first[tuple(words[at : at + WINDOW])] < i:
                gone.update(range(at, at + WINDOW))
        yield i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_removal_equals_comparing_all_windows(spark):
    texts = [*sentences(3, 150), *ODD, *sentences(3, 20)]
    rows = [(i * 7 % 191, t) for i, t in enumerate(texts)]
    rows += [rows[3], (rows[5][0], rows[6][1]), (None, rows[5][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keys string").repartition(5)
    got = [(r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
