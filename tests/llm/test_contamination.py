import re

from headway.llm.contamination import find_passages, remove_contaminated
from tests.llm.texts import ODD, sentences

SCHEMA = "doc_id long, text string, n_words string"


def split(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    words, hit, names = split(text), set(), set()
    for name, item in items:
        parts = split(item)
        width = min(window, len(parts))
        for i in range(len(parts) - width + 1 if width else 0):
            for j in range(len(words) - width + 1):
                if words[j : j + width] == parts[i : i + width]:
                    hit.update(range(j, j + width))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def check(spark, texts, items, window, **options):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = find_passages(docs, table, window, **options).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], list(r["hit_items"])) for r in rows}
    assert got == {i: expected(t, items, window) for i, t in enumerate(texts)}


def test_hits_equal_comparing_every_window(spark):
    texts = [*ODD, *sentences(2, 120, vocabulary=12)]
    items = [(i, t) for i, t in enumerate(sentences(2, 40, vocabulary=12)[:25])] + [(90, None), (91, ""), (92, "w1"), (93, "w1 W2"), (94, "w1 W2")]
    check(spark, texts, items, 4)
    check(spark, texts, items, 13)
    check(spark, texts, items, 4, block_chars=300)


def test_no_items(spark):
    check(spark, ["a b"], [], 13)


def test_only_contaminated_documents_go(spark):
    passage = " ".join(f"t{i}" for i in range(13))
    texts = [passage, passage + " x" * 247, passage + " x" * 248, None, "clean"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(2, " x" * 248, "own"), (3, None, "own"), (4, "clean", "own")]


def test_passages_leave_longer_texts(spark):
    passage = " ".join(f"Tür{i}" for i in range(20))
    start, end = "é, " + "a b. " * 200, "! " + "c d. " * 300
    texts = [f"{start}{passage}{end}{passage}.", start, passage]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = f"{start}{end}."
    assert sorted(tuple(r) for r in remove_contaminated(docs, items).collect()) == [(0, left, len(left)), (1, start, len(start))]
