import math
import os
import random
import re
from collections import Counter

from headway.llm.selection import measure, select_documents, selected_documents
from tests.llm.texts import ODD, sentences


def plain(text):
    """The base measures by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_loops(spark):
    line = "one two three four five six\n"
    texts = [*ODD, *sentences(5, 80, vocabulary=12), line * 3, "a " * 40, f"{line}x\n\n \n{line}# $$ <b>|&*%", "\x0b".join("abcdeabcde"), "w " * 20_000 + "end", "a b c d x a b c d y a b c d"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = {r["doc_id"]: r for r in select_documents(docs, docs.limit(0)).collect()}
    for i, text in enumerate(texts):
        r, expected = rows[i], plain(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, text
        assert r["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert r["kept"] == (not r["base_failed"]) and r["score"] == 0


def test_grams_are_worked_out_once_and_exploded_by_compiled_code(spark, capsys):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    measure(docs, spark.createDataFrame([(1, 5)], "bucket int, ratio long")).explain()
    plan = capsys.readouterr().out
    assert "explode(grams" in plan and "Filter (size" not in plan


def test_scores_equal_plain_ratios(spark):
    rng = random.Random(1)
    good, bad = [f"good{i}" for i in range(40)], [f"bad{i}" for i in range(40)]
    texts = [" ".join(rng.choice(good) for _ in range(30)) for _ in range(40)] + [" ".join(rng.choice(bad) for _ in range(30)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in (*range(20), 3, 999)], "doc_id long")
    rows = {r["doc_id"]: r for r in select_documents(docs, trusted).collect()}

    grams = [[*t.split(), *zip(t.split(), t.split()[1:])] for t in texts]
    every, wanted = Counter(g for x in grams for g in x), Counter(g for x in grams[:20] for g in x)
    buckets = 1 << 18
    shift = math.log(every.total() + buckets) - math.log(wanted.total() + buckets)
    for i, x in enumerate(grams):
        expected = sum(math.log(wanted[g] + 1) - math.log(every[g] + 1) + shift for g in x) / (len(x) + 20)
        assert abs(rows[i]["score"] - expected) < 0.05
    assert all(rows[i]["kept"] for i in range(20)) and not any(rows[i]["kept"] for i in range(40, 80))


def test_every_trusted_text_counts(spark):
    """However many are trusted, here more than are broadcast, each has its part in the ratios."""
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(60)], "doc_id long, text string")
    rows = select_documents(docs, spark.range(30, 1_500_000).withColumnRenamed("id", "doc_id")).collect()
    low, high = ([r["score"] for r in rows if (r["doc_id"] >= 30) == trusted] for trusted in (False, True))
    assert len(low) == len(high) == 30 and max(low) < min(high)


def test_good_documents_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = selected_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1 and r["toxic"] == 0]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) / len(good) > 0.99 and sum(bad) / max(1, len(bad)) < 0.3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert select_documents(docs, docs).count() == 0
