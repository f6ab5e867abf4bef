import re
from collections import Counter

import pytest

from headway.llm import collocations as module
from headway.llm.collocations import collocations
from tests.llm.texts import ODD, sentences


def plain(rows, count, least, percent=50):
    """The same phrases from a list of all word sequences of up to three words."""
    seen, size = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            for length in (1, 2, 3):
                seen.update((lang or "und", *words[i : i + length]) for i in range(len(words) - length + 1))
    frequent = {p: a for p, a in seen.items() if len(p) > 2 and a >= least}
    longer = Counter()
    for p, a in frequent.items():
        if len(p) == 4:
            for part in ((p[0], *p[1:3]), (p[0], *p[2:])):
                longer[part] = max(longer[part], a)
    scored = {}
    for (lang, *words), a in frequent.items():
        if 100 * longer[(lang, *words)] >= percent * a:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = seen[(lang, *words[:k])], seen[(lang, *words[k:])]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, size[lang], -score)
        for lang, found in scored.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:count], 1)
    }


def made_up():
    texts = [*ODD, "Ab, aB cd. ab\tcd\rab cd;;ab  cd", *sentences(3, 400, vocabulary=25)]
    texts += ["New York City is big. new york city"] * 12
    return [(t, ("en", "fr", None, "und")[i % 4]) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("held", "at_once", "count"), [(3_000_000, 2_000_000, 2000), (500, 7, 2000), (500, 7, 15)])
def test_equals_plain_counts(spark, monkeypatch, held, at_once, count):
    monkeypatch.setattr(module, "HELD_WORDS", held)
    monkeypatch.setattr(module.phrase_texts, "__defaults__", (at_once,))
    rows = made_up()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(4)
    found = [tuple(r) for r in collocations(docs, count, least=4).collect()]
    assert len(found) == len(set(found)) > 30
    assert set(found) == plain(rows, count, 4)


def test_products_beyond_64_bits(spark):
    values = [(3_000_000_001, 4_000_000_007, 5_000_000_029), (10**12, 10**12, 10**12), (10, 11, 13)]
    rows = spark.createDataFrame(values, "a long, l long, r long")
    scores = [r[0] for r in rows.select(module._score(rows.a, rows.l, rows.r)).collect()]
    assert scores == [1_000_000 * a * a // (left * right) for a, left, right in values]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).count() == 0
