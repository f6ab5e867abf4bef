import re

import numpy as np
import pyarrow as pa

from headway.llm.arrays import ALPHANUMERIC_LOWER, SPACED, SPACED_LOWER, slices, windows, words
from tests.llm.texts import ODD, sentences

RULES = [(SPACED, r"[^\x20\x09-\x0D]+", False), (SPACED_LOWER, r"[^\x20\x09-\x0D]+", True), (ALPHANUMERIC_LOWER, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True)]


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_words_equal_the_regular_expression():
    texts = [*ODD, *sentences(1, 50), "AB ab Ab", "tail", "joined"]
    column = pa.array(texts, pa.string()).slice(1)
    for rule, pattern, fold in RULES:
        w = words(column, rule)
        found = [bytes(w.data[a:b]).decode() for a, b in zip(w.start, w.end)]
        expected = [re.findall(pattern, lowered(t or "") if fold else t or "") for t in texts[1:]]
        assert [lowered(x) if fold else x for x in found] == [x for text in expected for x in text]
        assert w.counts.tolist() == [len(x) for x in expected]
        by_word = {}
        for word, h in zip((x for text in expected for x in text), w.hash.tolist()):
            assert by_word.setdefault(word, h) == h
        assert len(set(by_word.values())) == len(by_word)


def test_windows_stay_within_one_text():
    w = words(pa.array(["a b c d", "b c", "x a b c"]), SPACED)
    at, h = windows(w, 3)
    assert at.tolist() == [0, 1, 6, 7]
    assert h[0] == h[3] and len(set(h.tolist())) == 3


def test_slices_keep_all_rows_in_order():
    batch = pa.record_batch({"text": pa.array(["aa", None, "b" * 50, "", "c"])})
    parts = list(slices(iter([batch]), "text", limit=4))
    assert [r for p in parts for r in p.column("text").to_pylist()] == batch.column("text").to_pylist()
    assert max(p.num_rows for p in parts) < 5
    assert np.sum([p.num_rows for p in parts]) == 5
