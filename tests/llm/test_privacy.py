import re

from headway.llm.privacy import find_personal_data, mask
from tests.llm.texts import ODD

#: Addresses and numbers in this file are made up for the tests.
CONTACTS = [
    "Mail a.b%c@mail-1.example.com. x@y z@w.org_q@r.de",
    "ip 10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 4111  1111",
    "call +1 (415) 555-0100 or +49.30.1234567, +12 34, 1+23456789012) +1 2 3 4 5 6 7 8 9-",
    "é😀 jo@example.org 😀 +44 20 7946 0958",
    "a" * 20000 + "@b",
    "1" * 5000 + " x" + ".1" * 9000,
    "u@h" + ".h" * 9000,
]


def luhn(digits):
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


CHECKS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
]


def expected(text):
    return [
        (kind, m.start(), m.end())
        for kind, pattern, valid in CHECKS
        for m in re.finditer(pattern, text or "")
        if valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def spans(rows):
    return {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in rows.collect()}


def test_spans_equal_plain_regular_expressions(spark):
    texts = [*(t and t[-900:] for t in ODD), *CONTACTS]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    assert spans(find_personal_data(docs)) == {i: expected(t) for i, t in enumerate(texts)}


def test_terms_that_stand_only_next_to_protected_data(spark):
    texts = [f"Write to Zaphod about it: z{i}@example.org today" for i in range(8)] + ["Write about it today to all"] * 60 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = spans(find_personal_data(docs))
    assert found[3] == [("email", 26, 40), ("term", 9, 15)]
    assert not any(found[i] for i in range(8, len(texts)))
    copies = spark.createDataFrame([(i, texts[i % 2 * 20]) for i in range(40)], "doc_id long, text string")
    assert {s[0] for x in spans(find_personal_data(copies)).values() for s in x} == {"email"}


def test_names_beside_one_value_and_beside_values_in_several_texts(spark):
    one = [f"Report {i}: ask Zaphod, zb@example.org, again" for i in range(6)]
    several = [f"{start} Trillian: t{i}@example.org" for i in range(5) for start in ("Write to", "Or ask")]
    rest = [f"Report {i}: write again or ask to wait" for i in range(140)]
    docs = spark.createDataFrame(list(enumerate([*one, *several, *several, *rest])), "doc_id long, text string")
    found = {r["doc_id"]: {r["text"][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"} for r in find_personal_data(docs).collect()}
    assert all(found[i] == {"Zaphod"} for i in range(6))
    assert all(found[i] == {"Trillian"} for i in range(6, 26))
    assert not any(found[i] for i in range(26, 166))


def test_masking(spark):
    rows = [(1, "to jo@example.org or 10.0.0.1.", 31, "own"), (2, "clean", 99, "own"), (3, None, None, "own")]
    found = mask(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")).collect()
    assert {r["spans"] for r in found} == {"own"}
    rows = {r["doc_id"]: (r["text"], r["n_chars"]) for r in found}
    assert rows == {1: ("to <email> or <ip>.", 19), 2: ("clean", 99), 3: (None, None)}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_terms_are_joined(spark, monkeypatch):
    texts = [f"Write to Zaphod about it: z{i}@example.org today" for i in range(8)] + ["Write about it today to all"] * 60 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    listed = spans(find_personal_data(docs))
    monkeypatch.setattr("headway.llm.privacy.LISTED_TERMS", 0)
    monkeypatch.setattr("headway.llm.privacy.BROADCAST_TERMS", 0)
    assert spans(find_personal_data(docs)) == listed


def test_a_text_with_thousands_of_addresses(spark):
    text = " ".join(f"see n{i}@example.org or" for i in range(3000))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "see it")], "doc_id long, text string")
    found = spans(find_personal_data(docs))
    assert found[1] == found[2] == expected(text) and not found[3]
