import re

import pyarrow as pa
import pytest

from headway.llm.arrays import ALPHANUMERIC_LOWER, words
from headway.llm.licences import NAMES, compile_template, find_licences
from tests.llm.texts import ODD

TEXTS = [
    *ODD,
    "Licensed under CC BY-NC 4.0.",
    "the GNU general\npublic license, MIT License; mit license apache. License",
    "cc by cc by cc",
    "Released under the MIT License.",
    "Released under the terms of the MIT License.",
    "Released under the terms of MIT License.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "cc",
    "by all rights",
]


def found(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, licences long")
    return {r["doc_id"]: r for r in find_licences(docs).collect()}


def test_names_equal_a_search_for_their_words(spark):
    rows = found(spark)
    for i, text in enumerate(TEXTS):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(label, at) for label, name in NAMES for at in range(len(words)) if words[at : at + len(name.split())] == name.split()]
        assert sorted((x["label"], x["start"]) for x in rows[i]["licences"] if x["is_name"]) == sorted(places)
        assert rows[i]["n_words"] == len(words)


def test_statements_need_their_mandatory_words(spark):
    rows = found(spark)
    labels = [{x["label"] for x in rows[i]["licences"] if not x["is_name"]} for i in range(len(ODD), len(TEXTS))]
    assert labels == [{"cc-by-notice"}, set(), set(), {"mit-notice"}, {"mit-notice"}, set(), {"isc-text"}, set(), set()]


def test_optional_and_replaceable_regions():
    def accepts(template, text):
        return compile_template("x", template).match(words(pa.array([text]), ALPHANUMERIC_LOWER).hash)

    assert accepts("a b [c {2} d] e", "a b e") == 3
    assert accepts("a b [c {2} d] e", "a b c x y d e") == 7
    assert accepts("a b [c {2} d] e", "a b c d e z") == 5
    assert accepts("a b [c {2} d] e", "a b c x y z d e") == 0
    with pytest.raises(ValueError, match="mandatory"):
        compile_template("x", "a [b] c")


def test_whole_licences_are_told_from_altered_ones(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
    conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
    in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
    INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
    USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
    (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    names = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from
    this software without specific prior written permission. """
    texts = [bsd.format(""), bsd.format(names), bsd.format("3. Only on Mondays. "), bsd.format("").replace("ARE DISCLAIMED", "ARE GIVEN")]
    rows = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    labels = {r["doc_id"]: {x["label"] for x in r["licences"]} for r in rows}
    assert labels == {0: {"bsd-text", "bsd-2-whole"}, 1: {"bsd-text", "bsd-3-whole"}, 2: {"bsd-text"}, 3: {"bsd-text"}}


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "text string")).count() == 0
