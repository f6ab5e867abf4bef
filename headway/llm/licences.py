"""Find licence statements in documents with templates compiled to word automata.

A template is the wording of a statement with marked regions: `[...]` may be left out, `{n}`
stands for up to n words of any kind (a name, a version). All other words are mandatory and
must match exactly, in order; case, punctuation and layout don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrays import ALPHANUMERIC_LOWER, mix, slices, words

#: Licence names that count wherever they stand: label, words.
NAMES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

#: The permissions that licence texts open with; texts are quoted up to here, or go on with other terms.
_MIT = (
    "permission is hereby granted free of charge to any person obtaining a copy of {6} and associated documentation files {4} to deal in "
    "{4} without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
    "copies of {4} and to permit persons to whom {4} is furnished to do so subject to the following conditions the above copyright notice "
    "and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of {4}"
)
_ISC = (
    "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided that "
    "the above copyright notice and this permission notice appear in all copies"
)
_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
    "are met {1} redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "{1} redistributions in binary form must reproduce the above copyright notice"
)
_BSD_BINARY = " this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution "
_BSD_ADVERTS = (
    "{1} all advertising materials mentioning features or use of this software must display the following acknowledgement this product "
    "includes software developed by {20} "
)
_BSD_NAMES = (
    "{1} neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission "
)
_BSD_DISCLAIMER = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect incidental "
    "special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or "
    "profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort including "
    "negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)

#: Statements that put a text under a licence: label, template. Each starts with two mandatory words.
#: A licence that is there to its last word has a label of its own besides that of its permission.
STATEMENTS = [
    ("gpl-notice", "licensed under the gnu general public license"),
    ("gpl-notice", "this program is free software [you can] redistribute it and or modify it under the terms of the gnu general public license"),
    ("apache-notice", "licensed under the apache license"),
    ("cc-by-notice", "licensed under [a] [the] cc by"),
    ("cc-by-notice", "licensed under a creative commons attribution {3} license"),
    ("mit-notice", "released under the [terms of the] mit license"),
    ("mit-notice", "licensed under the [terms of the] mit license"),
    ("mit-text", _MIT),
    (
        "mit-whole",
        _MIT + " the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
        "merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for "
        "any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the "
        "software or the use or other dealings in the software",
    ),
    ("isc-text", _ISC),
    (
        "isc-whole",
        _ISC + " the software is provided as is and {4} disclaims all warranties with regard to this software including all implied warranties "
        "of merchantability and fitness in no event shall {4} be liable for any special direct indirect or consequential damages or any damages "
        "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising out "
        "of or in connection with the use or performance of this software",
    ),
    ("bsd-text", _BSD),
    ("bsd-2-whole", _BSD + _BSD_BINARY + _BSD_DISCLAIMER),
    ("bsd-3-whole", _BSD + _BSD_BINARY + _BSD_NAMES + _BSD_DISCLAIMER),
    ("bsd-4-whole", _BSD + _BSD_BINARY + _BSD_ADVERTS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("mpl-notice", "subject to the terms of the mozilla public license"),
    ("rights-reserved", "all rights reserved"),
]


@dataclass(frozen=True)
class WordAutomaton:
    """States are places between words: arcs[s] has the word that leads on (None: any word)
    and the next state; jumps[s] has the states reached without a word."""

    label: str
    arcs: tuple[tuple[int | None, int] | None, ...]
    jumps: tuple[tuple[int, ...], ...]

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for to in self.jumps[todo.pop()]:
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    def match(self, hashes: np.ndarray) -> int:
        """The number of words after which the template is first complete; 0 if it never is."""
        states, last = self._closed({0}), len(self.arcs) - 1
        for at, word in enumerate(hashes, 1):
            arcs = [self.arcs[s] for s in states]
            states = self._closed({a[1] for a in arcs if a and (a[0] is None or a[0] == word)})
            if last in states:
                return at
            if not states:
                break
        return 0


def _hashes(text: str) -> list[int]:
    return words(pa.array([text]), ALPHANUMERIC_LOWER).hash.tolist()


def compile_template(label: str, template: str) -> WordAutomaton:
    arcs: list[tuple[int | None, int] | None] = []
    jumps: list[list[int]] = []
    opened: list[int] = []

    def state(arc: bool, word: int | None = None) -> int:
        arcs.append((word, len(arcs) + 1) if arc else None)
        jumps.append([])
        return len(arcs) - 1

    for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if token == "[":
            opened.append(state(arc=False))
            jumps[-1].append(len(arcs))
        elif token == "]":
            jumps[opened.pop()].append(len(arcs))
        elif token[0] == "{":
            any_words = [state(arc=True) for _ in range(int(token[1:-1]))]
            for s in any_words:
                jumps[s].append(len(arcs))
        else:
            for word in _hashes(token):
                state(arc=True, word=word)
    state(arc=False)
    if opened or len(arcs) < 3 or any(arcs[s] is None or arcs[s][0] is None for s in (0, 1)):
        raise ValueError(f"a template starts with two mandatory words and closes its regions: {template!r}")
    return WordAutomaton(label, tuple(arcs), tuple(map(tuple, jumps)))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] ^ mix(hashes[1:])


_FOUND = "array<struct<label:string,is_name:boolean,start:bigint,end:bigint>>"
_FOUND_ARROW = pa.list_(pa.struct([("label", pa.string()), ("is_name", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automata = [(compile_template(*x), x in NAMES) for x in [*NAMES, *STATEMENTS]]
    by_start: dict[int, list[tuple[WordAutomaton, bool]]] = {}
    for automaton, is_name in automata:
        start = np.array([automaton.arcs[0][0], automaton.arcs[1][0]], np.uint64)
        by_start.setdefault(int(_pairs(start)[0]), []).append((automaton, is_name))
    first = np.zeros(1 << 16, bool)
    first[[a.arcs[0][0] & 0xFFFF for a, _ in automata]] = True
    starts = np.array(list(by_start), np.uint64)
    for batch in slices(batches, "text"):
        w = words(batch.column("text"), ALPHANUMERIC_LOWER)
        near = np.flatnonzero(first[w.hash[:-1] & np.uint64(0xFFFF)])
        pair = w.hash[near] ^ mix(w.hash[near + 1])
        hit = np.isin(pair, starts)
        found: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
        for at, key in zip(near[hit].tolist(), pair[hit].tolist()):
            doc = int(np.searchsorted(w.first, at, side="right")) - 1
            for automaton, is_name in by_start[key]:
                if length := automaton.match(w.hash[at : w.first[doc + 1]]):
                    start = at - int(w.first[doc])
                    found[doc].append({"label": automaton.label, "is_name": is_name, "start": start, "end": start + length})
        made = {"n_words": pa.array(w.counts), "licences": pa.array(found, _FOUND_ARROW)}
        rest = [c for c in batch.schema.names if c not in made]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *made.values()], [*rest, *made])


def find_licences(docs: DataFrame) -> DataFrame:
    """Add n_words and licences: label, whether it is a licence's bare name, and word limits.

    A null or empty text has none. Columns of those two names are replaced.
    """
    rest = docs.drop("n_words", "licences")
    fields = [T.StructField(f.name, f.dataType, True) for f in rest.schema]
    return rest.mapInArrow(_scan, T.StructType([*fields, *T.StructType.fromDDL(f"n_words long, licences {_FOUND}")]))


def _labels(found: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.expr(f"transform({found}, x -> x.label)"))), ",")


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names and statements in each document.

    score: 1 with a licence statement, 0.5 with licence names only, 0 with neither.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    names = "filter(licences, x -> x.is_name)"
    return find_licences(docs).select(
        "doc_id",
        "n_words",
        F.expr(f"cast(size({names}) as long)").alias("n_base"),
        F.expr(f"array_min(transform({names}, x -> x.start))").alias("first_word"),
        F.expr(f"array_max(transform({names}, x -> x.start))").alias("last_word"),
        _labels(names).alias("base_labels"),
        _labels("licences").alias("labels"),
        F.expr(f"case when size(licences) > size({names}) then 1.0D when size(licences) > 0 then 0.5D else 0.0D end").alias("score"),
    )
