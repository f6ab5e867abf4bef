"""Find benchmark passages in documents with a suffix automaton of the test items.

A window is `window` consecutive words of an item; an item with fewer words is one window
as a whole. The automaton holds every word sequence of the items. Each document streams
through it word by word while the length of the longest match that ends there is tracked;
once that length reaches a window, its words count as hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrays import ALPHANUMERIC_LOWER, buffer, slices, words
from headway.llm.columns import set_aside

WINDOW = 13
#: A document is contaminated when at least one word in this many is hit.
COVERAGE = 20
#: Characters of test items in one automaton; more items make more automata, each passed over all documents.
BLOCK_CHARS = 2_000_000
#: Bytes of text that a task looks through at once.
SLICE_BYTES = 2 << 20

Pass = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class ItemAutomaton:
    """Generalised suffix automaton over the items' words, with the items of each window."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.window = window
        parsed = words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC_LOWER)
        self.vocabulary, codes = np.unique(parsed.hash, return_inverse=True)
        self.known = np.zeros(1 << 20, bool)
        self.known[self.vocabulary & np.uint64((1 << 20) - 1)] = True
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [codes[a:b].tolist() for a, b in zip(parsed.first[:-1], parsed.first[1:])]
        for sequence in sequences:
            state = 0
            for code in sequence:
                state = self._extend(state, code)
        #: For each state, (length, item) of the windows that it stands for.
        self.ends: dict[int, list[tuple[int, str]]] = {}
        for (name, _), sequence in zip(items, sequences):
            self._mark(name, sequence)
        self.shortest = min((n for found in self.ends.values() for n, _ in found), default=0)
        order = sorted(range(len(self.link)), key=self.length.__getitem__)
        self.above = [-1] * len(self.link)
        for state in order[1:]:
            up = self.link[state]
            self.above[state] = up if up in self.ends else self.above[up]

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            known = self.next[last][code]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        new = self._state({}, self.length[last] + 1)
        state = last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state < 0:
            self.link[new] = 0
        else:
            known = self.next[state][code]
            fits = self.length[known] == self.length[state] + 1
            self.link[new] = known if fits else self._split(state, code, known)
        return new

    def _state(self, arcs: dict[int, int], length: int) -> int:
        self.next.append(arcs)
        self.link.append(0)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, code: int, known: int) -> int:
        """Give the shorter sequences of `known` a state of their own."""
        part = self._state(dict(self.next[known]), self.length[state] + 1)
        self.link[part], self.link[known] = self.link[known], part
        while state >= 0 and self.next[state].get(code) == known:
            self.next[state][code] = part
            state = self.link[state]
        return part

    def _step(self, state: int, length: int, code: int) -> tuple[int, int]:
        while state and code not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        to = self.next[state].get(code)
        return (0, 0) if to is None else (to, length + 1)

    def _mark(self, name: str, sequence: list[int]) -> None:
        width = min(self.window, len(sequence))
        state = length = 0
        for at, code in enumerate(sequence):
            state, length = self._step(state, length, code)
            if width and at + 1 >= width:
                holder = state
                while self.length[self.link[holder]] >= width:
                    holder = self.link[holder]
                found = self.ends.setdefault(holder, [])
                if (width, name) not in found:
                    found.append((width, name))

    def scan(self, codes: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(place of the last word, longest window that ends there, items) wherever a window ends."""
        state = length = 0
        for at, code in enumerate(codes):
            state, length = self._step(state, length, code)
            if length < self.shortest:
                continue
            longest, items, holder = 0, set(), state if state in self.ends else self.above[state]
            while holder >= 0:
                for width, name in self.ends[holder]:
                    if width <= length:
                        longest = max(longest, width)
                        items.add(name)
                holder = self.above[holder]
            if longest:
                yield at, longest, items


def _runs(automaton: ItemAutomaton, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of words of one text that all occur in items, long enough for a window; and all words' codes.

    Any other word takes the automaton back to its start, so that nothing outside the runs can match.
    """
    near = np.flatnonzero(automaton.known[hashes & np.uint64((1 << 20) - 1)])
    code = np.searchsorted(automaton.vocabulary, hashes[near])
    code[code == len(automaton.vocabulary)] = 0
    sure = automaton.vocabulary[code] == hashes[near]
    near, code = near[sure], code[sure]
    text = np.searchsorted(first, near, side="right")
    cut = np.flatnonzero((np.diff(near) != 1) | (np.diff(text) != 0)) + 1
    limits = np.concatenate([[0], cut, [len(near)]])
    keep = np.diff(limits) >= automaton.shortest
    codes = np.zeros(len(hashes), np.int64)
    codes[near] = code
    if not len(near) or not automaton.shortest:
        return near[:0], near[:0], codes
    return near[limits[:-1][keep]], near[limits[1:][keep] - 1] + 1, codes


def _scan_batches(shared: Broadcast) -> Pass:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton: ItemAutomaton = shared.value
        for batch in slices(batches, "text", SLICE_BYTES):
            w = words(batch.column("text"), ALPHANUMERIC_LOWER)
            spans: list[list[dict]] = [s or [] for s in batch.column("hit_spans").to_pylist()]
            names: list[list[str]] = [s or [] for s in batch.column("hit_items").to_pylist()]
            changed: set[int] = set()
            begins, stops, codes = _runs(automaton, w.hash, w.first)
            for a, b in zip(begins.tolist(), stops.tolist()):
                doc = int(np.searchsorted(w.first, a, side="right")) - 1
                for at, longest, items in automaton.scan(codes[a:b].tolist()):
                    end = a - int(w.first[doc]) + at + 1
                    spans[doc].append({"start": end - longest, "end": end})
                    names[doc].extend(items)
                    changed.add(doc)
            for doc in changed:
                spans[doc], names[doc] = _merged(spans[doc]), sorted(set(names[doc]))
            made = {
                "n_words": pa.array(w.counts, pa.int64()),
                "hit_spans": pa.array(spans, _SPANS_ARROW),
                "hit_items": pa.array(names, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([made.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)

    return scan


def _merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SPANS = "array<struct<start:bigint,end:bigint>>"


def item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """Test items in blocks of about `block_chars` characters, one at a time on the driver.

    Null texts and texts without words give no windows. Items are cut into blocks whole.
    """
    size = items.select(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * size // block_chars)) if size > block_chars else 1
    keyed = items.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), "text", F.pmod(F.xxhash64("text"), F.lit(blocks)).alias("block")
    )
    for block in range(blocks):
        rows = keyed.where(F.col("block") == block).select("item_id", "text").collect()
        yield [(r["item_id"] or "", r["text"]) for r in rows]


def _in_turn(passes: list[Pass]) -> Pass:
    """All passes in one Python worker: each worker of a task takes memory of its own."""
    return lambda batches: reduce(lambda done, each: each(done), passes, batches)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS, then: Sequence[Pass] = ()) -> DataFrame:
    """Add to each document n_words, hit_spans (word places, end exclusive), hit_items and n_hit.
    Passes in `then` change the batches with these columns (but n_hit) further.

    Other columns of `docs` pass through; of theirs, those four names are replaced. A null or
    empty text has no words. An empty item table hits nothing.
    """
    spark = docs.sparkSession
    found = docs.withColumns({
        "n_words": F.lit(0).cast("long"),
        "hit_spans": F.lit(None).cast(_SPANS),
        "hit_items": F.lit(None).cast("array<string>"),
    })
    scans = [_scan_batches(spark.sparkContext.broadcast(ItemAutomaton(block, window))) for block in item_blocks(items, block_chars)]
    found = found.mapInArrow(_in_turn([*scans, *then]), _nullable(found.schema))
    return found.withColumn("n_hit", F.expr("aggregate(hit_spans, 0L, (n, s) -> n + s.end - s.start)"))


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * COVERAGE >= F.col("n_words"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the passages out of the texts, from their first word to their last."""
    for batch in batches:
        for part in slices(iter([batch]), "text", SLICE_BYTES):
            text, spans = part.column("text"), part.column("hit_spans")
            rows = np.flatnonzero(np.asarray(spans.value_lengths().fill_null(0)))
            if len(rows):
                texts = text.to_pylist()
                w = words(text, ALPHANUMERIC_LOWER)
                _, offsets = buffer(text)
                for row in rows.tolist():
                    data, at, left = texts[row].encode(), 0, []
                    for span in spans[row].as_py():
                        first = int(w.first[row])
                        left.append(data[at : int(w.start[first + span["start"]] - offsets[row])])
                        at = int(w.end[first + span["end"] - 1] - offsets[row])
                    texts[row] = b"".join([*left, data[at:]]).decode()
                text = pa.array(texts, text.type)
            yield part.set_column(part.schema.get_field_index("text"), "text", text)


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without test passages: those of which passages cover a twentieth or more go,
    and the passages of the others are taken out of their texts.

    All other columns stay as they are, but n_chars, if there is such a column, counts the new text.
    """
    renamed, own = set_aside(docs, ["n_words", "hit_spans", "hit_items", "n_hit"])
    renamed = renamed.withColumn("text", F.col("text").cast("string"))
    cut = find_passages(renamed, items, then=[_cut]).where(~is_contaminated())
    if "n_chars" in docs.columns:
        counted = F.when(F.col("n_hit") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", counted.cast(docs.schema["n_chars"].dataType))
    return cut.select(*own)


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
