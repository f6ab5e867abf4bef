"""Fingerprints of documents from their Lempel-Ziv phrases.

Parsing a text cuts it into phrases, each the shortest that did not occur before. Texts that
would compress well together share many phrases, so that the Jaccard similarity of their
phrase sets stands for their likeness; it is estimated from minimum hashes of the sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from headway.llm.arrays import mix
from headway.llm.neighbours import in_order

#: Minimum hashes in a fingerprint, each of 32 bits.
SLOTS = 128
_EMPTY = np.uint32(0xFFFFFFFF)


class PhraseParser:
    """A parse that can be branched: copies go on from the same dictionary."""

    def __init__(self) -> None:
        self.arcs: dict[int, int] = {}
        self.node = 0
        self.cuts: list[int] = []
        self.length = 0

    def branch(self) -> PhraseParser:
        other = PhraseParser()
        other.arcs, other.node, other.cuts, other.length = dict(self.arcs), self.node, list(self.cuts), self.length
        return other

    def feed(self, codes: list[int]) -> None:
        arcs, node, cuts = self.arcs, self.node, self.cuts
        find = arcs.get
        for at, code in enumerate(codes, self.length + 1):
            step = find(node + code)
            if step is None:
                cuts.append(at)
                arcs[node + code] = len(cuts) << 21
                node = 0
            else:
                node = step
        self.node, self.length = node, self.length + len(codes)


def minimum_hashes(codes: np.ndarray, cuts: list[int]) -> np.ndarray:
    """For each slot the least hash of the phrases that fall into it."""
    ends = np.array(cuts if cuts and cuts[-1] == len(codes) else [*cuts, len(codes)])
    slots = np.full(SLOTS, _EMPTY)
    if len(codes):
        starts = np.concatenate([[0], ends[:-1]])
        place = np.arange(len(codes)) - np.repeat(starts, ends - starts)
        value = mix(codes.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(21)))
        h = np.sort(mix(np.add.reduceat(value, starts)))
        slot = (h >> np.uint64(57)).astype(np.int64)
        used, first = np.unique(slot, return_index=True)
        slots[used] = np.minimum((h[first] >> np.uint64(25)).astype(np.uint32), _EMPTY - np.uint32(1))
    return slots


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the phrase sets; 1 for two empty texts."""
    used = (a != _EMPTY) | (b != _EMPTY)
    return float((a == b)[used].mean()) if used.any() else 1.0


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _hex(slots: np.ndarray) -> str:
    return slots.astype(">u4").tobytes().hex()


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null counts as empty."""
    codes, parser = _codes(text or ""), PhraseParser()
    parser.feed(codes.tolist())
    return _hex(minimum_hashes(codes, parser.cuts))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in ascending order of doc_id, so that the next document is the row before."""
    next_codes, next_slots = _codes(""), None
    for batch in batches:
        rows = []
        for doc_id, text, place in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "place"))):
            if place > 0:
                continue
            text = text or ""
            codes, parser = _codes(text), PhraseParser()
            kept = len(codes) - len(codes) // 3
            parser.feed(codes[:kept].tolist())
            edited = parser.branch() if place == 0 else parser
            parser.feed(codes[kept:].tolist())
            slots = minimum_hashes(codes, parser.cuts)
            if place == 0:
                borrowed = next_codes[: len(codes) // 3]
                edited.feed(borrowed.tolist())
                changed = np.concatenate([codes[:kept], borrowed])
                other = minimum_hashes(changed, edited.cuts)
                digest = hashlib.sha256(changed.tobytes().decode("utf-32-le").encode()).hexdigest()
                rows.append((doc_id, len(codes), digest, _hex(slots), _hex(other), likeness(slots, other), likeness(slots, next_slots)))
            next_codes, next_slots = codes, slots
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], _NAMES)


_COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [c.split()[0] for c in _COLUMNS.split(", ")]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, to measure how likeness falls.

    In the edited text the last third is replaced by the beginning of the next document, in
    descending order of doc_id; the first follows the last. Null texts are empty. Documents
    without a doc_id have no place in the order and are left out.
    """
    return in_order(docs.select("doc_id", "text"), "doc_id", ring=True).select("doc_id", "text", "place").mapInArrow(_compare, _COLUMNS)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, with likeness to an edited text and to another document."""
    return compare_with_next(spark.read.parquet(f"{sf_dir}/documents.parquet"))
