"""Remove passages that an earlier document already holds, word by word and exactly.

A window is 13 consecutive words. Two equal windows may lie at any two places, so each
document hashes runs of 7 words only where their place modulo 7 is in {0, 1, 3}: these
residues hold every difference modulo 7, so that two equal windows always share such an
anchor at the same distance from their starts. Anchors found in two documents are then
extended: every window around one is compared by 96 bits of hash with those of all other
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrays import SPACED, Words, mix, slices, windows, words

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1

def _pre_aggregate(docs: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order rows by key, then document; with that order, whether each row is its key's first,
    and the smallest document of its key. One row of a key is enough for other batches."""
    order = np.lexsort((docs, *keys))
    differs = np.zeros(len(order), bool)
    differs[0] = True
    for key in keys:
        differs[1:] |= key[order[1:]] != key[order[:-1]]
    starts = np.flatnonzero(differs)
    smallest = np.repeat(docs[order[starts]], np.diff(starts, append=len(order)))
    return order, differs, smallest


def _salt(docs: np.ndarray) -> int:
    """Spreads settled rows, slice by slice; 0 is for rows that still have to meet those of their key."""
    return 1 + int(docs[0]) % 997


def _covered(w: Words) -> tuple[np.ndarray, np.ndarray]:
    at, key = windows(w, ANCHOR)
    covered = np.isin(w.place()[at] % PERIOD, COVER)
    return at[covered], key[covered]


def _doc_ids(batch: pa.RecordBatch, w: Words, at: np.ndarray) -> np.ndarray:
    return batch.column("doc_id").to_numpy(zero_copy_only=False)[w.owner()[at]]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's anchors. Those that several documents of the batch have are settled as
    shared here: they get a salt, and one more row of the key, without one, stands for them."""
    for batch in slices(batches, "text"):
        w = words(batch.column("text"), SPACED)
        at, key = _covered(w)
        if not len(at):
            continue
        docs = _doc_ids(batch, w, at)
        order, first, _ = _pre_aggregate(docs, key)
        key, docs = key[order], docs[order]
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(key))
        shared = np.repeat(docs[starts + sizes - 1] != docs[starts], sizes)
        salt = np.where(shared, _salt(docs), 0)
        again = first & shared
        yield pa.record_batch({
            "key": pa.array(np.concatenate([key, key[again]]).view(np.int64)),
            "doc_id": pa.array(np.concatenate([docs, docs[again]])),
            "salt": pa.array(np.concatenate([salt, np.zeros(again.sum(), np.int64)])),
        })


def _listed(batch: pa.RecordBatch, w: Words, at: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which of the keys at words `at` are in their own document's list."""
    given = batch.column("keys")
    sizes = np.diff(given.offsets.to_numpy())
    rows = np.arange(batch.num_rows, dtype=np.uint64)
    wanted = given.flatten().to_numpy().view(np.uint64) ^ mix(np.repeat(rows, sizes) + np.uint64(1))
    return np.isin(key ^ mix(rows[w.owner()[at]] + np.uint64(1)), wanted)


def _windows_at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window that holds a shared anchor; settled if a smaller document of the batch has it."""
    for batch in slices(batches, "text"):
        w = words(batch.column("text"), SPACED)
        at, key = _covered(w)
        anchored = at[_listed(batch, w, at, key)]
        near = np.zeros(len(w.hash) + 1, np.int64)
        np.add.at(near, np.maximum(anchored - (WINDOW - ANCHOR), w.first[w.owner()[anchored]]), 1)
        np.add.at(near, anchored + 1, -1)
        at, low = windows(w, WINDOW)
        _, high = windows(w, WINDOW, seed=1)
        wanted = np.cumsum(near)[at] > 0
        at, low, high = at[wanted], low[wanted], high[wanted]
        if not len(at):
            continue
        docs = _doc_ids(batch, w, at)
        order, _, smallest = _pre_aggregate(docs, high, low)
        docs = docs[order]
        yield pa.record_batch({
            "key": pa.array(low[order].view(np.int64)),
            "high": pa.array((high[order] >> np.uint64(32)).astype(np.int64)),
            "doc_id": pa.array(docs),
            "salt": pa.array(np.where(smallest != docs, _salt(docs), 0)),
        })


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n_words, n_removed and the kept words joined by a space, in place of the window keys."""
    for batch in slices(batches, "text"):
        batch = batch.set_column(batch.schema.get_field_index("keys"), "keys", pc.fill_null(batch.column("keys"), pa.scalar([], pa.list_(pa.int64()))))
        w = words(batch.column("text"), SPACED)
        keep = np.ones(len(w.hash), bool)
        if len(batch.column("keys").flatten()):
            at, key = windows(w, WINDOW)
            gone = np.zeros(len(w.hash) + 1, np.int64)
            at = at[_listed(batch, w, at, key)]
            gone[at] += 1
            gone[at + WINDOW] -= 1
            keep = np.cumsum(gone[:-1]) == 0
        copy = batch.column("is_copy").to_numpy(zero_copy_only=False).astype(bool) & (w.counts >= WINDOW)
        keep &= ~np.repeat(copy, w.counts)
        kept = []
        for text, a, b in zip(batch.column("text").cast(pa.binary()).to_pylist(), w.first[:-1], w.first[1:]):
            parts = (text or b"").split()
            kept.append(b" ".join(parts if keep[a:b].all() else compress(parts, keep[a:b])))
        total = np.concatenate([[0], np.cumsum(~keep)])[w.first]
        made = {"n_words": pa.array(w.counts), "n_removed": pa.array(np.diff(total)), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), *made.values()], ["doc_id", "text", *made])


def _by_document(found: DataFrame) -> DataFrame:
    """The keys of each document: no more than it has words."""
    return found.groupBy("doc_id").agg(F.collect_list("key").alias("keys")).hint("shuffle_hash")


def _copies(known: DataFrame) -> DataFrame:
    """Digests of the texts that a smaller document has too. All their windows are repeats."""
    digests = known.select("doc_id", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return digests.join(first, "digest").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("digest").alias("copied"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id and text of each document with n_words, n_removed and kept_text.

    A word goes if a window over it also starts in a document with a smaller doc_id. A null
    text has no words; a document with a null doc_id loses none and takes none from others.
    Rows that repeat a doc_id don't take words from each other.
    """
    known = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    known = known.join(_copies(known), "doc_id", "left").select(
        "doc_id", "text", F.coalesce(F.array_contains("copied", F.md5("text")), F.lit(False)).alias("is_copy")
    )
    anchors = known.where("not is_copy").select("doc_id", "text").mapInArrow(_anchors, "key long, doc_id long, salt long")
    group = Window.partitionBy("key", "salt")
    shared = anchors.withColumn("met", F.min("doc_id").over(group) < F.max("doc_id").over(group)).where("salt <> 0 or met")
    near = known.join(_by_document(shared), "doc_id").where("not is_copy").select("doc_id", "text", "keys")
    found = near.mapInArrow(_windows_at_anchors, "key long, high long, doc_id long, salt long")
    group = Window.partitionBy("key", "high", "salt")
    later = found.withColumn("least", F.min("doc_id").over(group)).where("salt <> 0 or least < doc_id")
    marked = known.join(_by_document(later), "doc_id", "left")
    nameless = docs.select("doc_id", "text").where(F.col("doc_id").isNull()).withColumns({
        "is_copy": F.lit(False), "keys": F.lit(None).cast("array<long>")
    })
    out = T.StructType([docs.schema["doc_id"], docs.schema["text"]]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return marked.unionByName(nameless).mapInArrow(_remove, out)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
