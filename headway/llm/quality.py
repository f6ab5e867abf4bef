"""Quality of documents: ridge regression on random Fourier features of text statistics.

The features' inner products approximate a Gaussian kernel. Each partition sums its share of
the normal equations, so that all labelled documents count while only the sums travel. An
isotonic fit then turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.arrays import SPACED_LOWER, buffer, slices, windows, words
from headway.llm.components import checkpointed
from headway.llm.languages import is_held_out

FEATURES = 256
WIDTH = 2.5
RIDGE = 1e-3
#: Score bins of the isotonic fit.
BINS = 400
GOOD = 0.7

_CLASSES = {
    "letter": [*range(65, 91), *range(97, 123)],
    "capital": range(65, 91),
    "digit": range(48, 58),
    "space": [32, *range(9, 14)],
    "newline": [10],
    "stop": [33, 44, 46, 63],
    "symbol": [x for x in range(33, 127) if not chr(x).isalnum() and chr(x) not in "!,.?"],
    "control": [*range(9), *range(14, 32), 127],
}


def statistics(text: pa.Array) -> np.ndarray:
    """One row of numbers per text, each between 0 and about 1; an empty text has zeros only."""
    data, offsets = buffer(text)
    size = np.diff(offsets)
    columns = []
    for members in _CLASSES.values():
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        total = np.concatenate([[0], np.cumsum(table[data])])
        columns.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1))
    w = words(text, SPACED_LOWER)
    count, owner = w.counts, w.owner()
    columns += [np.log1p(count) / 10, np.tanh(size / np.maximum(count, 1) / 10)]
    repeated = (w.hash[1:] == w.hash[:-1]) & (owner[1:] == owner[:-1])
    columns.append(np.bincount(owner[1:][repeated], minlength=len(size)) / np.maximum(count, 1))
    for width in (1, 3):
        at, key = windows(w, width)
        order = np.lexsort((key, owner[at]))
        key, doc = key[order], owner[at][order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
        columns.append(np.bincount(doc[new], minlength=len(size)) / np.maximum(np.bincount(doc, minlength=len(size)), 1))
    return np.stack(columns, axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        numbers = pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "numbers": numbers})


def fourier(numbers: np.ndarray) -> np.ndarray:
    """Random Fourier features (with a constant) of rows of statistics."""
    rng = np.random.default_rng(10)
    waves = rng.normal(size=(numbers.shape[1], FEATURES)) * WIDTH
    phase = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.cos(numbers @ waves + phase) * np.sqrt(2 / FEATURES), np.ones((len(numbers), 1))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("numbers").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sum_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Z'Z and Z'y of the rows of each fold."""
    total = np.zeros((2, FEATURES + 1, FEATURES + 2))
    for batch in batches:
        z, y, fold = fourier(_matrix(batch)), batch.column("quality").to_numpy(), batch.column("fold").to_numpy()
        for k in (0, 1):
            total[k] += z[fold == k].T @ np.hstack([z, y[:, None]])[fold == k]
    yield pa.record_batch({"sums": pa.array([total.tobytes()])})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [np.frombuffer(x.as_py()) for batch in batches for x in batch.column("sums")]
    if rows:
        yield pa.record_batch({"sums": pa.array([np.sum(rows, axis=0).tobytes()])})


def solve(total: np.ndarray) -> np.ndarray:
    return np.linalg.solve(total[:, :-1] + RIDGE * max(1, total[-1, -2]) * np.eye(FEATURES + 1) / 10, total[:, -1])


def isotonic(wanted: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to `wanted` by weighted squares."""
    blocks: list[list[float]] = []
    for y, w in zip(wanted, weight):
        blocks.append([y, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, v, m), (b, u, n) = blocks[-2:]
            blocks[-2:] = [[(a * v + b * u) / (v + u), v + u, m + n]]
    return np.concatenate([np.full(int(n), y) for y, _, n in blocks])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    at: np.ndarray
    chance: np.ndarray

    def scores(self, numbers: np.ndarray) -> np.ndarray:
        return np.interp(fourier(numbers) @ self.weights, self.at, self.chance)


def _score(shared: Broadcast, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`column`: score by the model, or raw by the other fold's weights."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if column == "score":
                values = shared.value.scores(_matrix(batch))
            else:
                both = fourier(_matrix(batch)) @ shared.value.T
                values = both[np.arange(batch.num_rows), 1 - batch.column("fold").to_numpy()]
            kept = [c for c in batch.schema.names if c in ("doc_id", "quality")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(values)], [*kept, column])

    return score


def train(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to the labelled documents: two halves score each other for the isotonic fit. With
    no labelled documents every score is 0.5."""
    sc = described.sparkSession.sparkContext
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    rows = described.join(marks, "doc_id").select("numbers", "quality", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("fold"))
    sums = rows.mapInArrow(_sum_equations, "sums binary").repartition(16).mapInArrow(_add_up, "sums binary").collect()
    total = sum((np.frombuffer(r["sums"]) for r in sums), np.zeros(2 * (FEATURES + 1) * (FEATURES + 2))).reshape(2, FEATURES + 1, -1)
    if not total[:, -1, -2].any():
        return QualityModel(np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    halves = sc.broadcast(np.stack([solve(t) for t in total]))
    crossed = rows.mapInArrow(_score(halves, "raw"), "quality double, raw double")
    bins = crossed.groupBy(F.round(F.least(F.greatest("raw", F.lit(-0.5)), F.lit(1.5)) * BINS).alias("bin")).agg(F.avg("quality").alias("y"), F.count("*").alias("n"))
    found = np.array(sorted((r["bin"], r["y"], r["n"]) for r in bins.collect()))
    return QualityModel(solve(total.sum(axis=0)), found[:, 0] / BINS, isotonic(found[:, 1], found[:, 2]))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1) of each document, learned from the quality of those in `labels`.

    Null and empty texts get the score of an empty text.
    """
    described = checkpointed(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, numbers array<double>"))
    model = docs.sparkSession.sparkContext.broadcast(train(described, labels))
    return described.mapInArrow(_score(model, "score"), "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is good; a quarter of the labels is held out from learning."""
    held_out = is_held_out(4, 2)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
