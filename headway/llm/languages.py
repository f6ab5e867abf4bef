"""Language of documents by a string kernel on character n-grams.

Two texts are as similar as the sets of n-grams (2 to 4 bytes of lower-cased UTF-8) that are
present in them: the blended spectrum kernel on presence bits. A bounded sample of labelled
texts serves as landmarks and training rows: the kernel is approximated from the landmarks
(Nyström), and one ridge regression per language tells it from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrays import ALPHANUMERIC_LOWER, buffer, slices

UNKNOWN = "und"
#: Labelled texts per language to learn from, and how many of them are landmarks.
TRAINING_ROWS, LANDMARKS = 300, 60
#: Hashed n-grams, a power of two.
NGRAMS = 1 << 13
RIDGE = 1e-2
#: Bytes of text judged at once; each takes about 30 more while its n-grams are hashed.
SLICE_BYTES = 1 << 20
_ROWS = 512

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = re.compile(r"[^\W\d_]")


def presence(text: pa.Array) -> np.ndarray:
    """For each text the hashed n-grams that are present, scaled to length 1. N-grams hold no
    ASCII character but letters and the space before a word."""
    data, offsets = buffer(text)
    letters = _LOWER[data]
    letters[~ALPHANUMERIC_LOWER.inside[data] | (letters < 58)] = 32
    row = np.repeat(np.arange(len(text), dtype=np.int32) * np.int32(NGRAMS), np.diff(offsets))
    seen = np.zeros(len(text) * NGRAMS, np.float32)
    code = letters.copy()
    for n in (2, 3, 4):
        code = code[:-1] * np.uint32(0x01000193) ^ letters[n - 1 :]
        if not len(code):
            break
        use = row[n - 1 :] == row[: 1 - n]
        use &= letters[n - 2 : -1] != 32
        # Hashes take 13 bits, so a place fits where the row's own number does.
        place = (code[use] * np.uint32(0x9E3779B1) >> np.uint32(19)).view(np.int32)
        place += row[n - 1 :][use]
        seen[place] = 1
    seen = seen.reshape(len(text), NGRAMS)
    seen /= np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))
    return seen


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, text: pa.Array) -> np.ndarray:
        """One score per text and language, about 1 for the text's own and 0 for others."""
        kernel = presence(text) @ self.landmarks.T
        return np.clip(kernel @ self.weights[:-1] + self.weights[-1], 0, 1)


def train(rows: list[tuple[str, str]], landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit to (language, text) rows; the first rows of each language become landmarks."""
    languages = sorted({lang for lang, _ in rows})
    if not languages:
        return LanguageModel([], np.zeros((1, NGRAMS), np.float32), np.zeros((2, 0), np.float32))
    bits = presence(pa.array([text for _, text in rows]))
    lang = np.array([languages.index(x) for x, _ in rows])
    chosen = np.concatenate([np.flatnonzero(lang == k)[:landmarks] for k in range(len(languages))])
    marks = bits[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    use = values > 1e-6 * values[-1]
    nystroem = vectors[:, use] / np.sqrt(values[use])
    features = (bits @ marks.T) @ nystroem
    mean = features.mean(axis=0)
    centred, wanted = features - mean, np.eye(len(languages))[lang]
    share = wanted.mean(axis=0)
    balance = (1 / (len(languages) * share))[lang][:, None]
    normal = centred.T @ (balance * centred) + RIDGE * len(rows) * np.eye(len(mean)) * 0.01
    solved = np.linalg.solve(normal, centred.T @ (balance * (wanted - share)))
    return LanguageModel(languages, marks, np.vstack([nystroem @ solved, share - mean @ solved]).astype(np.float32))


def _predict(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        names = np.array([*model.languages, UNKNOWN])
        for part in slices(batches, "text", SLICE_BYTES):
            for at in range(0, part.num_rows, _ROWS):
                batch = part.slice(at, _ROWS)
                scores = model.scores(batch.column("text")) if model.languages else np.zeros((batch.num_rows, 1))
                lettered = [bool(model.languages and t and _LETTER.search(t)) for t in batch.column("text").to_pylist()]
                best = np.where(lettered, scores.argmax(axis=1), len(names) - 1)
                made = {"lang_pred": pa.array(names[best].tolist()), "lang_score": pa.array(np.where(lettered, scores.max(axis=1), 0.0).astype(float))}
                rest = [c for c in batch.schema.names if c not in made]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *made.values()], [*rest, *made])

    return predict


def identify(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Add lang_pred and lang_score (0 to 1) to docs, learned from text and lang of `labelled`.

    Of each language the `rows` different texts with the smallest hashes are used. A text that is null or
    has no letter is `und` with score 0, as is any text if nothing is labelled. Columns of
    those names are replaced.
    """
    order = Window.partitionBy("lang").orderBy("hash")
    sample = labelled.where("lang is not null and text rlike '[\\\\p{L}]'").select("lang", "text", F.xxhash64("text").alias("hash"))
    # Only hashes are ranked, so that the texts that aren't chosen stay where they are.
    chosen = sample.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)
    chosen = sample.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))
    learned = sorted((r["rank"], r["lang"], r["text"]) for r in chosen.collect())
    model = docs.sparkSession.sparkContext.broadcast(train([(lang, text) for _, lang, text in learned]))
    rest = docs.drop("lang_pred", "lang_score")
    fields = [T.StructField(f.name, f.dataType, True) for f in rest.schema]
    return rest.mapInArrow(_predict(model), T.StructType(fields).add("lang_pred", "string").add("lang_score", "double"))


def is_held_out(parts: int, part: int) -> Column:
    """A fixed share of documents that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = is_held_out(3, 1)
    found = identify(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
