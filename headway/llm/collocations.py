"""Phrases whose words belong together, from a weighted graph of word sequences.

Each run of `LONGEST` words is an edge from the node of its first words to that of its last
ones. Only edges are counted. How often a shorter phrase occurs follows from the flow through
its node: all edges that leave it, and the ends of pieces, where no edge leaves. A node with
one way on is merged with its edge: such a phrase is part of a longer one and never stands alone.

Words are carried as 64-bit hashes; only phrases that may be returned are looked up in the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headway.llm.arrays import Words, buffer, mix, rule_of, slices, words
from headway.llm.components import checkpointed

LONGEST = 3
LEAST_COUNT = 10
#: A phrase goes if a longer one takes this percentage of its occurrences.
ABSORBED_PERCENT = 50
PHRASES = 2000
#: Words that a task counts before it passes the counts on.
HELD_WORDS = 2_000_000
#: Bytes of text that are cut into words at once.
SLICE_BYTES = 1 << 20
#: Phrases looked up in one pass over the texts (24 bytes each).
LOOKED_UP = 2_000_000

_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
#: Runs of anything but spaces, tabs and the ends of pieces, with A-Z lowered.
_IN_PIECES = rule_of({*b" \t", *_SEPARATORS}, fold_case=True)
_ENDS = np.isin(np.arange(256), list(_SEPARATORS))
_EDGES = "w1 long, w2 long, w3 long, lang string, n long"


def _languages(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """The languages of a batch, and each row's index among them; null counts as und."""
    coded = pc.fill_null(batch.column("lang"), "und").dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)


def _seed(lang: str) -> int:
    """A language's own value, so that equal words of two languages have different hashes."""
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())


def grams(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, list[str]]:
    """The words, then for each the hashes of it and of the next two of its piece (0 beyond the
    piece's end), and its language's index."""
    names, of_row = _languages(batch)
    w = words(batch.column("text"), _IN_PIECES)
    data, _ = buffer(batch.column("text"))
    lang = of_row[w.owner()] if len(of_row) else np.zeros(0, np.int64)
    piece = np.cumsum(_ENDS[data])[w.start] if len(w.start) else np.zeros(0, np.int64)
    owner = w.owner()
    seeds = np.array([_seed(name) for name in names], np.uint64)
    hashes = mix(w.hash ^ seeds[lang]) | np.uint64(1) if len(w.hash) else w.hash
    out = np.zeros((LONGEST, len(hashes)), np.uint64)
    out[0] = hashes
    for k in range(1, LONGEST):
        joined = (piece[k:] == piece[:-k]) & (owner[k:] == owner[:-k])
        out[k, : len(hashes) - k][joined] = hashes[k:][joined]
    return w, out, lang, names


def _combined(gram: np.ndarray) -> np.ndarray:
    """One hash per gram."""
    total = gram[0].copy()
    for part in gram[1:]:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + part)
    return total


def _count(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different grams and their counts, almost in order, so that shuffled rows compress well.

    The order looks at the first bits of each word only; grams that agree in these may come
    apart into several rows.
    """
    order = np.argsort((gram[0] >> np.uint64(40) << np.uint64(40)) | (gram[1] >> np.uint64(44) << np.uint64(20)) | (gram[2] >> np.uint64(44)))
    gram = gram[:, order]
    first = np.flatnonzero(np.concatenate([[True], (gram[:, 1:] != gram[:, :-1]).any(axis=0)]))
    return gram[:, first], np.diff(first, append=gram.shape[1])


def _count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of edges and piece ends (no lang), and of single words and all words (with it)."""
    known: dict[str, int] = {}
    held: list[np.ndarray] = []
    langs: list[np.ndarray] = []

    def made() -> Iterator[pa.RecordBatch]:
        gram, lang = np.concatenate(held, axis=1), np.concatenate(langs)
        held.clear()
        langs.clear()
        names = np.array([*known, None], object)
        for code, n in zip(*np.unique(lang, return_counts=True)):
            yield _rows(np.zeros((LONGEST, 1), np.uint64), np.array([n]), names[[code]])
        word, at, n = np.unique(gram[0], return_index=True, return_counts=True)
        yield _rows(np.stack([word, *np.zeros((LONGEST - 1, len(word)), np.uint64)]), n, names[lang[at]])
        edges = gram[:, gram[1] > 0]
        if edges.shape[1]:
            del gram
            edges, n = _count(edges)
            yield _rows(edges, n, names[np.full(len(n), len(known))])

    for batch in slices(batches, "text", SLICE_BYTES):
        _, gram, lang, names = grams(batch)
        codes = np.array([known.setdefault(name, len(known)) for name in names], np.int32)
        if gram.shape[1]:
            held.append(gram)
            langs.append(codes[lang])
        if sum(map(len, langs)) >= HELD_WORDS:
            yield from made()
    if held:
        yield from made()


def _rows(gram: np.ndarray, n: np.ndarray, lang: np.ndarray) -> pa.RecordBatch:
    columns = {f"w{k + 1}": pa.array(part.view(np.int64)) for k, part in enumerate(gram)}
    return pa.record_batch({**columns, "lang": pa.array(lang, pa.string()), "n": pa.array(n.astype(np.int64))})


def phrase_graph(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Edges (w1, w2, w3), nodes (w1, w2, 0) and words (w1, 0, 0) that occur `least` times or more,
    with their number n; only words have a lang. A row of zeros holds the words of each language.

    The edges of a node meet in one task, each about once per `HELD_WORDS` words it was counted in.
    """
    counted = docs.select("text", "lang").mapInArrow(_count_edges, _EDGES).repartition("w1", "w2")
    # The flow through a node: all edges that leave it, and the pieces that end there.
    ends = F.array(F.lit(0).cast("long"))
    parts = F.explode(F.when(F.col("w3") != 0, F.concat(F.array("w3"), ends)).otherwise(ends)).alias("w3")
    summed = counted.select("w1", "w2", "lang", "n", parts).groupBy("w1", "w2", "w3", "lang").agg(F.sum("n").alias("n"))
    return summed.where((F.col("n") >= least) | (F.col("w1") == 0))


def _score(a: Column, left: Column, right: Column) -> Column:
    exact = [x.cast("decimal(18,0)").cast("decimal(38,0)") for x in (a, left, right)]
    return F.call_function("div", exact[0] * exact[0] * F.lit(1_000_000), exact[1] * exact[2])


def scored_phrases(graph: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """lang, words (w3 = 0 for two), a, l, r and score of every phrase that no longer one absorbs."""
    single = graph.where("w1 <> 0 and w2 = 0")
    first = single.select("w1", "lang", F.col("n").alias("n1"))
    pairs = graph.where("w2 <> 0 and w3 = 0").select("w1", "w2", F.col("n").alias("a"))
    edges = graph.where("w3 <> 0").select("w1", "w2", "w3", F.col("n").alias("a"))

    # Two words stand alone unless one edge, into their node or out of it, takes most of its flow.
    beside = edges.select("w1", "w2", "a").unionByName(edges.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    heaviest = beside.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    two = pairs.join(heaviest, ["w1", "w2"], "left").where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * percent)
    two = two.join(first, "w1").join(single.select(F.col("w1").alias("w2"), F.col("n").alias("r")), "w2")
    two = two.select("lang", "w1", "w2", F.lit(0).cast("long").alias("w3"), "a", F.col("n1").alias("l"), "r")
    two = two.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))

    three = edges.join(pairs.select("w1", "w2", F.col("a").alias("n12")), ["w1", "w2"])
    three = three.join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("n23")), ["w2", "w3"])
    three = three.join(first, "w1").join(single.select(F.col("w1").alias("w3"), F.col("n").alias("n3")), "w3")
    cuts = [
        F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("after"), F.col(left).alias("l"), F.col(right).alias("r"))
        for k, left, right in ((1, "n1", "n23"), (2, "n12", "n3"))
    ]
    three = three.withColumn("cut", F.least(*cuts)).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")
    return two.unionByName(three)


def _find(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words of the wanted phrases (three rows of hashes), as often as batches hold them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        keys = _combined(wanted)
        order = np.argsort(keys)
        keys, wanted = keys[order], wanted[:, order]
        seen = np.zeros(len(keys), bool)
        for batch in slices(batches, "text", SLICE_BYTES):
            w, gram, _, _ = grams(batch)
            for length in range(2, LONGEST + 1):
                part = gram.copy()
                part[length:] = 0
                key = _combined(part)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                found = np.flatnonzero((keys[at] == key) & (part[length - 1] > 0) & ~seen[at])
                which, once = np.unique(at[found], return_index=True)
                seen[which] = True
                phrases = [b" ".join(bytes(w.data[a:b]) for a, b in zip(w.start[i : i + length], w.end[i : i + length])).lower().decode() for i in found[once]]
                columns = {f"w{k + 1}": pa.array(p.view(np.int64)) for k, p in enumerate(wanted[:, which])}
                yield pa.record_batch({**columns, "phrase": pa.array(phrases, pa.string())})

    return find


def phrase_texts(docs: DataFrame, phrases: DataFrame, at_once: int = LOOKED_UP) -> DataFrame:
    """The text of each phrase (w1, w2, w3), found by a pass over the documents for every `at_once` phrases."""
    blocks = max(1, -(-phrases.count() // at_once))
    out = None
    for block in range(blocks):
        keys = phrases.select("w1", "w2", "w3").where(F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(blocks)) == block).toArrow()
        if not len(keys):
            continue
        wanted = np.stack([keys.column(f"w{k + 1}").to_numpy().view(np.uint64) for k in range(LONGEST)])
        found = docs.select("text", "lang").mapInArrow(_find(docs.sparkSession.sparkContext.broadcast(wanted)), "w1 long, w2 long, w3 long, phrase string")
        found = checkpointed(found.groupBy("w1", "w2", "w3").agg(F.min("phrase").alias("phrase")))
        out = found if out is None else out.unionByName(found)
    return out if out is not None else phrases.select("w1", "w2", "w3", F.lit(None).cast("string").alias("phrase"))


def collocations(docs: DataFrame, count: int = PHRASES, least: int = LEAST_COUNT, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The `count` phrases of each language whose words belong together most, with their rank.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts at the
    weakest cut), n (words of the language) and score (a * a / (l * r) in millionths).
    Null texts are empty; a null language is und. Repeated rows count each time.
    """
    graph = checkpointed(phrase_graph(docs, least))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Ties of the last rank stay until their texts are known.
    chosen = checkpointed(scored_phrases(graph, percent).withColumn("rank", F.rank().over(order)).where(F.col("rank") <= count).drop("rank"))
    words_of = graph.where("w1 = 0").select("lang", "n")
    named = chosen.join(phrase_texts(docs, chosen), ["w1", "w2", "w3"]).join(F.broadcast(words_of), "lang")
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= count)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet").select("text", "lang"))
