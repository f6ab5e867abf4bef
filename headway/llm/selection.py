"""Rules that select documents: fixed limits, and likeness to trusted texts.

Words and pairs of neighbouring words are hashed into buckets. Two multinomials over the buckets,
one of the trusted texts and one of the whole corpus, give each bucket a log-likelihood ratio. A
document's score is its mean ratio: below 0, it reads less like trusted texts than the corpus
does. The limit is the score that all but a small share of the trusted texts reach.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.components import checkpointed
from headway.operators.sizing import broadcast_if_small

#: Buckets of hashed words and pairs; every task gets their ratios (a few MB).
BUCKETS = 1 << 18
#: A score counts this many more n-grams of no weight, so that short texts aren't judged by a few words.
PRIOR = 20
#: Share of the trusted texts that may lie below the limit.
LOST = 0.001
#: Steps per unit in which scores are compared with the limit.
STEPS = 1000
WINDOW = 5
LEAST_WORDS, REPEATED_PERCENT = 10, 20

#: Words, code points in words, symbols, lines equal to an earlier one, and words in windows
#: found twice or more.
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Steps per unit of a ratio.
UNIT = 1_000_000

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[^#*$%&|<>]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value worked out once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACES, -1), "")


def _rest(items: Column, skipped: int) -> Column:
    return F.slice(items, skipped + 1, F.greatest(F.size(items) - skipped, F.lit(0)))


def _both(first: Column, second: Column) -> Column:
    return F.xxhash64(first, second)


def _pairs(hashes: Column, apart: int = 1) -> Column:
    """Hash of each item with the one `apart` places on."""
    return F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - apart, F.lit(0))), _rest(hashes, apart), _both)


def _grams(text: Column) -> Column:
    """Hashes of a text's words and pairs of words."""
    return _let(F.transform(_words(text), lambda word: F.xxhash64(F.lower(word))), lambda h: F.concat(h, _pairs(h)))


def _bucket(gram: str) -> Column:
    return F.pmod(gram, F.lit(BUCKETS)).cast("int").alias("bucket")


def _repeated_words(words: Column) -> Column:
    """Words in windows of `WINDOW` words that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        """Each repeated window adds the words up to the next one, `WINDOW` at most."""
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def same(rows: Column, row: Column, at: Column) -> Column:
            return F.coalesce(F.get(rows, at)["h"] == row["h"], F.lit(False))

        twice = _let(placed, lambda rows: F.filter(rows, lambda row, k: same(rows, row, k - 1) | same(rows, row, k + 1)))
        starts = F.array_sort(F.transform(twice, lambda row: row["i"]))
        steps = _let(starts, lambda s: F.zip_with(s, _rest(s, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def counted(h: Column, fours: Column) -> Column:
        """Only a text that repeats four words can repeat `WINDOW`."""
        whole = F.greatest(F.size(h) - WINDOW + 1, F.lit(0))
        windows = F.zip_with(F.slice(fours, 1, whole), _rest(h, WINDOW - 1), _both)
        return F.when(F.size(F.array_distinct(fours)) < F.size(fours), covered(windows)).otherwise(0)

    def fours(h: Column) -> Column:
        return _let(_pairs(h), lambda two: _pairs(two, 2))

    return _let(F.transform(words, lambda word: F.xxhash64(word)), lambda h: _let(fours(h), lambda f: counted(h, f)))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def base_measures(text: Column) -> list[Column]:
    """What the fixed rules look at, under the names of `BASE`."""
    found = [
        F.size(_words(text)),
        F.length(F.array_join(_words(text), "")),
        F.length(F.regexp_replace(text, _SYMBOLS, "")),
        _repeated_lines(text),
        _repeated_words(_words(text)),
    ]
    return [value.cast("long").alias(name) for name, value in zip(BASE, found, strict=True)]


def likelihood_ratios(docs: DataFrame) -> DataFrame:
    """bucket and ratio: the log of its share in texts marked `trusted` over its share in all
    texts, each count raised by 1; 0 without trusted texts. Ratios are whole millionths, so that sums
    don't depend on order."""
    # As a column of their own the grams are exploded by compiled code. A plain explode would drop
    # empty arrays by a filter that works the grams out a second time.
    grams = docs.select("trusted", _grams(F.col("text")).alias("grams")).select("trusted", F.explode_outer("grams").alias("gram"))
    counted = grams.where("gram is not null").select("trusted", _bucket("gram")).groupBy("bucket")
    counted = checkpointed(counted.agg(F.count("*").alias("all"), F.count_if("trusted").alias("trusted")))
    totals = counted.agg(F.coalesce(F.sum("all"), F.lit(0)), F.coalesce(F.sum("trusted"), F.lit(0))).first()
    shift = math.log(totals[0] + BUCKETS) - math.log(totals[1] + BUCKETS)
    ratio = F.log(F.col("trusted") + 1) - F.log(F.col("all") + 1) + shift if totals[1] else F.lit(0)
    return counted.select("bucket", F.rint(ratio * UNIT).cast("long").alias("ratio"))


def measure(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """doc_id, the base measures and the score of each document."""
    known = ["doc_id", "text_key", *BASE]
    # Each row has one more gram, null, which counts rows and keeps empty texts.
    grams = F.concat(_grams(F.col("text")), F.array(F.lit(None).cast("long"))).alias("grams")
    measured = docs.select("doc_id", F.xxhash64("text").alias("text_key"), *base_measures(F.col("text")), grams)
    buckets = measured.select(*known, F.explode_outer("grams").alias("gram")).select(*known, _bucket("gram"))
    summed = buckets.join(F.broadcast(ratios), "bucket", "left").groupBy(*known)
    summed = summed.agg(F.coalesce(F.sum("ratio"), F.lit(0)).alias("sum"), F.count("*").alias("grams"), F.count_if(F.col("bucket").isNull()).alias("rows"))
    score = F.col("sum") / (F.col("grams") + (PRIOR - 1) * F.col("rows")) / UNIT
    return summed.select("doc_id", *BASE, score.alias("score"), F.explode(F.sequence(F.lit(1), "rows"))).drop("col")


def _limit(trusted: DataFrame, lost: float) -> int:
    """The lowest step that leaves at most `lost` of the measured trusted texts below it."""
    steps = trusted.groupBy(F.floor(F.col("score") * STEPS).alias("step")).count().collect()
    below, total = 0, sum(r["count"] for r in steps)
    for step, count in sorted((r["step"], r["count"]) for r in steps):
        below += count
        if below > lost * total:
            return step
    return -(1 << 62)


def select_documents(docs: DataFrame, trusted: DataFrame, lost: float = LOST) -> DataFrame:
    """Measure each document and judge it: doc_id, the base measures, score, base_failed and kept.

    `trusted` holds the doc_ids of texts of the wanted kind, all of which are learned from; without
    any, the fixed rules decide alone. Only where they are too many to broadcast are the texts
    shuffled, once, to find them. Null texts are empty, and texts of fewer than `LEAST_WORDS` words
    fail. Repeated rows are judged one by one; copies get equal scores.
    """
    marks = trusted.select("doc_id").where("doc_id is not null").distinct()
    marks = broadcast_if_small(marks.withColumn("trusted", F.lit(True)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.join(marks, "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    measured = checkpointed(measure(texts, likelihood_ratios(marked)))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * REPEATED_PERCENT)
    passed = F.floor(F.col("score") * STEPS) >= _limit(measured.join(marks, "doc_id"), lost)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & passed)


def selected_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents to keep, judged against those labelled good and not toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1 and toxic = 0")
    return select_documents(docs, trusted).select("doc_id", *BASE, "base_failed", "kept", "score")
