"""Personal data in documents: fixed forms, and terms that give protected data away.

E-mail addresses, IP addresses, card and phone numbers are found by their form and protected.
Other terms, such as the name of their owner, are judged by how much information they
disclose: over the different texts of the corpus, the pointwise mutual information of a term
with protected data next to it, or with a single value of it, as a share of the information
content of that data itself. It is 1 if the term never stands anywhere else. Terms at or above
the threshold are spans as well.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.columns import set_aside
from headway.llm.components import checkpointed
from headway.operators.sizing import broadcast_if_small

#: Share of the information content of protected data that a term may disclose.
THRESHOLD = 0.9
#: Different texts in which a term stands next to protected data before it is judged.
SUPPORT = 5
#: Characters before and after protected data in which terms count as next to it.
REACH = 40
#: Most terms that are sent to all tasks (about 2 MB), and most that are written into the plan;
#: more are joined.
BROADCAST_TERMS, LISTED_TERMS = 50_000, 500

#: Possessive quantifiers and the conditions on what stands before keep matching linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: IP addresses and cards are only looked for in texts with a match of this.
_NUMBERS = r"[0-9](?:\.[0-9]+\.[0-9]+\.[0-9]|(?:[ -]?[0-9]){12})"
_TERM = r"[\p{L}][\p{L}\p{M}\p{N}'_-]{2,}+"
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is what it looks like."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _located(kind: str, text: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """The valid matches with their limits in characters: the lengths of the pieces between
    matches and of the matches add up to the limits. The last piece has no match after it."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["end"] + F.length(pair["piece"])
        end = begin + F.length(pair["match"])
        found = F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["match"].alias("value")))
        grown = F.when(pair["match"].isNotNull() & valid(pair["match"]), F.concat(state["found"], found)).otherwise(state["found"])
        return F.struct(end.alias("end"), grown.alias("found"))

    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _protected(text: Column) -> Column:
    """Protected data of a text, by kind, then start."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def found(kind: str) -> Column:
        return _located(kind, text, PATTERNS[kind], partial(_valid, kind))

    return F.concat(
        F.when(F.contains(text, F.lit("@")), found("email")).otherwise(none),
        F.when(text.rlike(_NUMBERS), F.concat(found("ip"), found("card"))).otherwise(none),
        F.when(F.contains(text, F.lit("+")), found("phone")).otherwise(none),
    )


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def _key(value: Column | str, term: Column | str = "") -> Column:
    """A protected value and a term as one string: unlike structs, Spark tells strings apart by
    their hashes, so that a text with thousands of addresses takes no longer than it is."""
    return F.concat(*(F.lit(x) if isinstance(x, str) else x for x in (value, "\0", term)))


def _neighbours(text: Column, protected: Column) -> Column:
    """The terms next to each protected value, as keys of both."""

    def of(p: Column) -> Column:
        before = F.substring(text, F.greatest(p["start"] - REACH, F.lit(0)) + 1, F.least(p["start"], F.lit(REACH)))
        terms = _terms(F.concat_ws(" ", before, F.substring(text, p["end"] + 1, F.lit(REACH))))
        return F.transform(F.array_distinct(terms), lambda term: _key(p["value"], term))

    return F.flatten(F.transform(protected, of))


def _counted_once(found: DataFrame) -> DataFrame:
    """Add share: 1 over the number of copies of a text, so that sums count different texts.

    Only texts with copies are looked up, and only their hashes travel.
    """
    key = F.xxhash64("text").alias("text_key")
    copies = found.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1")
    joined = found.withColumn("text_key", key).join(broadcast_if_small(copies), "text_key", "left")
    return joined.withColumn("share", 1 / F.coalesce("copies", F.lit(1)))


def disclosing_terms(found: DataFrame, threshold: float = THRESHOLD, support: int = SUPPORT) -> DataFrame:
    """Terms that disclose protected data, from documents with their protected spans.

    A term is judged against protected data in general and against each single value next to
    it. Only terms next to protected data can qualify; for these, all texts are counted.
    """
    texts = _counted_once(found)
    number = F.round(F.sum("share")).cast("long")
    # One pass gives the numbers of different texts by value and term: an empty value stands for
    # any protected data, "-" for none, and a key without a term counts the texts with the value.
    near = _neighbours(F.col("text"), F.col("protected"))
    rows = F.concat(
        F.array(F.when(F.size("protected") > 0, _key("")).otherwise(_key("-"))),
        F.transform("protected", lambda p: _key(p["value"])),
        near,
        F.transform(near, lambda key: F.concat(F.lit("\0"), F.substring_index(key, "\0", -1))),
    )
    counted = texts.select("share", F.explode(F.array_distinct(rows)).alias("key")).groupBy("key").agg(number.alias("n"))
    parts = (F.substring_index("key", "\0", at).alias(name) for at, name in ((1, "value"), (-1, "term")))
    counted = checkpointed(counted.select(*parts, "n"))
    alone = counted.where("term = ''")
    n = float(sum(r["n"] for r in alone.where("value in ('', '-')").collect()) + 1)
    # The score reaches the threshold if the term is in no more texts than this.
    most = F.col("n") * F.pow(F.lit(n) / F.col("holders"), F.lit(1 - threshold))
    together = counted.where((F.col("term") != "") & (F.col("n") >= support)).join(alone.select("value", F.col("n").alias("holders")), "value")
    together = checkpointed(together.groupBy("term").agg(F.max(most).alias("most")))
    seen = texts.select("share", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).join(broadcast_if_small(together, BROADCAST_TERMS), "term")
    return seen.groupBy("term", "most").agg(number.alias("texts")).where("texts <= most").select("term")


def _disclosing(terms: Column) -> Column:
    """The spans of a text's words that are among the terms."""
    text = F.coalesce("text", F.lit(""))
    words = _located("term", text, _TERM, lambda word: F.array_contains(terms, F.lower(word)))
    spans = F.transform(words, lambda x: F.struct(x["kind"], x["start"], x["end"])).cast(_SPANS)
    return F.when(F.arrays_overlap(_terms(text), terms), spans).otherwise(F.array().cast(_SPANS))


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD, support: int = SUPPORT) -> DataFrame:
    """Add spans (kind, start, end in characters, end exclusive) to docs: email, ip, card and
    phone by their form, and terms that disclose them.

    A null or empty text has none. A column of that name is replaced.
    """
    rest = docs.drop("spans")
    found = rest.select("text").withColumn("protected", _protected(F.coalesce("text", F.lit(""))))
    terms = checkpointed(disclosing_terms(found, threshold, support))
    base = F.transform(_protected(F.coalesce("text", F.lit(""))), lambda x: F.struct(x["kind"], x["start"], x["end"]))
    listed = [r["term"] for r in terms.limit(LISTED_TERMS + 1).collect()]
    if not listed:
        return rest.withColumn("spans", base.cast(_SPANS))
    if len(listed) <= LISTED_TERMS:
        return rest.withColumn("spans", F.concat(base.cast(_SPANS), _disclosing(F.array(*map(F.lit, sorted(listed))))))
    key = F.xxhash64("text")
    marked = rest.select(key.alias("text_key"), F.explode_outer(F.array_distinct(_terms(F.col("text")))).alias("term")).join(terms, "term")
    marked = marked.groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    joined = rest.withColumn("text_key", key).join(marked, "text_key", "left")
    extra = F.when(F.col("terms").isNotNull(), _disclosing(F.col("terms"))).otherwise(F.array().cast(_SPANS))
    return joined.withColumn("spans", F.concat(base.cast(_SPANS), extra)).drop("text_key", "terms")


def mask(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind of the first. n_chars, if there is
    such a column, counts the new text.
    """
    renamed, own = set_aside(docs, ["spans"])
    found = find_personal_data(renamed)
    ordered = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring("text", state["end"] + 1, span["start"] - state["end"])
        out = F.when(span["start"] >= state["end"], F.concat(state["out"], between, F.lit("<"), span["kind"], F.lit(">"))).otherwise(state["out"])
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), out.alias("out"))

    masked = F.aggregate(ordered, start, step, lambda state: F.concat(state["out"], F.substring("text", state["end"] + 1, F.length("text"))))
    out = found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*own)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
