"""Byte-pair encoding by an automaton over tokens, and decoding.

The automaton reads tokens: its state is the last token, and an arc leads on to each token
that may follow it in an encoding. Merges build it one after another. The merge of a and b
gives the new token the arcs into a's state and those out of b's, and takes the arc a-b away.
So whether an arc exists follows from the arcs of the parts at the time of the later merge;
arcs are worked out that way when they are first asked for, and kept in the table.

Of all ways to cut a word into tokens, one alone is a path of the automaton.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrays import slices

#: Words whose encoding a task keeps at hand (about 60 MB), and arcs (about 20 MB).
CACHE_WORDS, CACHE_ARCS = 300_000, 120_000
#: Bytes of text or ids that a task turns into the other at once.
SLICE_BYTES = 1 << 20


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class TokenAutomaton:
    """Made from the settings of a tokenizer: vocabulary, merges, split pattern, special tokens."""

    def __init__(self, settings: dict) -> None:
        model = settings["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            made = self.ids[a + b]
            self.rank[self.ids[a], self.ids[b]] = rank
            self.parts[made], self.born[made] = (self.ids[a], self.ids[b]), rank
        self.alphabet = byte_alphabet()
        split = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.arcs: dict[tuple[int, int], bool] = {}
        whole = {text: token for text, token in self.ids.items() if self._is_whole(token)}
        #: Tokens inside a word by their text; -1 for a text that only begins one.
        self.spelled = {text[:size]: -1 for text in whole for size in range(1, len(text))} | whole
        #: Tokens that close a word.
        self.closing = {text.removesuffix(self.end): token for text, token in whole.items() if text.endswith(self.end)}
        self.longest = max(map(len, self.closing))
        self.arcs.clear()
        self.words: dict[str, list[int]] = {}

    def may_follow(self, a: int, b: int) -> bool:
        """Whether there is an arc from a's state over b."""
        known = self.arcs.get((a, b))
        if known is None:
            if len(self.arcs) >= CACHE_ARCS:
                self.arcs.clear()
            known = self.arcs[a, b] = self._build_arc(a, b)
        return known

    def _build_arc(self, a: int, b: int) -> bool:
        never = len(self.rank)
        a_merged = b_merged = never
        while True:
            rank = self.rank.get((a, b), never)
            if rank < a_merged and rank <= b_merged and rank < never:
                return False
            a_born, b_born = self.born.get(a, -1), self.born.get(b, -1)
            if a_born < 0 and b_born < 0:
                return True
            if b_born > a_born:
                b, b_merged = self.parts[b][0], b_born
            else:
                a, a_merged = self.parts[a][1], a_born

    def encode_word(self, word: str) -> list[int]:
        """The path of the automaton that spells a pre-split word.

        The longest token is nearly always right; where no arc leads to it, the word is searched.
        """
        text = word if word.isascii() and word.isprintable() else "".join([self.alphabet[b] for b in word.encode()])
        size, at, last, path = len(text), 0, -1, []
        arcs, spelled, closing = self.arcs, self.spelled.get, self.closing.get
        while True:
            if size - at <= self.longest:
                token = closing(text[at:])
                if token is not None and (last < 0 or (arcs[last, token] if (last, token) in arcs else self.may_follow(last, token))):
                    path.append(token)
                    return path
            token = -1
            for to in range(at + 1, size):
                known = spelled(text[at:to])
                if known is None:
                    break
                if known >= 0:
                    token, end = known, to
            if token < 0 or not (last < 0 or (arcs[last, token] if (last, token) in arcs else self.may_follow(last, token))):
                return self._search(text)
            path.append(token)
            at, last = end, token

    def _search(self, text: str) -> list[int]:
        """The path, long tokens first. Each place of the word lies on one path at most, so a
        place that leads nowhere is never tried again."""
        size = len(text)
        path, ends, open_ways, seen = [-1], [0], [self._ways(text, 0)], {0}
        while ends[-1] < size:
            if not open_ways[-1]:
                path.pop(), ends.pop(), open_ways.pop()
                continue
            token, to = open_ways[-1].pop()
            if to in seen or not (path[-1] < 0 or self.may_follow(path[-1], token)):
                continue
            seen.add(to)
            path.append(token), ends.append(to), open_ways.append(self._ways(text, to) if to < size else [])
        return path[1:]

    def _ways(self, text: str, at: int) -> list[tuple[int, int]]:
        """Tokens that stand at a place of the word and where they end, the longest last."""
        size, spelled, ways = len(text), self.spelled, []
        for to in range(at + 1, size):
            token = spelled.get(text[at:to])
            if token is None:
                break
            if token >= 0:
                ways.append((token, to))
        if size - at <= self.longest:
            token = self.closing.get(text[at:], -1)
            if token >= 0:
                ways.append((token, size))
        return ways

    def _is_whole(self, token: int) -> bool:
        """Whether the token's own parts may stand together until it is made."""
        key = (token, -1)
        if key not in self.arcs:
            a, b = self.parts.get(token, (-1, -1))
            self.arcs[key] = a < 0 or (self._is_whole(a) and self._is_whole(b) and self._meets(a, b, self.born[token]))
        return self.arcs[key]

    def _meets(self, a: int, b: int, rank: int) -> bool:
        kept = self.rank.pop((a, b))
        try:
            return self._build_arc(a, b)
        finally:
            self.rank[a, b] = kept

    def encode_run(self, run: str) -> list[int]:
        """Token ids of a text without ASCII white space."""
        out: list[int] = []
        for part in self.specials.split(run) if self.specials and self.specials.search(run) else [run]:
            if part in self.special:
                out.append(self.special[part])
                continue
            plain = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in [plain] if plain.isascii() and plain.isalpha() else self.pattern.findall(plain):
                ids = self.words.get(word)
                if ids is None:
                    if len(self.words) >= CACHE_WORDS // 4:
                        self.words.clear()
                    ids = self.words[word] = self.encode_word(word)
                out += ids
        return out


class _Runs(dict):
    """Encoded runs by their UTF-8 text, worked out when first met. When half of the room is
    used, the runs so far become the older half; those met again move back."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        super().__init__()
        self.automaton = automaton
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, run: bytes) -> bytes:
        ids = self.older.get(run)
        if ids is None:
            found = self.automaton.encode_run(run.decode())
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(run) < 64:
            if len(self) >= CACHE_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[run] = ids
        return ids


_held: WeakKeyDictionary[Broadcast, _Runs] = WeakKeyDictionary()


def _runs(shared: Broadcast) -> _Runs:
    """One table for all tasks of a worker process. It goes with the broadcast settings, so that
    a worker that turns to other jobs doesn't keep its 100 MB."""
    if shared not in _held:
        _held[shared] = _Runs(TokenAutomaton(json.loads(shared.value)))
    return _held[shared]


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    rest = [c for c in batch.schema.names if c != name]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), values], [*rest, name])


def _map(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], name: str, kind: str) -> DataFrame:
    rest = df.drop(name)
    return rest.mapInArrow(task, T.StructType([T.StructField(f.name, f.dataType, True) for f in rest.schema]).add(name, kind))


def read_settings(path: str) -> dict:
    """A tokenizer's JSON file; its size is bounded by the vocabulary."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Add token_ids: the ids of the whole text as little-endian 32-bit integers, the form in
    which training reads them. A null text is empty. A column of that name is replaced."""
    # As text, a tenth of what the parsed settings take in every worker process.
    shared = docs.sparkSession.sparkContext.broadcast(json.dumps(read_settings(path)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _runs(shared).__getitem__
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield _with_column(batch, "token_ids", pa.array([b"".join(map(find, (t or b"").split())) for t in texts], pa.binary()))

    return _map(docs, task, "token_ids", "binary")


def labels(settings: dict) -> dict[int, str]:
    """The text of each token id."""
    return {i: t for t, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}


def decode(tokens: DataFrame, path: str) -> DataFrame:
    """Add decoded: the labels of token_ids joined by spaces, as the tokenizer has no decoder of
    its own. Null ids give an empty text. A column of that name is replaced."""
    known = labels(read_settings(path))
    shared = tokens.sparkSession.sparkContext.broadcast([known.get(i, "") for i in range(max(known, default=-1) + 1)])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = pa.array(shared.value, pa.string())
        for batch in slices(batches, "token_ids", SLICE_BYTES):
            column = pc.fill_null(batch.column("token_ids"), b"").cast(pa.large_binary())
            limits = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
            ids = np.frombuffer(column.buffers()[2] or b"", np.uint8)[limits[0] : limits[-1]].copy().view("<u4")
            # The texts' labels lie one after another, as their ids do.
            found = pa.ListArray.from_arrays(pa.array((limits - limits[0]) // 4, pa.int32()), label.take(pa.array(ids)))
            yield _with_column(batch, "decoded", pc.binary_join(found, " "))

    return _map(tokens, task, "decoded", "string")


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Token counts and digests of all documents encoded, and decoded again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    path = vocabulary_path(folder)
    return decode(encode(docs, path).drop("text"), path).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
