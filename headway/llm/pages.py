"""Main text of web pages by comparing each page with its neighbour on the site.

Pages of a site are made from templates, so that the lines a page shares with the page whose
URL is nearest are menus, notices and the like. The pages of a host are paired by URL path,
their lines of text aligned by longest common subsequence, and the shared lines deleted.
Copies and near copies of a page share its main text too, so they are passed over. Articles may
share a paragraph by themselves: inside them, only what nearly every page repeats goes. The markup
settles what a comparison can't: elements that are marked as adverts, forms or comments go
even if their lines are unique, and where no other page is left to compare with, the article
elements are the main text.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrays import SLICE_BYTES, slices
from headway.llm.neighbours import in_order

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?(?P<odd>[a-z][a-z0-9:-]*)[^>]*>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
#: Elements that break lines of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements without main text; one that is never closed is passed over alone.
_CLOSED = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("noscript", "object", "select", "svg", "template")}
#: Elements that never belong to the main text.
_CHROME = frozenset("aside button dialog footer form head menu nav".split())
#: Words of classes, ids and roles that never belong to the main text. A name counts if all its
#: words are such words, or words of place and shape beside at least one: `site-footer` counts,
#: `no-sidebar` and `share-price` don't.
_CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_PLACE_WORDS = frozenset(
    "area articles bar block body bottom box buttons center column container content footer form global header icons inner item items left "
    "links list main mobile outer page panel popular post posts primary right secondary section side site slot sticky thread top unit wrap wrapper".split()
)
_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|reply|respond|share|sharing|sidebar|signup|social|"
    r"sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])"
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)

#: A page that holds this share of another's words, in equal lines, is its copy or near copy.
COPY = 0.8
#: A page that holds less than this share is surely another text; of others the least alike is taken.
OTHER = 0.5
#: Different pages before and after a page that are looked at.
REACH = 8

#: A line inside an article is no part of it if this share of the different pages repeats it, and
#: at least so many do.
REPEATED, REPEATS = 0.9, 2
#: Pairs of lines that are aligned at once.
MOST_PAIRS = 4_000_000

#: What the markup says about a line.
OPEN, ARTICLE, CHROME = 0, 1, 2


def _is_chrome(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _CHROME or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return any(map(_is_chrome_name, names.split())) or bool(_HIDDEN.search(attributes))


def _is_chrome_name(name: str) -> bool:
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", name).lower()))
    return not words.isdisjoint(_CHROME_WORDS) and words <= _CHROME_WORDS | _PLACE_WORDS


@dataclass
class _Element:
    tag: str
    kind: int
    depth: int = 1


def text_lines(page: str) -> list[tuple[str, int]]:
    """The page's lines of text, one per block, each with what the markup says about it."""
    lines: list[tuple[str, int]] = []
    pieces: list[str] = []
    inside: list[_Element] = []

    def end_line() -> None:
        line = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if line:
            lines.append((line, inside[-1].kind if inside else OPEN))

    at = 0
    unclosed: set[str] = set()
    while found := _TOKEN.search(page, at):
        pieces.append(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or found["odd"] or "").lower()
        if tag in _CLOSED:
            if not found["close"] and not found[0].endswith("/>") and tag not in unclosed:
                if end := _CLOSED[tag].search(page, at):
                    at = end.end()
                else:
                    unclosed.add(tag)
            continue
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in _VOID and tag != "hr":
            continue
        closes = bool(found["close"]) or found[0].startswith("</")
        if closes:
            if tag in _BLOCKS:
                end_line()
            place = next((k for k in range(len(inside) - 1, -1, -1) if inside[k].tag == tag), None)
            if place is not None:
                inside[place].depth -= 1
                if not inside[place].depth:
                    if tag not in _BLOCKS:
                        end_line()
                    del inside[place:]
            continue
        if tag in _BLOCKS and inside and inside[-1].tag == "p":
            end_line()
            inside.pop()
        new = kind = inside[-1].kind if inside else OPEN
        if kind == CHROME and tag == "main" and inside[-1].tag not in _CHROME:
            new = ARTICLE
        elif kind != CHROME:
            if _is_chrome(tag, found["attributes"] or "", kind == ARTICLE):
                new = CHROME
            elif tag in ("article", "main"):
                new = ARTICLE
        if tag in _BLOCKS or new != kind:
            end_line()
        if new != kind:
            inside.append(_Element(tag, new))
        elif inside and inside[-1].tag == tag:
            inside[-1].depth += 1
    pieces.append(page[at:])
    end_line()
    return lines


def shared_lines(a: list[int], b: list[int]) -> np.ndarray:
    """Which lines of a belong to a longest common subsequence with b."""
    out = np.zeros(len(a), bool)
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    stop = 0
    while stop < min(len(a), len(b)) - start and a[-1 - stop] == b[-1 - stop]:
        stop += 1
    out[:start] = True
    out[len(a) - stop :] = True
    common = set(a[start : len(a) - stop]) & set(b[start : len(b) - stop])
    left = [k for k in range(start, len(a) - stop) if a[k] in common]
    right = np.array([x for x in b[start : len(b) - stop] if x in common], np.int64)
    out[[left[k] for k in _aligned(np.array([a[k] for k in left], np.int64), right)]] = True
    return out


def _longer(longest: np.ndarray, line: int, right: np.ndarray) -> np.ndarray:
    """Lengths of the longest common subsequences with each start of right, after one more line."""
    out = np.zeros_like(longest)
    out[1:] = np.maximum.accumulate(np.where(right == line, longest[:-1] + 1, longest[1:]))
    return out


def _aligned(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Places in left of a longest common subsequence with right.

    Memory grows with the lines, not with their pairs: where these are many, left is halved, and
    right is cut where both halves together have the most in common.
    """
    if not len(left) or not len(right):
        return []
    none = np.zeros(len(right) + 1, np.int32)
    if len(left) > 1 and len(left) * len(right) > MOST_PAIRS:
        half = len(left) // 2
        ahead = reduce(lambda row, x: _longer(row, x, right), left[:half], none)
        behind = reduce(lambda row, x: _longer(row, x, right[::-1]), left[half:][::-1], none)
        cut = int(np.argmax(ahead + behind[::-1]))
        return [*_aligned(left[:half], right[:cut]), *(half + k for k in _aligned(left[half:], right[cut:]))]
    longest = list(accumulate(left, lambda row, x: _longer(row, x, right), initial=none))
    found: list[int] = []
    row, column = len(left), len(right)
    while row and column:
        if longest[row][column] == longest[row - 1][column]:
            row -= 1
        elif longest[row][column] == longest[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            found.append(row)
    return found[::-1]


def main_text(lines: list[str], kinds: list[int], shared: np.ndarray | None) -> str:
    """The lines outside chrome that are not shared. With nothing to compare (None), the lines
    of articles if these hold most of the text, else all outside chrome."""
    if shared is None:
        size = [sum(len(x.split()) for x, kind in zip(lines, kinds) if kind == wanted) for wanted in (OPEN, ARTICLE)]
        shared = np.array([kind == OPEN and size[ARTICLE] >= size[OPEN] and ARTICLE in kinds for kind in kinds], bool)
    return "\n".join(x for x, kind, s in zip(lines, kinds, shared) if kind != CHROME and not s)


def url_key(url: str | None) -> tuple[str, str]:
    """Host and path of a URL, without scheme, query and fragment."""
    rest = re.sub(r"^[a-z][a-z0-9+.-]*:", "", (url or "").strip(), flags=re.I).lstrip("/")
    host, _, path = re.split(r"[?#]", rest, maxsplit=1)[0].partition("/")
    return host.lower(), unquote(path).rstrip("/")


@F.pandas_udf(T.StringType())
def _place_key(urls: pd.Series) -> pd.Series:
    return urls.map(lambda url: "\0".join(url_key(url)))


def _nearness(a: str, b: str) -> int:
    """Length of the common path of two pages of one host; -1 for different hosts and no host."""
    host = a.partition("\0")[0]
    if not host or host != b.partition("\0")[0]:
        return -1
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@dataclass
class _Page:
    page_id: int | None
    url: str | None
    key: str
    own: bool
    lines: list[str]
    kinds: list[int]

    @cached_property
    def numbers(self) -> list[int]:
        return [hash(x) for x in self.lines]

    @cached_property
    def words(self) -> dict[int, int]:
        """Number of words of each different line outside chrome."""
        return {n: len(x.split()) for n, x, kind in zip(self.numbers, self.lines, self.kinds) if kind != CHROME}

    def held_by(self, other: _Page) -> float:
        """The share of this page's words in lines that the other page has too."""
        return sum(self.words[n] for n in self.words.keys() & other.words.keys()) / max(1, sum(self.words.values()))

    def text(self, others: list[_Page]) -> str:
        """Main text by comparison with the nearest of the others that is another text."""
        best, least = None, COPY
        for other in sorted(others, key=lambda x: -_nearness(self.key, x.key)):
            if other.words and (held := self.held_by(other)) < least:
                best, least = other, held
            if least < OTHER:
                break
        if best is None:
            return main_text(self.lines, self.kinds, None)
        shared = shared_lines(self.numbers, best.numbers)
        inside = [k for k in np.flatnonzero(shared) if self.kinds[k] == ARTICLE]
        if inside:
            different: list[_Page] = []
            for other in others:
                if other.words and all(x.held_by(other) < COPY for x in (self, *different)):
                    different.append(other)
            for k in inside:
                repeats = sum(self.numbers[k] in other.words for other in different)
                shared[k] = repeats >= max(REPEATS, REPEATED * len(different))
        return main_text(self.lines, self.kinds, shared)


def _settled(pages: Iterator[_Page | None]) -> Iterator[tuple]:
    """page_id, url and text of each own page, from pages in order of host and path; None ends a
    range. A page waits until REACH different ones have come after it or its host ends; a
    run of equal pages counts as one and is held once."""
    before: deque[_Page] = deque(maxlen=REACH)
    runs: deque[list[_Page]] = deque()

    def settle() -> Iterator[tuple]:
        run = runs.popleft()
        after = [x[0] for x in runs]
        for page in run:
            if page.own:
                yield page.page_id, page.url, page.text([*reversed(before), *after])
        before.append(run[0])

    for page in pages:
        last = runs[-1][-1] if runs else None
        if last is not None and (page is None or _nearness(last.key, page.key) < 0):
            while runs:
                yield from settle()
            last = None
        if last is None:
            before.clear()
        if page is None:
            continue
        if last is not None and last.lines == page.lines and last.kinds == page.kinds:
            page.lines, page.kinds = last.lines, last.kinds
            runs[-1].append(page)
        else:
            runs.append([page])
        if len(runs) > REACH + 1:
            yield from settle()
    while runs:
        yield from settle()


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The main text of each range's own rows."""

    def parsed() -> Iterator[_Page | None]:
        in_range = None
        columns = ("range", "page_id", "url", "place_key", "html", "place")
        for batch in slices(batches, "html"):
            for new, page_id, url, key, page, place in zip(*(batch.column(c).to_pylist() for c in columns)):
                if new != in_range:
                    yield None
                    in_range = new
                found = text_lines(page or "")
                yield _Page(page_id, url, key, place == 0, [x for x, _ in found], [k for _, k in found])

    out, size = [], 0
    for row in _settled(parsed()):
        out.append(row)
        size += len(row[2])
        if size > SLICE_BYTES or len(out) >= 1000:
            yield _pages(out)
            out, size = [], 0
    if out:
        yield _pages(out)


def _pages(rows: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*rows)
    return pa.record_batch({"page_id": pa.array(ids, pa.int64()), "url": pa.array(urls, pa.string()), "text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text: the main text of each page, empty if it has none.

    Null html is empty. A page without a URL, or without another text near it on its host, is
    judged by markup only.
    """
    rows = pages.select("page_id", "url", "html")
    keyed = rows.withColumn("place_key", F.concat_ws("\0", _place_key("url"), F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, "0")))
    return in_order(keyed, "place_key", reach=REACH).mapInArrow(_difference, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
