"""Exact Jaccard similarity join of documents on word shingles, by partition and pigeonhole.

Two sets of similar size that reach the similarity differ in at most `differences` shingles.
The shingles' hash space is cut into segments. If the differences are fewer than what the
segments can absorb together, at least one segment is equal in both sets, or differs by one
shingle on either side where it is also indexed with each of its shingles left out. Sets are
compared within size bands; for each band the cheaper mix of both kinds of segment is taken,
by the signatures that it makes and the chance matches that small segments bring.

Texts with a passage in common often share a signature by chance. So the few sets of a signature
are held against each other first, by sketches that tell a least number of differences: only
those that may link stay together. What remains forms canopies. Inside a canopy all links are
found by exact comparison, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.arrays import SPACED_LOWER, mix, slices, windows, words
from headway.llm.components import checkpointed, components

#: Words of a shingle, and the percentage of shared shingles at which two documents link, unless the caller says otherwise.
SHINGLE, PERCENT = 3, 90
#: Cost of a match on empty segments only, in signatures: all such documents of a band meet.
CHANCE_COST = 20_000
#: Documents that one task compares with each other at most, twice, and how many shingles they hold together.
BLOCK, BLOCK_SHINGLES = 1500, 4_000_000
#: Holders of a set's shingles that are counted at once.
PIECE = 1 << 20
#: Sets that share a signature up to which each is held against each other; more form one canopy.
CROWD = 64
#: 64-bit words of a sketch.
SKETCH = 16
#: Bytes of text whose shingles a task works out at once; each takes about 30 more meanwhile.
SLICE_BYTES = 2 << 20


def shingle_sets(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ordered, and the offsets of the texts.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    w = words(text, SPACED_LOWER)
    at, h = windows(w, width)
    owner = w.owner()[at]
    for short in range(1, width):
        starts = w.first[:-1][w.counts == short]
        where, key = windows(w, short, seed=short)
        chosen = np.isin(where, starts)
        owner, h = np.concatenate([owner, w.owner()[where[chosen]]]), np.concatenate([h, key[chosen]])
    order = np.lexsort((h, owner))
    owner, h = owner[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (h[1:] != h[:-1])
    return h[new], np.searchsorted(owner[new], np.arange(len(text) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[np.uint64(0)], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def sketches(h: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of bits for each set: whether an odd number of its shingles falls on a bit. Two sets
    differ in at least as many shingles as their sketches do in bits."""
    out = np.zeros((len(offsets) - 1, SKETCH), np.uint64)
    doc, bit = np.repeat(np.arange(len(out)), np.diff(offsets)), mix(h ^ np.uint64(0x5C5C5C5C)) >> np.uint64(32)
    word = (bit >> np.uint64(6)) % np.uint64(SKETCH)
    np.bitwise_xor.at(out.reshape(-1), doc * SKETCH + word.astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return out


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """n_shingles, 128 bits of hash and the sketch of each document's set."""
    for batch in slices(batches, "text", SLICE_BYTES):
        h, offsets = shingle_sets(batch.column("text"), width)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(np.diff(offsets)),
            "low": pa.array(_sums(mix(h), offsets).view(np.int64)),
            "high": pa.array(_sums(mix(h + np.uint64(1)), offsets).view(np.int64)),
            "sketch": pa.array([row.tobytes() for row in sketches(h, offsets)], pa.binary()),
        })


@lru_cache
def bands(largest: int, percent: int) -> list[int]:
    """First size of each band up to the one above the largest set, and of two more. Sets that
    can link lie in the same band or in neighbouring ones."""
    out = [1]
    while out[-1] <= largest:
        out.append(out[-1] * 100 // percent + 1)
    return [*out, out[-1] * 100 // percent + 1]


def differences(band: int, edges: list[int], percent: int) -> int:
    """Most shingles in which two linked sets differ, the smaller of which is in the band."""
    small = edges[band + 1] - 1
    return (small + small * 100 // percent) * (100 - percent) // (100 + percent)


def allocate(size: int, spread: int) -> tuple[int, int, int]:
    """Numbers of plain segments and of segments with one-deletion neighbourhoods for sets of
    `size` shingles that may differ in `spread`, at the least expected cost per document; and
    the weight of empty segments that a document may have before they get signatures.

    A plain segment absorbs no difference and weighs 1, the other kind absorbs one and weighs
    2. With `spare` more weight than the differences take, linked sets agree on segments of more
    than that weight, so that only documents with more empty segments need signatures for these.
    """
    best = (float("inf"), 0, 0, 0)
    spare = 2
    while spare <= max(2, spread):
        weight = spread + 1 + spare
        deleting = np.arange(weight // 2 + 1)
        plain = weight - 2 * deleting
        each = size / (plain + deleting)
        empty = (plain + deleting * (1 + each)) * np.exp(-each)
        more = np.where(deleting > 0, spare // 2, spare) + 1
        chance = np.exp(more * np.log(empty) - empty - np.array([lgamma(m + 1) for m in more]))
        trivial = np.where(empty < more, np.minimum(chance / (1 - np.minimum(empty / (more + 1), 0.99)), 1), 1)
        cost = plain + deleting * (1 + each) + CHANCE_COST * trivial
        least = int(cost.argmin())
        best = min(best, (float(cost[least]), int(plain[least]), least, spare))
        spare += max(1, spare // 4)
    return best[1:]


@lru_cache
def _plans(count: int, percent: int) -> np.ndarray:
    """Segments of each band but the last; sets too small to differ need none."""
    edges = [1]
    while len(edges) < count:
        edges.append(edges[-1] * 100 // percent + 1)
    spread = [differences(band, edges, percent) for band in range(count - 1)]
    return np.array([allocate(edges[band], s) if s else (0, 0, 0) for band, s in enumerate(spread)] + [(0, 0, 0)])


def _segment_hashes(h: np.ndarray, doc: np.ndarray, scheme: np.ndarray, plain: np.ndarray, deleting: np.ndarray, spare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures (hash, doc) of documents under their schemes. h and doc: shingles and their
    document; scheme, plain, deleting, spare: by document."""
    count = plain + deleting
    segment = ((h >> np.uint64(32)) * count[doc].astype(np.uint64)) >> np.uint64(32)
    first = np.concatenate([[0], np.cumsum(count)])
    cell = first[doc] + segment.astype(np.int64)
    content = np.zeros(first[-1], np.uint64)
    value = mix(h ^ np.uint64(0xA5A5A5A5))
    np.add.at(content, cell, value)
    owner = np.repeat(np.arange(len(count)), count)
    index = np.arange(first[-1]) - first[owner]
    name = mix(scheme[owner].astype(np.uint64) * np.uint64(1 << 20) + index.astype(np.uint64))
    held = np.bincount(cell, minlength=first[-1])
    deletes = index >= plain[owner]
    trivial = np.where(deletes, 2 * (held <= 1), held == 0)
    meets_empty = np.bincount(owner, trivial, minlength=len(count)) > spare
    own = (held > 0) | meets_empty[owner]
    less = deletes[cell] & ((held[cell] > 1) | meets_empty[doc])
    left_out = mix(content[cell[less]] - value[less] + name[cell[less]])
    return np.concatenate([mix(content + name)[own], left_out]), np.concatenate([owner[own], doc[less]])


def _signatures(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """One row for each signature of each different set, which goes by its hash (`low`).

    Where more than CROWD sets of the batch share a signature, only the least has such a row, with
    `crowded`; each of the others has one row that names it in `settled`.
    """
    for batch in slices(batches, "text", SLICE_BYTES):
        h, offsets = shingle_sets(batch.column("text"), width)
        sizes = np.diff(offsets)
        low = _sums(mix(h), offsets).view(np.int64)
        different = np.zeros(len(low), bool)
        different[np.unique(low, return_index=True)[1]] = True
        edges = bands(int(sizes.max()), percent)
        plans = _plans(len(edges), percent)
        band = np.searchsorted(edges, sizes, side="right") - 1
        doc = np.repeat(np.arange(len(sizes)), sizes)
        keys, owners = [], []
        for scheme in (band, band - 1):
            plan = np.where((different & (scheme >= 0))[:, None], plans[scheme], 0)
            use = (plan.sum(axis=1) > 0)[doc]
            key, owner = _segment_hashes(h[use], doc[use], scheme, *plan.T)
            keys.append(key)
            owners.append(owner)
        key, owner = np.concatenate(keys), np.concatenate(owners)
        if not len(key):
            continue
        ids = low[owner]
        order = np.lexsort((ids, key))
        key, ids = key[order], ids[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        starts = np.flatnonzero(new)
        count = np.diff(starts, append=len(ids))
        crowded = np.repeat(count > CROWD, count)
        settled = crowded & ~new
        a, b = _distinct_pairs(ids[settled], np.repeat(ids[starts], count)[settled])
        rows = len(key) - int(settled.sum())
        yield pa.record_batch({
            "key": pa.array(np.concatenate([key[~settled].view(np.int64), a])),
            "low": pa.array(np.concatenate([ids[~settled], a])),
            "settled": pa.array(np.concatenate([np.zeros(rows, np.int64), b]), mask=np.arange(rows + len(b)) < rows),
            "crowded": pa.array(np.concatenate([crowded[~settled], np.ones(len(a), bool)])),
        })


def _may_link(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) that connect the sets of each group which may link by their sketches."""
    for batch in batches:
        lists = batch.column("sets")
        sets = lists.flatten()
        group = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        low, size = (sets.field(name).to_numpy() for name in ("low", "n_shingles"))
        sketch = np.frombuffer(b"".join(sets.field("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH)
        left, right = [], []
        for step in range(1, int(np.bincount(group).max()) if len(group) else 0):
            at = np.flatnonzero(group[step:] == group[:-step])
            apart = np.bitwise_count(sketch[at] ^ sketch[at + step]).sum(axis=1, dtype=np.int64)
            near = at[apart * (100 + percent) <= (size[at] + size[at + step]) * (100 - percent)]
            left.append(near)
            right.append(near + step)
        if not left:
            continue
        a, b = np.concatenate(left), np.concatenate(right)
        label, before = np.arange(len(low)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
        joined = np.flatnonzero(label != np.arange(len(low)))
        a, b = _distinct_pairs(low[joined], low[label[joined]])
        yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE_BYTES):
        h, offsets = shingle_sets(batch.column("text"), width)
        shingles = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(h.view(np.int64))).cast(pa.list_(pa.int64()))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "canopy": batch.column("canopy"), "blocks": batch.column("blocks"), "shingles": shingles})


def _shared(own: np.ndarray, first: np.ndarray, holders: np.ndarray, sets: int) -> np.ndarray:
    """How many of the shingles `own` each of the sets holds. The holders of shingle k stand from first[k] on."""
    begin, count = first[own], first[own + 1] - first[own]
    total = np.cumsum(count)
    both = np.zeros(sets, np.int64)
    at = 0
    while at < len(own):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + PIECE, side="right")))
        skipped = begin[at:to] + count[at:to] - total[at:to] + done
        both += np.bincount(holders[np.arange(total[to - 1] - done) + np.repeat(skipped, count[at:to])], minlength=sets)
        at = to
    return both


def spanning_links(ids: np.ndarray, offsets: np.ndarray, shingles: np.ndarray, percent: int) -> tuple[list[int], list[int]]:
    """Links (set, smallest set reached) that connect all sets which links connect.

    Breadth first: each newly reached set is compared with all sets not yet reached, by
    counting its shingles' occurrences among them.
    """
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    ranked = shingles[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    del ranked
    first = np.append(np.flatnonzero(new), len(new))
    code = np.empty(len(order), np.int32)
    code[order] = np.cumsum(new, dtype=np.int32) - 1
    holders = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order]
    del order, new
    waiting = np.ones(len(ids), bool)
    a, b = [], []
    for seed in np.argsort(ids).tolist():
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached and waiting.any():
            at = reached.pop()
            both = _shared(code[offsets[at] : offsets[at + 1]], first, holders, len(ids))
            near = np.flatnonzero(waiting & (100 * both >= percent * (sizes + sizes[at] - both)) & (both > 0))
            waiting[near] = False
            a += ids[near].tolist()
            b += [int(ids[seed])] * len(near)
            reached += near.tolist()
    return a, b


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with the same group."""
    held: list[tuple[np.ndarray, ...]] = []
    last = None

    def close() -> pa.RecordBatch:
        ids, sizes, shingles = map(np.concatenate, zip(*held))
        held.clear()
        a, b = spanning_links(ids, np.concatenate([[0], np.cumsum(sizes)]), shingles, percent)
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    for batch in batches:
        group = np.stack([batch.column(c).to_numpy() for c in ("canopy", "x", "y")])
        cuts = np.flatnonzero((np.diff(group) != 0).any(axis=0)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if start == stop:
                continue
            if held and tuple(group[:, start]) != last:
                yield close()
            last, lists = tuple(group[:, start]), batch.column("shingles").slice(start, stop - start)
            # Copies, so that a group doesn't keep whole batches.
            held.append(tuple(np.array(x) for x in (batch.column("doc_id")[start:stop], lists.value_lengths(), lists.flatten())))
    if held:
        yield close()


def _candidates(signed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set hashes that connect all sets which share a signature and may link."""
    one = Window.partitionBy("key", "pair")
    shared = (
        signed.withColumn("pair", F.col("settled").isNotNull())
        .select("*", F.min("low").over(one).alias("least"), F.max("low").over(one).alias("greatest"))
        .where("pair or least < greatest")
        .groupBy("key", "pair", "low", "settled", "least").agg(F.max("crowded").alias("crowded"))
        .withColumn("crowded", F.max("crowded").over(one) | (F.count("*").over(one) > CROWD))
    )
    shared = checkpointed(shared)
    crowds = shared.where("crowded").select(F.col("low").alias("a"), F.coalesce("settled", "least").alias("b")).distinct()
    # Near copies share many signatures: equal groups are looked at once.
    groups = shared.where("not crowded").groupBy("key").agg(F.sort_array(F.collect_set("low")).alias("lows")).select("lows").distinct()
    sets = groups.select(F.xxhash64("lows").alias("group"), F.explode("lows").alias("low")).join(classes, "low")
    sets = sets.groupBy("group").agg(F.collect_list(F.struct("low", "n_shingles", "sketch")).alias("sets")).select("sets")
    return crowds.unionByName(sets.mapInArrow(partial(_may_link, percent=percent), "a long, b long"))


def similar_groups(docs: DataFrame, block: int = BLOCK, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links reach. Two documents
    link if they share `percent` of their shingles of `width` words.

    A null or empty text has no shingles and links with nothing. doc_id identifies a document;
    a row without one is in no component. Equal sets are joined by their hashes first, so that
    copies are never compared.
    """
    known = docs.select("doc_id", "text")
    described = checkpointed(known.mapInArrow(partial(_describe, width=width), "doc_id long, n_shingles long, low long, high long, sketch binary"))
    full = described.where("doc_id is not null and n_shingles > 0")
    classes = checkpointed(full.groupBy("n_shingles", "low", "high").agg(F.min(F.struct("doc_id", "sketch")).alias("s")).select("n_shingles", "low", "high", F.col("s.doc_id").alias("first"), "s.sketch"))
    signed = known.where("doc_id is not null").mapInArrow(partial(_signatures, width=width, percent=percent), "key long, low long, settled long, crowded boolean")
    canopies = components(_candidates(signed, classes, percent))

    members = canopies.join(classes, F.col("node") == F.col("low"))
    enough = F.greatest(F.count("*") / block, F.sum("n_shingles") / BLOCK_SHINGLES)
    placed = members.join(members.groupBy("component").agg(F.ceil(enough).cast("int").alias("blocks")), "component")
    placed = placed.select(F.col("first").alias("doc_id"), F.col("component").alias("canopy"), "blocks")
    sets = known.join(placed.hint("shuffle_hash"), "doc_id").mapInArrow(partial(_sets, width=width), "doc_id long, canopy long, blocks int, shingles array<long>")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    pairs = (
        sets.withColumn("own", own)
        .withColumn("with", F.explode(F.expr("filter(sequence(0, blocks - 1), b -> blocks = 1 or b <> own)")))
        .select("doc_id", "canopy", F.least("own", "with").alias("x"), F.greatest("own", "with").alias("y"), "shingles")
    )
    group = ["canopy", "x", "y"]
    links = pairs.repartition(*group).sortWithinPartitions(*group).mapInArrow(partial(_compare, percent=percent), "a long, b long")
    linked = components(links).select(F.col("node").alias("first"), "component")

    found = classes.join(linked, "first", "left").select("n_shingles", "low", "high", F.coalesce("component", "first").alias("component"))
    return described.join(found, ["n_shingles", "low", "high"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest id of each group; documents alone or without an id stay."""
    first = similar_groups(docs, width=width, percent=percent).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=3, percent=90)
