"""Near-duplicate documents: a grouped prefix join on word shingles.

A document is the set of its distinct five-word shingles; two documents link
when the sets' Jaccard similarity reaches the threshold.  The join is exact
and never compares all pairs:

1. Documents with equal sets become one class (an aggregate on a fingerprint).
2. Classes exchange their shingles by hash range, packed into sorted binary
   blocks.  A range keeps only shingles that two or more classes hold.  A class
   with too few of these cannot reach the threshold and drops out here, which
   is most of a normal corpus.
3. The rest order their shared shingles from rare to common and keep the
   prefix in which any partner must share one.  Classes with the same prefix
   and size form one group, and only groups are matched by prefix shingle.
4. Matched groups are brought together; group pairs that cannot overlap enough
   by size or by shared prefix are filtered, the others expanded and their
   members verified.  A set of groups beyond ``block`` classes is split into
   blocks that meet pairwise, so no task holds more than two blocks.

Shingles shared by very many documents come last in the order, so a passage
that a third of the corpus carries makes no candidates by itself.  The most
common ones are found in a bounded sample first; these skip the hash ranges and
are dealt out by class, so that no range has to hold all carriers of one shingle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import mix, read, row_chunks, text_buffer
from quire.operators.components import components
from quire.session import stored

WORDS = 5
THRESHOLD = 75  # per cent
POSTINGS_PER_RANGE = 1_000_000
POSTINGS_HELD = 400_000  # shingles that a task gathers before it sends them
BLOCK = 2_000
FEW_PAIRS = 8  # compared one by one before a document is compared with all others at once
SAMPLE_DOCS = 20_000  # texts in which very common shingles are looked for
SAMPLE_HITS = 10  # texts of the sample that make a shingle very common
TOKEN_BITS = 48

_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_PLACE = _rng.integers(1, 2**62, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15 & ~7 | 5)
_LENGTH = _rng.integers(1, 2**63, WORDS + 1, dtype=np.uint64)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text in a byte buffer.

    Words are runs of anything but ASCII white space.  A text of fewer than
    five words is one shingle of all its words; one without words is empty.
    """
    space = _SPACE[raw]
    first = np.ones(len(raw), bool)
    first[1:] = space[:-1]
    first[offsets[:-1][offsets[:-1] < len(raw)]] = True
    starts = np.flatnonzero(first & ~space)
    last = np.ones(len(raw), bool)
    last[:-1] = space[1:]
    ends_at = offsets[1:][offsets[1:] > 0] - 1
    last[ends_at] = True
    lengths = np.flatnonzero(last & ~space) + 1 - starts
    if len(starts):
        powers = np.full(int(lengths.max()), _STEP)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        inside = np.flatnonzero(~space)
        begin = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(len(inside)) - np.repeat(begin, lengths)
        words = mix(np.add.reduceat(_BYTE[raw[inside]] * powers[place], begin))
    else:
        words = np.empty(0, np.uint64)
    bounds = np.searchsorted(starts, offsets)
    full = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        full += words[k : k + len(full)] * _PLACE[k]
    full = mix(full)
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        if hi - lo >= WORDS:
            yield np.unique(full[lo : hi - WORDS + 1])
        elif hi > lo:
            yield mix(np.sum(words[lo:hi] * _PLACE[: hi - lo], keepdims=True) + _LENGTH[hi - lo])
        else:
            yield np.empty(0, np.uint64)


def _fingerprint(shingles: np.ndarray) -> int:
    """Identity of a set, whatever the order of its members."""
    total = np.sum(mix(shingles ^ _LENGTH[0]), keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    raw, offsets = text_buffer(batch.column("text"))
    for lo, hi in row_chunks(offsets):
        yield from shingle_sets(raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _fingerprint(s)) for s in _sets(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array([n for n, _ in sets], pa.int64()),
             pa.array([f for _, f in sets], pa.int64())], ["doc_id", "n_shingles", "class"])


def _planes(values: np.ndarray, width: int) -> bytes:
    """Integers as byte planes: sorted values then compress well in the shuffle."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _values(planes: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(planes) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
    return out.view("<u8").reshape(-1)


_POSTINGS = "range int, tokens binary, owners binary, classes binary, sizes binary"


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for s in _sets(batch):
            if (name := _fingerprint(s)) not in seen:
                seen.add(name)
                yield pa.RecordBatch.from_arrays([pa.array((s >> np.uint64(64 - TOKEN_BITS)).astype(np.int64))], ["token"])


def _very_common(docs: DataFrame, rows: int) -> np.ndarray:
    """Sorted shingles that many sampled texts hold: at most sampled shingles / SAMPLE_HITS of them.

    Any such list gives right results; it only decides which shingles are
    ordered last and dealt out by class.
    """
    share = max(1, rows // SAMPLE_DOCS)
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0)
    hits = sample.mapInArrow(_sampled, "token long").groupBy("token").count().where(F.col("count") >= SAMPLE_HITS)
    return np.sort(hits.select("token").toPandas()["token"].to_numpy(np.uint64))


def _post(ranges: int, flush: int, common):
    """Per task: the shingles of each set not yet seen in it, cut into hash ranges.

    Very common shingles go to as many further ranges, chosen by class.
    """
    width = -(-(1 << TOKEN_BITS) // ranges)

    def pieces(flat: np.ndarray, owners: np.ndarray, classes: np.ndarray):
        at = np.searchsorted(common.value, flat)
        often = np.append(common.value, np.uint64(2**63))[at] == flat
        usual, own = flat[~often], owners[~often]
        cuts = np.searchsorted(usual, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(width))
        yield from ((r, usual[lo:hi], own[lo:hi]) for r, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])))
        flat, owners = flat[often], owners[often]
        side = classes.view(np.uint64)[owners.astype(np.int64)] % np.uint64(ranges)
        yield from ((ranges + r, flat[side == r], owners[side == r]) for r in np.unique(side).tolist())

    def pack(tokens: list, classes: list, sizes: list) -> pa.RecordBatch:
        owners = np.repeat(np.arange(len(tokens), dtype=np.uint64), [len(t) for t in tokens])
        flat = np.concatenate(tokens)
        order = np.argsort(flat, kind="stable")
        flat, owners = flat[order], owners[order]
        classes, sizes, rows = np.array(classes, np.int64), np.array(sizes, np.int32), []
        for r, part, own in pieces(flat, owners, classes):
            if len(part):
                own, index = np.unique(own, return_inverse=True)
                own = own.astype(np.int64)
                rows.append((r, _planes(part, 6), _planes(index, 3), classes[own].tobytes(), sizes[own].tobytes()))
        kinds = [pa.int32()] + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["range", "tokens", "owners", "classes", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, tokens, classes, sizes, held = set(), [], [], [], 0
        for batch in batches:
            for s in _sets(batch):
                name = _fingerprint(s)
                if not len(s) or name in seen:
                    continue
                seen.add(name)
                tokens.append(s >> np.uint64(64 - TOKEN_BITS))
                classes.append(name)
                sizes.append(len(s))
                held += len(s)
                if held >= flush:
                    yield pack(tokens, classes, sizes)
                    tokens, classes, sizes, held = [], [], [], 0
        if tokens:
            yield pack(tokens, classes, sizes)

    return run


_SHARED = "bucket int, classes binary, sizes binary, counts binary, keys binary"


def _shared(ranges: int):
    """Per hash range: keep shingles held by two or more classes, keyed from rare to common."""

    def run(table: pa.Table) -> pa.Table:
        tokens, classes, sizes = [], [], []
        for t, o, c, n in zip(*(table.column(k).to_pylist() for k in ("tokens", "owners", "classes", "sizes"))):
            own = _values(o, 3).astype(np.int64)
            tokens.append(_values(t, 6))
            classes.append(np.frombuffer(c, np.int64)[own])
            sizes.append(np.frombuffer(n, np.int32)[own])
        tokens, classes, sizes = map(np.concatenate, (tokens, classes, sizes))
        order = np.argsort(tokens, kind="stable")
        tokens, classes, sizes = tokens[order], classes[order], sizes[order]
        begin = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
        length = np.diff(np.append(begin, len(tokens)))
        many = np.minimum.reduceat(classes, begin) != np.maximum.reduceat(classes, begin)
        common = np.minimum(np.log2(length) * 8, 254)
        if table.column("range")[0].as_py() >= ranges:
            many[:], common[:] = True, 255
        keep = np.repeat(many, length)
        common = np.repeat(common, length)[keep].astype(np.uint64)
        keys = common << np.uint64(TOKEN_BITS) | tokens[keep]
        classes, sizes = classes[keep], sizes[keep]
        bucket = classes.view(np.uint64) % np.uint64(ranges)
        order = np.lexsort((classes, bucket))
        keys, classes, sizes, bucket = keys[order], classes[order], sizes[order], bucket[order]
        cuts, rows = np.searchsorted(bucket, np.arange(ranges + 1, dtype=np.uint64)), []
        for b, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
            if hi > lo:
                at = np.flatnonzero(np.concatenate(([True], classes[lo + 1 : hi] != classes[lo : hi - 1]))) + lo
                rows.append((b, classes[at].tobytes(), sizes[at].tobytes(),
                             np.diff(np.append(at, hi)).astype(np.int32).tobytes(), keys[lo:hi].tobytes()))
        kinds = [pa.int32()] + [pa.binary()] * 4
        return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                        names=["bucket", "classes", "sizes", "counts", "keys"])

    return run


_CANDIDATES = "class long, n int, prefix int, keys array<long>"


def _candidates(threshold: int):
    """Per bucket of classes: those with enough shared shingles, and their prefix length."""

    def run(table: pa.Table) -> pa.Table:
        classes, sizes, keys = [], [], []
        for c, n, m, k in zip(*(table.column(x).to_pylist() for x in ("classes", "sizes", "counts", "keys"))):
            m = np.frombuffer(m, np.int32)
            classes.append(np.repeat(np.frombuffer(c, np.int64), m))
            sizes.append(np.repeat(np.frombuffer(n, np.int32), m))
            keys.append(np.frombuffer(k, np.int64))
        classes, sizes, keys = map(np.concatenate, (classes, sizes, keys))
        order = np.lexsort((keys, classes))
        classes, sizes, keys = classes[order], sizes[order], keys[order]
        new = np.concatenate(([True], (classes[1:] != classes[:-1]) | (keys[1:] != keys[:-1])))
        classes, sizes, keys = classes[new], sizes[new], keys[new]
        begin = np.flatnonzero(np.concatenate(([True], classes[1:] != classes[:-1])))
        count, n = np.diff(np.append(begin, len(classes))), sizes[begin].astype(np.int64)
        prefix = count - -(-threshold * n // 100) + 1
        some = np.flatnonzero(prefix > 0)
        kept = keys[np.repeat(prefix > 0, count)]
        ends = np.concatenate(([0], np.cumsum(count[some]))).astype(np.int32)
        return pa.table([pa.array(classes[begin][some]), pa.array(n[some].astype(np.int32)),
                         pa.array(prefix[some].astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array(kept))],
                        names=["class", "n", "prefix", "keys"])

    return run


def _runs(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places begin, begin + 1, ... of each run, one run after the other."""
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)


class _Holders:
    """Which of some key sets hold a key, to count what another set shares with each of them."""

    def __init__(self, sets: list[np.ndarray]):
        flat, self.count = np.concatenate(sets), len(sets)
        order = np.argsort(flat, kind="stable")
        self.keys, self.owners = flat[order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]

    def shared(self, keys: np.ndarray) -> np.ndarray:
        begin, end = (np.searchsorted(self.keys, keys, side=side) for side in ("left", "right"))
        total, lo = np.zeros(self.count, np.int64), 0
        held = np.cumsum(end - begin)
        while lo < len(keys):  # a bounded number of holders at a time
            hi = max(lo + 1, int(np.searchsorted(held, (held[lo - 1] if lo else 0) + POSTINGS_HELD, side="right")))
            total += np.bincount(self.owners[_runs(begin[lo:hi], (end - begin)[lo:hi])], minlength=self.count)
            lo = hi
        return total


def _verify(members: list[tuple[int, int, int, np.ndarray]], threshold: int) -> Iterator[tuple[int, int]]:
    """Links that connect the members (class, n, prefix length, sorted keys) as all links would."""
    names, keys = [m[0] for m in members], [m[3] for m in members]
    sizes, label = np.array([m[1] for m in members], np.int64), np.arange(len(members))
    every = None

    groups: dict[tuple, list[int]] = defaultdict(list)
    for i, (_, n, p, own) in enumerate(members):
        groups[n, own[:p].tobytes()].append(i)
    ranked = [own for _, own in sorted(groups.items())]
    leaders = [members[own[0]] for own in ranked]
    n = np.array([m[1] for m in leaders], np.int64)
    prefixes = [m[3][: m[2]] for m in leaders]
    last = np.array([p[-1] for p in prefixes])
    left = np.array([max(len(keys[i]) for i in own) for own in ranked]) - [len(p) for p in prefixes]
    inside, count = np.concatenate(ranked), np.array([len(own) for own in ranked])
    begin, holders = np.cumsum(count) - count, _Holders(prefixes)

    for g, own in enumerate(ranked):
        shared = holders.shared(prefixes[g])
        shared[g if len(own) == 1 else g + 1 :] = 0
        most = shared + np.where(last[g] <= last, left[g], left)
        near = np.flatnonzero((shared > 0) & (n * 100 >= threshold * n[g]) & (most * (100 + threshold) >= threshold * (n + n[g])))
        near = near[np.argsort(-shared[near], kind="stable")]
        others = inside[_runs(begin[near], count[near])]
        for i in own:
            tried = 0
            while len(others_left := others[label[others] != label[i]][tried:]):
                if tried < FEW_PAIRS:
                    found, tried = others_left[:1], tried + 1
                    overlap = len(np.intersect1d(keys[i], keys[found[0]], assume_unique=True))
                else:
                    every = every or _Holders(keys)
                    found, overlap = others_left, every.shared(keys[i])[others_left]
                for j in found[overlap * (100 + threshold) >= threshold * (sizes[i] + sizes[found])].tolist():
                    if label[i] != label[j]:
                        label[label == label[j]] = label[i]
                        tried = 0
                        yield names[i], names[j]
                if len(found) == len(others_left):
                    break


def _links(threshold: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in frame.groupby(["cluster", "left", "right"], sort=False):
            found += _verify([(c, n, p, np.asarray(k)) for c, n, p, k in
                              zip(part["class"], part["n"], part["prefix"], part["keys"])], threshold)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _spread(found: DataFrame, clusters: DataFrame, block: int, tasks: int) -> DataFrame:
    """Give each candidate the task, or the pairs of blocks, in which it meets its partners."""
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / block)
    rows = found.join(clusters, F.col("class") == F.col("node")).join(sizes, "component").select(
        F.col("component").alias("cluster"), "class", "n", "prefix", "keys", blocks.alias("blocks"),
        F.pmod(F.xxhash64("class"), blocks).alias("own"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
    return rows.withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks)))
                           .otherwise(F.xxhash64("cluster", "left", "right")))


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD, block: int = BLOCK,
                    postings_per_range: int = POSTINGS_PER_RANGE) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text; other columns unused).

    ``component_id`` is the smallest doc_id that links of at least ``threshold``
    per cent similarity reach.  Documents without words link with nothing and
    keep their own id.  Repeated rows each get a row; a NULL doc_id takes part
    but never names a component unless the whole component has none.
    """
    docs = docs.select("doc_id", "text")
    measured = stored(docs.mapInArrow(_measure, "doc_id long, n_shingles long, class long"), "shingle-counts")
    classes = measured.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("least"), F.max("n_shingles").alias("n"))
    rows, postings = classes.agg(F.count("*"), F.sum("n")).first()
    ranges = int((postings or 0) // postings_per_range) + 1
    common = docs.sparkSession.sparkContext.broadcast(_very_common(docs, rows))

    packed = docs.mapInArrow(_post(ranges, min(POSTINGS_HELD, postings_per_range), common), _POSTINGS)
    shared = packed.groupBy("range").applyInArrow(_shared(ranges), _SHARED)
    found = stored(shared.groupBy("bucket").applyInArrow(_candidates(threshold), _CANDIDATES), "shingle-candidates")

    prefix = found.select("class", "n", F.slice("keys", F.lit(1), F.col("prefix")).alias("keys"))
    grouped = prefix.withColumn("group", F.xxhash64("n", "keys"))
    leaders = grouped.groupBy("group").agg(F.min("class").alias("leader"))
    members = grouped.join(leaders, "group")
    tokens = members.where("class = leader").select("class", F.explode("keys").alias("token"))
    pivots = tokens.groupBy("token").agg(F.min("class").alias("pivot"), F.max("class").alias("top"))
    meets = tokens.join(pivots.where("pivot < top"), "token").select("class", "pivot").distinct()
    clusters = stored(components(members.select(F.col("class").alias("a"), F.col("leader").alias("b")).union(meets),
                                 "shingle-clusters"), "shingle-clusters")

    links = _spread(found, clusters, block, ranges * 8).groupBy("task").applyInPandas(_links(threshold), "a long, b long")
    linked = components(links, "shingle-links")
    joined = classes.join(linked, F.col("class") == F.col("node"), "left").select(
        "class", "least", F.coalesce("component", "class").alias("component"))
    names = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(names, "component").select("class", "component_id")
    return measured.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def deduplicate(docs: DataFrame, **options) -> DataFrame:
    """One document of each set of near duplicates, the one with the smallest doc_id, with all its columns.

    Documents without words stay.  Of rows that repeat both id and text one stays.
    """
    found = near_duplicates(docs, **options)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi").dropDuplicates(["doc_id", "text"])


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest id among its near duplicates."""
    return near_duplicates(read(spark, data_dir, "documents"))
