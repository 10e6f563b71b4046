"""Remove long byte strings that occur more than once anywhere in the corpus.

Every string of ``length`` bytes is assigned to an anchor inside it: the
32-byte window with the smallest hash.  Equal strings have equal anchors, so it
is enough to compare the neighbourhoods of equal anchors.

The neighbourhoods of an anchor are strings laid out in columns around it.
Their suffixes are sorted column by column from the right: each round inserts
one symbol for every string, re-sorts by that symbol (the order of a collection's
Burrows-Wheeler transform) and updates the common prefixes of neighbours.  Where
a common prefix reaches ``length``, the string occurs twice.  Neighbourhoods are
passed on through stored tables and read one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import mix, read, row_chunks, text_buffer
from quire.session import stored

LENGTH, ANCHOR = 400, 32
BLOCK_BYTES = 12 << 20  # neighbourhoods that one task sorts at once
MOST = 20_000  # different neighbourhoods of an anchor; beyond, strings are counted one by one
TOGETHER = 20_000  # copies of a neighbourhood that may meet in one task

_BYTE = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15 & ~7 | 5
_BACK = np.uint64(pow(_STEP, -1, 2**64))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def _anchored(length: int):
    """Per text: runs of string starts [low, high] that share an anchor, with hashes of anchor and neighbourhood."""
    window = length - ANCHOR + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_all, offsets_all = text_buffer(batch.column("text"))
            for lo, hi in row_chunks(offsets_all):
                raw, offsets = raw_all[offsets_all[lo] : offsets_all[hi]], offsets_all[lo : hi + 1] - offsets_all[lo]
                if len(raw) < length:
                    continue
                total = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[raw] * _powers(_STEP, len(raw)), dtype=np.uint64)))
                back = _powers(int(_BACK), len(raw))
                place = np.arange(len(raw) - ANCHOR + 1, dtype=np.uint64)
                grams = mix((total[ANCHOR:] - total[:-ANCHOR]) * back[: len(place)])
                least, width = grams >> np.uint64(28) << np.uint64(28) | place, 1
                while width * 2 <= window:
                    least = np.minimum(least[:-width], least[width:])
                    width *= 2
                least = np.minimum(least[: len(raw) - length + 1], least[window - width :][: len(raw) - length + 1])
                anchor = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
                owner = np.searchsorted(offsets, np.arange(len(anchor)), side="right") - 1
                inside = np.arange(len(anchor)) + length <= offsets[owner + 1]
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
                low = np.flatnonzero(new)
                high = np.append(low[1:], len(anchor)) - 1
                low, high = low[inside[low]], high[inside[low]]
                at, row = anchor[low], owner[low]
                around = mix((total[high + length] - total[low]) * back[low] + (at - low).astype(np.uint64))
                begin = offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(row + lo)), pa.array(grams[at].view(np.int64)),
                     pa.array(around.view(np.int64)), pa.array((at - begin).astype(np.int32)),
                     pa.array((low - begin).astype(np.int32)), pa.array((high - begin).astype(np.int32))],
                    ["key", "anchor", "around", "at", "low", "high"])

    return run


_STRINGS = "key long, anchor long, at int, low int, high int, one boolean, many boolean, part binary"


def _cut(length: int):
    """Bytes of the neighbourhoods that a text's ``marks`` ask for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_buffer(batch.column("text"))
            marks = batch.column("marks")
            flat, counts = marks.flatten(), np.asarray(marks.value_lengths())
            row = np.repeat(np.arange(len(marks)), counts)
            low, high = (np.asarray(flat.field(name)) for name in ("low", "high"))
            data = raw.tobytes()
            for lo in range(0, len(row), 4096):
                part = slice(lo, lo + 4096)
                begin = offsets[row[part]] + low[part]
                end = offsets[row[part]] + high[part] + length
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(row[part]))]
                    + [flat.field(n).slice(lo, 4096) for n in ("anchor", "at", "low", "high", "one", "many")]
                    + [pa.array([data[a:b] for a, b in zip(begin, end)], pa.binary())],
                    ["key", "anchor", "at", "low", "high", "one", "many", "part"])

    return run


def repeated_starts(groups: np.ndarray, left: np.ndarray, parts: list[bytes], length: int) -> np.ndarray:
    """For strings laid out around their group's anchor (``left`` bytes before it): which starts repeat.

    Gives a matrix of strings by starts; entry [i, s] tells that the ``length``
    bytes from s on also stand in the same column of another string of the group.
    """
    sizes = np.array([len(p) for p in parts])
    text = np.frombuffer(b"".join(parts), np.uint8)
    base = np.cumsum(sizes) - sizes + left  # where the anchor lies in ``text``
    right = sizes - left
    order = np.argsort(groups, kind="stable")
    common = np.zeros(len(order) + 1, np.int32)  # with the string before, in this order
    found = np.zeros((len(order), int((sizes - length).max()) + 1), bool)
    _, group = np.unique(groups, return_inverse=True)
    for column in range(int(right.max()) - 1, -int(left.max()) - 1, -1):
        live = (column < right) & (column >= -left)
        symbol = np.zeros(len(order), np.int64)
        symbol[live] = text[base[live] + column].astype(np.int64) + 1
        key = (group * 257 + symbol)[order]
        if np.all(key[1:] >= key[:-1]):
            least = common[:-1]
        else:
            turn = np.argsort(key, kind="stable")
            least = common[:-1][turn]
            apart = np.flatnonzero((turn[1:] != turn[:-1] + 1) & (key[turn[1:]] == key[turn[:-1]])) + 1
            if len(apart):  # least common prefix on the way between strings that now meet
                spans = np.stack([turn[apart - 1] + 1, turn[apart] + 1], axis=1).ravel()
                least[apart] = np.minimum.reduceat(common, spans)[::2]
            order, key = order[turn], key[turn]
        same = np.zeros(len(order), bool)
        same[1:] = (key[1:] == key[:-1]) & live[order[1:]]
        common[:-1] = np.where(same, least + 1, 0)
        if column <= 0:
            long = common[:-1] >= length
            long[:-1] |= long[1:]
            hit = order[long]
            start = column + left[hit]
            fits = start + length <= sizes[hit]
            found[hit[fits], start[fits]] = True
    return found


_SPANS = "key long, low int, high int"


def _sorted_columns(length: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        low = table.column("low").to_numpy()
        left = table.column("at").to_numpy() - low
        found = repeated_starts(table.column("anchor").to_numpy(), left, table.column("part").to_pylist(), length)
        found[~np.asarray(table.column("one").to_numpy())] = False  # copies of a neighbourhood are known already
        edge = np.zeros((len(found), found.shape[1] + 2), np.int8)
        edge[:, 1:-1] = found
        turns = np.diff(edge, axis=1)
        (row, first), (_, end) = np.nonzero(turns == 1), np.nonzero(turns == -1)
        return pa.table([table.column("key").take(pa.array(row)), pa.array((low[row] + first).astype(np.int32)),
                         pa.array((low[row] + end - 1).astype(np.int32))], names=["key", "low", "high"])

    return run


def _counted(strings: DataFrame, length: int) -> DataFrame:
    """Repeated starts of very common anchors: every string hashed and counted, combined before the shuffle."""
    each = strings.select("key", "one", F.posexplode(F.sequence("low", "high")).alias("step", "low"), "part").select(
        "key", "one", "low", F.sha2(F.substring("part", F.col("step") + 1, F.lit(length)), 256).alias("name"))
    often = each.groupBy("name").count().where("count > 1").select("name")
    return each.where("one").join(often, "name").select("key", "low", F.col("low").alias("high"))


def _copied(places: DataFrame, kinds: DataFrame, together: int) -> DataFrame:
    """(key, low, high) of the ``places`` whose neighbourhood stands elsewhere too, by the ``copies`` in ``kinds``.

    A passage found in a large share of all texts would bring its places into
    one task.  There are few such passages, so they are sent to the places instead.
    """
    name = ["anchor", "around"]
    common = F.broadcast(kinds.where(F.col("copies") > together).select(name))
    others = kinds.where(F.col("copies").between(2, together)).select(name)
    return places.join(common, name, "left_semi").union(
        places.join(common, name, "left_anti").join(others, name, "left_semi")).select("key", "low", "high")


def repeated_spans(docs: DataFrame, length: int = LENGTH, most: int = MOST, block_bytes: int = BLOCK_BYTES,
                   together: int = TOGETHER) -> DataFrame:
    """(key, low, high): runs of starts of strings that occur elsewhere, for ``docs`` of (key, text)."""
    places = stored(docs.mapInArrow(_anchored(length), "key long, anchor long, around long, at int, low int, high int"),
                    "anchors")
    kinds = stored(places.groupBy("anchor", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "at", "low", "high")).alias("first")), "kinds")
    rivals = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    marks = kinds.join(rivals, "anchor").select("first.key", F.struct(
        "anchor", "first.at", "first.low", "first.high", (F.col("copies") == 1).alias("one"),
        (F.col("kinds") > most).alias("many")).alias("mark")).groupBy("key").agg(F.collect_list("mark").alias("marks"))
    strings = stored(docs.join(marks, "key").mapInArrow(_cut(length), _STRINGS), "neighbourhoods")
    size = strings.agg(F.sum(F.length("part"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    usual = strings.where("not many").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks))).applyInArrow(
        _sorted_columns(length), _SPANS)
    return _copied(places, kinds, together).union(usual).union(_counted(strings.where("many"), length))


_RESULT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _removed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_buffer(batch.column("text"))
            rows = []
            for i, spans in enumerate(batch.column("spans")):
                text = raw[offsets[i] : offsets[i + 1]]
                depth = np.zeros(len(text) + 1, np.int32)
                if spans.is_valid and len(spans):
                    own = spans.values
                    np.add.at(depth, np.asarray(own.field("low")), 1)
                    np.add.at(depth, np.asarray(own.field("high")) + length, -1)
                gone = np.cumsum(depth[:-1]) > 0
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), starts, text[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")] + [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, **options) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text; others unused).

    ``kept`` holds the bytes that lie in no ``length``-byte string that also
    starts anywhere else, in the same text or another.  A NULL text is empty;
    rows that repeat id and text count as copies of each other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    spans = repeated_spans(keyed.select("key", "text"), length, **options).groupBy("key").agg(
        F.collect_set(F.struct("low", "high")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _removed(length), f"doc_id {kind}, {_RESULT}")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings that occur elsewhere, as counts and a digest."""
    out = remove_repeats(read(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
