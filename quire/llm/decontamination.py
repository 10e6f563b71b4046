"""Find benchmark questions in documents, also when their numbers or names were changed.

Texts become templates: numbers, names and units of measure turn into typed
placeholders, and case and punctuation go.  Windows of template words are
hashed and joined with the benchmark's.  Where a run of windows lines up with
a question, each value behind the placeholders must have become one value: a
question asked again with other numbers uses the new number wherever the old one
stood.  Two old numbers may well have become the same new one.

Many questions can share their wording ("answer the following question ...").  So
a document is compared only with questions of which it holds one of the rarer
windows; enough of these are taken that no leak can lack all of them.

Short questions and those made of numbers have hardly any window to go by.  They
are also looked for as they stand: all their words in a row, whatever the case
and punctuation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import mix, read, row_chunks, text_buffer
from quire.session import stored

WINDOW = 8
SHORTEST = 4  # words of the shortest question that becomes a template
LEAST_LITERAL = 3  # words of a window that are not placeholders
COVERAGE = 0.3  # of a question's windows that a document must hold
IN_A_ROW = 43  # or so many of them in a row, 50 words, however long the question is
WINDOWS_PER_PASS = 2_000_000  # of the benchmark, sent to every task at once

#: Units of measure and of money that may follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg lb lbs pound pounds ounce ounces ton tons ml l "
    "litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month "
    "months year years dollar dollars cent cents euro euros percent degrees mph kmh watt watts volt volts"
).split()

_rng = np.random.default_rng(11)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 2**62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15 & ~7 | 5)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_NUMBER, _NAME, _UNIT = np.array([3, 5, 9], np.uint64)
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STOP = np.zeros(256, bool)
_STOP[[10, 13, 33, 46, 58, 63]] = True  # line ends and . ! ? :


def _words(raw: np.ndarray, offsets: np.ndarray):
    """Template hash, value hash and start of every word, and the offsets of each text's words."""
    low = raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)
    after_c3 = np.zeros(len(raw), bool)
    after_c3[1:] = raw[:-1] == 0xC3
    upper = (raw >= 65) & (raw <= 90)
    wide = after_c3 & (raw >= 0x80) & (raw <= 0x9E) & (raw != 0x97)  # accented capitals of Latin-1
    low = low + wide * np.uint8(32)
    upper[:-1] |= wide[1:]
    word = _WORD[raw]
    dash = np.flatnonzero((raw[:-2] == 0xE2) & (raw[1:-1] == 0x80)) if len(raw) > 2 else np.empty(0, int)
    for k in range(3):  # general punctuation: quotes, dashes, dots
        word[dash + k] = False
    point = np.zeros(len(raw), bool)  # 1,000.5 is one number
    digit = (raw >= 48) & (raw <= 57)
    point[1:-1] = ((raw[1:-1] == 44) | (raw[1:-1] == 46)) & digit[:-2] & digit[2:]
    word |= point
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), starts, bounds
    lengths = ends - starts
    begin = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    inside = np.flatnonzero(word)
    powers = _powers(_STEP, int(lengths.max()))
    value = mix(np.add.reduceat(_BYTE[low[inside]] * powers[np.arange(len(inside)) - np.repeat(begin, lengths)], begin))
    number = digit[starts]
    capitals = np.add.reduceat(upper[inside].astype(np.int32), begin)
    stops = np.concatenate(([0], np.cumsum(_STOP[raw])))
    before = np.concatenate(([0], ends[:-1]))
    opening = stops[starts] > stops[before]  # first word after a full stop, line end or the like
    opening[bounds[:-1][bounds[:-1] < len(starts)]] = True
    name = upper[starts] & (capitals == 1) & (lengths > 1) & ~opening & ~number
    unit = np.isin(value, _unit_values())
    unit[1:] &= number[:-1]
    unit[0] = False
    template = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, value | np.uint64(16))))
    return template, value, starts, bounds


_units: list[np.ndarray] = []


def _unit_values() -> np.ndarray:
    if not _units:
        _units.append(np.empty(0, np.uint64))
        raw = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
        _units[0] = _words(raw, np.array([0, len(raw)]))[1]
    return _units[0]


def _windows(template: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` template words; 0 where too few are literal."""
    count = max(0, len(template) - size + 1)
    total, literal = np.full(count, np.uint64(size)), np.zeros(count, np.int8)
    for k in range(size):
        total += mix(template[k : k + count]) * _PLACE[k]
        literal += template[k : k + count] >= 16
    return np.where(literal >= min(LEAST_LITERAL, size), mix(total) | np.uint64(1), np.uint64(0))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _runs(value: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """For each size, the hash of every run of that many words as they stand."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value * _powers(_STEP, len(value)), dtype=np.uint64)))
    back = _powers(_BACK, len(value))
    for size in sizes:
        count = max(0, len(value) - size + 1)
        yield mix((sums[size:] - sums[:count]) * back[:count] + np.uint64(size)) if count else sums[:0]


#: ``size`` counts the words of a window; it is negative for a whole question as it stands.
#: ``nth`` numbers the windows that are emitted together, those of one question.
_FOUND = "id long, size int, hash long, place int, nth int, kinds array<long>, slots array<long>"


def _emit(ids: pa.Array, rows: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, places: np.ndarray,
          at: np.ndarray, template: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    """One row per window, with the values behind its placeholders in order."""
    kinds, slots = [], []
    for i, n in zip(at.tolist(), sizes.tolist()):
        where = np.flatnonzero(template[i : i + n] < 16) + i
        kinds.append(template[where].astype(np.int64))
        slots.append(value[where].view(np.int64))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(rows)), pa.array(sizes.astype(np.int32)), pa.array(hashes.view(np.int64)),
         pa.array(places.astype(np.int32)), pa.array(np.arange(len(at), dtype=np.int32)),
         pa.array(kinds, pa.list_(pa.int64())), pa.array(slots, pa.list_(pa.int64()))],
        ["id", "size", "hash", "place", "nth", "kinds", "slots"])


def _emit_whole(ids: pa.Array, rows: np.ndarray, size: int, hashes: np.ndarray) -> pa.RecordBatch:
    """One row per text and question that stands in it word for word."""
    none, n = np.zeros(0, np.uint64), len(rows)
    batch = _emit(ids, rows, np.zeros(n, int), hashes, np.zeros(n, int), np.zeros(n, int), none, none)
    return batch.set_column(1, "size", pa.array(np.full(n, -size, np.int32)))


def _questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = text_buffer(batch.column("text"))
        template, value, _, bounds = _words(raw, offsets)
        for row, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
            size = min(WINDOW, hi - lo)
            hashes = _windows(template[lo:hi], size) if size >= SHORTEST else np.empty(0, np.uint64)
            at = np.flatnonzero(hashes)
            if len(at):
                yield _emit(batch.column("id"), np.full(len(at), row), np.full(len(at), size), hashes[at], at, at + lo,
                            template, value)
            if len(at) < 2 and hi > lo:
                yield _emit_whole(batch.column("id"), np.array([row]), hi - lo, next(_runs(value[lo:hi], [hi - lo])))


def _matches(shared):
    """Windows of the documents that the benchmark has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = {n: hashes for n, hashes in shared.value.items() if n > 0}
        whole = {-n: hashes for n, hashes in shared.value.items() if n < 0}
        marks = {n: np.zeros(1 << 22, bool) for n in [*wanted, 0]}  # 0: questions of all lengths
        for n, hashes in [*wanted.items(), *((0, hashes) for hashes in whole.values())]:
            marks[n][hashes >> np.uint64(42)] = True

        def places(own: np.ndarray, marked: np.ndarray, hashes: np.ndarray, size: int, bounds: np.ndarray):
            at = np.flatnonzero(marked[own >> np.uint64(42)])
            at = at[np.isin(own[at], hashes)]
            row = np.searchsorted(bounds, at, side="right") - 1
            inside = at + size <= bounds[row + 1]  # not across two texts
            return at[inside], row[inside]

        for batch in batches:
            raw, offsets = text_buffer(batch.column("text"))
            for lo, hi in row_chunks(offsets):
                template, value, _, bounds = _words(raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                for n, hashes in wanted.items():
                    own = _windows(template, n)
                    at, row = places(own, marks[n], hashes, n, bounds)
                    if len(at):
                        yield _emit(batch.column("id"), row + lo, np.full(len(at), n), own[at], at - bounds[row], at,
                                    template, value)
                for (n, hashes), own in zip(whole.items(), _runs(value, list(whole))):
                    at, row = places(own, marks[0], hashes, n, bounds)
                    if len(at):
                        once = np.unique(np.stack((row.astype(np.uint64), own[at])), axis=1)
                        yield _emit_whole(batch.column("id"), once[0].astype(int) + lo, n, once[1])

    return run


_AGREED = "doc_id long, item_id long, whole boolean, changed boolean, long boolean, windows array<int>"


def _longest(numbers: set[int]) -> int:
    """Length of the longest run of consecutive numbers."""
    best = 0
    for first in numbers:
        if first - 1 not in numbers:
            end = first
            while end in numbers:
                end += 1
            best = max(best, end - first)
    return best


def _agreeing(in_a_row: int):
    """The windows of each stretch in which every old value has its usual new value.

    A value kept in some places and changed in others costs only the windows
    with the rarer of the two.  A stretch that changes one value in two ways is
    no question asked again, and has none unless it holds ``in_a_row``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed, long, windows = [], [], []
            for laid in batch.column("laid").to_pylist():
                uses = Counter(pair for w in laid for pair in set(zip(w["old"], w["new"])))
                usual = dict(sorted(uses, key=lambda pair: (uses[pair], pair[0] == pair[1], pair)))
                edits = [old for old, new in uses if old != new]
                agreeing = [w for w in laid if all(usual[o] == n for o, n in zip(w["old"], w["new"]))]
                changed.append(bool(edits))
                long.append(_longest({w["nth"] for w in agreeing}) >= in_a_row)
                alike = len(set(edits)) == len(edits)
                windows.append(sorted({w["window"] for w in agreeing}) if alike or long[-1] else [])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "item_id", "whole")), pa.array(changed, pa.bool_()),
                 pa.array(long, pa.bool_()), pa.array(windows, pa.list_(pa.int32()))],
                ["doc_id", "item_id", "whole", "changed", "long", "windows"])

    return run


def telling_windows(windows: list[dict], coverage: float, in_a_row: int) -> set[tuple[int, int]]:
    """(size, hash) of a question's windows such that every leak holds at least one, rare ones where possible.

    A leak holds a share ``coverage`` of the places, so it cannot stay within fewer
    of them; just fewer are left out, those with the commonest windows.  Or it holds
    ``in_a_row`` neighbours, so the rarest of every stretch of that length is taken too.
    """
    place, nth = {}, {}
    for w in (w for w in windows if w["size"] > 0):
        place[w["place"]] = max(w["often"], place.get(w["place"], 0))
        nth[w["nth"]] = max(w["often"], nth.get(w["nth"], 0))
    needed = math.ceil(coverage * len(place) - 1e-6)
    common = set(sorted(place, key=lambda p: (-place[p], p))[: max(0, needed - 1)])
    runs = {min(range(i, i + in_a_row), key=nth.get) for i in range(len(nth) - in_a_row + 1)}
    return {(w["size"], w["hash"]) for w in windows if w["size"] < 0 or w["place"] not in common or w["nth"] in runs}


def _telling(coverage: float, in_a_row: int):
    """The telling windows of each question, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, windows in zip(batch.column("item_id").to_pylist(), batch.column("windows").to_pylist()):
                sizes, hashes = zip(*telling_windows(windows, coverage, in_a_row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(sizes), pa.int64()), pa.array(sizes, pa.int32()), pa.array(hashes, pa.int64())],
                    ["item_id", "size", "hash"])

    return run


def contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, in_a_row: int = IN_A_ROW,
                  windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """(doc_id, item_id, coverage, changed) for each benchmark question found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are unused.  ``coverage`` is the share of the question's windows found where
    the placeholders agree; it can be below the option of that name where
    ``in_a_row`` windows in a row were found.  ``changed`` tells that some values
    differ.  NULL and empty texts match nothing; rows with one id count as one document.  A
    question of one or two words is in every document that has these in a row.
    A benchmark of any size is matched in passes of ``windows_per_pass`` windows.
    """
    asked = benchmark.where("text is not null and item_id is not null").select(
        F.col("item_id").cast("long").alias("id"), "text").distinct()
    asked = stored(asked.mapInArrow(_questions, _FOUND), "benchmark-windows")
    distinct = asked.select("size", "hash").distinct()
    passes = int(distinct.count() // windows_per_pass) + 1
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    found = None
    for turn in range(passes):
        part = distinct.where(F.pmod(F.xxhash64("hash"), F.lit(passes)) == turn).toPandas()
        wanted = {int(n): np.sort(own.to_numpy(np.int64).view(np.uint64)) for n, own in part.groupby("size")["hash"]}
        hits = texts.mapInArrow(_matches(docs.sparkSession.sparkContext.broadcast(wanted)), _FOUND)
        found = hits if found is None else found.union(hits)

    found = stored(found, "document-windows")
    often = asked.groupBy("size", "hash").agg(F.count("*").alias("often"))
    telling = asked.join(often, ["size", "hash"]).groupBy(F.col("id").alias("item_id")).agg(  # one question's windows
        F.collect_list(F.struct("size", "hash", "place", "nth", "often")).alias("windows")).mapInArrow(
        _telling(coverage, in_a_row), "item_id long, size int, hash long")
    likely = found.select(F.col("id").alias("doc_id"), "size", "hash").join(telling, ["size", "hash"]).select(
        "doc_id", "item_id").distinct()
    held = likely.join(asked.withColumnRenamed("id", "item_id"), "item_id").alias("q").join(
        found.alias("d"), F.col("q.doc_id").eqNullSafe(F.col("d.id")) & (F.col("q.size") == F.col("d.size"))
        & (F.col("q.hash") == F.col("d.hash")))
    pairs = held.select(
        "doc_id", "item_id", F.col("q.place").alias("window"), "q.nth", (F.col("d.place") - F.col("q.place")).alias("shift"),
        F.col("q.slots").alias("old"), F.col("d.slots").alias("new"), (F.col("q.size") < 0).alias("whole"))
    # one stretch of a document laid over a question: at most the question's windows
    laid = pairs.groupBy("doc_id", "item_id", "shift", "whole").agg(
        F.collect_set(F.struct("window", "nth", "old", "new")).alias("laid"))
    fair = laid.select("doc_id", "item_id", "whole", "laid").mapInArrow(_agreeing(in_a_row), _AGREED)
    seen = fair.select("doc_id", "item_id", "whole", "changed", "long", F.explode("windows").alias("window")).groupBy(
        "doc_id", "item_id").agg(F.countDistinct(F.when(~F.col("whole"), F.col("window"))).alias("seen"),
                                 F.max("whole").alias("whole"), F.max("long").alias("long"),
                                 F.min("changed").alias("changed"))
    sizes = asked.groupBy(F.col("id").alias("item_id")).agg(
        F.countDistinct(F.when(F.col("size") > 0, F.col("place"))).alias("windows"))
    share = F.when(F.col("whole"), 1.0).otherwise(F.col("seen") / F.col("windows"))
    return seen.join(sizes, "item_id").where((share >= coverage) | F.col("long")).select(
        "doc_id", "item_id", share.alias("coverage"), "changed")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark question; rows without an id stay."""
    leaks = contamination(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in the documents."""
    return contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
