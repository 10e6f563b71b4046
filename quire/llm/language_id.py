"""Language identification with one bit-sliced Bloom filter for all languages.

Every cell of the filter is a bitmask with one bit for each language.  Setting
an n-gram for a language sets that language's bit in a few cells; reading the
same cells and AND-ing them returns all languages that hold the n-gram at
once.  Per text, the bits are counted by language, corrected for the share of
n-grams that a filter this full reports by mistake, and the best language wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import held_out, mix, read, row_chunks, text_buffer

SAMPLE_PER_LANGUAGE = 3_000  # learning texts of a language: bounds what training moves
LEAST_SHARE = 0.01  # of a language's learning texts that hold an n-gram
LEAST_RATIO = 0.2  # of the share that the n-gram has where it is most common
CELL_BITS, PROBES = 19, 3
UNKNOWN = "und"
LEAST_SCORE = 0.15  # below this, a text is in none of the known languages
GRAMS = (3, 4)
RUN_BYTES = 1 << 18  # text whose n-grams are held at once, some 60 bytes for each of its own

_letters: list[np.ndarray] = []


def _lower() -> np.ndarray:
    """Lower-case code point of every letter, 0 for everything else."""
    if not _letters:
        table = np.zeros(sys.maxunicode + 1, np.uint32)
        for c in range(0x40000):  # no letter has a code point beyond
            if chr(c).isalpha():
                low = chr(c).lower()
                table[c] = ord(low) if len(low) == 1 else c
        _letters.append(table)
    return _letters[0]


def text_grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of texts as (hashes of their letter n-grams, offsets of each text's n-grams).

    An n-gram is a letter run inside a word or at its edge; case doesn't count.
    """
    raw, offsets = text_buffer(column)
    for lo, hi in row_chunks(offsets, RUN_BYTES):
        part = raw[offsets[lo] : offsets[hi]]
        begins = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))[offsets[lo : hi + 1] - offsets[lo]]
        code = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        spaced = np.zeros(len(code) + hi - lo + 2, np.uint64)  # a gap before, between and after texts
        at = np.arange(len(code)) + np.repeat(np.arange(1, hi - lo + 1), np.diff(begins))
        spaced[at] = _lower()[code]
        edges = begins + np.arange(hi - lo + 1)
        found, places = [], []
        for n in GRAMS:
            inner = np.ones(max(0, len(spaced) - n + 1), bool)
            packed = np.zeros(len(inner), np.uint64)
            for k in range(n):
                piece = spaced[k : k + len(inner)]
                packed = packed * np.uint64(0x1F123BB5) + piece
                if 0 < k < n - 1:
                    inner &= piece > 0
            where = np.flatnonzero(inner)
            found.append(mix(packed[where] + np.uint64(n)))
            places.append(where)
        grams, places = np.concatenate(found), np.concatenate(places)
        order = np.argsort(places, kind="stable")
        yield grams[order], np.searchsorted(places[order], edges)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each learning text: its language and distinct n-grams."""
    for batch in batches:
        langs, row = batch.column("lang"), 0
        for grams, bounds in text_grams(batch.column("text")):
            own = [np.unique(grams[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            names = langs.slice(row, len(own)).take(pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own])))
            row += len(own)
            yield pa.RecordBatch.from_arrays([names, pa.array(np.concatenate(own))], ["lang", "gram"])


class LanguageFilter:
    """The filter's cells (words of 64 languages each), and how often each language's bit lies by chance."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        self.cells = np.zeros((-(-len(grams) // 64) or 1, 1 << CELL_BITS), np.uint64)
        for i, name in enumerate(self.languages):
            for cell in self.probes(grams[name].view(np.uint64)):
                self.cells[i // 64, cell] |= np.uint64(1 << i % 64)
        full = [np.mean(self.cells[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(grams))]
        self.chance = np.array(full) ** PROBES

    @staticmethod
    def probes(grams: np.ndarray) -> list[np.ndarray]:
        return [(grams >> np.uint64(CELL_BITS * k)) & np.uint64((1 << CELL_BITS) - 1) for k in range(PROBES)]

    def rates(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language holds, corrected for chance hits."""
        total = np.diff(bounds)
        out = np.zeros((len(total), len(self.languages)))
        cells = self.probes(grams)
        for word, masks in enumerate(self.cells):
            held = masks[cells[0]]
            for cell in cells[1:]:
                held &= masks[cell]
            for i in range(word * 64, min(len(self.languages), word * 64 + 64)):
                ones = np.concatenate(([0], np.cumsum(held >> np.uint64(i % 64) & np.uint64(1)))).astype(np.int64)
                out[:, i] = ones[bounds[1:]] - ones[bounds[:-1]]
        out = out / np.maximum(total, 1)[:, None]
        return np.clip((out - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)


def learn(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageFilter:
    """Fit the filter on about ``sample`` texts of each value of ``lang`` (twice that at most), by a hash of doc_id.

    Rows without lang or text teach nothing.  n-grams that a language shows in
    few texts, or far less than another language does, stay out of its filter.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    found = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not found:
        return LanguageFilter({})
    share = F.create_map(*[F.lit(x) for lang, n in found.items() for x in (lang, max(1, n // sample))])[F.col("lang")]
    texts = known.where(F.pmod(F.xxhash64("doc_id"), share) == 0).select("lang", "text")
    sizes = {r[0]: r[1] for r in texts.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter({})
    counts = texts.mapInArrow(_counted, "lang string, gram long").groupBy("lang", "gram").count()
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    common = counts.withColumn("share", F.col("count") / size).where(F.col("share") >= LEAST_SHARE)
    top = common.groupBy("gram").agg(F.max("share").alias("top"))
    kept = common.join(top, "gram").where(F.col("share") >= LEAST_RATIO * F.col("top")).select("lang", "gram").toPandas()
    return LanguageFilter({name: kept["gram"][kept["lang"] == name].to_numpy(np.int64) for name in sizes})


def _predictions(model: LanguageFilter, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text."""
    names = np.array([*model.languages, UNKNOWN], object)
    langs, scores = [np.empty(0, int)], [np.empty(0)]
    for grams, bounds in text_grams(texts):
        rates = model.rates(grams, bounds) if model.languages else np.zeros((len(bounds) - 1, 1))
        best, some = np.argmax(rates, axis=1), np.diff(bounds) > 0
        langs.append(np.where(some, best, len(names) - 1))
        scores.append(np.where(some, rates[np.arange(len(best)), best], 0.0))
    return names[np.concatenate(langs)], np.concatenate(scores)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from the whole text alone.

    ``score`` is the corrected share of the text's n-grams that the predicted
    language holds.  Texts that are NULL or have no letters are ``und`` with
    score 0; ties go to the language first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = _predictions(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def keep_known(docs: DataFrame, model: LanguageFilter, least: float = LEAST_SCORE) -> DataFrame:
    """The rows, with all their columns, whose text is in one of the model's languages.

    Rejected are texts without letters, and those of whose n-grams no language
    holds a share of ``least``.  A model without languages rejects everything.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = _predictions(shared.value, batch.column("text"))
            yield batch.filter(pa.array((langs != UNKNOWN) & (scores >= least), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter, chosen by id, is held out of learning."""
    docs = read(spark, data_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
