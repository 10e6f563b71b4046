"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: case, accents, look-alike letters of other scripts and
digits in place of letters all become plain letters.  The lexicon holds word
beginnings that toxic texts have far more often than clean ones, weighted by
the logarithm of that ratio, and exception phrases in which such a beginning
is harmless.  The sum of a text's weights, plain and by its length, gives the
score through a logistic curve.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import held_out, read

SAMPLE = 20_000  # labelled documents that the lexicon and the curve are learned from
STEM = range(4, 9)  # letters of a word's beginning
LEAST_HITS, LEAST_SHARE, LEAST_RATIO = 5, 0.015, 20.0  # toxic texts with a term; their share of all; odds to clean ones
EXCEPTION_HITS = 3  # clean texts with a phrase that no toxic text has
CUTOFF = 0.3

#: Letters of other scripts that look like a Latin one.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁɡӏαβεικνορτυχ", "abekmhopctyxijsdgiabeiknoptux"))
#: Digits and signs written for a letter.
SUBSTITUTES = dict(zip("0134579@$!", "oieastgasi"))


class _Fold(dict):
    """Code point to folded text, worked out once for each character that occurs."""

    def __missing__(self, code: int) -> str:
        out = ""
        for c in unicodedata.normalize("NFKD", chr(code)).lower():
            c = SUBSTITUTES.get(c) or LOOK_ALIKES.get(c) or c
            out += "" if unicodedata.combining(c) else c if c.isalnum() else " "
        self[code] = out
        return out


_fold = _Fold()


def fold(text: str | None) -> str:
    """Plain lower-case words with one space before, between and after."""
    return f" {' '.join((text or '').translate(_fold).split())} "


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            counts[toxic.as_py()].update(set(fold(text.as_py()).split()))
    for toxic, own in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(own), pa.int32()), pa.array(list(own), pa.string()),
                                          pa.array(list(own.values()), pa.int64())], ["toxic", "word", "hits"])


class Lexicon:
    """Word beginnings with weights, and exception phrases that cancel the matches inside them."""

    def __init__(self, weights: dict[str, float], exceptions: list[str] = (), curve=(0.0, 0.0, 0.0)):
        self.weights, self.exceptions, self.curve = weights, exceptions, np.array(curve)
        self._automaton = None

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}  # each process builds its own

    def matches(self, folded: str) -> list[tuple[int, float]]:
        """(position, weight) of every match that no exception phrase covers."""
        if not self.weights:
            return []
        if self._automaton is None:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for phrase in self.exceptions:
                automaton.add_word(phrase, (len(phrase), 0.0))
            for stem, weight in self.weights.items():
                automaton.add_word(stem, (len(stem), weight))
            automaton.make_automaton()
            self._automaton = automaton
        found = sorted((end - size + 1, weight, end) for end, (size, weight) in self._automaton.iter(folded))
        kept, safe = [], -1  # the furthest end of the exceptions begun so far; they weigh nothing and come first
        for start, weight, end in found:
            if not weight:
                safe = max(safe, end)
            elif end > safe:
                kept.append((start, weight))
        return kept

    def features(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the summed weights, and of their sum for each thousand characters."""
        folded = fold(text)
        total = sum(w for _, w in self.matches(folded))
        return float(np.log1p(total)), float(np.log1p(1000 * total / len(folded)))

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + features @ self.curve[1:], -30, 30)))


def _contexts(lexicon: Lexicon):
    """The words around each match: alone, with the word before, with the word after."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                folded, seen = fold(text.as_py()), set()
                for at, _ in lexicon.matches(folded):
                    end = folded.index(" ", at + 1)
                    before, after = folded.rfind(" ", 0, at), folded.find(" ", end + 1)
                    seen.add(folded[at : end + 1])
                    seen |= {folded[before : end + 1]} if before >= 0 else set()
                    seen |= {folded[at : after + 1]} if after >= 0 else set()
                rows += [(toxic.as_py(), phrase) for phrase in seen]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                              pa.array([r[1] for r in rows], pa.string())], ["toxic", "phrase"])

    return run


def _features(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([shared.value.features(t.as_py()) for t in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(found)),
                                              pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             ["doc_id", "score", "total", "density"])

    return run


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly held towards zero."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn from up to ``sample`` rows of ``labels`` (doc_id, toxic 0 or 1), chosen by a hash of the id.

    Rows with a NULL id or label teach nothing.  Without both toxic and clean rows
    the lexicon is empty and every text gets the share of toxic rows, drawn towards
    a quarter by two rows' weight: low for clean rows alone or none at all.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    texts = texts.dropDuplicates(["text", "toxic"])  # copies of one toxic text would make its rare words look toxic
    size = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    if len(size) < 2:
        share = (size.get(1, 0) + 0.5) / (sum(size.values()) + 2)
        return Lexicon({}, curve=(float(np.log(share / (1 - share))), 0.0, 0.0))
    split = {side: F.sum(F.when(F.col("toxic") == side, F.col("hits")).otherwise(0)) for side in (0, 1)}
    words = texts.select("text", "toxic").mapInArrow(_words, "toxic int, word string, hits long").groupBy("word").agg(
        split[0].alias("clean"), split[1].alias("toxic"))
    stems = F.array_distinct(F.array(*[F.concat(F.lit(" "), F.substring("word", 1, n)) for n in STEM],
                                     F.concat(F.lit(" "), "word", F.lit(" "))))
    ratio = (F.col("toxic") + 0.5) / (size[1] + 1) / ((F.col("clean") + 0.5) / (size[0] + 1))
    strong = words.where(F.length("word") >= STEM[0]).select(F.explode(stems).alias("stem"), "clean", "toxic").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).withColumn("ratio", ratio).where(
        (F.col("toxic") >= max(LEAST_HITS, LEAST_SHARE * size[1])) & (F.col("ratio") >= LEAST_RATIO))
    weights: dict[str, float] = {}
    for stem, value in sorted(((r.stem, r.ratio) for r in strong.collect()), key=lambda r: (len(r[0]), r[0])):
        if not any(stem[:n] in weights for n in range(2, len(stem))):
            weights[stem] = float(np.log(value))
    lexicon = Lexicon(weights)
    around = texts.select("text", "toxic").mapInArrow(_contexts(lexicon), "toxic int, phrase string").groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    harmless = around.where((F.col("toxic") == 0) & (F.col("all") >= EXCEPTION_HITS)).select("phrase").collect()
    lexicon = Lexicon(weights, sorted(r[0] for r in harmless if r[0] not in weights))
    measured = texts.select("doc_id", "text").mapInArrow(
        _features(docs.sparkSession.sparkContext.broadcast(lexicon)), _scored(docs)).join(F.broadcast(chosen), "doc_id")
    known = measured.select("total", "density", "toxic").toPandas()  # at most ``sample`` rows of three numbers
    lexicon.curve = _fit(known[["total", "density"]].to_numpy(float), known["toxic"].to_numpy(float))
    return Lexicon(weights, lexicon.exceptions, lexicon.curve)


def _scored(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, total double, density double"


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for every row, from the whole text alone; empty texts score as texts without matches."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    return docs.select("doc_id", "text").mapInArrow(_features(shared), _scored(docs)).select("doc_id", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, chosen by id, is held out of learning."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    found = score(docs, learn(docs, labels.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
