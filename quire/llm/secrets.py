"""Secrets in text, found with Spark expressions only.

Three patterns find secrets that announce themselves: values assigned to a
password-like name, cloud access keys, and long hex strings.  Two character
Markov models then judge every other long run of key characters: one learned
from the values the patterns found, one from the ordinary words and identifiers
around them.  A run is reported where the random model explains it far better
(log-likelihood ratio).  Spans count code points, with an exclusive end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
WORD = r"[A-Za-z0-9+/_=-]{6,}"
KINDS = ("assign", "access", "hex", "random")
#: Some thousand characters up to a place that lies inside no match of the patterns above: a sign that none of
#: them allows, or a space between two words.  Long texts are worked on in such pieces.
PIECE = r"""(?s).{1,4000}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<=[A-Za-z0-9])\x20(?=[A-Za-z0-9])|\z)"""

SAMPLE_DOCS = 20_000  # documents that the models learn from
LEAST_RATIO = 14.0  # natural log: random must be a million times likelier
STATES = 29  # a-z, any digit, any capital, any sign
_FROM = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
_TO = "{" * 10 + "|" * 26 + "}" * 5
_SPAN = "array<struct<start:long,kind:int,end:long>>"


def _found(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of all matches of ``pattern``; ``keep`` gives (group, least length) to accept one.

    The pieces between matches and the matches alternate, so their lengths
    add up to the positions.
    """
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(keep[0])) if keep else whole
    least = keep[1] if keep else 0
    steps = F.zip_with(
        F.slice(F.transform(F.split(text, pattern, -1), lambda s: F.length(s).cast("long")), F.lit(1), F.size(whole)),
        F.zip_with(whole, value, lambda w, v: F.struct(F.length(w).cast("long").alias("size"), (F.length(v) >= least).alias("ok"))),
        lambda gap, m: F.struct(gap.alias("gap"), m["size"].alias("size"), m["ok"].alias("ok")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + m["size"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["ok"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(steps, start, add, lambda s: s["spans"])).otherwise(
        F.array().cast(_SPAN))


def _states(token: Column) -> Column:
    """Model state of each character: 0-25 for a-z, then digit, capital, sign."""
    return F.transform(F.split(F.translate(token, _FROM, _TO), ""), lambda c: F.ascii(c) - 97)


def _steps(token: Column) -> Column:
    """Transition numbers of a token's neighbouring characters."""
    states, n = _states(token), F.length(token) - 1
    return F.zip_with(F.slice(states, F.lit(1), n), F.slice(states, F.lit(2), n), lambda a, b: a * STATES + b)


def learn(docs: DataFrame, sample: int = SAMPLE_DOCS) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character transition.

    Random samples are the values that the patterns find in about ``sample``
    documents; ordinary samples are the other words and identifiers there.
    Each transition starts with one count, so models without samples agree.
    """
    share = max(1, docs.count() // sample)
    text = F.coalesce("text", F.lit(""))
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select(text.alias("text"))
    secrets = F.concat(F.regexp_extract_all("text", F.lit(ASSIGN[0]), F.lit(2)),
                       F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)),
                       F.regexp_extract_all("text", F.lit(HEX), F.lit(0)))
    rest = F.regexp_replace(F.regexp_replace("text", ASSIGN[0], " "), f"{ACCESS}|{HEX}", " ")
    labelled = part.select(F.explode(F.array(
        F.struct(F.lit(1).alias("random"), F.filter(secrets, lambda s: F.length(s) >= ASSIGN[1]).alias("tokens")),
        F.struct(F.lit(0).alias("random"), F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)).alias("tokens")))).alias("s"))
    tokens = labelled.select("s.random", F.explode("s.tokens").alias("token")).groupBy("random", "token").count()
    clean = F.regexp_replace("token", r"\.", "")
    steps = tokens.select("random", F.explode(_steps(clean)).alias("step")).groupBy("random", "step").count()
    counts = [[1.0] * STATES**2 for _ in range(2)]
    for random, step, n in steps.collect():  # at most two rows a transition
        counts[random][step] += n
    logs = []
    for own in counts:
        rows = [sum(own[s * STATES:(s + 1) * STATES]) for s in range(STATES)]
        logs.append([math.log(n / rows[i // STATES]) for i, n in enumerate(own)])
    return [a - b for a, b in zip(logs[1], logs[0])]


def _pieces(model: list[float], least_ratio: float) -> Column:
    """``text`` in pieces: (text, spans), with the spans of each by start, then kind, counted from its own start."""
    table = F.lit(model)

    def patterns(text: Column) -> Column:
        base = F.concat(_found(text, ASSIGN[0], 0, (2, ASSIGN[1])), _found(text, ACCESS, 1), _found(text, HEX, 2))
        return F.struct(text.alias("text"), F.array_sort(base).alias("base"))

    def models(piece: Column) -> Column:
        def random(span: Column) -> Column:
            ratio = F.aggregate(_steps(_cut(piece["text"], span["start"], span["end"])), F.lit(0.0),
                                lambda total, step: total + F.get(table, step))
            covered = F.aggregate(  # how far the patterns' spans reach from the run's start without a gap
                piece["base"], span["start"], lambda at, s: F.when(s["start"] <= at, F.greatest(at, s["end"])).otherwise(at))
            return (covered < span["end"]) & (ratio >= least_ratio)

        runs = F.filter(_found(piece["text"], RUN, 3), random)
        return F.struct(piece["text"].alias("text"), F.array_sort(F.concat(piece["base"], runs)).alias("spans"))

    whole = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PIECE), F.lit(0))
    return F.transform(F.transform(whole, patterns), models)


def _cut(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def with_spans(docs: DataFrame, model: list[float], least_ratio: float = LEAST_RATIO,
               name: str = "secret_spans") -> DataFrame:
    """``docs`` with a column ``name``: (start, kind, end) of all secrets, by start, then kind.

    ``kind`` numbers KINDS.  The models add a run unless the patterns' spans cover
    all of it, so spans can overlap.  NULL and empty texts have no spans.  A column
    of that name is replaced.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def place(state: Column, piece: Column) -> Column:
        moved = F.transform(piece["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + F.length(piece["text"])).alias("at"),
                        F.when(F.size(moved) > 0, F.concat(state["spans"], F.array(moved))).otherwise(state["spans"]).alias("spans"))

    return docs.withColumn(name, F.aggregate(_pieces(model, least_ratio), start, place, lambda s: F.flatten(s["spans"])))


def redact(docs: DataFrame, mark: str = "<secret>", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; rows and other columns stay.

    NULL texts stay NULL and empty ones empty.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def clean(piece: Column) -> Column:
        def cut(state: Column, span: Column) -> Column:
            fresh = span["start"] >= state["at"]
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(
                state["done"], _cut(piece["text"], state["at"], span["start"]), F.lit(mark))).otherwise(state["done"]).alias("done"))

        left = F.aggregate(piece["spans"], start, cut, lambda s: F.concat(
            s["done"], _cut(piece["text"], s["at"], F.length(piece["text"]))))
        return F.when(F.size(piece["spans"]) > 0, left).otherwise(piece["text"])

    whole = F.array_join(F.transform(_pieces(learn(docs), least_ratio), clean), "")
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), whole))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each pattern it holds, a digest of these, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = with_spans(docs, learn(docs)).select("doc_id", "secret_spans")
    base = F.filter("secret_spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", _count(0).alias("n_assign"), _count(1).alias("n_access"), _count(2).alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secret_spans")).alias("spans"))


def _count(kind: int) -> Column:
    return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
