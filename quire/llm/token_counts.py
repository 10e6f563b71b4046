"""Token counts that follow edits without encoding a whole document again.

A document is cut where a tokenizer's pre-tokens are sure to part, whatever
stands around: between a non-space and a space that a letter follows.  The
pieces are the leaves of a segment tree that holds characters and tokens.  An
edit finds its leaves by descending the tree, encodes these again with as many
neighbours as the cut rule asks for, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
#: How the tokenizer splits text into pre-tokens, as published with its ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1000  # characters, up to the next sure cut
_CUT = re.compile(r"(?<=\S)(?= [^\W\d_])")

_encodings: dict[str, object] = {}


def encoding(ranks: bytes, name: str):
    """The tokenizer of a rank file's content, built once for each process."""
    if name not in _encodings:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        _encodings[name] = tiktoken.Encoding(name, pat_str=PATTERN, special_tokens={},
                                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
    return _encodings[name]


def _leaves(text: str, count) -> list[tuple[int, int]]:
    """(characters, tokens) of the text's pieces between sure cuts."""
    cuts, at = [0], LEAF
    while at < len(text) and (cut := _CUT.search(text, at)):
        cuts.append(cut.start())
        at = cut.start() + LEAF
    cuts.append(len(text))
    return [(b - a, count(text[a:b])) for a, b in zip(cuts, cuts[1:])]


class CountTree:
    """Segment tree over a text's leaves: node i holds the sums of 2i and 2i + 1; leaves start at ``width``."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens, self.width = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, text: str, count) -> CountTree:
        tree = cls(np.zeros(2, np.int64), np.zeros(2, np.int64))
        tree._lay(_leaves(text, count))
        return tree

    def _lay(self, leaves: list[tuple[int, int]]) -> None:
        """Make a new tree over leaves of (characters, tokens)."""
        width = self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.chars, self.tokens = np.zeros(2 * width, np.int64), np.zeros(2 * width, np.int64)
        for sums, own in zip((self.chars, self.tokens), zip(*leaves)):
            sums[width : width + len(own)] = own
            level = width
            while level > 1:
                sums[level // 2 : level] = sums[level : 2 * level].reshape(-1, 2).sum(axis=1)
                level //= 2

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def find(self, at: int) -> tuple[int, int]:
        """Leaf that holds character ``at`` (the last one, for the end) and where the leaf begins."""
        node, begin = 1, 0
        at = min(at, int(self.chars[1]) - 1)
        while node < self.width:
            node *= 2
            if at >= begin + self.chars[node]:
                begin += int(self.chars[node])
                node += 1
        return node, begin

    def _put(self, leaf: int, chars: int, tokens: int) -> None:
        more = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more[0]
            self.tokens[leaf] += more[1]
            leaf //= 2

    def replace(self, text: str, start: int, end: int, new: str, count) -> tuple[str, int]:
        """Put ``new`` for text[start:end]; gives the new text and the number of characters encoded."""
        after = text[:start] + new + text[end:]
        if not text:
            self._lay(_leaves(after, count))
            return after, len(after)
        (first, begin), (last, at) = self.find(max(0, start - 1)), self.find(end)
        stop, grown = at + int(self.chars[last]), len(new) - (end - start)
        while begin > 0 and not _CUT.match(after, begin):
            first, begin = self.find(begin - 1)
        while stop < len(text) and not _CUT.match(after, stop + grown):
            last, at = self.find(stop)
            stop = at + int(self.chars[last])
        part = after[begin : stop + grown]
        leaves, slots = _leaves(part, count), last + 1 - first
        if len(leaves) <= slots:
            for leaf, own in zip(range(first, last + 1), leaves + [(0, 0)] * (slots - len(leaves))):
                self._put(leaf, *own)
        else:
            old = list(zip(self.chars[self.width :].tolist(), self.tokens[self.width :].tolist()))
            old[first - self.width : last + 1 - self.width] = leaves
            self._lay([leaf for leaf in old if leaf[0]] or [(0, 0)])
        return after, len(part)


def _counter(shared, name: str):
    encode = encoding(shared.value, name).encode_ordinary
    return lambda text: len(encode(text)) if text else 0


def _ranks(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tree``, the segment tree's sums, from which edits go on.

    ``ranks`` is a tokenizer's rank file, by default one in the folder that
    TOKENIZER_DIR names.  NULL and empty texts have no tokens.  Columns of
    these two names are replaced.
    """
    path = _ranks(ranks)
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary
    docs = docs.drop("n_tokens", "tree")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared, path)
        for batch in batches:
            trees = [CountTree.build(t.as_py() or "", count) for t in batch.column("text")]
            sums = pa.StructArray.from_arrays([pa.array([t.chars for t in trees], pa.list_(pa.int64())),
                                               pa.array([t.tokens for t in trees], pa.list_(pa.int64()))], ["chars", "tokens"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([t.total for t in trees], pa.int64()), sums],
                                             [*batch.schema.names, "n_tokens", "tree"])

    schema = docs.withColumns({"n_tokens": F.lit(0).cast("long"), "tree": F.lit(None).cast(
        "struct<chars:array<long>,tokens:array<long>>")}).schema
    return docs.mapInArrow(run, schema)


def apply_edits(counted: DataFrame, ranks: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to counted texts and bring ``text``, ``n_tokens`` and ``tree`` up to date.

    ``edits`` is an array of (start, end, new), applied in order, each in
    characters of the text as the edits before left it; places beyond the text
    count as its end.  ``n_encoded`` tells how many characters were encoded again.
    """
    path = _ranks(ranks)
    with open(path, "rb") as file:
        shared = counted.sparkSession.sparkContext.broadcast(file.read())
    counted = counted.drop("n_encoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared, path)
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            texts, totals, chars, tokens, encoded = [], [], [], [], []
            for text, sums, edits in zip(columns["text"], columns["tree"], columns["edits"]):
                text, work, sums = text.as_py(), 0, sums.as_py()
                tree = CountTree(np.array(sums["chars"], np.int64), np.array(sums["tokens"], np.int64))
                for edit in edits.as_py() or []:
                    old = text or ""
                    start = min(max(edit["start"], 0), len(old))
                    end = min(max(edit["end"], start), len(old))
                    text, size = tree.replace(old, start, end, edit["new"] or "", count)
                    work += size
                texts.append(text), totals.append(tree.total), encoded.append(work)
                chars.append(tree.chars), tokens.append(tree.tokens)
            columns |= {"text": pa.array(texts, pa.string()), "n_tokens": pa.array(totals, pa.int64()),
                        "tree": pa.StructArray.from_arrays([pa.array(chars, pa.list_(pa.int64())),
                                                            pa.array(tokens, pa.list_(pa.int64()))], ["chars", "tokens"]),
                        "n_encoded": pa.array(encoded, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return counted.mapInArrow(run, counted.withColumn("n_encoded", F.lit(0).cast("long")).schema)
