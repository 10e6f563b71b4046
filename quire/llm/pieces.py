"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie.

The vocabulary's pieces lie in a double-array trie over UTF-8 bytes.  Encoding
picks the segmentation with the largest sum of log scores; characters that no
piece covers fall back to byte pieces.  A space is the vocabulary's white-space
marker, and a text starts with one extra marker, which decoding takes off, so
decoding returns the exact text.

No piece crosses from a word into the next space, so a text's words are
segmented one by one.  Each distinct word of a chunk is walked through the trie
and segmented once, all of them together as array operations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quire.llm.common import mix, read, row_chunks, text_buffer

MARKER = "▁"
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece
VOCABULARY = "piece_bpe_32k.model"

_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15 & ~7 | 5)


def load_vocabulary(path: str) -> tuple[list[tuple[bytes, float, int]], list[int]]:
    """Pieces (bytes with spaces for markers, log score, id) and the ids of the 256 bytes.

    A vocabulary of merges has whole numbers as its scores, which only rank the
    pieces; by Zipf's law, the piece of rank r then has a share of 1/r, scaled to add
    up to 1, and the logarithm of that is its score.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in usual], float)
    if np.array_equal(scores, np.round(scores)):
        rank = np.empty(len(scores))
        rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
        scores = -np.log(rank) - np.log(np.sum(1 / rank))
    pieces = [(model.id_to_piece(i).replace(MARKER, " ").encode(), float(s), i) for i, s in zip(usual, scores)]
    single = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(model.is_byte(i) for i in single):
        raise ValueError("the vocabulary has no byte pieces")
    return pieces, single


class DoubleArrayTrie:
    """Next state of s on byte c is ``t = base[s] + c`` if ``check[t] == s``; ``value[t]`` is a piece or -1."""

    def __init__(self, keys: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for number, key in enumerate(keys):
            node = 0
            for c in key:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][c]
            ends[node] = number
        size = 2 * len(children) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        used = bytearray(size)
        used[0], free, states = 1, 1, [(0, 0)]
        for node, state in states:
            own = sorted(children[node])
            if not own:
                continue
            while used[free]:
                free += 1
            first = at = max(free, own[0] + 1)
            while any(used[at - own[0] + c] for c in own):
                at += 1
            if at > first + 256:  # the array is dense up to here: leave the gaps
                free = at
            self.base[state] = at - own[0]
            for c in own:
                t = at - own[0] + c
                if t + 512 >= len(used):
                    used.extend(bytes(size))
                    self.base = np.append(self.base, np.zeros(size, np.int32))
                    self.check, self.value = (np.append(x, np.full(size, -1, np.int32)) for x in (self.check, self.value))
                used[t], self.check[t], self.value[t] = 1, state, ends[children[node][c]]
                states.append((children[node][c], t))


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs (start, length), one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Pieces:
    """A vocabulary ready to encode and decode runs of texts."""

    def __init__(self, pieces: list[tuple[bytes, float, int]], single: list[int]):
        if any(b" " in p.lstrip(b" ") for p, _, _ in pieces):
            raise ValueError("pieces that cross into a following space are not supported")
        self.trie = DoubleArrayTrie([p for p, _, _ in pieces])
        self.scores = np.array([s for _, s, _ in pieces])
        self.ids = np.array([i for _, _, i in pieces], np.int32)
        self.single = np.array(single, np.int32)
        self.unknown = float(self.scores.min()) - UNKNOWN_PENALTY
        strings = {i: p for p, _, i in pieces} | {i: bytes([b]) for b, i in enumerate(single)}
        held = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.lengths = np.array([len(p) for p in held])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(held), np.uint8)

    def _edges(self, raw: np.ndarray, stop: np.ndarray):
        """All (start, length, piece) in the words of ``raw``; ``stop`` is each byte's word end."""
        heads = np.flatnonzero((raw & 0xC0) != 0x80)
        width = np.diff(np.append(heads, len(raw)))
        at, state, depth, found = heads, np.zeros(len(heads), np.int32), 0, []
        alone = np.zeros(len(raw), bool)
        size = np.zeros(len(raw), np.int64)
        size[heads] = width
        while len(at):
            inside = at + depth < stop[at]
            at, state = at[inside], state[inside]
            nxt = self.trie.base[state] + raw[at + depth]
            ok = self.trie.check[nxt] == state
            at, state = at[ok], nxt[ok]
            depth += 1
            piece = self.trie.value[state]
            hit = piece >= 0
            found.append((at[hit], np.full(int(hit.sum()), depth), piece[hit]))
            alone[at[hit][size[at[hit]] == depth]] = True
        lost = heads[~alone[heads]]
        found.append((lost, size[lost], np.full(len(lost), -1)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _segment(self, raw: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best ids of each word (begin, length) of ``raw`` in a row, and how many each word has."""
        word = np.repeat(np.arange(len(begin)), lengths)
        start, length, piece = self._edges(raw, (begin + lengths)[word])
        score = np.where(piece >= 0, self.scores[piece], self.unknown)
        end = start + length
        place = end - begin[word[start]]
        order = np.lexsort((-length, end, place))  # by distance into the word, then longest piece first
        start, length, piece, score, end, place = (x[order] for x in (start, length, piece, score, end, place))
        node = np.arange(len(raw) + 1) + word[np.minimum(np.arange(len(raw) + 1), len(raw) - 1)]  # a node before and after each byte
        node_start, node_end = node[start], end + word[start]
        best, back = np.zeros(len(raw) + len(begin) + 1), np.full(len(raw) + len(begin) + 1, -1)
        cuts = np.flatnonzero(np.diff(place, prepend=-1))
        for lo, hi in zip(cuts, np.append(cuts[1:], len(place))):
            total = best[node_start[lo:hi]] + score[lo:hi]
            first = np.flatnonzero(np.diff(node_end[lo:hi], prepend=-1))
            most = np.maximum.reduceat(total, first)
            runs = np.diff(np.append(first, hi - lo))
            match = np.where(total == np.repeat(most, runs), np.arange(lo, hi), len(place))
            best[node_end[lo + first]], back[node_end[lo + first]] = most, np.minimum.reduceat(match, first)
        taken, at, own = [], begin + lengths + np.arange(len(begin)), np.arange(len(begin))
        while len(at):
            edge = back[at]
            taken.append((own, edge))
            at = node_start[edge]
            more = at > begin[own] + own
            at, own = at[more], own[more]
        own, edge = (np.concatenate(x) for x in zip(*taken))
        order = np.lexsort((start[edge], own))
        own, edge = own[order], edge[order]
        known = piece[edge] >= 0
        width = np.where(known, 1, length[edge])
        out = np.repeat(self.ids[piece[edge]], width)
        spell = ~np.repeat(known, width)
        out[spell] = self.single[raw[_ragged(start[edge][~known], length[edge][~known])]]
        return out, np.bincount(own, width, len(begin)).astype(np.int64)

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the texts in a byte buffer, and each text's offsets in them."""
        texts = np.flatnonzero(np.diff(offsets))
        if not len(texts):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        marked = np.insert(raw, offsets[texts], 32)
        heads = offsets[texts] + np.arange(len(texts))
        space = marked == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[heads] = True
        begin = np.flatnonzero(first)
        lengths = np.diff(np.append(begin, len(marked)))
        powers = np.full(int(lengths.max()), _STEP)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        place = np.arange(len(marked)) - np.repeat(begin, lengths)
        names = mix(np.add.reduceat(_BYTE[marked] * powers[place], begin))
        _, index, inverse = np.unique(names, return_index=True, return_inverse=True)
        own = lengths[index]
        ids, counts = self._segment(marked[_ragged(begin[index], own)], np.cumsum(own) - own, own)
        each = counts[inverse]
        out = ids[_ragged((np.cumsum(counts) - counts)[inverse], each)]
        ends = np.concatenate(([0], np.cumsum(each)))
        bounds = np.searchsorted(begin, np.append(heads, len(marked)))
        result = np.zeros(len(offsets), np.int64)
        result[texts + 1] = np.diff(ends[bounds])
        return out, np.cumsum(result)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts as a byte buffer and offsets; each text loses its leading marker."""
        lengths = self.lengths[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))[offsets]
        raw = self.bytes[_ragged(self.starts[ids], lengths)]
        full = np.flatnonzero(np.diff(ends))
        marked = full[raw[ends[full]] == 32]
        taken = np.zeros(len(offsets), np.int64)
        taken[marked + 1] = 1
        return np.delete(raw, ends[marked]), ends - np.cumsum(taken)


_TOKENS = "tokens array<int>, n_tokens long, restored boolean"


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            raw, offsets = text_buffer(batch.column("text"))
            for lo, hi in row_chunks(offsets):
                part, own = raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
                ids, bounds = model.encode(part, own)
                back, ends = model.decode(ids, bounds)
                exact = len(back) == len(part) and np.array_equal(ends, own)
                wrong = np.concatenate(([0], np.cumsum(back != part))) if exact else None
                same = np.diff(wrong[own]) == 0 if exact else np.array(
                    [back[a:b].tobytes() == part[c:d].tobytes() for a, b, c, d in zip(ends, ends[1:], own, own[1:])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                     pa.array(np.diff(bounds)), pa.array(same)], ["doc_id", "tokens", "n_tokens", "restored"])

    return run


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, tokens, n_tokens, restored) for every row of ``docs`` (doc_id, text; others unused).

    ``vocabulary`` is a SentencePiece model file with byte pieces; by default
    the one in the folder that TOKENIZER_DIR names.  Only the Spark driver reads
    it.  ``restored`` tells that decoding gives the text back byte by byte.
    NULL and empty texts have no tokens.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(*load_vocabulary(path)))  # as large as the vocabulary
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encode(shared), f"doc_id {kind}, {_TOKENS}")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them again."""
    return encode(read(spark, data_dir, "documents"))
