"""Reorder texts so that a language model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, and a marker is put before each.
The blocks then change places inside one byte buffer: reversing two
neighbouring blocks and then both together exchanges them, so no second copy of
the text is built.  The same exchange in the other direction brings the exact
text back.

The id of a document and a seed decide whether and where it is cut, so every
run, and every attempt of a lost task, gives the same examples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from quire.llm.common import read, row_chunks, text_buffer

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
REORDERED = 90  # per cent of the texts; the others stay as they are
SUFFIX_FIRST = 20  # per cent of the reordered ones
PLAIN, PSM, SPM = "plain", "psm", "spm"


def exchange(buffer: bytearray, lo: int, cut: int, hi: int) -> None:
    """Swap the neighbouring blocks ``[lo, cut)`` and ``[cut, hi)`` in place by three reversals."""
    for a, b in ((lo, cut), (cut, hi), (lo, hi)):
        buffer[a:b] = buffer[a:b][::-1]


def arrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The marked text with its blocks in the order of ``form``; ``first`` and ``second`` are byte positions."""
    buffer = bytearray(text)
    if form == PLAIN:
        return buffer
    for place, marker in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[place:place] = marker
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer


def rearrange(output: bytes, form: str) -> bytearray:
    """The text that ``arrange`` was given."""
    buffer = bytearray(output)
    if form == PLAIN:
        return buffer
    lo = buffer.index(SUFFIX)
    cut = buffer.index(MIDDLE if form == PSM else PREFIX, lo)
    exchange(buffer, lo, cut, len(buffer))
    suffix = lo + len(buffer) - cut
    for place, marker in ((suffix, SUFFIX), (buffer.index(MIDDLE), MIDDLE), (0, PREFIX)):
        del buffer[place : place + len(marker)]
    return buffer


def plan(doc_id: object, text: bytes, characters: int, seed: int) -> tuple[str, int, int]:
    """Form of an example and the characters before and up to the end of its middle."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, use, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or use % 100 >= REORDERED or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return PLAIN, 0, 0
    return SPM if order % 100 < SUFFIX_FIRST else PSM, *sorted((a % (characters + 1), b % (characters + 1)))


def _strings(texts: list[bytearray]) -> pa.Array:
    return pa.array(texts, pa.binary()).view(pa.string())


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Runs of rows with the bytes of their texts, a bounded number of bytes at a time."""
    raw, ends = text_buffer(batch.column(column))
    for lo, hi in row_chunks(ends):
        yield lo, hi, [raw[a:b] for a, b in zip(ends[lo:hi], ends[lo + 1 : hi + 1])]


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs`` (doc_id, text).

    ``n``, ``prefix_chars`` and ``middle_chars`` count code points.  A NULL or
    empty text, and one that holds a marker itself, stays as it is: its form is
    ``plain`` and it has no prefix or middle.  Rows without an id are cut as if
    it was empty; rows that repeat an id and text repeat their example.  Other
    columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in _texts(batch, "text"):
                ids, rows, outputs = batch.column("doc_id").slice(lo, hi - lo), [], []
                for doc_id, raw in zip(ids.to_pylist(), texts):
                    starts, text = np.flatnonzero(raw & 0xC0 != 0x80), raw.tobytes()
                    form, first, second = plan(doc_id, text, len(starts), seed)
                    places = [int(starts[c]) if c < len(starts) else len(text) for c in (first, second)]
                    outputs.append(arrange(text, *places, form))
                    cuts = (None, None) if form == PLAIN else (first, second - first)
                    rows.append((len(starts), form, *cuts))
                counts, forms, before, inside = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(forms), pa.array(before, pa.int64()),
                     pa.array(inside, pa.int64()), _strings(outputs)], schema.names)

    schema = (StructType().add("doc_id", docs.schema["doc_id"].dataType).add("n", LongType()).add("form", StringType())
              .add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", StringType()))
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def restore(examples: DataFrame) -> DataFrame:
    """``examples`` with the exact text of each in ``restored``, rebuilt from ``output`` and ``form`` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, texts in _texts(batch, "output"):
                part = batch.slice(lo, hi - lo)
                back = [rearrange(raw.tobytes(), form) for raw, form in zip(texts, part.column("form").to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, _strings(back)], [*part.schema.names, "restored"])

    examples = examples.drop("restored")
    return examples.mapInArrow(run, StructType([*examples.schema.fields]).add("restored", StringType()))


def document_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and checksums of every document's example, and of the text restored from it."""
    examples = restore(fill_in_middle(read(spark, data_dir, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2("restored", 256).alias("restored_sha256"))
