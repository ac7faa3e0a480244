"""Fill-in-the-middle training texts, arranged as piece tables.

A document is never copied while it is cut and put in order. It is a list of pieces,
each a span of one of two buffers that never change: the text, or the sentinels. Cutting
splits a piece, an arrangement permutes the parts and puts a sentinel before each, and
the inverse permutation restores the text. Checksums read the pieces one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import corpus_table
from tradelens.llm.text import blocks

SENTINELS = (b"<P>", b"<M>", b"<S>")  # before the prefix, the middle and the suffix
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}  # prefix 0, middle 1, suffix 2, in the order written

OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


class Piece(NamedTuple):
    buffer: memoryview
    start: int
    end: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        """The piece up to offset ``at`` of its buffer, and the rest."""
        return Piece(self.buffer, self.start, at), Piece(self.buffer, at, self.end)

    def view(self) -> memoryview:
        return self.buffer[self.start : self.end]

    def chars(self) -> int:
        """Code points: the bytes that don't continue one."""
        return int(np.count_nonzero((np.frombuffer(self.view(), np.uint8) & 0xC0) != 0x80))


_MARKS = tuple(Piece(memoryview(b"".join(SENTINELS)), 3 * k, 3 * k + 3) for k in range(3))


def checksum(pieces: Iterable[Piece]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.view())
    return digest.hexdigest()


def cut(text: bytes, first: int, second: int) -> list[Piece]:
    """Prefix, middle and suffix of ``text``, cut at two byte offsets."""
    whole = Piece(memoryview(text), 0, len(text))
    prefix, rest = whole.split(first)
    return [prefix, *rest.split(second)]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """The parts in the order of ``form``, each behind its sentinel."""
    return [piece for k in ORDERS[form] for piece in (_MARKS[k], parts[k])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of ``output`` that give the text again."""
    rest = Piece(memoryview(output), 0, len(output))
    if form == "plain":
        return [rest]
    parts: dict[int, Piece] = {}
    order = ORDERS[form]
    for k, following in zip(order, order[1:]):
        body = rest.split(rest.start + len(SENTINELS[k]))[1]
        parts[k], rest = body.split(output.index(SENTINELS[following], body.start))
    parts[order[-1]] = rest.split(rest.start + len(SENTINELS[order[-1]]))[1]
    return [parts[k] for k in sorted(parts)]


def _line_ends(text: bytes) -> np.ndarray:
    """Byte offsets at which the text may be cut: its start and the end of every line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    tail = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, tail]).astype(np.int64)


def _arranged(batches: Iterable[pa.RecordBatch], seed: int, rate: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows, ids = [], block.rows.column("doc_id").to_pylist()
        for doc_id, text in zip(ids, block.texts()):
            ends = _line_ends(text)
            draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
            cut_a, cut_b, use, order = (int(draws[k : k + 8], 16) for k in range(0, 32, 8))
            if not text or use % 100 >= rate or any(mark in text for mark in SENTINELS):
                form, sizes, pieces = "plain", (None, None), cut(text, 0, 0)
            else:
                form = "spm" if order % 100 < suffix_first else "psm"
                first, second = sorted((cut_a % len(ends), cut_b % len(ends)))
                parts = cut(text, int(ends[first]), int(ends[second]))
                sizes, pieces = (parts[0].chars(), parts[1].chars()), arrange(parts, form)
            rows.append((doc_id, len(ends) - 1, form, *sizes, b"".join(piece.view() for piece in pieces), checksum(pieces)))
        ids, n, forms, prefixes, middles, outputs, digests = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
             pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(digests)],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every document as a fill-in-the-middle text.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are left out. A text is cut at
    two ends of lines (or its start) into prefix, middle and suffix. ``form`` says how they are
    written: ``psm`` as ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` with the suffix
    first. Of 100 texts, ``rate`` are cut and the others stay ``plain``, as do empty texts and
    those that hold a sentinel; of 100 cut ones, ``suffix_first`` are ``spm``. Cuts and form
    depend on seed and identifier alone, so reruns and rows that share an identifier agree.

    Returns ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars`` (code points, null if
    plain), the text to train on as ``output``, and its SHA-256. A null text counts as empty; a
    null identifier is drawn for like any other.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _arranged(batches, seed, rate, suffix_first), OUTPUT)


def _restored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "output"):
        forms = block.rows.column("form").to_pylist()
        digests = [checksum(restore(output, form)) for output, form in zip(block.texts(), forms)]
        kept = block.rows.drop_columns(["output"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(digests, pa.string())], [*kept.schema.names, "restored_sha256"])


def restored_checksums(arranged: DataFrame) -> DataFrame:
    """Replace ``output`` by ``restored_sha256``, the checksum of the text rebuilt from ``output`` and ``form``."""
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in arranged.schema if field.name != "output")
    return arranged.mapInArrow(_restored, f"{schema}, restored_sha256 string")


def fill_in_middle_report(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut, with checksums of the training text and of the text restored from it."""
    return restored_checksums(fill_in_middle(corpus_table(spark, root, "documents")))
