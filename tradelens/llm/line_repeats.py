"""Removing passages of three or more lines that stood earlier in the corpus.

Every three consecutive lines of a document form a window. A window's first place in
the corpus is sent back to its document; each window for which nothing comes back is a
repeat, and the lines under such windows go. So a window that stands in a large share of
all documents still sends one message.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import corpus_table
from tradelens.llm.text import blocks, covered

LINES = 3


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        digests, owners, places = [], [], []
        for i, text in enumerate(_texts(block)):
            ends = [-1, *np.flatnonzero(np.frombuffer(text, np.uint8) == 10).tolist(), len(text)]
            count = max(0, len(ends) - LINES)
            digests += [xxhash.xxh3_128_digest(text[ends[k] + 1 : ends[k + LINES]]) for k in range(count)]
            places += range(count)
            owners += [i] * count
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), block.rows.column("doc_id").take(pa.array(owners, pa.int64())), pa.array(places, pa.int32())],
            ["window", "doc_id", "line"])


def _texts(block) -> list[bytes]:
    data, offsets = block.data.tobytes(), block.offsets.tolist()
    return [data[a:b] for a, b in zip(offsets, offsets[1:])]


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sizes, removed, texts = [], [], []
        for text, known, firsts in zip(_texts(block), block.rows.column("doc_id").is_valid().to_pylist(), block.rows.column("firsts").to_pylist()):
            lines = text.split(b"\n")
            again = np.ones(max(0, len(lines) - LINES + 1) if known else 0, dtype=bool)
            again[[k for k in firsts or () if k < len(again)]] = False
            again = np.flatnonzero(again)
            gone = covered(len(lines), again, again + LINES)
            sizes.append(len(lines) if text else 0)
            removed.append(int(gone.sum()))
            texts.append(b"\n".join([line for line, out in zip(lines, gone.tolist()) if not out]) if removed[-1] else text)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_lines", "n_removed", "text"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` and the remaining ``text`` of every document.

    Lines end at line feeds and are compared byte by byte, blank ones included. Of equal
    windows of three lines the one with the smallest identifier, then line number, stays;
    the lines of the others go, also where windows overlap or stand in one document. Windows
    are judged on the input, not on what is left. Texts of fewer lines stay whole. A null text
    counts as empty; documents without an identifier stay whole and make no window a repeat.
    Rows that share an identifier count as one document.
    """
    texts = docs.select("doc_id", "text")
    windows = texts.where("doc_id is not null").mapInArrow(_windows, "window binary, doc_id long, line int")
    firsts = windows.groupBy("window").agg(F.min(F.struct("doc_id", "line")).alias("at")).select("at.*")
    firsts = firsts.groupBy(F.col("doc_id").alias("home")).agg(F.collect_list("line").alias("firsts"))
    return texts.join(firsts, F.col("doc_id") == F.col("home"), "left").select("doc_id", "text", "firsts").mapInArrow(
        _cleaned, "doc_id long, n_lines long, n_removed long, text string")


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses, with the checksum of what is left."""
    cleaned = drop_repeated_lines(corpus_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
