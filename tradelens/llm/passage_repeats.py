"""Removing word passages that also stand in an earlier document, by seed and extend.

Seeds are winnowed: of the short word runs in every window of thirteen words, the one
with the smallest hash is chosen, so two equal windows always share their seed. Seeds
that only one document has rule out most of the text. Around each shared seed the match
is extended to both sides as far as whole windows agree with an earlier document; merged,
they give the maximal repeats of at least thirteen words.

Agreement is decided through fingerprints of windows instead of pairs of documents: the
earliest document of a fingerprint is told so, and what no message confirms is a repeat.
A passage that very many documents share costs one message, not a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import corpus_table
from tradelens.llm.text import Block, Words, blocks, covered, found, list_values, lowest, runs, signed

WINDOW, SEED = 13, 4


class Windows:
    """All windows of a block: their text, first word, seed and fingerprint."""

    def __init__(self, block: Block) -> None:
        self.words = Words(block)
        self.hashes = self.words.hashes()
        left = np.repeat(self.words.first[1:], np.diff(self.words.first)) - np.arange(len(self.hashes))
        self.start = np.flatnonzero(left >= WINDOW)
        self.doc = self.words.owners()[self.start]
        self.seed = signed(lowest(runs(self.hashes, SEED), WINDOW - SEED + 1)[self.start])

    def fingerprints(self, chosen: np.ndarray) -> np.ndarray:
        return signed(runs(self.hashes, WINDOW)[self.start[chosen]])

    def second_fingerprints(self, chosen: np.ndarray) -> np.ndarray:
        return signed(runs(self.hashes ^ np.uint64(0x5851F42D4C957F2D), WINDOW)[self.start[chosen]] >> np.uint64(32)).astype(np.int32)

    def with_shared_seed(self, lone: pa.Array) -> np.ndarray:
        """The windows whose seed is not in their text's list of seeds that no other document has."""
        values, rows = list_values(lone)
        return np.flatnonzero(~found(self.doc, self.seed, rows, values))


def _seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        windows = Windows(block)
        new = np.ones(len(windows.seed), dtype=bool)
        new[1:] = (windows.seed[1:] != windows.seed[:-1]) | (windows.doc[1:] != windows.doc[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(windows.seed[new]), block.rows.column("doc_id").take(pa.array(windows.doc[new]))], ["seed", "doc_id"])


def _candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        windows = Windows(block)
        known = block.rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        chosen = windows.with_shared_seed(block.rows.column("lone"))
        chosen = chosen[known[windows.doc[chosen]]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(windows.fingerprints(chosen)), pa.array(windows.second_fingerprints(chosen)),
             block.rows.column("doc_id").take(pa.array(windows.doc[chosen]))], ["print", "second", "doc_id"])


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        windows = Windows(block)
        chosen = windows.with_shared_seed(block.rows.column("lone"))
        values, rows = list_values(block.rows.column("firsts"))
        known = block.rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        again = chosen[~found(windows.doc[chosen], windows.fingerprints(chosen), rows, values) & known[windows.doc[chosen]]]
        gone = covered(len(windows.words), windows.start[again], windows.start[again] + WINDOW)
        first, removed, texts = windows.words.first, [], []
        data, offsets = block.data.tobytes(), block.offsets.tolist()
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            words, out = data[a:b].split(), gone[first[i] : first[i + 1]]
            removed.append(int(out.sum()))
            texts.append(b" ".join(compress(words, (~out).tolist()) if removed[-1] else words))
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the remaining words of every document as ``text``.

    Words are runs of bytes other than space and tab to carriage return, compared unchanged.
    A word goes if a window of thirteen words over it also starts in a document with a smaller
    identifier; repeats inside one document stay. Windows are judged on the input, not on what
    is left. What stays is joined by single spaces. A null text counts as empty; documents
    without an identifier lose nothing and make nothing a repeat; rows that share an identifier
    count as one document.
    """
    texts = docs.select("doc_id", "text")
    known = texts.where("doc_id is not null")
    seeds = known.mapInArrow(_seeds, "seed long, doc_id long").groupBy("seed").agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("last"))
    lone = seeds.where("home = last").groupBy("home").agg(F.collect_list("seed").alias("lone"))
    read = texts.join(lone, F.col("doc_id") == F.col("home"), "left").select("doc_id", "text", "lone")
    prints = read.mapInArrow(_candidates, "print long, second int, doc_id long")
    firsts = prints.groupBy("print", "second").agg(F.min("doc_id").alias("first_doc"))
    firsts = firsts.groupBy("first_doc").agg(F.collect_list("print").alias("firsts"))
    return read.join(firsts, F.col("doc_id") == F.col("first_doc"), "left").select("doc_id", "text", "lone", "firsts").mapInArrow(
        _cleaned, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses, with the checksum of what is left."""
    cleaned = drop_repeated_passages(corpus_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
