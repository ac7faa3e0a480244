"""Removing byte strings that stood earlier in the corpus, found with suffix arrays.

Every window of a hundred bytes has a seed: the short byte run inside it with the smallest
hash. Equal windows have equal seeds, so a seed that is chosen only once in the corpus rules
out its windows. Documents that equal an earlier one as a whole take no part in this. Of the rest, consecutive windows with one seed form a segment. Equal
segments are joined first, and the different ones that share a seed meet in one task. There
a suffix array brings equal windows together, and each window's first place is sent back to
its document. What no message names is a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.suffix_array import suffix_array
from tradelens.llm.tables import corpus_table
from tradelens.llm.text import BYTE_VALUES, Block, blocks, covered, found, list_values, lowest, mixed, signed

LENGTH, SEED = 100, 32
SPAN = LENGTH - SEED + 1
BATCH_BYTES = 2 << 20


def byte_runs(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive bytes, by joining hashes of ever longer runs."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    h, have = BYTE_VALUES[data], 1
    while have < length:
        step = min(have, length - have)
        h = h[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * have) + h[step:]
        h ^= h >> np.uint64(29)
        have += step
    return mixed(h)


class Windows:
    """All windows of a block: first byte, text and seed, and where seeds lie."""

    def __init__(self, block: Block) -> None:
        self.block = block
        sizes = np.diff(block.offsets)
        grams = byte_runs(block.data, SEED)
        lows = lowest(grams, SPAN)
        left = np.repeat(block.offsets[1:], sizes)[: len(lows)] - np.arange(len(lows))
        inside = left >= LENGTH
        self.start = np.flatnonzero(inside)
        self.doc = np.repeat(np.arange(len(block)), sizes)[self.start]
        self.seed = lows[self.start]
        self.grams, self.lows, self.inside = grams, lows, inside

    def seeds(self) -> np.ndarray:
        """First bytes of all seeds: runs that equal the largest of the minima over the windows around them."""
        if not len(self.lows):
            return self.start
        edge = np.zeros(SPAN - 1, np.uint64)
        around = np.concatenate([edge, np.where(self.inside, self.lows, np.uint64(0)), edge])
        return np.flatnonzero(~lowest(~around, SPAN)[: len(self.grams)] == self.grams)


def _originals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that no earlier document equals; only they can hold a first window."""
    return (batch.filter(batch.column("original").is_valid()) for batch in batches)


def _seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(_originals(batches)):
        windows = Windows(block)
        seeds = windows.seeds()
        doc = np.searchsorted(block.offsets, seeds, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(windows.grams[seeds])), block.rows.column("doc_id").take(pa.array(doc))], ["seed", "doc_id"])


def _open_windows(windows: Windows) -> np.ndarray:
    """Windows whose seed is chosen elsewhere, too."""
    values, rows = list_values(windows.block.rows.column("lone"))
    new = np.ones(len(windows.seed), dtype=bool)  # neighbours mostly share a seed, which is looked up once
    new[1:] = (windows.seed[1:] != windows.seed[:-1]) | (windows.doc[1:] != windows.doc[:-1])
    heads = np.flatnonzero(new)
    lone = found(windows.doc[heads], signed(windows.seed[heads]), rows, values)
    return np.flatnonzero(np.repeat(~lone, np.diff(np.append(heads, len(new)))))


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(_originals(batches)):
        windows = Windows(block)
        chosen = _open_windows(windows)
        start, seed, doc = windows.start[chosen], windows.seed[chosen], windows.doc[chosen]
        new = np.ones(len(chosen), dtype=bool)
        new[1:] = (np.diff(start) != 1) | (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        begin, end = start[first], start[np.append(first[1:], len(start)) - 1] + LENGTH if len(start) else start
        data = block.data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(seed[first])), pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()),
             block.rows.column("doc_id").take(pa.array(doc[first])), pa.array((begin - block.offsets[doc[first]]).astype(np.int64))],
            ["seed", "bytes", "doc_id", "start"])


def first_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, which of its windows stand in no text before it and nowhere earlier in itself.

    Windows with a fingerprint of their own are set aside, and of equal stretches between
    them only the first is looked at, until that leaves no stretch out. A suffix array
    over what remains decides.
    """
    first = [np.ones(max(0, len(t) - LENGTH + 1), dtype=bool) for t in texts]
    open_texts = [(t, i, 0) for i, t in enumerate(texts)]
    while open_texts:
        data = np.frombuffer(b"".join(t for t, _, _ in open_texts), np.uint8)
        ends = np.cumsum([len(t) for t, _, _ in open_texts])
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
        valid = np.flatnonzero(left >= LENGTH)
        prints, which, times = np.unique(byte_runs(data, LENGTH)[valid], return_inverse=True, return_counts=True)
        again = np.zeros(len(data) + 1, dtype=np.int8)
        again[valid] = times[which] > 1
        again[ends - 1] = 0
        turns = np.diff(again, prepend=0)
        stretches, seen = [], set()
        for a, b in zip(np.flatnonzero(turns == 1).tolist(), np.flatnonzero(turns == -1).tolist()):
            k = int(np.searchsorted(ends, a, side="right"))
            text, i, offset = open_texts[k]
            a, b = (x - int(ends[k]) + len(text) for x in (a, b))
            stretch = text[a : b + LENGTH - 1]
            if stretch in seen:
                first[i][offset + a : offset + b] = False
            else:
                seen.add(stretch)
                stretches.append((stretch, i, offset + a))
        if len(stretches) == len(open_texts):
            _decide(stretches, first)
            break
        open_texts = stretches
    return first


def _decide(texts: list[tuple[bytes, int, int]], first: list[np.ndarray]) -> None:
    """Clear the windows of ``texts`` that have an equal one before them, by a suffix array."""
    data = np.frombuffer(b"".join(t for t, _, _ in texts), np.uint8).astype(np.uint64)
    sizes = np.array([len(t) for t, _, _ in texts])
    number, ends = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes)
    joined = np.zeros(len(data) + len(texts), dtype=np.int64)  # each text is closed by a 0
    joined[np.arange(len(data)) + number] = data + np.uint64(1)
    order = suffix_array(joined)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)[order]
    order = order - owner
    order = order[ends[owner] - order >= LENGTH]
    eights = data  # every eight consecutive bytes as one number
    for width in (1, 2, 4):
        eights = eights[:-width] | eights[width:] << np.uint64(8 * width)
    same = np.ones(len(order) - 1, dtype=bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        letters = eights[order + k]
        same &= letters[1:] == letters[:-1]
    heads = np.flatnonzero(np.append(True, ~same))
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    leads = np.ones(len(data), dtype=bool)
    leads[order[order != earliest]] = False
    for (text, i, offset), end in zip(texts, ends.tolist()):
        windows = len(text) - LENGTH + 1
        first[i][offset : offset + windows] &= leads[end - len(text) :][:windows]


def _placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of first windows, from segments in the order of seed and place."""
    texts: list[bytes] = []
    places: list[tuple[int, int]] = []
    size, seed, earlier = 0, None, None

    def settled(goes_on: bool) -> pa.RecordBatch:
        nonlocal texts, places, size, earlier
        firsts = first_windows(texts)
        if earlier is not None or goes_on:  # one seed's segments fill several arrays: compare with the arrays before
            earlier = set() if earlier is None else earlier
            for text, own in zip(texts, firsts):
                for k in np.flatnonzero(own).tolist():
                    digest = xxhash.xxh3_128_digest(text[k : k + LENGTH])
                    own[k] = digest not in earlier
                    earlier.add(digest)
        gap = np.zeros(1, dtype=bool)
        turns = np.diff(np.concatenate([part for own in firsts for part in (own, gap)]).astype(np.int8), prepend=0)
        a, b = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        begins = np.cumsum([0, *(len(own) + 1 for own in firsts)])
        which = np.searchsorted(begins, a, side="right") - 1
        docs, starts = np.array(places, dtype=np.int64)[which].T
        texts, places, size = [], [], 0
        earlier = earlier if goes_on else None
        return pa.record_batch({"doc_id": pa.array(docs), "start": pa.array(starts + a - begins[which]), "length": pa.array(b - a)})

    for batch in batches:
        for now, text, doc, start in zip(*(batch.column(name).to_pylist() for name in ("seed", "bytes", "doc_id", "start"))):
            if size > BATCH_BYTES and (now != seed or size > 2 * BATCH_BYTES):
                yield settled(now == seed)
            elif earlier is not None and now != seed:
                yield settled(False)
            seed = now
            texts.append(text)
            places.append((doc, start))
            size += len(text)
    if texts:
        yield settled(False)


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        windows = Windows(block)
        again = np.zeros(len(block.data), dtype=bool)
        known = block.rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        chosen = _open_windows(windows)  # all windows of a copy: it has no list of lone seeds
        again[windows.start[chosen[known[windows.doc[chosen]]]]] = True
        data, offsets = block.data, block.offsets.tolist()
        removed, spans, digests, kept = [], [], [], []
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            own = again[a:b]
            for run in block.rows.column("firsts")[i].as_py() or ():
                own[run["start"] : run["start"] + run["length"]] = False
            at = np.flatnonzero(own)
            gone = covered(b - a, at, at + LENGTH) if at.size else own
            rest = data[a:b][~gone].tobytes() if at.size else data[a:b].tobytes()
            removed.append(b - a - len(rest))
            spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            digests.append(hashlib.sha256(rest).hexdigest())
            kept.append(rest)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(np.diff(block.offsets), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(digests), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def drop_repeated_substrings(docs: DataFrame) -> DataFrame:
    """What is left of every document without byte strings that stood earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and the remaining bytes, ``kept``; they may be cut inside a character. A
    byte goes if a string of a hundred bytes over it also starts earlier: in a document with a
    smaller identifier or before it in the same one. Strings are judged on the input. A null
    text counts as empty. Documents without an identifier stay whole and make nothing a repeat.
    Identifiers are unique; of rows that share one, equal texts stay whole.
    """
    texts = docs.select("doc_id", "text")
    originals = texts.where("doc_id is not null").groupBy(F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("doc_id").alias("original"))
    texts = texts.join(originals, F.col("doc_id") == F.col("original"), "left").select("doc_id", "text", "original")
    seeds = texts.mapInArrow(_seeds, "seed long, doc_id long")
    lone = seeds.groupBy("seed").agg(F.min("doc_id").alias("home"), F.count(F.lit(1)).alias("times")).where("times = 1")
    lone = lone.groupBy("home").agg(F.collect_list("seed").alias("lone"))
    read = texts.join(lone, F.col("doc_id") == F.col("home"), "left").select("doc_id", "text", "original", "lone")
    segments = read.mapInArrow(_segments, "seed long, bytes binary, doc_id long, start long")
    segments = segments.groupBy("seed", "bytes").agg(F.min(F.struct("doc_id", "start")).alias("at")).select("seed", "bytes", "at.*")
    placed = segments.repartition("seed").sortWithinPartitions("seed", "doc_id", "start").mapInArrow(_placed, "doc_id long, start long, length long")
    firsts = placed.groupBy(F.col("doc_id").alias("first_doc")).agg(F.collect_list(F.struct("start", "length")).alias("firsts"))
    return read.join(firsts, F.col("doc_id") == F.col("first_doc"), "left").select("doc_id", "text", "lone", "firsts").mapInArrow(
        _cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_substring_report(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document loses, with the checksum of what is left."""
    return drop_repeated_substrings(corpus_table(spark, root, "documents")).drop("kept")
