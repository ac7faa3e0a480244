"""Finding benchmark items in documents by latent semantic retrieval.

Passages of all documents are TF-IDF vectors over hashed words. A randomised
singular value decomposition, summed over all tasks, gives a space of a few dozen
dimensions in which passages and benchmark items are compared by cosine; long items
are looked for in pieces. Passages that share a few consecutive words with an item are
looked up as well, so that a copy is found whatever words it is made of. A passage
close to an item is then read word by word: it counts as contaminated when it holds
most of the item in order, or a good part of it together with the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import ARRAY_PARTS, array_parts, array_sum, corpus_table, in_fewer_tasks
from tradelens.llm.text import Words, blocks, runs

FEATURE_BITS = 14
RANK = 64
#: Words of fewer bytes, mostly articles and the like, say little about a text.
CONTENT_BYTES = 4
#: So many consecutive words of an item, or all words of a shorter one, make a passage worth reading.
RUN = 4
PASSAGE = 32
WINDOWS = (8, 16, 32)
GROUP = 4
MIN_COSINE = 0.6
#: Share of an item's words found in order that is enough alone, and together with its answer.
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.5, 0.75
ITEM_BLOCK = 5000
_TEST = np.random.default_rng(3).standard_normal(((1 << FEATURE_BITS) + 1, RANK)).astype(np.float32)
_TEST[-1] = 0


def _feature(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


class Content:
    """Feature numbers of a block's content words in groups of ``size`` that never cross texts.

    Incomplete groups are filled up with the number behind the last feature, and
    ``gap`` groups of nothing else follow each text. ``start`` has each group's first
    word, or the end of the text for groups in a gap, and then the end of the block.
    """

    def __init__(self, words: Words, hashes: np.ndarray, size: int, gap: int = 0) -> None:
        at = np.flatnonzero(words.ends - words.starts >= CONTENT_BYTES)
        first = np.searchsorted(at, words.first)
        sizes = np.diff(first)
        filled = -(-sizes // size)
        groups = np.append(0, np.cumsum(filled + gap * (filled > 0)))
        slot = np.arange(len(at)) + np.repeat(groups[:-1] * size - first[:-1], sizes)
        self.features = np.full((groups[-1], size), 1 << FEATURE_BITS, dtype=np.int64)
        self.features.ravel()[slot] = _feature(hashes[at])
        self.owner = np.repeat(np.arange(len(sizes)), np.diff(groups))
        self.start = np.append(words.first[self.owner + 1], words.first[-1])
        leading = slot % size == 0
        self.start[slot[leading] // size] = at[leading]


def _group_sums(vectors: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The sum of each group's vectors, in steps that stay in the processor's cache."""
    out = np.empty((len(features), vectors.shape[1]), dtype=np.float32)
    step = max(1, 8192 // features.shape[1])
    for at in range(0, len(features), step):
        part = features[at : at + step]
        total = vectors[part[:, 0]]
        for column in range(1, part.shape[1]):
            total += vectors[part[:, column]]
        out[at : at + step] = total
    return out


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's share of the word counts by passage, times itself, times the random test matrix."""
    sketch, seen, passages = np.zeros((RANK, (1 << FEATURE_BITS) + 1)), np.zeros((1 << FEATURE_BITS) + 1), 0
    for block in blocks(batches):
        words = Words(block)
        features = Content(words, words.hashes(), PASSAGE).features
        flat = features.ravel()
        for column, projected in enumerate(_group_sums(_TEST, features).T):
            sketch[column] += np.bincount(flat, np.repeat(projected, PASSAGE), len(seen))
        seen += np.bincount(flat, minlength=len(seen))
        passages += len(features)
    if passages:
        yield array_parts(np.concatenate([sketch, seen[None], np.full((1, len(seen)), passages)])[:, :-1].T)


def fit_space(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Word vectors in latent space, and the inverse document frequency of each hashed word.

    All passages of all documents take part, in one pass: with S the summed product of
    word counts by themselves and T a random matrix, S T is gathered, and its Nystroem
    form yields the leading singular vectors. The result has a fixed size.
    """
    rows = array_sum(in_fewer_tasks(docs.select("text")).mapInArrow(_sketched, ARRAY_PARTS))
    if rows is None:
        return np.zeros_like(_TEST), np.zeros(len(_TEST))
    rows = rows.reshape(-1, RANK + 2)
    return latent_space(rows[:, :RANK], rows[:, RANK], rows[0, RANK + 1])


def latent_space(sketch: np.ndarray, seen: np.ndarray, passages: float) -> tuple[np.ndarray, np.ndarray]:
    idf = np.log1p((passages + 1) / (seen + 1))  # never 0: an item copied very often is made of frequent words
    middle = _TEST[:-1].T.astype(np.float64) @ sketch
    values, turned = np.linalg.eigh((middle + middle.T) / 2)
    sound = values > values[-1] * 1e-9
    left, strength, _ = np.linalg.svd((idf[:, None] * sketch) @ (turned[:, sound] / np.sqrt(values[sound])), full_matrices=False)
    vectors = np.zeros((len(idf) + 1, left.shape[1]), dtype=np.float32)
    # By the root of the strength: whole strengths would fade the words of an item that is copied very often.
    vectors[:-1] = idf[:, None] * left / np.sqrt(np.maximum(strength, strength[0] * 1e-6 + 1e-12))
    return vectors, np.append(idf, 0)


def in_order(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has the places of each item word as bits."""
    full = row = (1 << size) - 1
    for w in words:
        if m := masks.get(w):
            hit = row & m
            row = ((row + hit) | (row - hit)) & full
    return size - row.bit_count()


class Items:
    """Benchmark items, ready to be searched for.

    Piece k of an item, with direction ``latent[k]``, starts ``offset[k]`` words into item ``piece[k]``.
    ``runs`` has, by length, the sorted hashes of word runs with the item and the place of each.
    """

    def __init__(self, ids: list[int], texts: list[str], vectors: np.ndarray, idf: np.ndarray) -> None:
        table = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string())], ["item_id", "text"])
        self.ids, self.words, self.masks, self.answers = [], [], [], []
        pieces, latent, lengths, grams = [], [], [], {}
        for block in blocks([table]):
            words = Words(block)
            h = words.hashes()
            for i, item in enumerate(block.rows.column("item_id").to_pylist()):
                own = h[words.first[i] : words.first[i + 1]]
                if not len(own):
                    continue
                masks: dict[int, int] = {}
                for at, w in enumerate(own.tolist()):
                    masks[w] = masks.get(w, 0) | 1 << at
                rare = own[np.argsort(-idf[_feature(own)], kind="stable")[: max(1, len(own) // 4)]]
                number, length = len(self.ids), min(RUN, len(own))
                self.ids.append(item)
                self.words.append(len(own))
                self.masks.append(masks)
                self.answers.append(set(rare.tolist()))
                run, at = np.unique(runs(own, length), return_index=True)
                grams.setdefault(length, []).append((run, np.full(len(run), number), at))
                content = np.flatnonzero((words.ends - words.starts)[words.first[i] : words.first[i + 1]] >= CONTENT_BYTES)
                for part in _pieces(content):
                    pieces.append((number, part[0]))
                    latent.append(vectors[_feature(own[part])].sum(axis=0))
                    lengths.append(len(part))
        self.vocabulary = np.array(sorted(set().union(*self.masks)), dtype=np.uint64)
        self.piece, self.offset = np.array(pieces, dtype=np.int64).reshape(-1, 2).T
        self.latent = _unit(np.array(latent, dtype=np.float32).reshape(len(pieces), vectors.shape[1]))
        fitting = np.searchsorted(np.array(WINDOWS) * 1.5, lengths)
        self.window = np.minimum(fitting, len(WINDOWS) - 1)
        self.runs = {}
        for length, parts in grams.items():
            run, number, at = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(run, kind="stable")
            self.runs[length] = run[order], number[order], at[order]


def _pieces(content: np.ndarray) -> list[np.ndarray]:
    """An item's content words, cut into overlapping pieces of the longest window if they are many more."""
    longest = WINDOWS[-1]
    if len(content) <= 1.5 * longest:
        return [content] if len(content) else []
    starts = [*range(0, len(content) - longest, longest // 2), len(content) - longest]
    return [content[at : at + longest] for at in starts]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _near(projected: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """(first group, group behind the last, piece number) of passages whose direction is close to that of an item's piece.

    ``projected`` has the latent sum of every group of ``GROUP`` content words; windows
    advance by a quarter of their length, one group at least.
    """
    span, sums = 1, projected
    for kind, length in enumerate(WINDOWS):
        while span * GROUP < length:
            sums = sums[:-span] + sums[span:]
            span *= 2
        chosen = np.flatnonzero(items.window == kind)
        step = max(1, span // 4)
        for at in range(0, len(sums) if chosen.size else 0, 4096 * step):
            part = sums[at : at + 4096 * step : step]
            least = np.maximum(MIN_COSINE * np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-9)
            for i, j in zip(*(x.tolist() for x in np.nonzero(part @ items.latent[chosen].T >= least[:, None]))):
                yield at + i * step, at + i * step + span, int(chosen[j])


def _sharing(words: Words, h: np.ndarray, known: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """(text, item number, word where the item would start) wherever a text shares a run of words with an item.

    Starts of one text and item that lie closer than an eighth of the item are given once.
    """
    unknown, sizes = np.append(0, np.cumsum(~known)), np.array(items.words)
    for length, (run, number, place) in items.runs.items():
        at = np.flatnonzero(unknown[length:] == unknown[:-length]) if len(h) >= length else np.zeros(0, np.int64)
        doc = np.searchsorted(words.first, at, side="right") - 1
        inside = at + length <= words.first[doc + 1]
        at, doc = at[inside], doc[inside]
        grams = runs(h, length)[at]
        low, high = np.searchsorted(run, grams), np.searchsorted(run, grams, side="right")
        times = high - low
        hit = np.repeat(low + times - np.cumsum(times), times) + np.arange(times.sum())
        item, start = number[hit], np.repeat(at, times) - place[hit]
        _, one = np.unique(np.stack([np.repeat(doc, times), item, start // (sizes[item] // 8 + 1)]), axis=1, return_index=True)
        yield from zip(np.repeat(doc, times)[one].tolist(), item[one].tolist(), start[one].tolist())


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``overlap`` of every document that holds a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; words are
    compared in lower case. ``overlap`` is the largest share of the
    item's words that a passage has in the same order. A document that has all words of an item
    in a row always counts, even where the item is a single common word. Nulls and texts without
    words match nothing; repeated rows of a document or an item give one row. Items are searched
    for in blocks of a fixed number, each in one pass over the documents.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    vectors, idf = fit_space(docs)
    asked = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where("item_id is not null and text is not null").distinct()
    parts = -(-asked.count() // ITEM_BLOCK) or 1
    found = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        hits = _search(docs, Items([r[0] for r in rows], [r[1] for r in rows], vectors, idf), vectors)
        found = hits if found is None else found.union(hits)
    return found.where("doc_id is not null").groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def _search(docs: DataFrame, items: Items, vectors: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, vectors))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vectors = shared.value
        for block in blocks(batches):
            words = Words(block)
            if not len(words):
                continue
            h = words.hashes()
            content = Content(words, h, GROUP, gap=WINDOWS[-1] // GROUP - 1)
            start, owner = content.start, content.owner
            known = np.isin(h, items.vocabulary)  # other words match no item
            told, before = h[known].tolist(), np.append(0, np.cumsum(known))
            best: dict[tuple[int, int], float] = {}
            tried = set()

            def candidates() -> Iterator[tuple[int, int, int, int]]:
                for doc, item, begin in _sharing(words, h, known, items):
                    yield doc, item, begin, begin + items.words[item]
                for first, last, piece in _near(_group_sums(vectors, content.features), items):
                    item, begin = int(items.piece[piece]), int(start[first] - items.offset[piece])
                    yield int(owner[first]), item, begin, max(int(start[last]), begin + items.words[item])

            for doc, item, begin, end in candidates():
                size = items.words[item]
                step = size // 8 + 1
                place = doc, item, begin // step, end // step
                if best.get((doc, item)) == 1 or place in tried:
                    continue
                tried.add(place)
                lead = max(words.first[doc], begin - size)
                passage = told[before[lead] : before[min(words.first[doc + 1], end + size)]]
                passage = list(filter(items.masks[item].__contains__, passage))
                if len(passage) < PARAPHRASED * size:
                    continue
                share = in_order(items.masks[item], size, passage) / size
                answer = items.answers[item]
                if share >= COPIED or share >= PARAPHRASED and len(answer.intersection(passage)) >= ANSWERED * len(answer):
                    best[doc, item] = max(share, best.get((doc, item), 0))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id").take(pa.array([d for d, _ in best])), pa.array([items.ids[i] for _, i in best], pa.int64()),
                     pa.array(list(best.values()), pa.float64())], ["doc_id", "item_id", "overlap"])

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, overlap double")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_benchmark_items(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
