"""Text quality by logistic regression over hashed word n-grams.

Features are the single words and word pairs of a text, and runs of one to three
word shapes. A shape keeps what kind of characters a word has, in order, so that it
also tells something about words never seen before, and it marks a word that repeats
the one before it. The model learns online with follow-the-regularised-leader
updates, which leave most weights at exactly zero, and a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tables import corpus_table, drawn
from tradelens.llm.text import LOWER, Block, Words, blocks, runs, span_hashes

BITS = 20
TRAINING_ROWS = 6000
PASSES = 4
THRESHOLD = 0.3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.02

# Kinds of bytes: other bytes, digits, capitals and letters; bytes of longer UTF-8 sequences count as letters.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 48, 65, 97, 97


def _shapes(words: Words) -> np.ndarray:
    """A hash of each word's kinds of characters, runs of one kind taken as one."""
    kind = _KIND[words.data]
    new = np.ones(len(kind), dtype=bool)
    new[1:] = kind[1:] != kind[:-1]
    new[words.starts] = True
    at = np.append(0, np.cumsum(new))
    return span_hashes(kind[new], at[words.starts], at[words.ends])


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, and where each text's features begin.

    Each word starts five features, of which those that would run into the next text
    are replaced by one that says so.
    """
    words = Words(block)
    shape = _shapes(words)
    words.data = LOWER[words.data]
    word = words.hashes()
    repeat = np.zeros(len(word), dtype=np.uint64)
    repeat[1:] = word[1:] == word[:-1]
    shape = shape + repeat
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(word))
    out = np.zeros((len(word), 5), dtype=np.uint64)
    for column, (source, length) in enumerate(((word, 1), (word, 2), (shape, 1), (shape, 2), (shape, 3))):
        grams = runs(source + np.uint64(column), length)
        out[: len(grams), column] = grams
        out[left < length, column] = column
    return (out >> np.uint64(64 - BITS)).astype(np.int32).ravel(), words.first * 5


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for block in blocks(batches):
        found, first = features(block)
        for i, label in enumerate(block.rows.column("label").to_pylist()):
            index, count = np.unique(found[first[i] : first[i + 1]], return_counts=True)
            rows.append((index, (count / np.sqrt((count * count).sum())).astype(np.float32), label))
    z, n, bias, steps = np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 1.0
    order = np.random.default_rng(5)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            index, x, label = rows[i]
            held, seen = z[index], n[index]
            w = np.where(np.abs(held) > L1, (np.sign(held) * L1 - held) / ((BETA + np.sqrt(seen)) / ALPHA + L2), 0)
            error = float(_sigmoid(bias + w @ x)) - label
            g = error * x
            z[index] += g - (np.sqrt(seen + g * g) - np.sqrt(seen)) / ALPHA * w
            n[index] = seen + g * g
            steps += error * error
            bias -= 0.3 * error / np.sqrt(steps)
    w = np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0).astype(np.float32)
    yield pa.record_batch({"bias": pa.array([bias]), "weights": pa.array([w.tobytes()])})


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> tuple[float, np.ndarray]:
    """Bias and weights learned from at most ``max_rows`` labelled texts.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``, 0 or 1;
    rows without a label are ignored. The sample is drawn by a hash of the identifier,
    so reruns agree. Only its identifiers pass through the driver; one task learns
    from its texts. Without labels every text scores one half.
    """
    labelled = labels.where("label is not null and doc_id is not null").select("doc_id", "label")
    chosen = drawn(labelled, max_rows, "doc_id", "label")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    model = sample.repartition(1).sortWithinPartitions("doc_id", "label").mapInArrow(_fit, "bias double, weights binary").first()
    if model is None:
        return 0.0, np.zeros(1 << BITS, np.float32)
    return model["bias"], np.frombuffer(model["weights"], np.float32)


def score_quality(docs: DataFrame, model: tuple[float, np.ndarray], keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the probability of label 1 as ``name``, which no kept column has.

    Only ``text`` is looked at, whole. A null or blank text gets the model's bias.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, weights = shared.value
        for block in blocks(batches):
            found, first = features(block)
            scores = np.full(len(block), bias)
            for i in np.flatnonzero(np.diff(first)):
                index, count = np.unique(found[first[i] : first[i + 1]], return_counts=True)
                scores[i] += weights[index] @ count / np.sqrt((count * count).sum())
            columns = [block.rows.column(column) for column in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(_sigmoid(scores))], [*keep, name])

    read = docs.select(*dict.fromkeys([*keep, "text"]))
    kept = docs.select(*keep).schema
    return read.mapInArrow(score, kept.add(name, "double"))


def hashed_fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its identifier's digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is never learned from."""
    docs = corpus_table(spark, root, "documents")
    labels = corpus_table(spark, root, "labels").where(hashed_fold(5) != 0).withColumnRenamed("quality", "label")
    scored = score_quality(docs, fit_quality(docs, labels), ["doc_id"])
    return scored.select("doc_id", (hashed_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
