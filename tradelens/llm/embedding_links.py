"""Linking embeddings of equal label by cosine, with a join over tiles.

The vectors of a label are dealt into tiles, and every two tiles meet in a group of their
own, where single precision rules out most pairs and double precision decides the rest. No
link can be missed. A group returns how many links each vector has there and one vector that
stands for those it is joined with, so neither copies nor results grow with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.graph import components
from tradelens.llm.tables import corpus_table, settled

MIN_COSINE = 0.93
#: Vectors in a tile; two tiles meet in one task, and each vector is sent once for every tile of its label.
TILE_VECTORS = 100_000
_BLOCK = (1024, 8192)


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as bytes, with a key of their content."""
    for batch in batches:
        vectors = [None if v is None else np.array(v, dtype=np.float32) for v in batch.column("embedding").to_pylist()]
        usable = [v is not None and v.size > 0 and bool(np.isfinite(v).all()) and bool(v.any()) for v in vectors]
        kept = [v.tobytes() for v, ok in zip(vectors, usable) if ok]
        rows = batch.select(["vec_id", "label"]).filter(pa.array(usable, pa.bool_()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([xxhash.xxh3_128_digest(v) for v in kept], pa.binary()), pa.array(kept, pa.binary())],
                                         ["vec_id", "label", "content", "vector"])


def _join(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all that the links ``a``, ``b`` join the same ``leader``, which always leads itself."""
    while len(a):
        a, b = leader[a], leader[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while ((further := leader[leader]) != leader).any():
            leader[:] = further


def _linked(group: pa.Table, least: float) -> pa.Table:
    """Links among the vectors of one tile, or between those of two."""
    group = group.sort_by("tile")
    alone = group.column("first")[0] == group.column("second")[0]
    ids, copies, tile = (group.column(name).to_numpy() for name in ("vec_id", "copies", "tile"))
    vectors = np.frombuffer(b"".join(group.column("vector").to_pylist()), np.float32).reshape(len(ids), -1)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))[:, None]
    near = (vectors / norms).astype(np.float32)
    maybe = least - (vectors.shape[1] + 4) * np.finfo(np.float32).eps
    end = len(ids) if alone else np.searchsorted(tile, group.column("second")[0].as_py())
    links, leader = np.zeros(len(ids)), np.arange(len(ids))
    for top in range(0, end, _BLOCK[0]):
        rows = near[top : min(top + _BLOCK[0], end)]
        for left in range(top if alone else end, len(ids), _BLOCK[1]):
            i, j = np.nonzero(rows @ near[left : left + _BLOCK[1]].T >= maybe)
            i, j = i + top, j + left
            i, j = i[i < j], j[i < j]
            for at in range(0, len(i), 50_000):
                a, b = i[at : at + 50_000], j[at : at + 50_000]
                sure = np.einsum("ij,ij->i", vectors[a] / norms[a], vectors[b] / norms[b]) >= least
                a, b = a[sure], b[sure]
                links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                _join(leader, a, b)
    found = links > 0
    return pa.table({"node": ids[found], "leader": ids[leader[found]], "links": links[found].astype(np.int64)})


def tiled_links(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """``node``, ``leader`` and ``links`` of every vector with a cosine of ``least`` or more to another of its label.

    ``vectors`` has ``vec_id``, ``label``, ``copies`` and ``vector`` (bytes of floats). A vector has a row for
    each two tiles in which it has links: their number, copies counted, and a vector that it is joined with.
    """
    sizes = vectors.groupBy(F.col("label").alias("_label")).agg(F.ceil(F.count(F.lit(1)) / TILE_VECTORS).alias("tiles"))
    placed = vectors.join(sizes, vectors["label"] == sizes["_label"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles"))
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "label", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), "tile", "vec_id", "copies", "vector")
    return meeting.groupBy("label", "first", "second").applyInArrow(lambda g: _linked(g, least), "node long, leader long, links long")


def link_embeddings(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every embedding.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Linked are vectors of equal label with a
    cosine of 0.93 or more in double precision; ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest identifier that links reach. A vector without a label, and one
    that is null, empty, zero or has null or non-finite parts, links with nothing. Equal vectors
    are joined first, and one of them searches for all. All usable vectors have the same length.
    """
    usable = embeddings.where("label is not null and vec_id is not null").select("vec_id", F.col("label").cast("int"), "embedding")
    members = usable.mapInArrow(_keyed, "vec_id long, label int, content binary, vector binary")
    leads = settled(members.groupBy("label", "content").agg(F.min("vec_id").alias("lead"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "lead")
    found = settled(tiled_links(leads.withColumnRenamed("lead", "vec_id")), "node")
    linked = found.groupBy(F.col("node").alias("end")).agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    leads = leads.join(linked, leads["lead"] == linked["end"], "left").join(joined, leads["lead"] == joined["node"], "left").select(
        F.col("label").alias("_label"), "content", F.coalesce("component", "lead").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    leads = settled(leads, "component")
    found = members.select(F.col("vec_id").alias("_id"), F.col("label").alias("_kind"), F.col("content").alias("_content")).join(
        leads, (F.col("_kind") == F.col("_label")) & (F.col("_content") == F.col("content"))).select("_id", "component", "links")
    return embeddings.join(found, embeddings["vec_id"] == found["_id"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its links; ``kept`` marks one of each linked group."""
    return link_embeddings(corpus_table(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
