"""Near-duplicate documents by MinHash over word shingles.

One hash per shingle serves all positions of the signature: the hash range is cut
into bins and each bin keeps its smallest hash. Bins without a shingle borrow from
the first filled bin of their own fixed random order, which keeps the agreement of
two signatures an unbiased estimate of their similarity. Documents that agree in a
whole band of bins meet in a bucket. A bucket yields a star of candidate pairs
around one member, never all pairs, and every candidate is confirmed on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.graph import components
from tradelens.llm.tables import corpus_table, saved
from tradelens.llm.text import Block, Words, blocks, mixed, runs, signed

SHINGLE = 5
BANDS, BAND_BINS = 40, 5
BINS = BANDS * BAND_BINS
PERCENT = 75
STARS = 1  # rounds of new stars before what is left is compared in tiles
TILE_SHINGLES = 1 << 20
SPREAD = 4.5
_LENDERS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)


def shingle_sets(block: Block) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, a text without words none."""
    words = Words(block)
    h = words.hashes()
    grams, first = runs(h, SHINGLE), words.first.tolist()
    sets = []
    for start, end in zip(first, first[1:]):
        if end - start >= SHINGLE:
            sets.append(np.unique(grams[start : end - SHINGLE + 1]))
        else:
            sets.append(runs(h[start:end] + np.uint64(1), end - start) if end > start else grams[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bins for each non-empty set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    h = np.concatenate(sets)
    at = owner * BINS + (((h >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)).astype(np.int64)
    lowest = np.flatnonzero(np.diff(at, prepend=-1))  # each set is sorted, so a bin's first hash is its smallest
    bins = np.zeros(len(sets) * BINS, dtype=np.uint64)
    filled = np.zeros(len(sets) * BINS, dtype=bool)
    bins[at[lowest]] = h[lowest]
    filled[at[lowest]] = True
    empty = np.flatnonzero(~filled)
    for turn in range(BINS):
        if not empty.size:
            break
        lender = empty - empty % BINS + _LENDERS[empty % BINS, turn]
        found = filled[lender]
        bins[empty[found]] = bins[lender[found]]
        empty = empty[~found]
    return bins.reshape(len(sets), BINS)


def _signed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, lower=True):
        sets = shingle_sets(block)
        sizes = np.array([len(s) for s in sets])
        some = np.flatnonzero(sizes)
        keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
        if some.size:
            bins = signatures([sets[i] for i in some]).reshape(-1, BANDS, BAND_BINS)
            for k in range(BAND_BINS):
                keys[some] = mixed(keys[some] * np.uint64(0x9E3779B97F4A7C17) + bins[:, :, k])
            keys[some] = mixed(keys[some] + np.arange(BANDS, dtype=np.uint64))
        offsets = np.where(sizes > 0, BANDS, 0).cumsum()
        yield pa.record_batch({
            "doc_id": block.rows.column("doc_id"),
            "n_shingles": pa.array(sizes, pa.int64()),
            "content": pa.array([xxhash.xxh3_128_digest(s.data) if len(s) else None for s in sets], pa.binary()),
            "bands": pa.ListArray.from_arrays(pa.array(np.append(0, offsets), pa.int32()), pa.array(signed(keys[some].ravel()))),
        })


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs similar enough on their full shingle sets."""
    hub, theirs = None, np.zeros(0, np.uint64)
    for batch in batches:
        hubs, hub_rows = batch.column("b").to_pylist(), batch.select(["b", "b_text"])
        at, similar = 0, []
        for block in blocks([batch], "a_text", lower=True):
            for own in shingle_sets(block):
                if hubs[at] != hub:
                    hub, theirs = hubs[at], shingle_sets(Block(hub_rows.slice(at, 1), "b_text", lower=True))[0]
                both = len(np.intersect1d(own, theirs, assume_unique=True))
                similar.append(100 * both >= PERCENT * (len(own) + len(theirs) - both))
                at += 1
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _kept(df: DataFrame, *_: str) -> DataFrame:
    return saved(df)


def _texts_of(docs: DataFrame, leads: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents named by the one column of ``leads``.

    The list has a size that Spark knows: while it is short, no other text is shuffled.
    """
    named = saved(leads.toDF("lead").distinct())
    return docs.select("doc_id", "text").join(named, F.col("doc_id") == F.col("lead"), "left_semi")


def confirmed_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the candidate pairs ``a``, ``b`` that are similar enough."""
    texts = _texts_of(docs, pairs.select("a").union(pairs.select("b")))
    left, right = (texts.select(F.col("doc_id").alias(f"{c}_id"), F.col("text").alias(f"{c}_text")) for c in "ab")
    held = pairs.join(left, F.col("a") == F.col("a_id")).select("a", "b", "a_text")
    held = held.join(right, F.col("b") == F.col("b_id")).select("a", "b", "a_text", "b_text")
    return held.mapInArrow(_confirmed, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` has ``doc_id`` (long) and ``text``. Linked are documents whose sets of
    five-word shingles, ASCII letters in lower case, overlap by 75 % of their union
    or more; a component has the smallest identifier that links reach. A text with no
    word, or null, links with nothing. Repeated rows of one identifier are one
    document. Documents without an identifier are returned without a component.

    Documents with equal sets are joined first and only one of them looks for others, first
    at the centre of one of its buckets. Where a bucket's members then still lie in different
    components, one member of each component forms one more star. Members that even then meet
    another component in a bucket are compared with each other in tiles. There a pair is left
    out if its signatures agree less than 4.5 standard deviations below the required
    similarity, which three in a million links at the very limit do; every other link between
    documents that share a bucket is found.
    """
    signed_docs = saved(docs.select("doc_id", "text").mapInArrow(
        _signed_rows, "doc_id long, n_shingles long, content binary, bands array<long>"))
    classes = saved(
        signed_docs.where("content is not null and doc_id is not null").groupBy("content", F.col("n_shingles").alias("size"))
        .agg(F.min("doc_id").alias("lead"), F.first("bands").alias("bands")))
    entries = classes.select("lead", "size", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("lead").alias("hub"), F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = saved(entries.join(shared, "bucket").select("bucket", "lead", "size", "hub"))

    pairs = entries.where("lead <> hub").groupBy(F.col("lead").alias("a")).agg(F.min("hub").alias("b"))
    links = saved(confirmed_pairs(saved(pairs), docs))
    joined = components(links, _kept)
    for turn in range(STARS):
        more = saved(confirmed_pairs(saved(_next_stars(entries, joined, turn)), docs))
        if more.isEmpty():
            break
        links = links.union(more)
        joined = components(links, _kept)
    more = saved(_links_in_tiles(entries, joined, docs))
    if not more.isEmpty():
        joined = components(links.union(more), _kept)
    leads = classes.join(joined, classes["lead"] == joined["node"], "left").select(
        F.col("content").alias("_content"), F.coalesce("component", "lead").alias("component_id"))
    leads = saved(leads)
    return signed_docs.join(leads, F.col("content") == F.col("_content"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _next_stars(entries: DataFrame, joined: DataFrame, turn: int) -> DataFrame:
    """Candidate pairs between the components that still meet in a bucket."""
    draw: Column = F.struct(F.xxhash64("bucket", "lead", F.lit(turn)), "lead")
    own = entries.join(joined, entries["lead"] == joined["node"], "left").select(
        "bucket", F.coalesce("component", "lead").alias("component"), draw.alias("pick"))
    picks = own.groupBy("bucket", "component").agg(F.min("pick").getField("lead").alias("a"))
    hubs = picks.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("bucket", "component", F.lit(turn)), "a")).getField("a").alias("b"),
                                       F.count(F.lit(1)).alias("parts")).where("parts > 1")
    return picks.join(hubs, "bucket").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's tiles with its shingles in place of its text."""
    for block in blocks(batches, lower=True):
        shingles = pa.array([own.tobytes() for own in shingle_sets(block)], pa.binary())
        yield pa.RecordBatch.from_arrays([*block.rows.select(["lead", "component", "part", "tiles"]).columns, shingles],
                                         ["lead", "component", "part", "tiles", "shingles"])


def _linked(tile: pa.Table) -> pa.Table:
    """Links that join the components of a tile, one for each two that meet."""
    leads, component, part = (tile.column(name).to_numpy().copy() for name in ("lead", "component", "part"))
    sets = [np.frombuffer(own.as_buffer(), np.uint64) for own in tile.column("shingles")]
    sizes = np.array([len(own) for own in sets])
    bins = (signatures(sets) & np.uint64(0xFF)).astype(np.uint8)
    several = part.min() != part.max()
    links = []
    for i in range(len(sets) - 1):
        fits = (component[i + 1 :] != component[i]) & (100 * np.minimum(sizes[i + 1 :], sizes[i]) >= PERCENT * np.maximum(sizes[i + 1 :], sizes[i]))
        others = i + 1 + np.flatnonzero(fits & (part[i + 1 :] != part[i]) if several else fits)
        share = PERCENT / 100
        least = share - SPREAD * np.sqrt(share * (1 - share) / np.minimum(BINS, sizes[others]))
        agree = (bins[others] == bins[i]).mean(axis=1)
        for j in others[np.argsort(-agree)][: np.count_nonzero(agree >= least.min(initial=1))].tolist():
            if component[i] == component[j]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= PERCENT * (sizes[i] + sizes[j] - both):
                links.append((leads[i], leads[j]))
                component[component == component[j]] = component[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_in_tiles(entries: DataFrame, joined: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between components that still meet in a bucket.

    Components that meet, directly or through others, form a cluster. Its documents are dealt into
    parts of bounded size, and each two parts are compared in a task of their own. A component too
    large for one part has parts to itself, which need no comparison with each other: a large group of
    copies beside a few others costs no more than its size.
    """
    own = entries.join(joined, entries["lead"] == joined["node"], "left").select("bucket", "lead", "size", F.coalesce("component", "lead").alias("component"))
    several = own.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = saved(own.join(several, "bucket").select("lead", "size", "component", "low").distinct())
    clusters = components(rest.select(F.col("component").alias("a"), F.col("low").alias("b")), _kept).toDF("node", "cluster")
    members = rest.select("lead", "size", "component").distinct().join(clusters, F.col("component") == F.col("node")).drop("node")

    large = F.when(F.sum("size").over(Window.partitionBy("cluster", "component")) > TILE_SHINGLES, F.col("component")).otherwise(-1)
    members = saved(members.withColumn("group", large))
    parts = members.groupBy("cluster", "group").agg(F.ceil(F.sum("size") / TILE_SHINGLES).alias("parts"))
    members = members.join(parts, ["cluster", "group"]).withColumn(
        "part", F.xxhash64("group", F.pmod(F.xxhash64(F.when(F.col("group") < 0, F.col("component")).otherwise(F.col("lead"))), "parts")))
    dealt = members.select("cluster", "group", "part").distinct()
    left, right = (dealt.select("cluster", F.col("group").alias(f"{c}_group"), F.col("part").alias(c)) for c in "xy")
    pairs = left.join(right, "cluster").where("x <= y and (x_group < 0 or x_group <> y_group)")
    tiles = pairs.select("cluster", F.explode(F.array_distinct(F.array("x", "y"))).alias("part"), F.struct("x", "y").alias("tile"))
    tiles = tiles.groupBy("cluster", "part").agg(F.collect_list("tile").alias("tiles"))
    members = saved(members.join(tiles, ["cluster", "part"]).select("lead", "component", "part", F.transform(
        "tiles", lambda tile: F.struct("cluster", tile["x"].alias("x"), tile["y"].alias("y"))).alias("tiles")))

    texts = _texts_of(docs, members.select("lead"))
    listed = texts.join(members, F.col("doc_id") == F.col("lead")).select("lead", "component", "part", "tiles", "text").mapInArrow(
        _listed, "lead long, component long, part long, tiles array<struct<cluster: long, x: long, y: long>>, shingles binary")
    return listed.withColumn("tile", F.explode("tiles")).drop("tiles").groupBy("tile").applyInArrow(_linked, "a long, b long")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-duplicate component; ``kept`` marks one document of each."""
    found = near_duplicates(corpus_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
