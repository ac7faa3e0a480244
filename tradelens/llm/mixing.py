"""Mixing corpus sources to target weights by weighted fair queueing.

Every source has a queue of its documents in shuffled order, repeated when its
target exceeds its size. A document leaves its queue at a virtual time: the words
its source has sent by then over the source's target. Sending in the order of
virtual times keeps all sources in proportion at every moment, and at time 1 the
total budget is spent: there the merged order is cut. What a source then still lacks,
less than its next document, is filled with smaller documents. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.tables import corpus_table, settled

MAX_REPEATS = 3
SEED = 29
FILLERS = 256  # documents of each source, counted from the cut, among which fillers are chosen
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source: str, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, budget: Column, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the budget shared by ``weight``, at most ``max_repeats`` times ``source_size``.

    What a full source leaves is shared among the others by weight. With sources in
    the order in which they fill up, the level at which the budget is spent follows
    from running sums, without repeated rounds.
    """
    room = F.col("source_size") * max_repeats
    fills = Window.orderBy("_fills_at", "weight", "source_size")
    filled = F.sum(room).over(fills.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    level = (budget - F.coalesce(filled, F.lit(0))) / open_weight
    reached = F.when(F.col("_level") <= F.col("_fills_at"), F.col("_level"))
    return (
        sources.withColumn("_fills_at", room / F.col("weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.first(reached, ignorenulls=True).over(fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least(room.cast("double"), F.coalesce(F.col("_level") * F.col("weight"), room.cast("double"))))
        .drop("_fills_at", "_level")
    )


def ticket(seed: int = SEED) -> Column:
    """A document's place in its queue, drawn from its identifier and text."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.crc32(F.col("text").cast("binary")))


def mix_sources(docs: DataFrame, seed: int = SEED, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document, for a budget as large as the corpus.

    ``docs`` has ``doc_id``, ``source`` and ``text``. Returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``copies``, ``finish``, the virtual time
    of the first copy, and ``ticket``; sort by ``finish`` to send the mix. A null source is a
    source of its own; a null or blank text has size 0 and is never taken. The order
    inside a source comes from a seeded hash of the identifier, so reruns agree; rows
    equal in identifier and size are interchangeable.

    Each source ends within half of the document that its cut falls into, and mostly much nearer. A source may hold any share of the rows: its queue is cut into blocks by the top
    bits of the hash, and only block totals are summed across blocks.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), ticket(seed).alias("_turn"))
    rows = settled(rows.withColumn("_block", F.shiftrightunsigned("_turn", 52)), "source", "_block")

    totals = rows.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    by_block = Window.partitionBy("source").orderBy("_block")
    starts = totals.select("source", "_block", (F.sum("_words").over(by_block) - F.col("_words")).alias("_start"))
    sources = totals.groupBy("source").agg(F.sum("_words").alias("source_size"))
    sources = source_targets(cyclic_weights(sources, "source"), F.sum("source_size").over(Window.partitionBy()), max_repeats)

    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    starts = starts.join(sources, same(starts, sources, "source")).select(
        starts["source"], "_block", "_start", "source_size", "target")
    within = Window.partitionBy("source", "_block").orderBy("_turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("_sent", F.sum("size").over(within))
    queued = queued.join(starts, same(queued, starts, "source", "_block")).select(
        queued["doc_id"], queued["source"], "size", "source_size", "target", "_turn", (F.col("_start") + F.col("_sent")).alias("_sent"))
    # Copies leave one queue length apart; those that finish by time 1 are sent.
    copies = F.greatest(F.lit(0), F.floor((F.col("target") - F.col("_sent")) / F.col("source_size")) + 1).cast("int")
    queued = queued.withColumn("_copies", F.when(F.col("size") > 0, copies).otherwise(0))
    fillers = _fillers(queued, max_repeats)
    return queued.join(fillers, F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("_copies") + F.coalesce(F.array_contains("_extra", F.col("_sent")) & (F.col("size") > 0), F.lit(False)).cast("int")).alias("copies"),
        F.when(F.col("target") > 0, F.col("_sent") / F.col("target")).alias("finish"),
        F.col("_turn").alias("ticket"),
    )


def _fillers(queued: DataFrame, max_repeats: int) -> DataFrame:
    """Per source, named ``_of``, the list ``_extra``: places in the queue whose documents are sent once more to reach its target.

    Largest first, every document that fits is taken. If stopping at one that does not fit, but with it, had
    ended nearer to the target, that is done instead.
    """
    lacks = queued.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * F.col("_copies"))).alias("_lack")).withColumnRenamed("source", "_of")
    # Distance behind the cut; the queue starts again where it ends.
    ahead = F.pmod(F.col("_sent") - F.col("target"), F.col("source_size").cast("double"))
    spare = queued.join(lacks, F.col("source").eqNullSafe(F.col("_of"))).where(
        (F.col("size") > 0) & (F.col("size") < 2 * F.col("_lack")) & (F.col("_copies") < max_repeats))
    spare = spare.select("source", "size", "_sent", "_lack", ahead.alias("_ahead"))
    near = spare.withColumn("_place", F.row_number().over(Window.partitionBy("source").orderBy("_ahead", "_sent"))).where(F.col("_place") <= FILLERS)
    near = near.groupBy("source").agg(F.max("_lack").alias("_lack"), F.array_sort(F.collect_list(F.struct("size", "_sent"))).alias("_near"))
    none = F.array().cast("array<bigint>")
    state = lambda lack, extra, over, beyond: F.struct(lack.alias("lack"), extra.alias("extra"), over.alias("over"), beyond.alias("beyond"))
    fitted = F.aggregate(
        F.reverse("_near"), state(F.col("_lack"), none, F.col("_lack"), none),
        lambda now, doc: F.when(doc["size"] <= now["lack"], state(
            now["lack"] - doc["size"], F.array_append(now["extra"], doc["_sent"]), now["over"], now["beyond"]))
        .when(doc["size"] - now["lack"] < now["over"], state(
            now["lack"], now["extra"], doc["size"] - now["lack"], F.array_append(now["extra"], doc["_sent"])))
        .otherwise(now),
        lambda end: F.when(end["over"] < end["lack"], end["beyond"]).otherwise(end["extra"]))
    return near.select(F.col("source").alias("_of"), fitted.alias("_extra"))


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, in sending order."""
    mix = mix_sources(corpus_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies",
                      "finish").orderBy("finish", "doc_id")
