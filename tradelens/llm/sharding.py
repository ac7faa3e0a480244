"""Reproducible shuffle of a corpus into shards of equal row counts.

Every row gets a global number, a keyed Feistel permutation maps the numbers onto
themselves, and the new number gives shard and slot by division. Anyone who knows
the seed and the row count can compute where a numbered row lies, and the inverse.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.tables import corpus_table

ROUNDS = 6


def _feistel(x: np.ndarray, half: int, seed: int) -> np.ndarray:
    """One pass of the permutation of 0 .. 4^half - 1."""
    mask, left, right = np.uint64((1 << half) - 1), x >> np.uint64(half), x & np.uint64((1 << half) - 1)
    for r in range(ROUNDS):
        key = np.uint64((seed * 0x9E3779B97F4A7C15 + (r + 1) * 0xD1B54A32D192ED03) % (1 << 64))
        h = (right + key) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        left, right = right, left ^ ((h ^ (h >> np.uint64(32))) & mask)
    return (left << np.uint64(half)) | right


def permuted(x: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The image of each number under a permutation of 0 .. n - 1.

    The Feistel network permutes the next power of four; a number that lands at
    n or above walks on along its cycle until it falls below n.
    """
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    out = _feistel(x.astype(np.uint64), half, seed)
    while (outside := np.flatnonzero(out >= n)).size:
        out[outside] = _feistel(out[outside], half, seed)
    return out.astype(np.int64)


def _permuted_column(number: Column, total: Column, seed: int) -> Column:
    @F.pandas_udf("long")
    def permute(x: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(permuted(x.to_numpy(), int(n.iloc[0]), seed) if len(x) else x)

    return permute(number, total)


def numbered(df: DataFrame, order: list[str], number: str, total: str, parts: int = 4096) -> DataFrame:
    """Add a gapless row number from 0 and the row count.

    Rows are numbered inside ``parts`` hash parts, each offset by the sizes of the
    parts before it. Only the list of part sizes, at most ``parts`` rows, is
    broadcast. Rows equal in all ``order`` columns are interchangeable.
    """
    part, size, base = f"{number}_part", f"{number}_size", f"{number}_base"
    split = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.orderBy(part)
    sizes = split.groupBy(part).agg(F.count(F.lit(1)).alias(size)).select(
        part,
        (F.sum(size).over(before) - F.col(size)).alias(base),
        F.sum(size).over(Window.partitionBy()).alias(total),
    )
    within = F.row_number().over(Window.partitionBy(part).orderBy(*order))
    return (
        split.withColumn(number, within - 1)
        .join(F.broadcast(sizes), part)
        .withColumn(number, F.col(number) + F.col(base))
        .drop(part, base)
    )


def assign_shards(df: DataFrame, shards: int, order: list[str], seed: int = 17) -> DataFrame:
    """Add ``shard`` and ``slot``; shard sizes differ by one row at most.

    ``order`` names the columns that identify a row. Nulls in them are values like
    any other; rows equal in all of them take neighbouring numbers in any order. An
    empty table stays empty. Existing columns ``shard`` and ``slot`` are replaced.
    """
    number, total = "_shard_number", "_shard_total"
    rows = numbered(df.drop("shard", "slot"), order, number, total)
    place = _permuted_column(F.col(number), F.col(total), seed)
    return (
        rows.withColumn(number, place)
        .withColumn("shard", (F.col(number) % shards).cast("int"))
        .withColumn("slot", F.floor(F.col(number) / shards).cast("long"))
        .drop(number, total)
    )


def shard_plan(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    Only identifiers, sizes and checksums are shuffled, not the texts. ``law`` says
    what the shards keep equal: their row counts.
    """
    text = F.col("text").cast("binary")
    rows = corpus_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("").cast("binary"))).alias("text_crc32"),
    )
    placed = assign_shards(rows, shards, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
