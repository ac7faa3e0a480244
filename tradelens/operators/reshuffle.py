"""Drawdown of a backtest had its trades come in another order: how much of it was luck?

A random order comes from a random key for every closing event. The orders of a run are
dealt out over several tasks. A run of very many closes is also cut into parts: each part
adds up its profits by stretches of the key range, and the sums of all parts together give
the balance at the end of each stretch. No task holds more than one part of a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDERS = 1000
PART = 1 << 20  # closing events that one task puts in order
STRETCHES = 1 << 14
CLOSES_A_TASK = 1 << 12
BLOCK = 8192


def drawdown(profits: np.ndarray) -> float:
    """The largest fall of the running sum from its highest value before, the start at 0 included."""
    balance = np.concatenate([[0.0], np.cumsum(profits)])
    return float((np.maximum.accumulate(balance) - balance).max())


def _keys(seq: np.ndarray, order: int, seed: int) -> np.ndarray:
    """An independent 64-bit key for each event in each order, whatever the order of the rows."""
    h = seq.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((seed * 0xD1B54A32D192ED03 + order * 0x8CB92BA72F3D8DD7) % (1 << 64))
    for _ in range(2):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _shuffled(closes: pa.Table, seed: int) -> pa.Table:
    """Every order of a task: its drawdown, or the sums of its stretches if the run has other parts."""
    run, first, last, parts = (closes.column(name)[0].as_py() for name in ("run_id", "first", "last", "parts"))
    closes = closes.sort_by("seq")
    seq, profit = closes.column("seq").to_numpy(), closes.column("profit").to_numpy()
    found, sums = [], []
    for order in range(first, last):
        keys = _keys(seq, order, seed)
        if parts == 1:
            found.append(drawdown(profit[np.argsort(keys)]))
        else:
            sums.append(np.bincount((keys >> np.uint64(50)).astype(np.int64), profit, STRETCHES).tobytes())
    empty = [None] * (last - first)
    return pa.table({"run_id": pa.array([run] * (last - first)), "order": pa.array(range(first, last), pa.int32()),
                     "drawdown": pa.array(found or empty, pa.float64()), "sums": pa.array(sums or empty, pa.binary())})


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, float]]:
    """One drawdown for each order; the parts of an order follow each other."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("run_id", "order", "drawdown", "sums"))))
    for (run, _), parts in groupby(rows, key=itemgetter(0, 1)):
        _, _, found, sums = next(parts)
        if found is None:
            total = np.frombuffer(sums)
            for *_, sums in parts:
                total = total + np.frombuffer(sums)
            found = drawdown(total)
        yield run, found


def _drawdowns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = _joined(batches)
    while some := list(islice(found, 10_000)):
        runs, values = zip(*some)
        yield pa.record_batch({"run_id": pa.array(runs), "drawdown": pa.array(values, pa.float64())})


def actual_drawdown(closes: DataFrame) -> DataFrame:
    """``n_closes`` and ``actual`` drawdown of each run in the order of ``seq``, scanned in blocks.

    A block is summed up by its total, highest and lowest running sum and deepest fall; the
    blocks' summaries join into that of the run.
    """
    block = F.floor(F.col("seq") / BLOCK).alias("block")
    upto = Window.partitionBy("run_id", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = closes.select("run_id", block, "seq", "profit").withColumn("sum", F.sum("profit").over(upto))
    steps = steps.withColumn("fall", F.greatest(F.lit(0.0), F.max("sum").over(upto)) - F.col("sum"))
    blocks = steps.groupBy("run_id", "block").agg(F.count(F.lit(1)).alias("n"), F.sum("profit").alias("total"), F.max("sum").alias("highest"),
                                                  F.min("sum").alias("lowest"), F.max("fall").alias("fall"))
    before = Window.partitionBy("run_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("start", F.coalesce(F.sum("total").over(before), F.lit(0.0)))
    blocks = blocks.withColumn("high", F.greatest(F.lit(0.0), F.max(F.col("start") + F.col("highest")).over(before)))
    return blocks.groupBy("run_id").agg(
        F.sum("n").alias("n_closes"), F.round(F.max(F.greatest("fall", F.col("high") - F.col("start") - F.col("lowest"))), 2).alias("actual"))


def drawdown_reshuffle(events: DataFrame, orders: int = ORDERS, seed: int = 42, part_size: int = PART) -> DataFrame:
    """Actual drawdown of each run, and its median and 95 % point over random orders of its profits.

    ``events`` are order events; those with a profit are closes, repeated rows count once, and runs
    without a close give no row. The result depends on seed and events, not on the order of rows. Up
    to ``part_size`` closes the drawdown of every order is exact. Beyond, the balance is looked at after
    each of 16,384 stretches of an order, which misses about one percent of the drawdown.
    """
    closes = events.where("profit is not null").select("run_id", "seq", "profit").distinct()
    actual = actual_drawdown(closes)
    tasks = F.least(F.lit(20), F.ceil(F.col("n_closes") / CLOSES_A_TASK))
    plan = actual.select(F.col("run_id").alias("run"), F.ceil(F.col("n_closes") / part_size).alias("parts"), tasks.alias("tasks"))
    plan = plan.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    bound = lambda task: F.floor(task * orders / F.col("tasks")).cast("int")
    plan = plan.select("run", "parts", "task", bound(F.col("task")).alias("first"), bound(F.col("task") + 1).alias("last"))
    dealt = closes.join(plan, F.col("run_id") == F.col("run")).withColumn("part", F.pmod(F.xxhash64("seq"), "parts"))
    found = dealt.groupBy("run_id", "task", "part").applyInArrow(
        lambda group: _shuffled(group, seed), "run_id string, order int, drawdown double, sums binary")
    found = found.repartition("run_id", "order").sortWithinPartitions("run_id", "order").mapInArrow(_drawdowns, "run_id string, drawdown double")
    points = found.groupBy("run_id").agg(F.percentile("drawdown", F.array(F.lit(0.5), F.lit(0.95))).alias("at"))
    return actual.join(points, "run_id").select(
        "run_id", "n_closes", "actual", F.round(F.col("at")[0], 2).alias("p50"), F.round(F.col("at")[1], 2).alias("p95"))
