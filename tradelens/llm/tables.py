"""Reading the corpus tables and cutting lineage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.session import ensure_checkpoint_dir
from tradelens.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def settled(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` saved to the shared checkpoint folder, dealt out by ``keys``.

    The shuffle in front keeps Spark from computing the plan twice, once to run
    the checkpoint and once to write it. Joins of settled frames start from plain
    shuffles, which adaptive execution can split where a key is hot.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartition(*keys).checkpoint()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder as a table of its own and read again.

    For computations of many rounds. A checkpoint keeps the size that Spark estimated for its plan,
    and these estimates multiply with every join; a table has its real size, by which Spark chooses joins.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """A sample of at most ``limit`` rows by a hash of their keys, the same in every run.

    Only about twice as many rows take part in the final order, however large the table.
    """
    share = max(1, rows.count() // (2 * limit))
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(share)) == 0).orderBy(F.xxhash64(F.lit(1), *keys), *keys).limit(limit)


def record_batches(rows: Iterable[tuple], schema: pa.Schema, chars: int = 4 << 20, count: int = 10_000) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of about ``chars`` characters of text or ``count`` rows."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if size > chars or len(held) == count:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


ARRAY_PARTS = "part long, numbers binary"


def array_parts(numbers: np.ndarray, parts: int = 64) -> pa.RecordBatch:
    """An array of a size divisible by ``parts``, as rows that ``array_sum`` adds up across tasks."""
    pieces = numbers.astype(np.float32).reshape(parts, -1)
    return pa.record_batch({"part": pa.array(range(parts)), "numbers": pa.array([piece.tobytes() for piece in pieces])})


def in_fewer_tasks(rows: DataFrame, together: int = 8) -> DataFrame:
    """``rows`` read by fewer tasks, without a shuffle, for a step that sends a whole array per task.

    Up to ``together`` partitions share a task while every core has one. ``rows`` should
    come straight from a table: counting the partitions of a shuffled frame runs its shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, rows.rdd.getNumPartitions() // together))


def _added(group: pa.Table) -> pa.Table:
    total = np.zeros(1)
    for numbers in group.column("numbers"):
        total = total + np.frombuffer(numbers.as_buffer(), np.float32)
    return pa.table({"part": group.column("part")[:1], "numbers": pa.array([total.tobytes()])})


def array_sum(rows: DataFrame) -> np.ndarray | None:
    """The sum of the arrays of all tasks, flat; its size does not depend on the input. None without any."""
    summed = rows.groupBy("part").applyInArrow(_added, ARRAY_PARTS).orderBy("part").collect()
    return np.concatenate([np.frombuffer(row["numbers"]) for row in summed]) if summed else None
