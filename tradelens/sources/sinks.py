"""Table sinks: partitioned Parquet or CSV outputs that reruns replace per partition.

A job writes each named result table under ``<root>/<table>``, partitioned by
run (or sweep). Dynamic partition overwrite is requested per write, so a rerun
replaces exactly the partitions it produces and leaves other runs alone.
The rows are rebalanced on the partition columns first: Adaptive Query
Execution then splits a very large run over several tasks and merges small
ones, so neither a hot run nor many small runs produce a bad file layout.
Tables with few rows per run, such as summaries, are dealt out by run instead:
their time goes into making a file per run, which one task would do in turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType
from pyspark.storagelevel import StorageLevel

from tradelens.session import ensure_checkpoint_dir


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    fmt: str = "parquet",
    replace_all: bool = False,
    small_runs: bool = False,
) -> None:
    """Write ``df`` to ``path``, replacing only the partitions present in ``df``, or all with ``replace_all``.

    With ``small_runs``, for tables with few rows per partition, all tasks share in writing the partitions.

    ``fmt`` is ``parquet`` (default) or ``csv``; CSV has no nested types, so
    array, map and struct columns are written as JSON text there.
    """
    out = df
    if fmt == "csv":
        nested = (ArrayType, MapType, StructType)
        out = out.select(*[
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
            for f in out.schema.fields
        ])
    if partition_by and small_runs:
        out = out.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *partition_by)
    elif partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static" if replace_all else "dynamic").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_written(spark: SparkSession, path: str, columns: Sequence[str], fmt: str = "parquet",
                 schema: StructType | None = None) -> DataFrame:
    """Read a written table back with its columns in the given order.

    With ``schema`` the read needs no files to infer it from, so a table that
    received no rows reads back as empty.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).select(*columns)


def write_and_read(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    replace_all: bool = False,
    small_runs: bool = False,
) -> DataFrame:
    """Write ``df`` as a partitioned Parquet table and return the written table, read back."""
    write_table(df, path, partition_by=partition_by, sort_by=sort_by, replace_all=replace_all, small_runs=small_runs)
    return read_written(df.sparkSession, path, df.columns, schema=df.schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` saved once to the reliable checkpoint folder, with its lineage cut.

    The rows are cached while the checkpoint is written, so the plan runs once
    rather than once for the action and again for the checkpoint files; the
    cache is released as soon as the reliable copy exists.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
