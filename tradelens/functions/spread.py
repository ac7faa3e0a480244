"""Dealing rows out by key over as many tasks as their number calls for."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 4_000_000
#: Up to so many partitions Spark writes a shuffle straight to files; for more, a task first holds its rows in memory.
DIRECT_PARTITIONS = 200


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` hash-partitioned on ``keys``, in more partitions the more rows there are.

    Sorts and aggregates of a partition then take bounded memory however large the table is:
    partitions have about ``ROWS_PER_TASK`` rows until there are ``DIRECT_PARTITIONS``, and at
    most about ``MOST_ROWS_PER_TASK`` beyond. Small tables are left to adaptive execution.
    Counting a Parquet table reads no column.
    """
    count = rows.count()
    if count <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    tasks = max(min(-(-count // ROWS_PER_TASK), DIRECT_PARTITIONS), -(-count // MOST_ROWS_PER_TASK))
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)
