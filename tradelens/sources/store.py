"""Result tables of many runs, of which every rerun replaces those that it read.

A rerun writes its rows under a version of its own. Its last step is to list in a ledger
which runs it read. A run counts only in the version that the ledger names last, so old
rows of a run that now gives none are gone too, runs that were not read stay as they are,
and a rerun that stops half-way changes nothing. No file is ever deleted or rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.sources.sinks import write_table

LEDGER = "run string, version string"


class RunStore:
    """One delivery to the result tables below ``root``.

    ``write`` each table, then ``commit`` the runs that were read. ``read`` gives what counts of a
    table: the committed rows of this and all earlier deliveries.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.spark.createDataFrame([], LEDGER).write.mode("append").parquet(f"{root}/ledger")
        last = self._ledger().agg(F.max("version")).first()[0]
        number = int(last.split("-")[0]) + 1 if last else 1
        self.version = f"{number:09d}-{uuid.uuid4().hex[:8]}"

    def _ledger(self) -> DataFrame:
        return self.spark.read.schema(LEDGER).parquet(f"{self.root}/ledger")

    def write(self, name: str, rows: DataFrame, run: str, sort_by: Sequence[str] = (), small_runs: bool = False) -> DataFrame:
        """Write the rows of this delivery, a folder for each value of the column ``run``, and return them."""
        path = f"{self.root}/{name}/version={self.version}"
        write_table(rows, path, partition_by=[run], sort_by=sort_by, small_runs=small_runs)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    def commit(self, runs: DataFrame) -> None:
        """Make this delivery count for ``runs``, a table of one column."""
        runs.toDF("run").distinct().withColumn("version", F.lit(self.version)).coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def read(self, name: str, schema: StructType, run: str) -> DataFrame:
        rows = self.spark.read.schema(StructType([*schema]).add("version", "string")).parquet(f"{self.root}/{name}")
        latest = self._ledger().groupBy("run").agg(F.max("version").alias("_latest"))
        return rows.join(latest, (F.col(run) == F.col("run")) & (F.col("version") == F.col("_latest"))).select(*[f.name for f in schema])
