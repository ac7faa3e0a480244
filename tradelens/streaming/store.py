"""A Parquet table of mergeable states to which micro-batches only ever add.

Every batch writes its own states under ``batch=<number>`` and touches nothing older, so
a stop during a write loses no history: the batch is replayed under the same number and
replaces its own unfinished folder. Readers combine the states of all batches. The cost of
a batch follows its own rows, and that of a read the stored states, which ``compact``
folds into a new table from time to time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch"
COMPACTED = -1


class BatchStore:
    """States of type ``ddl`` at ``path``; ``combine`` turns the rows of all batches into one row per key.

    ``combine`` sees the column ``batch`` and need not keep it.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.combine = combine
        self.schema = spark.createDataFrame([], ddl).schema
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self._folder(COMPACTED))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def put(self, states: DataFrame, batch_id: int) -> None:
        """Store the states of one batch; the same number again replaces them."""
        states.select(self.schema.names).write.mode("overwrite").parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """One row per key over all batches so far."""
        schema = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        return self.combine(self.spark.read.schema(schema).parquet(self.path))

    def compact(self, path: str) -> BatchStore:
        """A new store at ``path`` with the combined states; later batches go on there with higher numbers.

        Run it while no batch is being written, then restart the stream on the new
        path with its old checkpoint.
        """
        self.read().select(self.schema.names).write.parquet(f"{path.rstrip('/')}/{BATCH}={COMPACTED}")
        return BatchStore(self.spark, path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema), self.combine)
