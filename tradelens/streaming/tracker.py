"""Keep excursions and entry-hour edge ratios current while tracker rows stream in.

A batch is reduced to one state per logged step (path, orderno, shift): the largest and
smallest pl and the earliest time seen. Merging states is a maximum and two minima, so
copies, late rows and replays are harmless. Running excursions, entry hours and edge
ratios are read off the merged steps: a late row at a low shift also moves the excursions
of its order's higher shifts, and may move the order to another entry hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.functions.calendar import epoch_to_utc
from tradelens.functions.spread import spread
from tradelens.operators.excursion import fixed_mean
from tradelens.sources.tables import TABLE_COLUMNS
from tradelens.streaming.store import BatchStore

ORDER = ["path", "orderno"]
STEP = ["path", "orderno", "shift"]

TRACKER_DDL = ", ".join(f"{n} {t}" for n, t in TABLE_COLUMNS["tracker_log"])
STEP_DDL = "path string, orderno bigint, shift int, step_max double, step_min double, step_t0 bigint"


def batch_steps(rows: DataFrame) -> DataFrame:
    """Step extremes of one batch; a large batch is dealt out over more tasks."""
    return spread(rows, *ORDER).groupBy(*STEP).agg(
        F.max("pl").alias("step_max"), F.min("pl").alias("step_min"), F.min("time").alias("step_t0")
    )


def combine_steps(rows: DataFrame) -> DataFrame:
    """Merge step extremes of several batches, all steps of an order in one task."""
    return spread(rows, *ORDER).groupBy(*STEP).agg(
        F.max("step_max").alias("step_max"), F.min("step_min").alias("step_min"), F.min("step_t0").alias("step_t0")
    )


class ExcursionStore:
    """Step states of every tracked order, with the excursions and edge ratios that follow from them."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = BatchStore(spark, path, STEP_DDL, combine_steps)

    def merge_rows(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one batch of tracker rows (any order, copies and late rows allowed)."""
        self.store.put(batch_steps(rows), batch_id)

    def steps(self) -> DataFrame:
        """Running excursions of every step, and the entry hour of its order."""
        whole = Window.partitionBy(*ORDER)
        upto = whole.orderBy("shift").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return self.store.read().select(
            *STEP, F.max("step_max").over(upto).alias("mfe"), F.min("step_min").over(upto).alias("mae"),
            F.hour(epoch_to_utc(F.min("step_t0").over(whole))).alias("entry_hour"),
        )

    def excursions(self) -> DataFrame:
        return self.steps().select(*STEP, "mfe", "mae")

    def edge_ratios(self) -> DataFrame:
        """Edge ratio per run, entry hour and shift."""
        return edge_ratio_by_hour_from(self.steps())


def edge_ratio_by_hour_from(steps: DataFrame) -> DataFrame:
    agg = steps.groupBy("path", "entry_hour", "shift").agg(
        fixed_mean("mfe").alias("mean_mfe"), fixed_mean("mae").alias("mean_mae")
    )
    return agg.withColumn("edge_ratio", F.abs(F.try_divide(F.col("mean_mfe"), F.col("mean_mae"))))


def start_excursion_stream(spark: SparkSession, landing: str, store_path: str, checkpoint: str,
                           files_per_batch: int = 1) -> StreamingQuery:
    """Stream tracker Parquet files from ``landing`` into the store at ``store_path``; progress kept in ``checkpoint``."""
    rows = spark.readStream.schema(TRACKER_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (
        rows.writeStream.foreachBatch(ExcursionStore(spark, store_path).merge_rows)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
