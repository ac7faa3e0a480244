"""Update sweep stability as windows' passes arrive, without recomputing from raw passes.

A batch holds whole reports (one window each). Each report is reduced to a
partial per (sweep, parameter set): pass count, profit sum, mean and sum of
squared deviations. A report's latest delivery counts alone, also when nothing in it is
usable. The summary is combined from the partials (Chan's parallel-variance formula),
never from the raw passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.operators import sweep as ops
from tradelens.streaming.store import BATCH, BatchStore

PARTIAL_DDL = (
    "report_path string, ea string, symbol string, timeframe string, "
    "params array<struct<name:string, value:double>>, n bigint, profit_sum double, profit_mean double, m2 double, profit_min double, profit_max double"
)

def report_partials(passes: DataFrame, swept: DataFrame) -> DataFrame:
    """Per report and parameter set: count, sum, mean and M2 of profit, over usable passes only.

    A report with any pass lacking its parameter text or a metric is left out
    whole; passes with a non-numeric swept value are left out.
    """
    unique = ops.distinct_passes(passes)
    complete = F.col("params_text").isNotNull()
    for m in ("profit", "n_trades", "profit_factor", "expected_payoff", "dd_amount", "dd_pct"):
        complete = complete & F.col(m).isNotNull()
    bad = unique.groupBy("report_path").agg(F.bool_and(complete).alias("ok")).where(~F.col("ok"))
    usable = unique.join(bad, "report_path", "left_anti")
    sweep = ops.sweep_passes(usable, swept)
    return sweep.groupBy("report_path", *ops.SWEEP_KEYS, "params").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("profit").alias("profit_sum"),
        F.avg("profit").alias("profit_mean"),
        (F.var_pop("profit") * F.count(F.lit(1))).alias("m2"),
        F.min("profit").alias("profit_min"),
        F.max("profit").alias("profit_max"),
    )


def combine_partials(partials: DataFrame) -> DataFrame:
    """Pass count, profit sum and sharpe per sweep and set from per-report partials."""
    keys = [*ops.SWEEP_KEYS, "params"]
    totals = partials.groupBy(*keys).agg(
        F.sum("n").alias("cnt"), F.sum("profit_sum").alias("profit_sum"), F.sum("m2").alias("m2_within"),
        (F.min("profit_min") < F.max("profit_max")).alias("varies"),
    ).withColumn("mean", F.col("profit_sum") / F.col("cnt"))
    between = partials.join(totals.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.sum(F.col("n") * (F.col("profit_mean") - F.col("mean")) * (F.col("profit_mean") - F.col("mean"))).alias("m2_between")
    )
    joined = totals.join(between, keys)
    std = F.sqrt((F.col("m2_within") + F.col("m2_between")) / (F.col("cnt") - 1))
    sharpe = F.when(F.col("cnt") >= 2, F.try_divide(F.col("mean"), F.when(F.col("varies") & (std > 0), std)))
    return joined.select(*ops.SWEEP_KEYS, "params", F.col("cnt").cast("bigint").alias("cnt"), "profit_sum",
                         sharpe.alias("sharpe"))


def latest_deliveries(partials: DataFrame) -> DataFrame:
    """The partials of each report's latest batch; a report without usable passes keeps one row without a set."""
    latest = F.max(BATCH).over(Window.partitionBy("report_path"))
    return partials.withColumn("_latest", latest).where(F.col(BATCH) == F.col("_latest")).drop("_latest")


class StabilityStore:
    """Per-report partials of a sweep, and the stability summary combined from them."""

    def __init__(self, spark: SparkSession, path: str):
        self.partials = BatchStore(spark, path, PARTIAL_DDL, latest_deliveries)

    def merge_reports(self, passes: DataFrame, swept: DataFrame, batch_id: int) -> None:
        """Apply a batch of whole reports' passes; they replace what earlier batches said of these reports."""
        delivered = passes.select("report_path").distinct()
        self.partials.put(delivered.join(report_partials(passes, swept), "report_path", "left"), batch_id)

    def summary(self) -> DataFrame:
        return combine_partials(self.partials.read().where("params is not null"))
