"""Choosing the exit of a validated entry signal, and judging the exits that were taken."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.calendar import epoch_to_utc
from tradelens.operators.excursion import ORDER_KEYS, clustered
from tradelens.operators.trades import PIP_VALUE_PER_LOT

STOPS = (0, 10, 20, 40)
TARGETS = (0, 10, 20, 40, 80)


def exit_rules(tracker: DataFrame, stops: Sequence[int] = STOPS, targets: Sequence[int] = TARGETS) -> DataFrame:
    """What every run's orders would have earned under each pair of stop-loss and profit target, in pips.

    0 leaves a stop or target unset. An order leaves at the first shift that reaches either;
    where both are reached at one shift the stop counts. An order that reaches neither earns
    its lowest profit at its last shift. Rows without a profit are ignored.
    """
    pl, shift = F.col("pl"), F.col("shift")
    orders = clustered(tracker).groupBy(*ORDER_KEYS).agg(
        F.max(F.when(pl.isNotNull(), F.struct("shift", (-pl).alias("loss")))).alias("last"),
        *[F.min(F.when(pl <= -s, shift)).alias(f"stop_{s}") for s in stops if s],
        *[F.min(F.when(pl >= t, shift)).alias(f"target_{t}") for t in targets if t],
    )
    never = F.lit(None).cast("int")
    pairs = F.array(*[
        F.struct(F.lit(s).alias("stop_pips"), F.lit(t).alias("target_pips"),
                 (F.col(f"stop_{s}") if s else never).alias("stopped"), (F.col(f"target_{t}") if t else never).alias("reached"))
        for s in stops for t in targets
    ])
    stop_first = F.col("stopped").isNotNull() & (F.col("reached").isNull() | (F.col("stopped") <= F.col("reached")))
    earned = (
        F.when(stop_first, -F.col("stop_pips").cast("double"))
        .when(F.col("reached").isNotNull(), F.col("target_pips").cast("double"))
        .otherwise(-F.col("last.loss"))
    )
    left = orders.select("path", "last", F.inline(pairs)).select(
        "path", "stop_pips", "target_pips", "last", earned.alias("earned"),
        F.coalesce(F.least("stopped", "reached"), F.col("last.shift")).alias("left_at"))
    return left.groupBy("path", "stop_pips", "target_pips").agg(
        F.count("last").alias("n_orders"), F.avg("earned").alias("mean_pips"),
        F.avg((F.col("earned") > 0).cast("double")).alias("win_share"), F.avg("left_at").alias("mean_shift"))


def excursion_efficiency(tracker: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of the best open profit that orders kept at the close, per run and entry hour.

    ``orders`` has ``path``, ``orderno``, ``lots`` and the money ``profit`` at the close.
    Orders count when they closed, have lots and were in profit at some time. The share is
    a ratio of means and negative where orders lost on average.
    """
    best = clustered(tracker).groupBy(*ORDER_KEYS).agg(F.max("pl").alias("mfe"), F.min("time").alias("t0")).where("mfe > 0")
    closed = orders.where("profit is not null and lots > 0").select(*ORDER_KEYS, "lots", "profit").distinct()
    return best.join(closed, ORDER_KEYS).groupBy("path", F.hour(epoch_to_utc(F.col("t0"))).alias("entry_hour")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("mfe").alias("mean_mfe"),
        F.avg(F.col("profit") / (F.col("lots") * PIP_VALUE_PER_LOT)).alias("mean_close_pips"),
    ).withColumn("efficiency", F.col("mean_close_pips") / F.col("mean_mfe"))
