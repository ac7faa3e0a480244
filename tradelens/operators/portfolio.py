"""All backtested strategies in one account: daily equity, monthly correlation and open exposure.

Input is an ``order_events`` frame over any number of runs. Events are reduced to sums per
day, month or minute before anything is put in time order, so what a window then sorts is
bounded by the calendar and not by the number of trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.paths import backtest_keys
from tradelens.operators.trades import distinct_events


def _closes(events: DataFrame) -> DataFrame:
    return distinct_events(events, ["ts", "profit"]).where("profit is not null")


def _every(first: Column, last: Column, unit: str) -> Column:
    """One row per day or month from ``first`` to ``last``."""
    return F.explode(F.sequence(first, last, F.expr(f"interval 1 {unit}")))


def daily_equity(events: DataFrame) -> DataFrame:
    """Per calendar day: closing events, profit, equity since the start and its fall from the peak.

    Deposits are left out, so equity starts from 0. Days without a closing event are
    included between the first and the last one.
    """
    daily = _closes(events).groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_closes"), F.sum("profit").alias("profit"))
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        _every(F.col("first"), F.col("last"), "day").alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(daily, "day", "left").fillna(0, ["n_closes", "profit"])
        .withColumn("equity", F.sum("profit").over(so_far))
        .withColumn("drawdown", F.greatest(F.max("equity").over(so_far), F.lit(0.0)) - F.col("equity"))
    )


def strategy_correlation(events: DataFrame) -> DataFrame:
    """Correlation of monthly profit for every pair of strategies with two or more common months.

    Months without a closing event count as 0 between a strategy's first and last one. The
    correlation is NULL when either profit never changes.
    """
    monthly = _closes(events).groupBy(
        backtest_keys(F.col("run_id"))["ea"].alias("ea"), F.to_date(F.date_trunc("month", "ts")).alias("month")
    ).agg(F.round(F.sum("profit"), 2).alias("profit")).where("ea is not null")
    months = monthly.groupBy("ea").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "ea", _every(F.col("first"), F.col("last"), "month").alias("month"))
    filled = months.join(monthly, ["ea", "month"], "left").fillna(0.0, ["profit"])
    a, b = (filled.select(F.col("ea").alias(f"ea_{s}"), "month", F.col("profit").alias(s)) for s in "ab")
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return a.join(b, "month").where("ea_a < ea_b").groupBy("ea_a", "ea_b").agg(
        F.count(F.lit(1)).alias("n_months"), F.when(varies, correlation).alias("correlation")
    ).where("n_months >= 2")


def exposure_peak(events: DataFrame) -> DataFrame:
    """Per symbol: most orders open at one time, the first such time, and most lots open at one time.

    An order is open from its first ``buy`` or ``sell`` event until its last event with a
    profit, or to the end of its run. Changes are summed per minute, and a day's changes
    build on the sum of the days before it.
    """
    filled = F.col("event_type").isin("buy", "sell")
    orders = distinct_events(events, ["event_type", "ts", "lots", "profit"]).groupBy("run_id", "order_no").agg(
        F.min_by(F.struct("ts", "lots"), F.when(filled, F.col("seq"))).alias("open"),
        F.max_by("ts", F.when(F.col("profit").isNotNull(), F.col("seq"))).alias("closed"))
    run_ends = events.groupBy("run_id").agg(F.max("ts").alias("run_end"))
    spans = orders.where("open is not null").join(run_ends, "run_id").select(
        backtest_keys(F.col("run_id"))["symbol"].alias("symbol"), F.col("open.ts").alias("start"),
        F.coalesce("closed", "run_end").alias("end"), F.col("open.lots").cast("decimal(18,6)").alias("lots"),
    ).where("symbol is not null and start < end")
    changes = spans.select("symbol", F.explode(F.array(
        F.struct(F.col("start").alias("ts"), F.lit(1).alias("orders"), F.col("lots").alias("lots")),
        F.struct(F.col("end").alias("ts"), F.lit(-1).alias("orders"), (-F.col("lots")).alias("lots")),
    )).alias("change")).select("symbol", "change.*")
    changes = changes.groupBy("symbol", F.to_date("ts").alias("day"), "ts").agg(
        F.sum("orders").alias("orders"), F.sum("lots").alias("lots"))
    before = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("symbol", "day").agg(F.sum("orders").alias("o"), F.sum("lots").alias("l")).select(
        "symbol", "day", F.coalesce(F.sum("o").over(before), F.lit(0)).alias("orders_before"),
        F.coalesce(F.sum("l").over(before), F.lit(0)).alias("lots_before"))
    today = Window.partitionBy("symbol", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.join(carried, ["symbol", "day"]).select(
        "symbol", "ts", (F.col("orders_before") + F.sum("orders").over(today)).alias("orders"),
        (F.col("lots_before") + F.sum("lots").over(today)).alias("lots"))
    return levels.groupBy("symbol").agg(
        F.max("orders").alias("peak_orders"), F.min_by("ts", F.struct(-F.col("orders"), "ts")).alias("peak_ts"),
        F.max("lots").cast("double").alias("peak_lots"))
