"""Backtest result, parameter robustness and entry edge side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.paths import backtest_keys, tracker_keys
from tradelens.operators import excursion
from tradelens.operators import reports as report_ops
from tradelens.operators import sweep as sweep_ops
from tradelens.operators import trades as trade_ops
from tradelens.plans.reports import judge_files
from tradelens.session import job_output
from tradelens.sources import tables
from tradelens.sources.sinks import write_and_read

KEYS = ["ea", "symbol", "timeframe"]


def _keyed(rows: DataFrame, keys: dict) -> DataFrame:
    """Rows with strategy, symbol and timeframe from their path; other paths are left out."""
    return rows.select("*", *(keys[name].alias(name) for name in KEYS)).where(F.col("ea").isNotNull())


def backtest_scores(events: DataFrame) -> DataFrame:
    trades = _keyed(trade_ops.assemble_trades(events), backtest_keys(F.col("run_id")))
    decided, won = F.count_if(F.col("profit") != 0), F.count_if(F.col("profit") > 0)
    return trades.groupBy(*KEYS).agg(decided.alias("n_trades"), F.try_divide(won, decided).alias("win_rate"), F.sum("profit").alias("net_profit"))


def sweep_scores(sweep: DataFrame) -> DataFrame:
    sets = sweep_ops.param_stability(sweep)
    return sets.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_sets"), F.try_divide(F.count_if(F.col("profit_sum") > 0), F.count(F.lit(1))).alias("robust_share"))


def entry_scores(log: DataFrame) -> DataFrame:
    orders = _keyed(excursion.excursion_extremes(log), tracker_keys(F.col("path"))).where("final_mfe is not null")
    return orders.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_tracked"), F.abs(F.try_divide(excursion.fixed_mean("final_mfe"), excursion.fixed_mean("final_mae"))).alias("edge_ratio"))


def scorecard(events: DataFrame, sweep: DataFrame, log: DataFrame) -> DataFrame:
    """One row per strategy, symbol and timeframe that has a trade, a parameter set or a tracked order.

    ``events`` are order events of all backtests, ``sweep`` the usable passes of all sweeps and ``log`` the
    tracker log. Each is reduced to one row per combination before they meet. Where one has nothing, its
    counts are 0 and its other columns null.
    """
    scores = [backtest_scores(events), sweep_scores(sweep), entry_scores(log)]
    joined = reduce(lambda left, right: left.join(right, KEYS, "full"), scores)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.select(*KEYS, count("n_trades"), "win_rate", "net_profit", count("n_sets"), "robust_share", count("n_tracked"), "edge_ratio")


def strategy_scorecard_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every strategy on all landed tables, to decide which deserve live trading; written as one table."""
    reports = judge_files(tables.report_files(spark, root), "backtest", "optimization").where("reason is null")
    events = tables.order_events(spark, root)
    parsed = report_ops.report_order_events(reports)
    extracted = report_ops.usable_passes(tables.opt_passes(spark, root))
    passes = sweep_ops.union_passes(extracted, report_ops.optimization_passes(reports))
    sweep = sweep_ops.sweep_passes(passes, sweep_ops.swept_params(tables.param_files(spark, root)))
    scores = scorecard(events.select(*parsed.columns).union(parsed), sweep, tables.tracker_log(spark, root))
    return write_and_read(scores, out or job_output(spark, "strategy_scorecard_job", root), replace_all=True)
