"""Trades queries over a folder of landed tables (``order_events``).

Each function takes a session and the folder holding the tables and returns a
DataFrame; the job functions also write their tables under the session's
shared output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.paths import BACKTEST_PATH
from tradelens.operators import reshuffle
from tradelens.operators import trades as ops
from tradelens.session import job_output
from tradelens.sources import tables
from tradelens.sources.sinks import write_and_read, write_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.order_events(spark, root)


def open_leg(spark: SparkSession, root: str) -> DataFrame:
    return ops.open_leg(_events(spark, root))


def close_leg(spark: SparkSession, root: str) -> DataFrame:
    return ops.close_leg(_events(spark, root))


def modify_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.modify_counts(_events(spark, root))


def assemble_trades(spark: SparkSession, root: str) -> DataFrame:
    return ops.assemble_trades(_events(spark, root))


def trade_outcome(spark: SparkSession, root: str) -> DataFrame:
    return ops.trade_outcome(assemble_trades(spark, root))


def trade_pips(spark: SparkSession, root: str) -> DataFrame:
    return ops.trade_pips(assemble_trades(spark, root))


def trade_r_multiple(spark: SparkSession, root: str) -> DataFrame:
    return ops.trade_r_multiple(assemble_trades(spark, root))


def trade_holding(spark: SparkSession, root: str) -> DataFrame:
    return ops.trade_holding(assemble_trades(spark, root))


def trade_calendar(spark: SparkSession, root: str) -> DataFrame:
    return ops.trade_calendar(assemble_trades(spark, root))


def balance_ffill(spark: SparkSession, root: str) -> DataFrame:
    return ops.balance_ffill(assemble_trades(spark, root))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return ops.enrich_trades(assemble_trades(spark, root))


def summary_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.summary_by_year(_enriched(spark, root))


def summary_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.summary_by_month(_enriched(spark, root))


def summary_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.summary_by_hour(_enriched(spark, root))


def summary_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return ops.summary_by_weekday(_enriched(spark, root))


def cross_run_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Ten measures per strategy, symbol, timeframe and close month, over all backtest runs together."""
    trades = _enriched(spark, root).where(F.col("run_id").rlike(BACKTEST_PATH)).select(
        F.regexp_extract("run_id", BACKTEST_PATH, 1).alias("ea"),
        F.regexp_extract("run_id", BACKTEST_PATH, 2).alias("symbol"),
        F.regexp_extract("run_id", BACKTEST_PATH, 4).alias("timeframe"),
        "*",
    )
    return ops.summarise(trades, "month", keys=("ea", "symbol", "timeframe"))


def trade_streaks(spark: SparkSession, root: str) -> DataFrame:
    return ops.trade_streaks(trade_outcome_full(spark, root))


def trade_outcome_full(spark: SparkSession, root: str) -> DataFrame:
    trades = assemble_trades(spark, root)
    return trades.select("*", ops.win_flag().alias("win"), ops.filled_flag().alias("filled"))


def equity_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return ops.equity_drawdown(_events(spark, root))


def event_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagged events, also written to a quarantine table partitioned by run; a rerun replaces the whole table."""
    flagged = ops.event_quarantine(_events(spark, root))
    out = out or job_output(spark, "event_quarantine", root)
    return write_and_read(flagged, out, partition_by=["run_id"], sort_by=["seq"], replace_all=True)


def events_trades_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole trades job: full trade table per run, plus year and month summaries, written per run.

    The trade table is written once, partitioned by run, and the summaries are
    computed from the written table, so the event aggregation runs once. A
    rerun replaces only the runs present in its input.
    """
    out = out or job_output(spark, "events_trades_job", root)
    events = _events(spark, root)
    trades = ops.full_trades(events)
    # One row per run, so every task gets the list and no run has to meet in a single task.
    runs = F.broadcast(events.select("run_id").distinct())
    written = write_and_read(trades, f"{out}/trades", partition_by=["run_id"], sort_by=["order_no"]).join(
        runs, "run_id", "left_semi"
    )
    for bucket in ("year", "month"):
        write_table(ops.summarise(written, bucket), f"{out}/summary_{bucket}", partition_by=["run_id"])
    return written


def monthly_profit_factor(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_profit_factor(_enriched(spark, root))


def drawdown_reshuffle(spark: SparkSession, root: str) -> DataFrame:
    """How deep the drawdown of each backtest could have been with the same trades in another order."""
    return reshuffle.drawdown_reshuffle(tables.order_events(spark, root))
