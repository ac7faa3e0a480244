"""Queries over the backtests of all strategies together (``order_events`` and ``report_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import portfolio as ops
from tradelens.plans.reports import report_order_events
from tradelens.session import job_output
from tradelens.sources import tables
from tradelens.sources.sinks import write_and_read

COLUMNS = ["run_id", "seq", "order_no", "ts", "event_type", "lots", "profit"]


def _all_events(spark: SparkSession, root: str) -> DataFrame:
    return tables.order_events(spark, root).select(COLUMNS).unionByName(report_order_events(spark, root).select(COLUMNS))


def portfolio_equity_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily profit, equity and drawdown of all backtests in one account, written as one table."""
    out = out or job_output(spark, "portfolio_equity_job", root)
    return write_and_read(ops.daily_equity(_all_events(spark, root)), out, replace_all=True)


def strategy_correlation(spark: SparkSession, root: str) -> DataFrame:
    return ops.strategy_correlation(_all_events(spark, root))


def exposure_peak(spark: SparkSession, root: str) -> DataFrame:
    return ops.exposure_peak(_all_events(spark, root))
