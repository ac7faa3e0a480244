"""Report-ingestion queries over a folder of landed tables (``report_files``, ``opt_passes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.paths import report_kind
from tradelens.operators import reports as ops
from tradelens.operators import trades as trade_ops
from tradelens.session import job_output
from tradelens.sources import reports as src
from tradelens.sources import tables
from tradelens.sources.sinks import checkpointed, write_table
from tradelens.sources.store import RunStore


def _files(spark: SparkSession, root: str) -> DataFrame:
    return tables.report_files(spark, root)


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return src.report_grid(_files(spark, root))


def scan_reports(spark: SparkSession, root: str) -> DataFrame:
    return src.scan_reports(_files(spark, root))


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    return src.report_rows(_grid(spark, root))


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.backtest_summary(_grid(spark, root))


def backtest_headline(spark: SparkSession, root: str) -> DataFrame:
    return ops.backtest_headline(_grid(spark, root))


def summary_long(spark: SparkSession, root: str) -> DataFrame:
    return ops.summary_long(ops.backtest_summary(_grid(spark, root)))


def usable_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Use or reject every report; rejected ones are also written to a quarantine table."""
    files = _files(spark, root)
    verdicts = ops.usable_reports(files, src.report_grid(files), tables.opt_passes(spark, root))
    out = out or job_output(spark, "usable_reports", root)
    write_table(verdicts.where(F.col("status") == "rejected"), f"{out}/rejected", partition_by=["source"], replace_all=True)
    return verdicts


def report_order_events(spark: SparkSession, root: str) -> DataFrame:
    """Order events of the backtest reports that are used whole."""
    grid = _grid(spark, root)
    kept = ops.report_checks(grid).where(F.col("has_rows") & F.col("rows_ok")).select("path")
    return ops.report_order_events(grid.join(kept, "path", "left_semi"))


def optimization_header(spark: SparkSession, root: str) -> DataFrame:
    return ops.optimization_header(_grid(spark, root))


def optimization_passes(spark: SparkSession, root: str) -> DataFrame:
    return ops.optimization_passes(_grid(spark, root))


def run_reconcile(spark: SparkSession, root: str) -> DataFrame:
    grid = _grid(spark, root)
    kept = ops.report_checks(grid).where((F.col("kind") == "backtest") & F.col("has_rows") & F.col("rows_ok")).select("path")
    events = ops.report_order_events(grid.join(kept, "path", "left_semi"))
    return ops.run_reconcile(ops.backtest_headline(grid), events, kept)


def backtest_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole backtest job over the landed report files; see ``analyse_backtests``."""
    return analyse_backtests(judge_files(_files(spark, root), "backtest"), out or job_output(spark, "backtest_report_job", root))


def judge_files(files: DataFrame, *kinds: str) -> DataFrame:
    """Report files of these kinds, parsed once, each with its grid and the reason to reject it, if any."""
    return checkpointed(ops.judged_reports(src.parsed_reports(files.where(report_kind(F.col("path")).isin(*kinds)))))


def analyse_backtests(reports: DataFrame, out: str) -> DataFrame:
    """From the backtests among judged reports to per-run header, trades and summaries below ``out``.

    Quarantines rejected ones with their reason, and writes per run: the header as metric/value rows, the trades
    with every derived column, and the year and month summaries. Returns the
    monthly summaries of the runs read. A rerun replaces all earlier results of
    the runs it reads, also where a report is now rejected, and no others.
    """
    store = RunStore(reports.sparkSession, out)
    judged = reports.where("kind = 'backtest'")
    store.write("rejected", ops.rejected_reports(judged).withColumnRenamed("path", "run_id"), "run_id", small_runs=True)
    usable = judged.where("reason is null")
    store.write("header", ops.summary_long(ops.backtest_summary(usable)).withColumnRenamed("path", "run_id"), "run_id", sort_by=["position"], small_runs=True)
    trades = store.write("trades", trade_ops.full_trades(ops.report_order_events(usable)), "run_id", sort_by=["order_no"], small_runs=True)
    store.write("summary_year", trade_ops.summarise(trades, "year"), "run_id", small_runs=True)
    monthly = store.write("summary_month", trade_ops.summarise(trades, "month"), "run_id", small_runs=True)
    store.commit(judged.select("path"))
    return monthly


def store_reports(files: DataFrame, out: str) -> DataFrame:
    """Trades of usable backtests, passes of usable optimizations and rejected reports, kept in one store.

    Call it again with reports that were redone: whatever is stored for their paths is replaced, and
    nothing else. Returns what the store then holds, one row per report: ``path``, ``kind``, ``status``
    (kept or rejected), ``reason``, ``n_rows`` (trades or passes) and their total ``profit``, null if
    rejected. Files of neither kind are left out.
    """
    store = RunStore(files.sparkSession, out)
    judged = judge_files(files, "backtest", "optimization")
    usable = judged.where("reason is null")
    stored = {
        "reports": (judged.select("path", "kind", "reason"), "path"),
        "trades": (trade_ops.assemble_trades(ops.report_order_events(usable)), "run_id"),
        "passes": (ops.optimization_passes(usable), "report_path"),
    }
    for name, (rows, run) in stored.items():
        store.write(name, rows, run)
    store.commit(judged.select("path"))
    reports, trades, passes = (store.read(name, rows.schema, run).withColumnRenamed(run, "path") for name, (rows, run) in stored.items())
    sums = trades.select("path", "profit").unionByName(passes.select("path", "profit")).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("profit").alias("profit"))
    return reports.join(sums, "path", "left").select(
        "path", "kind", F.when(F.col("reason").isNull(), "kept").otherwise("rejected").alias("status"), "reason",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "profit")
