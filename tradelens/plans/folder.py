"""The whole analysis of a tester's output folder, read from its own files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.paths import param_file_ea, report_kind
from tradelens.operators import reports as report_ops
from tradelens.operators import sweep as sweep_ops
from tradelens.plans.reports import analyse_backtests, judge_files
from tradelens.plans.sweep import analyse_sweeps
from tradelens.plans.tracker import analyse_entries
from tradelens.sources.files import list_files, path_below, read_param_files, read_tracker_csv
from tradelens.sources.reports import read_report_files


def analyse_folder(folder: str, specs: DataFrame, out: str) -> DataFrame:
    """Analyse all reports, tracker logs and parameter files below ``folder``; write the results below ``out``.

    Backtests go to ``out/backtests``, sweeps to ``out/sweeps`` and entry checks to ``out/entries``, in the
    tables that their own jobs write. ``specs`` holds the run specifications. Runs are named by their path
    below the folder, so a moved or copied folder gives the same results. Files are only read.

    Returns what became of each file: ``path``, ``kind`` (backtest, optimization, tracker for ``.csv``, preset
    for ``.set``, other), ``status`` (used, rejected, ignored) and ``n_rows``, the order events, passes, log rows
    or swept parameters taken from it.
    """
    spark = specs.sparkSession

    def named(files: DataFrame) -> DataFrame:
        return files.withColumn("path", path_below(F.col("path"), folder))

    reports = judge_files(named(read_report_files(spark, folder)), "backtest", "optimization")
    presets, log = named(read_param_files(spark, folder)), named(read_tracker_csv(spark, folder))
    analyse_backtests(reports, f"{out}/backtests")
    analyse_sweeps(reports, presets, specs, f"{out}/sweeps")
    analyse_entries(log, f"{out}/entries")

    usable = reports.where("reason is null")
    strategies = presets.select("path", param_file_ea(F.col("path")).alias("ea")).distinct()
    taken = [
        report_ops.report_order_events(usable).select(F.col("run_id").alias("path")),
        report_ops.optimization_passes(usable).select(F.col("report_path").alias("path")),
        log.select("path"),
        strategies.join(sweep_ops.swept_params(presets), "ea").select("path"),
    ]
    counts = taken[0].union(taken[1]).union(taken[2]).union(taken[3]).groupBy("path").agg(F.count(F.lit(1)).alias("n_rows"))
    kind = F.coalesce(report_kind(F.col("path")), F.when(F.col("path").endswith(".csv"), "tracker").when(F.col("path").endswith(".set"), "preset"),
                      F.lit("other"))
    files = named(list_files(spark, folder)).withColumn("kind", kind).join(counts, "path", "left").join(reports.select("path", "reason"), "path", "left")
    return files.select(
        "path", "kind",
        F.when(F.col("kind") == "other", "ignored").when(F.col("reason").isNotNull(), "rejected").otherwise("used").alias("status"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
