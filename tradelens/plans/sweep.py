"""Sweep queries over a folder of landed tables (``opt_passes``, ``report_files``, ``param_files``, ``run_specs``).

Passes come from two sources: extracted ``opt_passes`` rows and passes parsed
from optimization reports in ``report_files``. Unless a query says otherwise,
both are used, each report only when it is usable as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import reports as report_ops
from tradelens.operators import runs as run_ops
from tradelens.operators import sweep as ops
from tradelens.plans.reports import judge_files
from tradelens.session import job_output
from tradelens.sources import reports as report_src
from tradelens.sources import tables
from tradelens.sources.sinks import checkpointed, write_table
from tradelens.sources.store import RunStore


def _parsed_passes(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.optimization_passes(report_src.report_grid(tables.report_files(spark, root)))


def _all_passes(spark: SparkSession, root: str) -> DataFrame:
    return ops.union_passes(tables.opt_passes(spark, root), _parsed_passes(spark, root))


def _usable(passes: DataFrame, verdicts: DataFrame) -> DataFrame:
    kept = verdicts.where(F.col("status") == "kept").select(F.col("path").alias("report_path"), "source")
    return passes.join(kept, ["report_path", "source"], "left_semi")


def _usable_passes(spark: SparkSession, root: str) -> DataFrame:
    """Passes of both sources from reports that are complete as a whole; each report is parsed once."""
    reports = judge_files(tables.report_files(spark, root), "optimization").where("reason is null")
    return ops.union_passes(report_ops.usable_passes(tables.opt_passes(spark, root)), report_ops.optimization_passes(reports))


def _swept(spark: SparkSession, root: str) -> DataFrame:
    return ops.swept_params(tables.param_files(spark, root))


def _specs(spark: SparkSession, root: str) -> DataFrame:
    return tables.run_specs(spark, root)


def usable_sweep(spark: SparkSession, root: str) -> DataFrame:
    return ops.sweep_passes(_usable_passes(spark, root), _swept(spark, root))


def swept_params(spark: SparkSession, root: str) -> DataFrame:
    return _swept(spark, root)


def expand_params(spark: SparkSession, root: str) -> DataFrame:
    return ops.expand_params(tables.opt_passes(spark, root))


def union_passes(spark: SparkSession, root: str) -> DataFrame:
    return _all_passes(spark, root)


def cast_swept_params(spark: SparkSession, root: str) -> DataFrame:
    return ops.cast_swept_params(_usable_passes(spark, root), _swept(spark, root))


def test_windows(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.test_windows(_specs(spark, root))


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.run_manifest(_specs(spark, root))


def run_coverage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Coverage of the manifest by output files; files matching no manifest row are written aside."""
    files = run_ops.output_paths(
        tables.report_files(spark, root), tables.order_events(spark, root),
        tables.opt_passes(spark, root), tables.tracker_log(spark, root),
    )
    coverage, unmatched = run_ops.run_coverage(run_ops.run_manifest(_specs(spark, root)), files)
    out = out or job_output(spark, "run_coverage", root)
    write_table(unmatched, f"{out}/unmatched_files")
    return coverage


def tag_passes(spark: SparkSession, root: str) -> DataFrame:
    return ops.tag_passes(_all_passes(spark, root), _specs(spark, root))


def pass_detail(spark: SparkSession, root: str) -> DataFrame:
    return ops.pass_detail(_usable_passes(spark, root), _swept(spark, root), _specs(spark, root))


def param_stability(spark: SparkSession, root: str) -> DataFrame:
    return ops.param_stability(usable_sweep(spark, root))


def param_ranges(spark: SparkSession, root: str) -> DataFrame:
    return ops.param_ranges(usable_sweep(spark, root))


def param_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.param_summary(usable_sweep(spark, root))


def top_param_sets(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_param_sets(usable_sweep(spark, root))


def walk_forward_oos(spark: SparkSession, root: str) -> DataFrame:
    return ops.walk_forward_oos(usable_sweep(spark, root), _specs(spark, root))


def sweep_window_quality(spark: SparkSession, root: str) -> DataFrame:
    return ops.sweep_window_quality(_usable_passes(spark, root))


def param_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return ops.param_sensitivity(usable_sweep(spark, root))



def _write_sweeps(store: RunStore, passes: DataFrame, rejected: DataFrame, reports: DataFrame, swept: DataFrame, specs: DataFrame) -> DataFrame:
    """Write detail and summary of each sweep; all sweeps that ``reports`` belong to are replaced."""
    def with_sweep(rows: DataFrame) -> DataFrame:
        return rows.withColumn("sweep", F.concat_ws("-", *ops.SWEEP_KEYS))

    store.write("rejected", with_sweep(ops.with_sweep_keys(rejected.withColumnRenamed("path", "report_path"))), "sweep", small_runs=True)
    sweep = checkpointed(ops.sweep_passes(passes, swept))
    store.write("pass_detail", with_sweep(ops.pass_detail_from(sweep, specs)), "sweep")
    summary = store.write("param_summary", with_sweep(ops.param_summary(sweep)), "sweep", sort_by=["idx"])
    store.commit(with_sweep(ops.with_sweep_keys(reports.toDF("report_path"))).select("sweep"))
    return summary.drop("sweep")


def sweep_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole sweep job over the landed report files (extracted passes are not read); see ``analyse_sweeps``."""
    out = out or job_output(spark, "sweep_report_job", root)
    reports = judge_files(tables.report_files(spark, root), "optimization")
    return analyse_sweeps(reports, tables.param_files(spark, root), _specs(spark, root), out)


def analyse_sweeps(reports: DataFrame, param_files: DataFrame, specs: DataFrame, out: str) -> DataFrame:
    """From the optimizations among judged reports to the parameter summary of each sweep, below ``out``.

    Reads headers and passes of the reports, quarantines rejected windows with
    their reason, writes the header table, the pass detail and the parameter
    summary per sweep, and returns the summary. A rerun replaces all earlier results of
    the sweeps whose reports it reads. Inputs are only read, never moved or deleted.
    """
    spark = reports.sparkSession
    store = RunStore(spark, out)
    judged = reports.where("kind = 'optimization'")
    header = ops.with_sweep_keys(report_ops.optimization_header(judged).withColumnsRenamed({"path": "report_path", "symbol": "header_symbol"}))
    store.write("header", header.withColumn("sweep", F.concat_ws("-", *ops.SWEEP_KEYS)), "sweep", small_runs=True)
    no_passes = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in tables.TABLE_COLUMNS["opt_passes"]))
    passes = ops.union_passes(no_passes, report_ops.optimization_passes(judged.where("reason is null")))
    return _write_sweeps(store, passes, report_ops.rejected_reports(judged), judged.select("path"), ops.swept_params(param_files), specs)


def passes_sweep_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole sweep job over extracted passes (report files are not read); a rerun replaces the sweeps it reads."""
    store = RunStore(spark, out or job_output(spark, "passes_sweep_job", root))
    extracted = tables.opt_passes(spark, root)
    empty_files = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in tables.TABLE_COLUMNS["report_files"]))
    verdicts = report_ops.usable_reports(empty_files, report_src.report_grid(empty_files), extracted)
    passes = ops.union_passes(extracted, spark.createDataFrame([], extracted.schema))
    return _write_sweeps(store, _usable(passes, verdicts), verdicts.where("status = 'rejected'"), verdicts.select("path"),
                         _swept(spark, root), _specs(spark, root))


def param_plateau(spark: SparkSession, root: str) -> DataFrame:
    return ops.param_plateau(usable_sweep(spark, root))
