"""Entry-validation queries over a folder of landed tables (``tracker_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tradelens.functions.spread import spread
from tradelens.operators import excursion as ops
from tradelens.operators import exits
from tradelens.session import job_output
from tradelens.sources import tables
from tradelens.sources.sinks import write_and_read, write_table

# Entry year of the cohort that ``entry_cohort`` selects by default.
DEFAULT_COHORT_YEAR = 2021


def _log(spark: SparkSession, root: str) -> DataFrame:
    return tables.tracker_log(spark, root)


def scan_tracker(spark: SparkSession, root: str) -> DataFrame:
    return ops.scan_tracker(_log(spark, root))


def order_entries(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_entries(_log(spark, root))


def tracker_domain(spark: SparkSession, root: str) -> DataFrame:
    return ops.tracker_domain(_log(spark, root))


def excursions(spark: SparkSession, root: str) -> DataFrame:
    return ops.excursions(_log(spark, root))


def excursion_grid(spark: SparkSession, root: str) -> DataFrame:
    return ops.excursion_grid(_log(spark, root))


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    return ops.cohort_sizes(ops.order_entries(_log(spark, root)))


def entry_cohort(spark: SparkSession, root: str, year: int = DEFAULT_COHORT_YEAR) -> DataFrame:
    log = _log(spark, root)
    return ops.entry_cohort(log, ops.order_entries(log), year)


def edge_ratio_by_year_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.edge_ratio(_log(spark, root), "year_hour")


def edge_ratio_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.edge_ratio(_log(spark, root), "year")


def edge_ratio_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.edge_ratio(_log(spark, root), "hour")


def edge_ratio_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ops.edge_ratio_matrix(_log(spark, root))


def move_stats_all(spark: SparkSession, root: str) -> DataFrame:
    return ops.move_stats_all(_log(spark, root))


def move_stats_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.move_stats_by_year(_log(spark, root))


def move_stats_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return ops.move_stats_by_hour(_log(spark, root))


def excursion_extremes(spark: SparkSession, root: str) -> DataFrame:
    return ops.excursion_extremes(_log(spark, root))


def entry_signal_tstat(spark: SparkSession, root: str) -> DataFrame:
    return ops.entry_signal_tstat(_log(spark, root))


def approx_move_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_move_quantiles(_log(spark, root))


def approx_distinct_orders(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_orders(_log(spark, root))


def edge_ratio_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    return ops.edge_ratio_bootstrap(_log(spark, root))


def tracker_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagged steps, also written to a quarantine table partitioned by run; a rerun replaces the whole table."""
    flagged = ops.tracker_quarantine(_log(spark, root))
    out = out or job_output(spark, "tracker_quarantine", root)
    return write_and_read(flagged, out, partition_by=["path"], sort_by=["orderno", "shift"], replace_all=True)


def tracker_edge_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole entry-validation job over the landed tracker log; see ``analyse_entries``."""
    return analyse_entries(_log(spark, root), out or job_output(spark, "tracker_edge_job", root))


def analyse_entries(log: DataFrame, out: str) -> DataFrame:
    """From tracker logs to edge ratios of the three groupings, matrices and distributions, below ``out``.

    Writes, partitioned by run: the long edge-ratio table, the edge-ratio
    matrices with order counts, and the profit distributions for all orders,
    per entry year and per entry hour. The log rows tagged with their entry
    cohort are kept twice while the job runs: by order for the excursions, and by
    run and shift for the three distributions, which then need no shuffle of their
    own. Returns the edge ratios. A rerun replaces only the runs it reads.
    """
    rows = ops.rows_with_entries(log).persist(StorageLevel.MEMORY_AND_DISK)
    exc = ops.excursions_from_rows(rows)
    edge_long = write_and_read(ops.edge_ratio_all_from(exc), f"{out}/edge_ratio", partition_by=["path"], small_runs=True)
    entries = rows.select(*ops.ORDER_KEYS, "entry_year", "entry_hour").dropDuplicates(ops.ORDER_KEYS)
    domain = rows.groupBy("path").agg(F.min("shift").alias("min_shift"), F.max("shift").alias("max_shift"))
    matrix = ops.matrix_from(edge_long, ops.cohort_sizes(entries), domain)
    write_table(matrix, f"{out}/edge_ratio_matrix", partition_by=["path"], small_runs=True)
    moves = spread(rows.select("path", "shift", "entry_year", "entry_hour", "pl"), "path", "shift").persist(StorageLevel.MEMORY_AND_DISK)
    write_table(ops.distribution(moves, ["path", "shift"]), f"{out}/move_stats_all", partition_by=["path"], small_runs=True)
    rows.unpersist()
    write_table(ops.distribution(moves, ["path", "entry_year", "shift"]), f"{out}/move_stats_by_year", partition_by=["path"], small_runs=True)
    write_table(ops.distribution(moves, ["path", "entry_hour", "shift"]), f"{out}/move_stats_by_hour", partition_by=["path"], small_runs=True)
    moves.unpersist()
    return edge_long.join(F.broadcast(log.select("path").distinct()), "path", "left_semi")


def edge_ratio_peak(spark: SparkSession, root: str) -> DataFrame:
    return ops.edge_ratio_peak(_log(spark, root))


def exit_rule_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Earnings of every run under each pair of stop-loss and profit target, written as one table."""
    out = out or job_output(spark, "exit_rule_job", root)
    return write_and_read(exits.exit_rules(_log(spark, root)), out, replace_all=True)


def trade_excursion_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return exits.excursion_efficiency(_log(spark, root), tables.tracked_orders(spark, root))
