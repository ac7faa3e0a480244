"""Run specifications: test windows, the manifest of expected runs, and output coverage.

Specs are a handful of rows; everything they expand to (windows x symbols x
timeframes) is generated with ``sequence``/``explode`` inside Spark. Coverage
joins the manifest with the distinct output paths of the big tables, which
are reduced to their distinct paths by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import paths


def spec_date(text: Column) -> Column:
    """``yyyy.MM.dd`` text as a date; NULL when malformed."""
    return F.replace(F.trim(text), F.lit("."), F.lit("-")).try_cast("date")


def test_windows(specs: DataFrame) -> DataFrame:
    """Consecutive windows of 30 x m days per optimization spec; the last is not clipped.

    Window k (from 0) starts at ``date_from + k * (30m + 1)`` days and ends 30m
    days after its start; windows are made while the start is on or before
    ``date_to``. A reversed range gives none.
    """
    opt = specs.where((F.col("kind") == "optimization") & F.col("window_months").isNotNull()).select(
        "spec_name", "ea", "window_months",
        spec_date(F.col("date_from")).alias("d0"), spec_date(F.col("date_to")).alias("d1"),
    ).where(F.col("d0") <= F.col("d1"))
    stride = F.col("window_months") * 30 + 1
    last = F.floor(F.datediff("d1", "d0") / stride).cast("int")
    windows = opt.select("*", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    start = F.date_add("d0", (F.col("k") * stride).cast("int"))
    return windows.select(
        "spec_name", "ea", (F.col("k") + 1).cast("int").alias("window_no"),
        start.alias("date_from"),
        F.date_add(start, (F.col("window_months") * 30).cast("int")).alias("date_to"),
    )


def run_manifest(specs: DataFrame) -> DataFrame:
    """Expected runs: each distinct symbol x timeframe of a spec, by test window for sweeps."""
    pairs = (
        specs.select(
            "spec_name", "kind", "ea", "model", "window_months", "timeframes",
            spec_date(F.col("date_from")).alias("d0"), spec_date(F.col("date_to")).alias("d1"),
            F.explode(F.array_distinct("symbols")).alias("symbol"),
        )
        .select("*", F.explode(F.array_distinct("timeframes")).alias("timeframe"))
        .drop("timeframes")
    )
    windowed = F.col("kind") == "optimization"
    with_windows = pairs.where(windowed & F.col("window_months").isNotNull()).join(
        test_windows(specs).drop("ea"), "spec_name"
    ).select(
        "spec_name", "kind", "ea", "model", "symbol", "timeframe", "window_no", "date_from", "date_to"
    )
    whole = pairs.where(~windowed | F.col("window_months").isNull()).where(
        ~windowed | (F.col("d0") <= F.col("d1"))
    ).select(
        "spec_name", "kind", "ea", "model", "symbol", "timeframe",
        F.lit(None).cast("int").alias("window_no"), F.col("d0").alias("date_from"), F.col("d1").alias("date_to"),
    )
    return with_windows.unionByName(whole)


def output_paths(report_files: DataFrame, order_events: DataFrame, opt_passes: DataFrame,
                 tracker_log: DataFrame) -> DataFrame:
    """Distinct output paths of every landed table, with the run keys their paths carry."""
    all_paths = (
        report_files.select("path")
        .unionByName(order_events.select(F.col("run_id").alias("path")))
        .unionByName(opt_passes.select(F.col("report_path").alias("path")))
        .unionByName(tracker_log.select("path"))
        .distinct()
    )
    bkt = paths.backtest_keys(F.col("path"))
    opt = paths.optimization_keys(F.col("path"))
    vld = paths.tracker_keys(F.col("path"))
    kind = (
        F.when(F.col("path").rlike(paths.BACKTEST_PATH), F.lit("backtest"))
        .when(F.col("path").rlike(paths.OPTIMIZATION_PATH), F.lit("optimization"))
        .when(F.col("path").rlike(paths.TRACKER_PATH), F.lit("validation"))
    )
    return all_paths.select(
        "path", kind.alias("kind"),
        F.coalesce(bkt["ea"], opt["ea"], vld["ea"]).alias("ea"),
        F.coalesce(bkt["symbol"], opt["symbol"], vld["symbol"]).alias("symbol"),
        F.coalesce(bkt["timeframe"], opt["timeframe"], vld["timeframe"]).alias("timeframe"),
        F.coalesce(bkt["date_to"], opt["date_to"]).alias("date_to"),
    )


def _match() -> Column:
    """A manifest row ``m`` matches an output path ``f`` with equal kind and keys (and end date, if dated).

    Manifest keys are never NULL, so null-safe equality matches the same rows;
    it also keeps the optimizer from inferring NULL filters on the path keys
    and pushing that per-row path parsing below the de-duplication of paths.
    """
    same = F.lit(True)
    for key in ("kind", "ea", "symbol", "timeframe"):
        same = same & F.col(f"m.{key}").eqNullSafe(F.col(f"f.{key}"))
    dated = (F.col("m.kind") == "validation") | (F.col("m.date_to") == F.col("f.date_to"))
    return same & dated


def run_coverage(manifest: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per manifest row, the number of matching output files and its status; and the unmatched files."""
    m = manifest.alias("m")
    f = files.alias("f")
    joined = m.join(f, _match(), "left")
    coverage = joined.groupBy(
        F.col("m.spec_name").alias("spec_name"), F.col("m.kind").alias("kind"), F.col("m.ea").alias("ea"),
        F.col("m.symbol").alias("symbol"), F.col("m.timeframe").alias("timeframe"), F.col("m.date_to").alias("date_to"),
    ).agg(F.count_distinct(F.col("f.path")).alias("n_files")).withColumn(
        "status", F.when(F.col("n_files") >= 1, F.lit("present")).otherwise(F.lit("missing"))
    )
    matched = joined.where(F.col("f.path").isNotNull()).select(F.col("f.path").alias("path")).distinct()
    unmatched = files.join(matched, "path", "left_anti")
    return coverage, unmatched
