"""Sweeps: swept-parameter files, parameter texts, test windows, and the hand-worked parameter summary."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.test_reports import sweep_report_files
from tradelens.operators import reports as report_ops
from tradelens.operators import runs as run_ops
from tradelens.operators import sweep as ops
from tradelens.sources import reports as src
from tradelens.sources import tables

SET_FILE_LINES = ["Fast=5", "Fast,F=1\r", "Slow=20", " Slow,F=1 ", "Lots=0.1", "Lots,F=0", "TF=15", "Fast,F=1", "", "Lots,1=0.1"]


def set_file_rows(spark):
    return spark.createDataFrame(
        [("/t/presets/Demo.set", i + 1, line) for i, line in enumerate(SET_FILE_LINES)], "path string, line_no int, line string"
    )


def test_swept_params_match_exact_flags_only(spark):
    got = {(r["ea"], r["param"]): r["position"] for r in ops.swept_params(set_file_rows(spark)).collect()}
    assert got == {("Demo", "Fast"): 2, ("Demo", "Slow"): 4}


def test_expand_params_by_name(spark):
    passes = spark.createDataFrame(
        [("r", "1", "a=1; b=x=y; c; "), ("r", "2", "a=1; a=2; "), ("r", "3", None), ("r", "1", "a=1; b=x=y; c; ")],
        "report_path string, pass_no string, params_text string",
    )
    got = sorted((r["pass_no"], r["name"], r["value"]) for r in ops.expand_params(passes).collect())
    assert got == [("1", "a", "1"), ("1", "b", "x=y")]


def _specs(spark, rows):
    return spark.createDataFrame(
        [(f"s{i}", "optimization", "Demo", "1", ["USDJPY", "USDJPY"], ["H1"], a, b, m, 1e6) for i, (a, b, m) in enumerate(rows)],
        "spec_name string, kind string, ea string, model string, symbols array<string>, timeframes array<string>, "
        "date_from string, date_to string, window_months int, initial_deposit double",
    )


def test_windows_are_30_day_months_not_clipped(spark):
    cases = [("2020.01.04", "2025.07.30", 1), ("2021.01.04", "2024.05.30", 1), ("2021.01.04", "2024.08.30", 1),
             ("2021.01.04", "2021.02.03", 1), ("2021.01.04", "2021.02.04", 1), ("2021.02.01", "2021.01.01", 1)]
    windows = run_ops.test_windows(_specs(spark, cases))
    got = {r["spec_name"]: r for r in windows.groupBy("spec_name").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct("date_from", "date_to"), "window_no").alias("last")).collect()}
    assert got["s0"]["n"] == 66 and got["s0"]["last"]["date_to"] == dt.date(2025, 8, 10)
    assert got["s1"]["n"] == 41 and got["s2"]["n"] == 44
    assert got["s3"]["n"] == 1 and got["s4"]["n"] == 2 and got["s4"]["last"]["date_to"] == dt.date(2021, 3, 6)
    assert "s5" not in got
    manifest = run_ops.run_manifest(_specs(spark, cases))
    assert manifest.where(F.col("spec_name") == "s4").count() == 2


def test_windows_do_not_overlap_or_leave_gaps(spark):
    windows = run_ops.test_windows(_specs(spark, [("2020.01.04", "2025.07.30", 2)])).orderBy("window_no").collect()
    for a, b in zip(windows, windows[1:]):
        assert b["date_from"] == a["date_to"] + dt.timedelta(days=1)
        assert (a["date_to"] - a["date_from"]).days == 60


def test_parameter_summary_by_hand(spark):
    files = sweep_report_files(spark)
    grid = src.report_grid(files)
    empty = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in tables.TABLE_COLUMNS["opt_passes"]))
    verdicts = report_ops.usable_reports(files, grid, empty)
    kept = verdicts.where(F.col("status") == "kept").select(F.col("path").alias("report_path"))
    passes = ops.union_passes(empty, report_ops.optimization_passes(grid)).join(kept, "report_path", "left_semi")
    sweep = ops.sweep_passes(passes, ops.swept_params(set_file_rows(spark)))
    rows = {r["idx"]: r for r in ops.param_summary(sweep).collect()}
    assert sorted(rows) == [0, 1, 2]
    first = rows[0]
    assert [(p["name"], p["value"]) for p in first["params"]] == [("Fast", 5.0), ("Slow", 20.0)]
    assert (first["cnt"], first["profit_sum"], first["sharpe"]) == (3, 600.0, pytest.approx(2.0))
    assert (first["profit_min"], first["profit_mean"], first["profit_max"]) == (100.0, 200.0, 300.0)
    assert first["profit_factor_mean"] == pytest.approx(2.0) and first["n_trades_mean"] == 10.0
    second = rows[1]
    assert second["params"][0]["value"] == 10.0 and second["cnt"] == 2 and second["sharpe"] is None
    assert second["n_trades_mean"] == 7.5 and second["expected_payoff_min"] == 5.0
    third = rows[2]
    assert third["cnt"] == 1 and third["sharpe"] is None and third["profit_sum"] == -30.0


def test_stability_matches_brute_force_over_both_sources(spark, mid_root):
    from tradelens.plans import sweep as plans

    got = {
        (r["ea"], r["symbol"], r["timeframe"], tuple((p["name"], p["value"]) for p in r["params"])): r
        for r in plans.param_stability(spark, mid_root).collect()
    }
    sweep = plans.usable_sweep(spark, mid_root).select("ea", "symbol", "timeframe", "params", "profit").collect()
    groups: dict = {}
    for r in sweep:
        key = (r["ea"], r["symbol"], r["timeframe"], tuple((p["name"], p["value"]) for p in r["params"]))
        groups.setdefault(key, []).append(r["profit"])
    assert set(groups) == set(got)
    for key, profits in groups.items():
        n = len(profits)
        mean = sum(profits) / n
        std = math.sqrt(sum((x - mean) ** 2 for x in profits) / (n - 1)) if n > 1 else None
        assert got[key]["cnt"] == n and got[key]["profit_sum"] == pytest.approx(sum(profits))
        if std:
            assert got[key]["sharpe"] == pytest.approx(mean / std)
        else:
            assert got[key]["sharpe"] is None


def test_top_sets_and_walk_forward_are_consistent(spark, mid_root):
    from tradelens.plans import sweep as plans

    top = plans.top_param_sets(spark, mid_root)
    assert top.groupBy("ea", "symbol", "timeframe").agg(F.max("rank").alias("m")).where(F.col("m") > 10).count() == 0
    wf = plans.walk_forward_oos(spark, mid_root)
    assert wf.where((F.col("oos_passes") == 0) != F.col("oos_profit").isNull()).count() == 0


def test_set_files_from_disk(spark, scratch):
    import os

    from tradelens.sources.files import read_param_files

    # A made-up parameter file with carriage returns, as the tester writes it.
    path = os.path.join(scratch, "presets", "Demo.set")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", newline="") as fh:
        fh.write("Fast=5\r\nFast,F=1\r\nTF=15\r\nSlow,F=1\r\n")
    rows = read_param_files(spark, os.path.join(scratch, "presets", "*.set"))
    assert [r["line_no"] for r in rows.orderBy("line_no").collect()] == [1, 2, 3, 4]
    got = {(r["ea"], r["param"]): r["position"] for r in ops.swept_params(rows).collect()}
    assert got == {("Demo", "Fast"): 2, ("Demo", "Slow"): 4}


def test_csv_sink_writes_nested_columns_as_json(spark, scratch):
    import os

    from tradelens.sources.sinks import write_table

    df = spark.createDataFrame(
        [("ea", [("Fast", 5.0)], 1.5)], "ea string, params array<struct<name:string,value:double>>, profit double"
    )
    out = os.path.join(scratch, "summary")
    write_table(df, out, partition_by=["ea"], fmt="csv")
    row = spark.read.option("header", "true").csv(out).first()
    assert row["params"] == '[{"name":"Fast","value":5.0}]' and row["ea"] == "ea"
