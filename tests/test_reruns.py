"""Reruns over redone reports, the analysis of a folder of files, and the scorecard. All reports are made up."""

from __future__ import annotations

import pathlib

import pytest

from tests.fixtures import hand_worked_events, hand_worked_tracker
from tests.test_reports import _backtest, files_df, sweep_report_files
from tests.test_sweep import SET_FILE_LINES, set_file_rows
from tradelens.operators import sweep as sweep_ops
from tradelens.plans.folder import analyse_folder
from tradelens.plans.reports import analyse_backtests, judge_files, store_reports
from tradelens.plans.scorecard import scorecard
from tradelens.plans.sweep import analyse_sweeps
from tradelens.plans.tracker import analyse_entries
from tradelens.sources.store import RunStore

A, B = ("/t/BKT_Demo/RESULT-USDJPY-2021020%d-H1.html" % day for day in (2, 3))
SPECS = ("spec_name string, kind string, ea string, model string, symbols array<string>, timeframes array<string>, date_from string, "
         "date_to string, window_months int, initial_deposit double")


def _runs(spark, out: str, table: str) -> set[str]:
    """Runs that have rows in a stored table."""
    return {row["run_id"] for row in RunStore(spark, out).read(table, spark.createDataFrame([], "run_id string").schema, "run_id").collect()}


def test_a_broken_report_takes_its_results_along(spark, scratch):
    whole, cut = _backtest("utf-8", False), _backtest("utf-8", False)[:-300]
    analyse = lambda docs: analyse_backtests(judge_files(files_df(spark, docs), "backtest"), scratch)
    assert {row["run_id"] for row in analyse({A: whole, B: whole}).collect()} == {A, B}
    assert analyse({A: cut}).collect() == []
    for table in ("trades", "header", "summary_year", "summary_month"):
        assert _runs(spark, scratch, table) == {B}
    assert _runs(spark, scratch, "rejected") == {A}
    analyse({A: whole})
    assert _runs(spark, scratch, "trades") == {A, B}
    assert _runs(spark, scratch, "rejected") == set()


def test_an_unfinished_delivery_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([("r1", 1), ("r2", 2)], "run_id string, n int")
    first = RunStore(spark, scratch)
    first.write("t", rows, "run_id")
    first.commit(rows.select("run_id"))
    second = RunStore(spark, scratch)
    second.write("t", rows.selectExpr("run_id", "n + 10 as n"), "run_id")
    assert sorted(map(tuple, first.read("t", rows.schema, "run_id").collect())) == [("r1", 1), ("r2", 2)]
    second.commit(rows.where("n = 2").select("run_id"))
    assert sorted(map(tuple, first.read("t", rows.schema, "run_id").collect())) == [("r1", 1), ("r2", 12)]


def test_many_small_runs_are_written_by_many_tasks(spark, scratch):
    analyse_backtests(judge_files(files_df(spark, {A.replace("Demo", f"Demo{n}"): _backtest("utf-8", False) for n in range(12)}), "backtest"), scratch)
    for table in ("header", "trades", "summary_year", "summary_month"):
        tasks = {file.name.split("-")[1] for file in pathlib.Path(scratch, table).rglob("part-*.parquet")}
        assert len(tasks) > 2
        assert len(_runs(spark, scratch, table)) == 12


def test_stored_reports(spark, scratch):
    docs = {A: _backtest("utf-8", False), B: b""}
    got = {row["path"]: tuple(row)[1:] for row in store_reports(files_df(spark, docs), scratch).collect()}
    assert got == {A: ("backtest", "kept", None, 1, 10000.0), B: ("backtest", "rejected", "empty", 0, None)}
    redone = files_df(spark, {A: b"", B: docs[A]})
    for _ in range(2):  # delivered again, it changes nothing
        got = {row["path"]: tuple(row)[1:] for row in store_reports(redone, scratch).collect()}
        assert got == {B: ("backtest", "kept", None, 1, 10000.0), A: ("backtest", "rejected", "empty", 0, None)}


def test_a_folder_gives_the_results_of_its_tables(spark, scratch):
    folder, log = pathlib.Path(scratch, "files"), hand_worked_tracker(spark)
    reports = files_df(spark, {A: _backtest("cp932", True), B: b""}).union(sweep_report_files(spark))
    contents = {row["path"]: bytes(row["content"]) for row in reports.collect()}
    contents["/t/presets/Demo.set"] = "\n".join(SET_FILE_LINES).encode()
    contents["/t/VLD_X/TRACK-USDJPY-H1.csv"] = b"".join(b"%d,%d,%d,%g\n" % tuple(row)[1:] for row in log.collect())
    contents["/t/notes.txt"] = b"not an output"
    for path, content in contents.items():
        target = folder / path[1:]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    specs = spark.createDataFrame([], SPECS)
    fates = {row["path"]: tuple(row)[1:] for row in analyse_folder(str(folder), specs, f"{scratch}/a").collect()}
    assert fates.keys() == contents.keys()
    assert fates[A] == ("backtest", "used", 2) and fates[B] == ("backtest", "rejected", 0)
    assert fates["/t/notes.txt"] == ("other", "ignored", 0) and fates["/t/presets/Demo.set"] == ("preset", "used", 2)
    assert fates["/t/VLD_X/TRACK-USDJPY-H1.csv"] == ("tracker", "used", 9)

    judged = judge_files(reports, "backtest", "optimization")
    results = {"backtests/trades": "run_id, order_no, profit", "sweeps/param_summary": "sweep, idx, profit_sum", "entries/edge_ratio": "path, shift, edge_ratio"}
    analyse_backtests(judged, f"{scratch}/b/backtests")
    analyse_sweeps(judged, set_file_rows(spark), specs, f"{scratch}/b/sweeps")
    analyse_entries(log, f"{scratch}/b/entries")
    for table, columns in results.items():
        a, b = (sorted(map(repr, spark.read.parquet(f"{scratch}/{side}/{table}").selectExpr(*columns.split(", ")).collect())) for side in "ab")
        assert a == b and a
    assert {path: (folder / path[1:]).read_bytes() for path in contents} == contents


def test_scorecard_has_combinations_with_one_analysis_only(spark):
    events = hand_worked_events(spark, "/t/BKT_X/RESULT-USDJPY-20210202-H1.html").unionByName(hand_worked_events(spark, "elsewhere"))
    passes = spark.createDataFrame([("X", "EURUSD", "H1", [("a", 1.0)], 5.0), ("X", "EURUSD", "H1", [("a", 2.0)], -5.0)],
                                   "ea string, symbol string, timeframe string, params array<struct<name:string,value:double>>, profit double")
    for name in sweep_ops.RANGE_METRICS[1:]:
        passes = passes.selectExpr("*", f"0.0D as {name}")
    got = {tuple(row)[:3]: tuple(row)[3:] for row in scorecard(events, passes, hand_worked_tracker(spark)).collect()}
    assert got.keys() == {("X", "USDJPY", "H1"), ("X", "EURUSD", "H1")}
    assert got["X", "EURUSD", "H1"] == (0, None, None, 2, 0.5, 0, None)
    n_trades, win_rate, net_profit, n_sets, robust, n_tracked, edge = got["X", "USDJPY", "H1"]
    assert (n_trades, net_profit, n_sets, robust, n_tracked) == (3, 7500.0, 0, None, 4)
    assert win_rate == pytest.approx(2 / 3)
    assert edge == pytest.approx((6 + 1 + 3 + 5) / abs(-4 - 2 - 1 + 5))
