"""Entry validation: hand-worked tracker rows (gaps, duplicates, early ends), laws and sketch bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import hand_worked_tracker
from tradelens.operators import excursion as ops
from tradelens.plans.tracker import analyse_entries
from tradelens.session import ensure_checkpoint_dir, to_local_path


def test_entries_are_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = {r["orderno"]: (r["entry_year"], r["entry_hour"]) for r in ops.order_entries(hand_worked_tracker(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows == {1: (2020, 23), 2: (2020, 23), 3: (2021, 9), 4: (2021, 10)}


def test_excursions_and_grid(spark):
    grid = {
        (r["orderno"], r["shift"]): (r["mfe"], r["mae"]) for r in ops.excursion_grid(hand_worked_tracker(spark)).collect()
    }
    assert len(grid) == 12
    assert grid[(1, 1)] == (2, 2) and grid[(1, 2)] == (2, -4) and grid[(1, 3)] == (6, -4)
    assert grid[(2, 2)] == (None, None) and grid[(2, 3)] == (1, -2)
    assert grid[(3, 2)] == (3, -1) and grid[(3, 3)] == (None, None)
    assert grid[(4, 1)] == (None, None) and grid[(4, 2)] == (5, 5)


def test_excursions_sort_the_log_once_and_hold_no_steps(spark):
    plan = ops.excursions_with_entries(hand_worked_tracker(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan


def test_edge_ratios_by_year(spark):
    got = {(r["entry_year"], r["shift"]): r["edge_ratio"] for r in ops.edge_ratio(hand_worked_tracker(spark), "year").collect()}
    assert got[(2020, 1)] is None
    assert got[(2020, 2)] == pytest.approx(0.5)
    assert got[(2020, 3)] == pytest.approx(7 / 6)
    assert got[(2021, 1)] == pytest.approx(1.0)
    assert got[(2021, 2)] == pytest.approx(2.0)
    assert (2021, 3) not in got


def test_matrix_lays_out_every_shift(spark):
    rows = {(r["grouping"], r["entry_year"], r["entry_hour"]): r for r in ops.edge_ratio_matrix(hand_worked_tracker(spark)).collect()}
    y2020 = rows[("year", 2020, None)]
    assert y2020["n_orders"] == 2 and y2020["min_shift"] == 1
    assert y2020["ratios"][0] is None and y2020["ratios"][1] == pytest.approx(0.5)
    assert rows[("year_hour", 2021, 10)]["ratios"] == [None, pytest.approx(1.0), None]
    assert {len(r["ratios"]) for r in rows.values()} == {3}


def test_distribution_with_duplicates(spark):
    got = {r["shift"]: r for r in ops.move_stats_all(hand_worked_tracker(spark)).collect()}
    s2 = got[2]
    assert s2["n"] == 4 and s2["mean"] == pytest.approx(0.75) and s2["std"] == pytest.approx(4.031129, abs=1e-6)
    assert (s2["min"], s2["p25"], s2["p50"], s2["p75"], s2["max"]) == (-4, -1.75, 1, 3.5, 5)
    assert got[3]["p25"] == pytest.approx(2.25) and got[1]["p75"] == pytest.approx(1.5)


def test_all_null_group_has_zero_count(spark):
    rows = spark.createDataFrame([("p", 1, 1, 0, None), ("p", 1, 2, 60, 1.0)], "path string, orderno bigint, shift int, time bigint, pl double")
    got = {r["shift"]: r for r in ops.move_stats_all(rows).collect()}
    assert got[1]["n"] == 0 and got[1]["mean"] is None and got[1]["p50"] is None
    assert got[2]["n"] == 1 and got[2]["std"] is None and got[2]["p75"] == 1.0


def test_mfe_never_falls_and_mae_never_rises(spark, small_root):
    from pyspark.sql import Window

    from tradelens.sources import tables

    exc = ops.excursions(tables.tracker_log(spark, small_root))
    w = Window.partitionBy("path", "orderno").orderBy("shift")
    bad = exc.select(
        "*", F.lag("mfe").over(w).alias("pm"), F.lag("mae").over(w).alias("pa")
    ).where((F.col("mfe") < F.col("pm")) | (F.col("mae") > F.col("pa")))
    assert bad.count() == 0


def test_extremes_equal_excursions_at_last_shift(spark, small_root):
    from tradelens.sources import tables

    log = tables.tracker_log(spark, small_root)
    ext = ops.excursion_extremes(log)
    exc = ops.excursions(log)
    joined = ext.join(exc, (ext.path == exc.path) & (ext.orderno == exc.orderno) & (ext.last_shift == exc.shift))
    bad = joined.where(~ext.final_mfe.eqNullSafe(exc.mfe) | ~ext.final_mae.eqNullSafe(exc.mae))
    assert bad.count() == 0 and joined.count() == ext.count()


def test_approx_quantiles_within_rank_error(spark, mid_root):
    from tradelens.sources import tables

    log = tables.tracker_log(spark, mid_root)
    approx = {(r["path"], r["shift"]): r for r in ops.approx_move_quantiles(log).collect()}
    values = {}
    for r in log.where(F.col("pl").isNotNull()).select("path", "shift", "pl").collect():
        values.setdefault((r["path"], r["shift"]), []).append(r["pl"])
    assert set(approx) == set(values)
    for key, vs in values.items():
        n = len(vs)
        assert approx[key]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = approx[key][col]
            below = sum(1 for x in vs if x < v)
            upto = sum(1 for x in vs if x <= v)
            assert v in vs
            assert below <= q * n + 0.01 * n + 1e-9 and upto >= q * n - 0.01 * n - 1e-9


def test_approx_distinct_orders_bounds(spark, mid_root):
    from tradelens.functions.calendar import epoch_to_utc
    from tradelens.sources import tables

    log = tables.tracker_log(spark, mid_root)
    approx = {(r["path"], r["hour"]): r for r in ops.approx_distinct_orders(log).collect()}
    exact = log.groupBy("path", F.hour(epoch_to_utc(F.col("time"))).alias("hour")).agg(
        F.count_distinct("orderno").alias("d"), F.count(F.lit(1)).alias("n")
    )
    for r in exact.collect():
        got = approx[(r["path"], r["hour"])]
        assert got["n_rows"] == r["n"]
        if r["d"] < 100:
            assert got["approx_orders"] == r["d"]
        else:
            assert abs(got["approx_orders"] - r["d"]) <= 0.05 * r["d"]


def test_bootstrap_bounds_bracket_a_typical_ratio(spark, small_root):
    from tradelens.sources import tables

    boot = ops.edge_ratio_bootstrap(tables.tracker_log(spark, small_root), replicates=30)
    rows = boot.where(F.col("ratio_lo").isNotNull() & F.col("edge_ratio").isNotNull()).collect()
    assert rows
    assert all(r["ratio_lo"] <= r["ratio_hi"] and r["n_replicates"] <= 30 for r in rows)
    inside = sum(1 for r in rows if r["ratio_lo"] - 1e-9 <= r["edge_ratio"] <= r["ratio_hi"] + 1e-9)
    assert inside / len(rows) > 0.8
    again = ops.edge_ratio_bootstrap(tables.tracker_log(spark, small_root), replicates=30)
    assert sorted(map(tuple, boot.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_tstat_and_quarantine_rules(spark):
    rows = spark.createDataFrame(
        [("p", 1, 1, 0, 1.0), ("p", 1, 1, 0, 1.0), ("p", 2, 1, 5, 3.0), ("p", 2, 2, 9, None), ("p", 3, 1, 7, 2.0),
         ("p", 3, 1, 8, 4.0)],
        "path string, orderno bigint, shift int, time bigint, pl double",
    )
    rules = {(r["orderno"], r["shift"], r["rule"]) for r in ops.tracker_quarantine(rows).collect()}
    assert rules == {(1, 1, "repeat"), (2, 2, "null_pl"), (3, 1, "conflict")}
    t = {r["shift"]: r for r in ops.entry_signal_tstat(rows).collect()}
    m, s = 11 / 5, math.sqrt(sum((x - 11 / 5) ** 2 for x in (1, 1, 3, 2, 4)) / 4)
    assert t[1]["t"] == pytest.approx(m / (s / math.sqrt(5)))
    assert t[2]["n"] == 0 and t[2]["t"] is None


def test_tracker_csv_and_zones(spark, scratch):
    import os

    from tradelens.sources.files import read_tracker_csv

    folder = os.path.join(scratch, "VLD_X")
    os.makedirs(folder)
    # A made-up tracker log: header-less, one unparsable pl.
    with open(os.path.join(folder, "TRACK-USDJPY-H1.csv"), "w") as fh:
        fh.write("1,1,1609455600,2.5\n1,2,1609459200,bad\n")
    rows = read_tracker_csv(spark, os.path.join(folder, "*.csv")).orderBy("shift").collect()
    assert rows[0]["path"].endswith("/VLD_X/TRACK-USDJPY-H1.csv") and rows[0]["pl"] == 2.5 and rows[1]["pl"] is None
    tokyo = ops.scan_tracker(read_tracker_csv(spark, os.path.join(folder, "*.csv")), tz="Asia/Tokyo").first()
    assert tokyo["ts"].hour == 8 and tokyo["ts"].day == 1


def test_bootstrap_knows_a_mean_of_zero(spark):
    # At shift 1 the adverse excursions 0.1, 0.2 and -0.3 add up to zero, in binary fractions only almost.
    rows = [("a", order, shift, 0, pl) for order, low in enumerate((0.1, 0.2, -0.3)) for shift, pl in enumerate((low, 5.0))]
    log = spark.createDataFrame(rows, "path string, orderno bigint, shift int, time bigint, pl double")
    bounds = ops.edge_ratio_bootstrap(log, replicates=300, level=0.999).where("shift = 1").first()
    assert bounds["edge_ratio"] is None
    assert 0 < bounds["ratio_lo"] <= bounds["ratio_hi"] < 1e6


def test_groupings_add_up_sums_instead_of_rows(spark):
    rows = spark.createDataFrame(
        [("a", 1, 0, 3.0, -1.0, 2020, 5), ("a", 2, 0, 1.0, None, 2021, 5), ("a", 3, 0, 2.0, -2.0, 2021, 6)],
        "path string, orderno long, shift int, mfe double, mae double, entry_year int, entry_hour int")
    ratios = ops.edge_ratio_all_from(rows)
    plan = ratios._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("Expand"):]
    by_hour = {r["entry_hour"]: (r["mean_mfe"], r["mean_mae"], r["edge_ratio"]) for r in ratios.where("grouping = 'hour'").collect()}
    assert by_hour == {5: (2.0, -1.0, 2.0), 6: (2.0, -2.0, 1.0)}


def test_entry_job_saves_no_copy_of_the_log(spark, scratch):
    saved = lambda: [name for name in os.listdir(to_local_path(ensure_checkpoint_dir(spark))) if name.startswith("rdd-")]
    before = saved()
    assert analyse_entries(hand_worked_tracker(spark), scratch).count() > 0
    assert saved() == before
    assert not spark.sparkContext._jsc.getPersistentRDDs()
