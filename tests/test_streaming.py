"""Incremental jobs: any batch split, copies across batches, late rows, replays and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.fixtures import EVENT_SCHEMA, hand_worked_events, hand_worked_tracker
from tradelens.functions import spread
from tradelens.operators import excursion as exc_ops
from tradelens.operators import sweep as sweep_ops
from tradelens.operators import trades as trade_ops
from tradelens.streaming import reports as report_stream
from tradelens.streaming import sweep as sweep_stream
from tradelens.streaming import tracker as tracker_stream
from tradelens.streaming import trades as trade_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_trade_batches_in_any_order_equal_the_batch_result(spark, scratch):
    events = hand_worked_events(spark)
    # Late events first, the opening events last; the copied rows land in different batches.
    late = events.where(F.col("seq") >= 8)
    early = events.where(F.col("seq") < 8)
    batches = [late, early.where(F.col("seq") >= 4), early.where(F.col("seq") < 6), late]
    got = trade_stream.merge_event_batches(spark, batches, os.path.join(scratch, "trades"))
    assert _rows(got) == _rows(trade_ops.assemble_trades(events))


def test_trade_stream_survives_a_restart(spark, scratch):
    events = hand_worked_events(spark)
    landing = os.path.join(scratch, "landing")
    for i, part in enumerate([events.where(F.col("seq") % 3 == k) for k in range(3)]):
        part.write.parquet(os.path.join(landing, f"part{i}"))
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")
    source = os.path.join(landing, "*")
    for _ in range(2):
        trade_stream.start_trades_stream(spark, source, store, checkpoint).awaitTermination()
    got = trade_stream.TradeStore(spark, store).trades()
    assert _rows(got) == _rows(trade_ops.assemble_trades(events))
    assert spark.read.schema(EVENT_SCHEMA).parquet(source).count() == events.count()


def test_excursion_store_moves_higher_shifts_on_a_late_low_shift(spark, scratch):
    log = hand_worked_tracker(spark)
    store = tracker_stream.ExcursionStore(spark, os.path.join(scratch, "steps"))
    store.merge_rows(log.where(F.col("shift") >= 2), 0)
    store.merge_rows(log.where(F.col("shift") < 2), 1)
    store.merge_rows(log.where(F.col("shift") < 2), 2)
    assert _rows(store.excursions()) == _rows(exc_ops.excursions(log))


def test_edge_ratio_store_follows_cohort_moves(spark, scratch):
    log = hand_worked_tracker(spark)
    store = tracker_stream.ExcursionStore(spark, os.path.join(scratch, "state"))
    # Order 2's earliest row arrives last and moves its entry into the 23:00 cohort.
    store.merge_rows(log.where(~((F.col("orderno") == 2) & (F.col("shift") == 1))), 0)
    store.merge_rows(log.where((F.col("orderno") == 2) & (F.col("shift") == 1)), 1)
    assert _rows(store.edge_ratios()) == _rows(exc_ops.edge_ratio(log, "hour"))


def test_stability_store_replaces_resent_reports(spark, scratch):
    swept = spark.createDataFrame([("Demo", "Fast", 1)], "ea string, param string, position int")
    schema = ("report_path string, pass_no string, params_text string, profit double, n_trades bigint, "
              "profit_factor double, expected_payoff double, dd_amount double, dd_pct double")

    def report(day, rows):
        path = f"/t/OPT_Demo/RESULT-OPT-USDJPY-202101{day:02d}-H1.html"
        return spark.createDataFrame(
            [(path, str(i + 1), f"Fast={f}; ", p, 10, 1.0, 1.0, 1.0, 1.0) for i, (f, p) in enumerate(rows)], schema
        )

    first = report(1, [(5, 100.0), (10, -20.0)])
    second = report(2, [(5, 300.0), (10, 40.0)])
    resent = report(2, [(5, 200.0), (10, 40.0)])
    store = sweep_stream.StabilityStore(spark, os.path.join(scratch, "state"))
    for number, batch in enumerate((first, second, resent, resent)):
        store.merge_reports(batch, swept, number)
    expected = sweep_ops.param_stability(sweep_ops.sweep_passes(first.unionByName(resent), swept))
    got = {r["params"][0]["value"]: r for r in store.summary().collect()}
    want = {r["params"][0]["value"]: r for r in expected.collect()}
    assert set(got) == set(want) == {5.0, 10.0}
    for key in got:
        assert got[key]["cnt"] == want[key]["cnt"] == 2
        assert abs(got[key]["profit_sum"] - want[key]["profit_sum"]) < 1e-9
        assert abs(got[key]["sharpe"] - want[key]["sharpe"]) < 1e-9

    unusable = resent.withColumn("profit", F.lit(None).cast("double"))
    store.merge_reports(unusable, swept, 4)
    assert {(r["params"][0]["value"], r["cnt"], r["profit_sum"], r["sharpe"]) for r in store.summary().collect()} == {
        (5.0, 1, 100.0, None), (10.0, 1, -20.0, None)}


def test_a_batch_stopped_while_writing_loses_nothing(spark, scratch):
    events = hand_worked_events(spark)
    early, late = events.where(F.col("seq") < 6), events.where(F.col("seq") >= 6)
    store = trade_stream.TradeStore(spark, os.path.join(scratch, "trades"))
    store.merge_events(early, 0)
    store.merge_events(late.limit(1), 1)  # what a stop left of the second batch
    store.merge_events(late, 1)
    expected = _rows(trade_ops.assemble_trades(events))
    assert _rows(store.trades()) == expected
    store.store.compact(os.path.join(scratch, "compacted"))
    again = trade_stream.TradeStore(spark, os.path.join(scratch, "compacted"))
    again.merge_events(late, 2)
    assert _rows(again.trades()) == expected


def test_small_reports_share_a_batch(spark, scratch):
    folder = os.path.join(scratch, "landing", "tester", "OPT_Made")
    os.makedirs(folder)
    for day in range(10, 22):
        # Made up for the test: reports that were cut short.
        with open(os.path.join(folder, f"RESULT-OPT-EURUSD-202001{day}-H1.html"), "w") as file:
            file.write("<html><body>cut")
    out = os.path.join(scratch, "out")
    report_stream.start_report_ingest(spark, os.path.join(scratch, "landing"), out, os.path.join(scratch, "checkpoint")).awaitTermination()
    rejected = spark.read.parquet(f"{out}/rejected")
    assert (rejected.count(), rejected.select("batch_id").distinct().count()) == (12, 1)


def test_large_tracker_batches_are_dealt_out_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    rows = spark.range(300).selectExpr("string(id % 3) AS path", "id AS orderno", "int(id % 5) AS shift", "id AS time", "1.0D AS pl")
    assert tracker_stream.batch_steps(rows).rdd.getNumPartitions() == 30
