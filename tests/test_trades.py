"""Trades: hand-worked order events, laws across summaries, and partition independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import hand_worked_events
from tradelens.operators import trades as ops
from tradelens.plans.trades import events_trades_job


@pytest.fixture(scope="module")
def worked_trades(spark):
    events = hand_worked_events(spark)
    full = ops.full_trades(events)
    return {r["order_no"]: r for r in full.collect()}


def test_one_row_per_order_and_modify_counts(worked_trades):
    assert sorted(worked_trades) == [1, 2, 3, 4, 5, 6, 7]
    assert {k: v["n_modify"] for k, v in worked_trades.items()} == {1: 0, 2: 2, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0}


def test_outcome_pips_and_r(worked_trades):
    expected = {
        # order: filled, pips, risk, price_move, r_multiple, win
        1: (0, 0.0, 0.5, 0.0, 0.0, None),
        2: (1, 100.0, 0.5, 1.0, 2.0, 1),
        3: (1, -25.0, 0.25, -0.25, -1.0, 0),
        4: (0, 0.0, 0.5, 0.0, 0.0, None),
        5: (1, 25.0, 0.5, -0.25, -0.5, 1),
        6: (1, 0.0, 0.0, 0.0, None, None),
        7: (1, 0.0, 100.0, 0.0, 0.0, None),
    }
    for order, (filled, pips, risk, move, r, win) in expected.items():
        row = worked_trades[order]
        assert row["filled"] == filled
        assert row["pips"] == pytest.approx(pips)
        assert row["risk"] == pytest.approx(risk)
        assert row["price_move"] == pytest.approx(move)
        assert (row["r_multiple"] is None) == (r is None)
        if r is not None:
            assert row["r_multiple"] == pytest.approx(r)
        assert row["win"] == win


def test_holding_and_carried_balance(worked_trades):
    hours = {1: 1, 2: 120, 3: 6.5, 4: 0.5, 5: 3, 6: 0, 7: 0}
    balance = {1: None, 2: 1005000, 3: 995000, 4: 995000, 5: 1007500, 6: 1007500, 7: 0}
    for order in hours:
        assert worked_trades[order]["holding_s"] == hours[order] * 3600
        assert worked_trades[order]["balance"] == balance[order]


def test_holding_label_and_prefix_side(spark):
    trades = ops.assemble_trades(hand_worked_events(spark))
    labels = {r["order_no"]: r["holding_label"] for r in ops.trade_holding(trades).collect()}
    assert labels[3] == "0D/6H/30M"
    assert labels[2] == "5D/0H/0M"
    prefix = {r["order_no"]: r["r_multiple"] for r in ops.trade_r_multiple(trades, side="prefix").collect()}
    assert prefix[5] == pytest.approx(0.5)


def test_summaries_match_hand_worked_buckets(spark):
    trades = ops.enrich_trades(ops.assemble_trades(hand_worked_events(spark)))
    months = {r["close_month"]: r for r in ops.summary_by_month(trades).collect()}
    assert set(months) == {"2020-12", "2021-01", "2021-02"}
    jan = months["2021-01"]
    assert (jan["n_orders"], jan["n_filled"], jan["n_wins"], jan["n_losses"]) == (3, 2, 2, 0)
    assert jan["win_rate"] == 1.0 and jan["total_pips"] == 125.0 and jan["avg_win_pips"] == 62.5
    assert jan["max_hold_h"] == 120.0 and jan["min_hold_h"] == 0.5
    feb = months["2021-02"]
    assert feb["win_rate"] is None and feb["avg_loss_pips"] == 0.0
    weekdays = {r["open_weekday"]: r["n_orders"] for r in ops.summary_by_weekday(trades).collect()}
    assert weekdays == {"1:月": 1, "2:火": 2, "3:水": 3, "4:木": 1}
    hours = {r["open_hour"]: (r["n_orders"], r["total_pips"]) for r in ops.summary_by_hour(trades).collect()}
    assert hours == {"09": (5, 0.0), "11": (2, 100.0)}


def test_four_summaries_have_equal_totals(spark, small_root):
    from tradelens.sources import tables

    trades = ops.enrich_trades(ops.assemble_trades(tables.order_events(spark, small_root))).cache()
    totals = set()
    for bucket in ops.SUMMARY_BUCKETS:
        totals.add(ops.summarise(trades, bucket).agg(F.sum("n_orders")).first()[0])
    assert len(totals) == 1 and totals.pop() == trades.count()


def test_wins_losses_filled_orders_law(spark, small_root):
    from tradelens.sources import tables

    trades = ops.enrich_trades(ops.assemble_trades(tables.order_events(spark, small_root)))
    bad = ops.summary_by_month(trades).where(
        (F.col("n_wins") + F.col("n_losses") > F.col("n_orders")) | (F.col("n_filled") > F.col("n_orders"))
    )
    assert bad.count() == 0


def test_result_does_not_depend_on_partitioning_or_other_runs(spark):
    one = hand_worked_events(spark, run_id="a")
    other = hand_worked_events(spark, run_id="b").withColumn("profit", F.col("profit") * 3)
    mixed = one.unionByName(other).repartition(7)
    alone = sorted(tuple(r) for r in ops.full_trades(one).collect())
    together = sorted(tuple(r) for r in ops.full_trades(mixed).where(F.col("run_id") == "a").collect())
    assert alone == together


def test_blocked_scans_cross_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ops, "ORDER_BLOCK", 2)
    monkeypatch.setattr(ops, "SEQ_BLOCK", 3)
    events = hand_worked_events(spark)
    full = {r["order_no"]: r["balance"] for r in ops.full_trades(events).collect()}
    assert full == {1: None, 2: 1005000, 3: 995000, 4: 995000, 5: 1007500, 6: 1007500, 7: 0}
    dd = ops.equity_drawdown(events).first()
    assert dd["n_closes"] == 4
    assert dd["max_drawdown"] == pytest.approx(5000.0)
    assert dd["max_drawdown_ratio"] == pytest.approx(5000.0 / 1000000.0)


def test_streaks_skip_undecided_trades(spark):
    trades = ops.assemble_trades(hand_worked_events(spark)).select("*", ops.win_flag().alias("win"))
    row = ops.trade_streaks(trades).first()
    assert (row["max_win_streak"], row["max_loss_streak"]) == (2, 1)


def test_quarantine_flags_odd_rows(spark):
    events = hand_worked_events(spark).unionByName(
        spark.createDataFrame(
            # made-up odd rows: zero lots, an unknown type and a half-filled close
            [("r1", 17, None, "bogus", 8, 0.0, 1.0, 0.0, 0.0, 5.0, None, None)],
            "run_id string, seq bigint, ts timestamp_ntz, event_type string, order_no bigint, lots double, "
            "price double, sl double, tp double, profit double, balance double, loaded_at timestamp_ntz",
        )
    )
    rules = {(r["seq"], r["rule"]): r["n_copies"] for r in ops.event_quarantine(events).collect()}
    assert rules == {(17, "zero_lots"): 1, (17, "unknown_type"): 1, (17, "half_close"): 1, (17, "no_open"): 1}


def test_written_trades_of_a_run_do_not_meet_in_one_task(spark, scratch):
    hand_worked_events(spark).write.parquet(f"{scratch}/order_events.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = events_trades_job(spark, scratch, f"{scratch}/out")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
