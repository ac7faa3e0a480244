"""Strategies in one account, and parameter plateaus, on hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EVENT_SCHEMA, hand_worked_events
from tradelens.operators import portfolio, sweep

RUN = "/t/BKT_{}/RESULT-{}-20210301-H1.html"


def _events(spark, rows):
    """Rows of run, seq, time, type, order, lots and profit; each one is landed twice."""
    full = [(run, seq, dt.datetime.fromisoformat(ts), typ, order, lots, 1.0, 0.0, 0.0, profit, None, None)
            for run, seq, ts, typ, order, lots, profit in rows]
    return spark.createDataFrame(full * 2, EVENT_SCHEMA)


def test_daily_equity(spark):
    days = {str(r["day"]): tuple(r)[1:] for r in portfolio.daily_equity(hand_worked_events(spark)).collect()}
    assert len(days) == 33  # 2020-12-31 to 2021-02-01
    assert days["2020-12-31"] == (1, -5000.0, -5000.0, 5000.0)
    assert days["2021-01-01"] == (0, 0.0, -5000.0, 5000.0)
    assert days["2021-01-04"] == (1, 10000.0, 5000.0, 0.0)
    assert days["2021-02-01"] == (1, 0.0, 7500.0, 0.0)
    assert portfolio.daily_equity(hand_worked_events(spark).limit(0)).count() == 0


def test_strategy_correlation(spark):
    def closes(ea, profits):
        return [(RUN.format(ea, "USDJPY"), i, f"2021-{month:02d}-05T10:00", "close", i, 0.1, profit)
                for i, (month, profit) in enumerate(profits.items())]

    rows = closes("A", {1: 10.0, 2: 20.0, 4: 30.0}) + closes("B", {2: -1.0, 3: 1.0, 4: -2.0}) + closes("C", {3: 5.0, 4: 5.0}) + closes("D", {4: 1.0})
    got = {(r["ea_a"], r["ea_b"]): (r["n_months"], r["correlation"]) for r in portfolio.strategy_correlation(_events(spark, rows)).collect()}
    assert set(got) == {("A", "B"), ("A", "C"), ("B", "C")}
    # A earns 20, 0 and 30 in the months that B earns -1, 1 and -2.
    assert got["A", "B"] == (3, pytest.approx(-1.0, abs=2e-2))
    assert got["A", "C"] == got["B", "C"] == (2, None)


def test_exposure_peak(spark):
    one, two = RUN.format("A", "USDJPY"), RUN.format("B", "USDJPY")
    rows = [
        (one, 1, "2021-01-01T10:00", "buy", 1, 0.1, None), (one, 2, "2021-01-02T10:00", "close", 1, 0.1, 5.0),
        (one, 3, "2021-01-02T10:00", "sell", 2, 0.2, None), (one, 4, "2021-01-05T10:00", "modify", 2, 0.2, None),
        (one, 5, "2021-01-03T10:00", "buy limit", 3, 9.0, None), (one, 6, "2021-01-03T11:00", "delete", 3, 9.0, None),
        (two, 1, "2021-01-01T12:00", "buy", 1, 0.1, None), (two, 2, "2021-01-04T10:00", "t/p", 1, 0.1, 5.0),
        (two, 3, "2021-01-04T10:00", "sell", 2, 0.7, None), (two, 4, "2021-01-04T10:00", "s/l", 2, 0.7, -5.0),
        ("elsewhere", 1, "2021-01-01T12:00", "buy", 1, 5.0, None), ("elsewhere", 2, "2021-01-03T12:00", "close", 1, 5.0, 1.0),
    ]
    got = [tuple(r) for r in portfolio.exposure_peak(_events(spark, rows)).collect()]
    assert got == [("USDJPY", 2, dt.datetime(2021, 1, 1, 12), 0.3)]


def test_param_plateau_against_all_pairs(spark):
    tried = [(a, b) for a in (1, 2, 5, 9) for b in (10, 20, 40) if (a, b) not in {(2, 20), (9, 10), (5, 40)}]
    profits = {ab: float(7 * i % 11) for i, ab in enumerate(tried)}
    rows = [("E", "USDJPY", "H1", [("a", float(a)), ("b", float(b))], p) for (a, b), p in profits.items()]
    passes = spark.createDataFrame(rows, "ea string, symbol string, timeframe string, params array<struct<name:string,value:double>>, profit double")
    for metric in ("n_trades", "profit_factor", "expected_payoff"):
        passes = passes.withColumn(metric, F.lit(1.0))
    places = {v: i for values in ((1, 2, 5, 9), (10, 20, 40)) for i, v in enumerate(values)}
    got = {tuple(int(p["value"]) for p in r["params"]): r for r in sweep.param_plateau(passes).collect()}
    assert set(got) == set(tried)
    for a, b in tried:
        near = [p for (c, d), p in profits.items() if abs(places[a] - places[c]) + abs(places[b] - places[d]) == 1]
        row = got[a, b]
        assert row["n_neighbours"] == len(near)
        assert row["plateau_profit"] == pytest.approx(sum(near, profits[a, b]) / (len(near) + 1))
        assert row["worst_profit"] == min(near + [profits[a, b]])
