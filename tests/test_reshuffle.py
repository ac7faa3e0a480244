"""Drawdown over random orders, against a simulation of its own. The profits are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.fixtures import EVENT_SCHEMA
from tradelens.operators.reshuffle import drawdown_reshuffle


def _deepest_fall(profits) -> float:
    high = balance = fall = 0.0
    for profit in profits:
        balance += profit
        high = max(high, balance)
        fall = max(fall, high - balance)
    return round(fall, 2)


@pytest.fixture(scope="module")
def profits() -> dict[str, np.ndarray]:
    draw = np.random.default_rng(1)
    return {"long": np.round(draw.normal(1, 100, 9000), 2), "short": np.array([5.0, -3, -4, 10, -1]), "losses": np.array([-2.5, -1])}


def _events(spark, profits):
    now = dt.datetime(2021, 1, 1)
    rows = [(run, 3 * k + 1, now, "close", k, 1.0, 1.0, 0.0, 0.0, float(profit), 0.0, now) for run, own in profits.items() for k, profit in enumerate(own)]
    rows += rows[:50] + [("short", 2, now, "buy", 0, 1.0, 1.0, 0.0, 0.0, None, None, now), ("open", 1, now, "buy", 0, 1.0, 1.0, 0.0, 0.0, None, None, now)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


@pytest.mark.parametrize("part_size", [1 << 20, 2000])
def test_drawdown_points(spark, profits, part_size):
    events = _events(spark, profits)
    found = {row["run_id"]: row for row in drawdown_reshuffle(events, part_size=part_size).collect()}
    assert found.keys() == profits.keys()
    assert found == {row["run_id"]: row for row in drawdown_reshuffle(events.orderBy("profit"), part_size=part_size).collect()}
    draw = np.random.default_rng(2)
    for run, own in profits.items():
        row = found[run]
        assert (row["n_closes"], row["actual"]) == (len(own), _deepest_fall(own))
        falls = np.array([_deepest_fall(draw.permutation(own)) for _ in range(500)])
        assert (falls < row["p95"]).mean() <= 0.985 and (falls <= row["p95"]).mean() >= 0.91
        assert (falls < row["p50"]).mean() <= 0.59 and (falls <= row["p50"]).mean() >= 0.41
