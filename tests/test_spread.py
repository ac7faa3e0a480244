"""Dealing rows out over tasks."""

from __future__ import annotations

from tradelens.functions import spread


def test_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    assert spread.spread(spark.range(200), "id").rdd.getNumPartitions() == 20
    assert spread.spread(spark.range(400), "id").rdd.getNumPartitions() == 40
