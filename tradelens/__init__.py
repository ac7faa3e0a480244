"""Spark-native analytics for trading-strategy test results.

The package reads what a desktop strategy tester leaves behind (HTML reports,
parameter-sweep passes, per-order profit logs and order events), and turns it
into trade tables, period summaries, parameter-stability studies and
entry-signal diagnostics, all as DataFrame plans that scale with the number of
runs.

Layout:

* ``sources``   - readers for the landed tables, report files and logs, and sinks.
* ``functions`` - column expressions shared by the operators (number parsing,
  path keys, calendar labels, HTML cell extraction).
* ``operators`` - DataFrame -> DataFrame building blocks, one per analysis step.
* ``plans``     - end-to-end queries over a folder of landed tables.
* ``streaming`` - incremental versions that keep results current as data lands.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
