"""Typed tables read from parsed tester reports.

Every operator here works on the per-file ``grid`` of ``sources.reports``
(tables of rows of cells, in document order) and is narrow: each report is
read by position inside its own row, so there is no shuffle. A backtest
report's table 0 is a header read by cell position and table 1 lists order
events; an optimization report's table 0 holds five header cells and table 1
lists passes with the parameter text in the first cell's ``title``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import numbers as num
from tradelens.functions.paths import report_kind

TS_PATTERN = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
PERIOD_RANGE = r"\)\s*([0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2})\s*-\s*([0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2})"


def table(grid: Column, table_no: int) -> Column:
    return F.get(grid, table_no)


def cell(rows: Column, row: int, col: int) -> Column:
    return F.get(F.get(rows, row).getField("cells"), col)


def parse_ts(text: Column) -> Column:
    """``yyyy.MM.dd HH:mm`` tester time as timestamp_ntz; NULL when malformed."""
    cleaned = F.trim(text)
    return F.when(cleaned.rlike(TS_PATTERN), F.replace(cleaned, F.lit("."), F.lit("-")).try_cast("timestamp_ntz"))


def parse_integer(text: Column) -> Column:
    cleaned = num.clean_number_text(text)
    return F.when(cleaned.rlike(INTEGER_PATTERN), cleaned.try_cast("bigint"))


# Header fields of a backtest report: name, (row, cell) in table 0, reading, type.
# Readings: text as is; num = number or 0; head = number before '('; paren =
# number inside '()'; ratio = percentage inside '()' as a ratio.
BACKTEST_FIELDS = [
    ("symbol", (0, 1), "text", "string"),
    ("period_text", (1, 1), "text", "string"),
    ("timeframe", (1, 1), "tf", "string"),
    ("time_start", (1, 1), "start", "string"),
    ("time_end", (1, 1), "end", "string"),
    ("model", (2, 1), "text", "string"),
    ("parameters", (3, 1), "text", "string"),
    ("bars", (5, 1), "num", "bigint"),
    ("chart_errors", (6, 1), "num", "bigint"),
    ("initial_deposit", (8, 1), "num", "double"),
    ("ticks", (5, 3), "num", "bigint"),
    ("modelling_quality", (5, 5), "text", "string"),
    ("spread", (8, 5), "text", "string"),
    ("total_trades", (13, 1), "num", "bigint"),
    ("short_trades", (13, 3), "head", "bigint"),
    ("long_trades", (13, 5), "head", "bigint"),
    ("net_profit", (9, 1), "num", "double"),
    ("gross_profit", (9, 3), "num", "double"),
    ("gross_loss", (9, 5), "num", "double"),
    ("expected_payoff", (10, 3), "num", "double"),
    ("profit_factor", (10, 1), "num", "double"),
    ("max_drawdown", (11, 3), "head", "double"),
    ("max_drawdown_ratio", (11, 3), "ratio", "double"),
    ("abs_drawdown", (11, 1), "num", "double"),
    ("win_rate", (14, 2), "ratio", "double"),
    ("short_win_rate", (13, 3), "ratio", "double"),
    ("long_win_rate", (13, 5), "ratio", "double"),
    ("win_trades", (14, 2), "head", "bigint"),
    ("loss_trades", (14, 4), "head", "bigint"),
    ("largest_profit", (15, 2), "num", "double"),
    ("largest_loss", (15, 4), "num", "double"),
    ("avg_profit", (16, 2), "num", "double"),
    ("avg_loss", (16, 4), "num", "double"),
    ("max_win_streak", (17, 2), "head", "bigint"),
    ("max_win_streak_amount", (17, 2), "paren", "double"),
    ("max_loss_streak", (17, 4), "head", "bigint"),
    ("max_loss_streak_amount", (17, 4), "paren", "double"),
    ("avg_win_streak", (19, 2), "num", "bigint"),
    ("avg_loss_streak", (19, 4), "num", "bigint"),
]

BACKTEST_FIELD_NAMES = [f[0] for f in BACKTEST_FIELDS]


def _read(text: Column, reading: str, typ: str) -> Column:
    if reading == "text":
        out = text
    elif reading == "tf":
        out = num.paren_text(text)
    elif reading == "start":
        out = F.regexp_extract(text, PERIOD_RANGE, 1)
    elif reading == "end":
        out = F.regexp_extract(text, PERIOD_RANGE, 2)
    elif reading == "num":
        out = num.decimal_or_zero(text)
    elif reading == "head":
        out = num.decimal_or_zero(num.head_text(text))
    elif reading == "paren":
        out = num.decimal_or_zero(num.paren_text(text))
    elif reading == "ratio":
        out = num.percent_ratio(text)
    else:
        raise ValueError(reading)
    return out.cast(typ)


def backtest_summary(grid: DataFrame) -> DataFrame:
    """One row of 39 typed header fields per complete backtest report."""
    header = table(F.col("grid"), 0)
    fields = [_read(cell(header, r, c), reading, typ).alias(name) for name, (r, c), reading, typ in BACKTEST_FIELDS]
    return grid.where(F.col("kind") == "backtest").select("path", *fields)


def summary_long(summary: DataFrame) -> DataFrame:
    """The header of each backtest report as (position, metric, value) rows in field order."""
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("metric"), F.col(name).cast("string").alias("value"))
        for i, name in enumerate(BACKTEST_FIELD_NAMES)
    ])
    return summary.select("path", F.inline(pairs))


HEADLINE_CELLS = [(0, 1), (1, 1), (8, 1), (9, 1), (10, 1), (13, 1), (11, 3), (14, 2)]


def backtest_headline(grid: DataFrame) -> DataFrame:
    """Main header figures of each backtest report whose table 0 has all the cells read."""
    header = table(F.col("grid"), 0)
    present = F.lit(True)
    for r, c in HEADLINE_CELLS:
        present = present & cell(header, r, c).isNotNull()
    return grid.where((F.col("kind") == "backtest") & present).select(
        "path",
        cell(header, 0, 1).alias("symbol"),
        num.paren_text(cell(header, 1, 1)).alias("timeframe"),
        num.decimal_or_zero(cell(header, 8, 1)).alias("initial_deposit"),
        num.decimal_or_zero(cell(header, 9, 1)).alias("net_profit"),
        num.decimal_or_zero(cell(header, 10, 1)).alias("profit_factor"),
        num.decimal_or_zero(cell(header, 13, 1)).cast("bigint").alias("total_trades"),
        num.decimal_or_zero(num.head_text(cell(header, 11, 3))).alias("max_drawdown"),
        num.percent_ratio(cell(header, 11, 3)).alias("max_drawdown_ratio"),
        num.percent_ratio(cell(header, 14, 2)).alias("win_rate"),
    )


def _detail_rows(grid: DataFrame) -> DataFrame:
    """Rows of table 1 after its heading row, with their 1-based position."""
    rows = F.slice(F.coalesce(table(F.col("grid"), 1), F.array()), 2, 1 << 30)
    return grid.select("path", "kind", F.posexplode(rows).alias("pos", "row")).select(
        "path", "kind", (F.col("pos") + 1).cast("bigint").alias("row_no"), F.col("row.cells").alias("cells"),
        F.col("row.title").alias("title"),
    )


def _event_columns(cells: Column) -> list[Column]:
    closing = F.size(cells) > 9
    return [
        parse_ts(F.get(cells, 1)).alias("ts"),
        F.get(cells, 2).alias("event_type"),
        parse_integer(F.get(cells, 3)).alias("order_no"),
        num.parse_decimal(F.get(cells, 4)).alias("lots"),
        num.parse_decimal(F.get(cells, 5)).alias("price"),
        num.parse_decimal(F.get(cells, 6)).alias("sl"),
        num.parse_decimal(F.get(cells, 7)).alias("tp"),
        F.when(closing, num.parse_decimal(F.get(cells, 8))).alias("profit"),
        F.when(closing, num.parse_decimal(F.get(cells, 9))).alias("balance"),
    ]


def event_row_ok(cells: Column) -> Column:
    """A detail row is usable when cells 1-7 parse and, on closing rows, cells 8 and 9 too."""
    ts, etype, order, lots, price, sl, tp, profit, balance = _event_columns(cells)
    base = (
        ts.isNotNull() & etype.isNotNull() & (F.length(F.get(cells, 2)) > 0) & order.isNotNull()
        & lots.isNotNull() & price.isNotNull() & sl.isNotNull() & tp.isNotNull()
    )
    closing = F.size(cells) > 9
    return base & (~closing | (profit.isNotNull() & balance.isNotNull()))


PASS_METRICS = ["profit", "n_trades", "profit_factor", "expected_payoff", "dd_amount", "dd_pct"]


def _pass_columns(cells: Column) -> list[Column]:
    return [
        num.parse_decimal(F.get(cells, 1)).alias("profit"),
        parse_integer(F.get(cells, 2)).alias("n_trades"),
        num.parse_decimal(F.get(cells, 3)).alias("profit_factor"),
        num.parse_decimal(F.get(cells, 4)).alias("expected_payoff"),
        num.parse_decimal(F.get(cells, 5)).alias("dd_amount"),
        num.parse_decimal(F.get(cells, 6)).alias("dd_pct"),
    ]


def pass_row_ok(row: Column) -> Column:
    ok = row.getField("title").isNotNull()
    for c in _pass_columns(row.getField("cells")):
        ok = ok & c.isNotNull()
    return ok


def _checks() -> dict[str, Column]:
    """Whether a grid has tables, has detail rows, and whether every one of them is usable."""
    rows = F.slice(F.coalesce(table(F.col("grid"), 1), F.array()), 2, 1 << 30)
    row_ok = F.when(
        F.col("kind") == "backtest", F.forall(rows, lambda r: event_row_ok(r.getField("cells")))
    ).when(F.col("kind") == "optimization", F.forall(rows, pass_row_ok)).otherwise(F.lit(True))
    return {"has_rows": F.size(rows) > 0, "rows_ok": row_ok, "has_tables": F.exists("grid", lambda t: F.size(t) > 0)}


def report_checks(grid: DataFrame) -> DataFrame:
    """Per complete report: whether it has detail rows and whether every one of them is usable."""
    return grid.select("path", "kind", *(check.alias(name) for name, check in _checks().items()))


def _reject_reason(length: Column, has_tables: Column, has_rows: Column, rows_ok: Column) -> Column:
    return (
        F.when(length == 0, F.lit("empty"))
        .when(~F.coalesce(has_tables, F.lit(False)), F.lit("truncated"))
        .when(~has_rows, F.lit("no_rows"))
        .when(~rows_ok, F.lit("bad_row"))
    )


def judged_reports(parsed: DataFrame) -> DataFrame:
    """Parsed report files with the ``reason`` to reject each, null for usable ones; see ``usable_reports``."""
    return parsed.select("path", "kind", "grid", _reject_reason(F.col("length"), **_checks()).alias("reason"))


def rejected_reports(judged: DataFrame) -> DataFrame:
    """The rejected ones of judged reports, in the shape of ``usable_reports``."""
    return judged.where("reason is not null").select(
        "path", F.lit("report_files").alias("source"), "kind", F.lit("rejected").alias("status"), "reason")


def report_order_events(grid: DataFrame) -> DataFrame:
    """Typed order events of backtest reports, shaped like ``order_events`` (seq = row number)."""
    rows = _detail_rows(grid.where(F.col("kind") == "backtest"))
    return rows.select(
        F.col("path").alias("run_id"), F.col("row_no").alias("seq"), *_event_columns(F.col("cells"))
    ).select("run_id", "seq", "ts", "event_type", "order_no", "lots", "price", "sl", "tp", "profit", "balance")


def optimization_header(grid: DataFrame) -> DataFrame:
    """Symbol, period, model, deposit and spread (cell 1 of rows 0-4) of each optimization report."""
    header = table(F.col("grid"), 0)
    present = F.lit(True)
    for r in range(5):
        present = present & cell(header, r, 1).isNotNull()
    return grid.where((F.col("kind") == "optimization") & present).select(
        "path",
        cell(header, 0, 1).alias("symbol"),
        cell(header, 1, 1).alias("period_text"),
        cell(header, 2, 1).alias("model"),
        num.decimal_or_zero(cell(header, 3, 1)).alias("initial_deposit"),
        cell(header, 4, 1).alias("spread"),
    )


def optimization_passes(grid: DataFrame) -> DataFrame:
    """One typed row per pass of every complete optimization report, shaped like ``opt_passes``."""
    rows = _detail_rows(grid.where(F.col("kind") == "optimization"))
    return rows.select(
        F.col("path").alias("report_path"),
        F.get(F.col("cells"), 0).alias("pass_no"),
        F.col("title").alias("params_text"),
        *_pass_columns(F.col("cells")),
    )


def run_reconcile(headline: DataFrame, events: DataFrame, kept_paths: DataFrame) -> DataFrame:
    """Header totals of each usable backtest report against its own rebuilt detail table."""
    rebuilt = events.where(F.col("profit").isNotNull()).groupBy("run_id").agg(
        F.count_distinct("order_no").alias("rebuilt_trades"), F.sum("profit").alias("rebuilt_net_profit")
    )
    head = kept_paths.select("path").distinct().join(headline, "path", "left").select(
        "path", F.col("total_trades").alias("header_trades"), F.col("net_profit").alias("header_net_profit")
    )
    joined = head.join(rebuilt, head["path"] == rebuilt["run_id"], "left")
    return joined.select(
        "path", "header_trades",
        F.coalesce("rebuilt_trades", F.lit(0)).cast("bigint").alias("rebuilt_trades"),
        "header_net_profit",
        F.coalesce("rebuilt_net_profit", F.lit(0.0)).alias("rebuilt_net_profit"),
    ).select(
        "*",
        (F.col("header_trades") == F.col("rebuilt_trades")).alias("trades_match"),
        (F.abs(F.col("header_net_profit") - F.col("rebuilt_net_profit")) <= 0.01).alias("profit_match"),
    )


def _complete_pass() -> Column:
    """Whether an extracted pass has its parameter text and every metric."""
    return reduce(Column.__and__, (F.col(name).isNotNull() for name in ("params_text", *PASS_METRICS)))


def usable_passes(passes: DataFrame) -> DataFrame:
    """Extracted passes of the reports that are complete as a whole."""
    broken = passes.where(~_complete_pass()).select("report_path").distinct()
    return passes.join(broken, "report_path", "left_anti")


def usable_reports(files: DataFrame, grid: DataFrame, passes: DataFrame) -> DataFrame:
    """Whether each report is used whole or rejected, with the first reason that applies.

    Report files: ``empty`` (length 0), ``truncated`` (not a complete HTML
    document, or without any table row), ``no_rows`` (no detail or pass row) or ``bad_row`` (some row
    does not parse). Extracted passes: ``bad_row`` when any pass of the report
    lacks its parameter text or a metric. One bad row rejects the whole report.
    """
    checks = report_checks(grid).select("path", "has_rows", "rows_ok", "has_tables")
    from_files = files.select("path", "length").join(checks, "path", "left").select(
        "path",
        F.lit("report_files").alias("source"),
        _reject_reason(*map(F.col, ("length", "has_tables", "has_rows", "rows_ok"))).alias("reason"),
    )
    from_passes = (
        passes.dropDuplicates(["report_path", "pass_no"])
        .groupBy("report_path").agg(F.bool_and(_complete_pass()).alias("ok"))
        .select(
            F.col("report_path").alias("path"),
            F.lit("opt_passes").alias("source"),
            F.when(~F.col("ok"), F.lit("bad_row")).alias("reason"),
        )
    )
    both = from_files.unionByName(from_passes)
    return both.select(
        "path", "source", report_kind(F.col("path")).alias("kind"),
        F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
    )
