"""Report ingestion: header fields by position, encodings and markup variants, rejects, and round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.html_reports import HEADER_CELLS, detail_table, document, header_table
from tradelens.operators import reports as ops
from tradelens.sources import reports as src
from tradelens.sources import tables

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
NOW = dt.datetime(2021, 2, 3, 10, 0)


def files_df(spark, docs: dict[str, bytes]):
    return spark.createDataFrame([(p, NOW, len(b), bytearray(b)) for p, b in docs.items()], FILE_SCHEMA)


EVENT_ROWS = [
    ["1", "2020.12.30 11:00", "buy", "2", "0.10", "103.000", "102.500", "104.000"],
    ["2", "2021.01.04 11:00", "t/p", "2", "0.10", "104.000", "103.000", "104.000", "10,000.00", "1,005,000.00"],
]


def _backtest(encoding: str, upper: bool) -> bytes:
    text = document(header_table(HEADER_CELLS, upper=upper), detail_table(EVENT_ROWS, upper=upper))
    return text.encode(encoding)


@pytest.mark.parametrize("encoding,upper", [("utf-8", False), ("cp932", True)])
def test_backtest_header_fields(spark, encoding, upper):
    path = "/t/BKT_Demo/RESULT-USDJPY-20210202-H1.html"
    grid = src.report_grid(files_df(spark, {path: _backtest(encoding, upper)}))
    row = ops.backtest_summary(grid).first()
    assert row["symbol"] == "USDJPY" and row["timeframe"] == "H1"
    assert row["time_start"] == "2020.12.30 00:00" and row["time_end"] == "2021.02.02 23:00"
    assert row["model"] == "全ティック" and row["chart_errors"] == 0
    assert row["initial_deposit"] == 1000000.0
    assert row["short_trades"] == 4 and row["long_trades"] == 6 and row["max_drawdown"] == 3100.0
    assert row["max_drawdown_ratio"] == pytest.approx(0.0031) and row["win_rate"] == pytest.approx(0.6)
    assert row["max_loss_streak_amount"] == -3000.0 and row["max_win_streak"] == 3
    assert row["avg_win_streak"] == 2 and row["avg_loss_streak"] == 1
    events = ops.report_order_events(grid).orderBy("seq").collect()
    assert [(e["seq"], e["event_type"], e["order_no"]) for e in events] == [(1, "buy", 2), (2, "t/p", 2)]
    assert events[0]["profit"] is None and events[1]["balance"] == 1005000.0
    long_form = ops.summary_long(ops.backtest_summary(grid)).orderBy("position").collect()
    assert len(long_form) == 39 and long_form[0]["metric"] == "symbol" and long_form[-1]["metric"] == "avg_loss_streak"


def test_scan_reports_keys_and_encodings(spark):
    docs = {
        "/t/BKT_Demo/RESULT-USDJPY-20210202-H1.html": _backtest("utf-8", False),
        "/t/OPT_Demo/RESULT-OPT-EURUSD-20200126-H4.html": _backtest("cp932", True),
        "/t/BKT_Demo/RESULT-usdjpy-20210202-H1.html": b"",
    }
    rows = {r["path"]: r for r in src.scan_reports(files_df(spark, docs)).collect()}
    bkt = rows["/t/BKT_Demo/RESULT-USDJPY-20210202-H1.html"]
    assert (bkt["kind"], bkt["ea"], bkt["symbol"], bkt["date_to"], bkt["timeframe"], bkt["encoding"]) == (
        "backtest", "Demo", "USDJPY", dt.date(2021, 2, 2), "H1", "utf-8")
    opt = rows["/t/OPT_Demo/RESULT-OPT-EURUSD-20200126-H4.html"]
    assert (opt["kind"], opt["encoding"]) == ("optimization", "cp932")
    odd = rows["/t/BKT_Demo/RESULT-usdjpy-20210202-H1.html"]
    assert odd["kind"] is None and odd["encoding"] == "empty"


WINDOW_PASSES = {
    "w1": [("1", "Fast=5; Slow=20; Lots=0.1; ", 100, 10, 1.5, 10, 40, 4),
           ("2", "Fast=10; Slow=20; Lots=0.1; ", 50, 5, 1.25, 10, 30, 3),
           ("3", "Fast=15; Slow=20; Lots=0.1; ", -30, 3, 0.5, -10, 60, 6)],
    "w2": [("1", "Fast=5; Slow=20; Lots=0.1; ", 200, 10, 2, 20, 20, 2),
           ("2", "Fast=10; Slow=20; Lots=0.1; ", 50, 10, 1.75, 5, 10, 1)],
    "w3": [("1", "Fast=5.0; Slow=20; Lots=0.1; ", 300, 10, 2.5, 30, 10, 1)],
    "w4": [("1", "Fast=5; Slow=20; Lots=0.1; ", 900, 9, 3, 100, 5, 0.5),
           ("2", "Fast=10; Slow=20; Lots=0.1; ", 70, 1, None, 70, 0, 0)],
}
WINDOW_DATES = {"w1": "20210203", "w2": "20210306", "w3": "20210406", "w4": "20210507"}


def sweep_report_files(spark, quoted=True):
    docs = {}
    for w, passes in WINDOW_PASSES.items():
        rows = [[p[0]] + ["" if v is None else f"{v:,}" for v in p[2:]] for p in passes]
        titles = [p[1] for p in passes]
        head = header_table({0: {1: "USDJPY"}, 1: {1: "1 Hour (H1)"}, 2: {1: "model"}, 3: {1: "1000000"}, 4: {1: "5"}},
                            n_rows=5)
        body = detail_table(rows, titles=titles, heading=["Pass", "Profit", "Trades", "PF", "EP", "DD", "DD%"])
        docs[f"/t/OPT_Demo/RESULT-OPT-USDJPY-{WINDOW_DATES[w]}-H1.html"] = document(head, body).encode()
    return files_df(spark, docs)


def test_optimization_passes_and_rejects(spark):
    files = sweep_report_files(spark)
    grid = src.report_grid(files)
    passes = ops.optimization_passes(grid)
    assert passes.count() == 8
    first = passes.where(F.col("report_path").contains("20210203") & (F.col("pass_no") == "1")).first()
    assert first["params_text"] == "Fast=5; Slow=20; Lots=0.1; " and first["dd_pct"] == 4.0
    empty = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in tables.TABLE_COLUMNS["opt_passes"]))
    verdicts = {r["path"][-16:-8]: (r["status"], r["reason"]) for r in ops.usable_reports(files, grid, empty).collect()}
    assert verdicts == {"20210203": ("kept", None), "20210306": ("kept", None), "20210406": ("kept", None),
                        "20210507": ("rejected", "bad_row")}
    header = ops.optimization_header(grid).first()
    assert header["initial_deposit"] == 1000000.0 and header["spread"] == "5"


def test_truncated_and_empty_reports_are_rejected(spark):
    whole = _backtest("utf-8", False)
    docs = {
        "/t/BKT_Demo/RESULT-USDJPY-20210202-H1.html": whole,
        "/t/BKT_Demo/RESULT-EURUSD-20210202-H1.html": whole[: len(whole) // 2],
        "/t/BKT_Demo/RESULT-GBPUSD-20210202-H1.html": b"",
        "/t/BKT_Demo/RESULT-AUDUSD-20210202-H1.html": document(header_table(HEADER_CELLS)).encode(),
    }
    files = files_df(spark, docs)
    empty = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in tables.TABLE_COLUMNS["opt_passes"]))
    got = {r["path"][19:25]: r["reason"] for r in ops.usable_reports(files, src.report_grid(files), empty).collect()}
    assert got == {"USDJPY": None, "EURUSD": "truncated", "GBPUSD": "empty", "AUDUSD": "no_rows"}


def test_entities_and_unquoted_titles(spark):
    body = detail_table([["1", "5"]], titles=["a=1; TradeComment=x&y=z; "], heading=["Pass", "Profit"])
    text = document(header_table({0: {1: "A&B"}}, n_rows=1), body).replace('title="', "title='").replace('; ">', "; '>")
    rows = src.report_rows(src.report_grid(files_df(spark, {"/t/x.html": text.encode()}))).orderBy("table_no", "row_no")
    got = rows.collect()
    assert got[0]["cells"] == ["label0_0", "A&B"]
    assert got[-1]["title"] == "a=1; TradeComment=x&y=z; "


def test_round_trip_of_order_events(spark, small_root):
    """Render every run's events as a report, parse it back, and get the same events."""
    events = tables.order_events(spark, small_root).dropDuplicates(["run_id", "seq"])

    def cell(c):
        return F.concat(F.lit("<td>"), c, F.lit("</td>"))

    def num(c):
        return F.format_number(c, 5)

    row = F.concat(
        F.lit("<tr align=right>"), cell(F.col("seq").cast("string")), cell(F.date_format("ts", "yyyy.MM.dd HH:mm")),
        cell(F.col("event_type")), cell(F.col("order_no").cast("string")), cell(num(F.col("lots"))),
        cell(num(F.col("price"))), cell(num(F.col("sl"))), cell(num(F.col("tp"))),
        F.when(F.col("profit").isNotNull(), F.concat(cell(num(F.col("profit"))), cell(num(F.col("balance"))))).otherwise(F.lit("")),
        F.lit("</tr>"),
    )
    # Test-only rendering: whole runs are small at this scale.
    head = header_table(HEADER_CELLS)
    docs = events.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("seq", row.alias("html")))).alias("rows"))
    text = F.concat(
        F.lit("<html><body>" + head + "<table><tr><td>#</td></tr>"),
        F.array_join(F.transform("rows", lambda r: r.getField("html")), "\n"),
        F.lit("</table></body></html>"),
    )
    files = docs.select(F.col("run_id").alias("path"), F.lit(NOW).alias("modification_time"),
                        F.length(text).cast("bigint").alias("length"), F.encode(text, "UTF-8").alias("content"))
    parsed = ops.report_order_events(src.report_grid(files))
    cols = ["run_id", "seq", "ts", "event_type", "order_no"]
    rounded = [F.round(c, 5).alias(c) for c in ("lots", "price", "sl", "tp", "profit", "balance")]
    want = sorted(map(tuple, events.select(*cols, *rounded).collect()), key=repr)
    got = sorted(map(tuple, parsed.select(*cols, *rounded).collect()), key=repr)
    assert len(got) == len(want) and got == want
