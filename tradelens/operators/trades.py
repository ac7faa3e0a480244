"""Trades: rebuild one row per order from a backtest's order events, then measure it.

Input is an ``order_events`` frame (run_id, seq, ts, event_type, order_no,
lots, price, sl, tp, profit, balance). An order is ``(run_id, order_no)``.

Partitioning: every per-order step needs the events of one order together, so
events are hash-partitioned once on ``(run_id, order_no)``; the de-duplication
of repeated event rows and the per-order aggregate then run in the same stage
without a second shuffle. Hashing on the order, not the run, keeps a very large
run spread over all tasks. Steps that follow a run in order number or time
(balance carry, streaks, drawdown) use blocked scans: a bounded block of orders
is scanned inside one task, and only small per-block summaries are carried
across blocks, so no task ever holds a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.calendar import dhm_label, seconds_between, weekday_label
from tradelens.functions.spread import spread

# Event types that open an order, and every event type a tester report uses.
OPEN_TYPES = ["buy", "sell", "buy limit", "sell limit", "buy stop", "sell stop"]
EVENT_TYPES = OPEN_TYPES + ["modify", "close", "s/l", "t/p", "close at stop", "delete"]

PIP_VALUE_PER_LOT = 1000.0

# Orders per block in blocked scans over a run's order numbers.
ORDER_BLOCK = 4096
# Closing events per block in blocked scans over a run's event sequence.
SEQ_BLOCK = 8192

TRADE_COLUMNS = [
    "run_id", "order_no", "open_type", "lots", "open_ts", "open_price", "sl", "tp",
    "close_type", "close_ts", "close_price", "profit", "balance", "n_modify",
]


EVENT_COLUMNS = ["ts", "event_type", "lots", "price", "sl", "tp", "profit", "balance"]


def distinct_events(events: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """The named columns of the events clustered by order, each ``(run_id, seq)`` once.

    Repeated rows are exact copies in every column used here, so a plain
    DISTINCT over those columns (a hash aggregate with no value buffers) is the
    same as keying the de-duplication on ``(run_id, seq)``; the hash
    partitioning on the order satisfies it and every later per-order aggregate.
    """
    return spread(events.select("run_id", "order_no", "seq", *columns), "run_id", "order_no").distinct()


def _last_known(col: str) -> Column:
    """Value of ``col`` at the highest seq where it is not NULL."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("seq")))


def _order_legs(events: DataFrame) -> DataFrame:
    """One fused aggregate per order: open leg, close leg and modify count."""
    first = F.min_by(
        F.struct(
            F.col("event_type").alias("open_type"), F.col("lots"), F.col("ts").alias("open_ts"),
            F.col("price").alias("open_price"), F.col("sl"), F.col("tp"),
        ),
        F.col("seq"),
    )
    return distinct_events(events).groupBy("run_id", "order_no").agg(
        first.alias("open"),
        _last_known("event_type").alias("close_type"),
        _last_known("ts").alias("close_ts"),
        _last_known("price").alias("close_price"),
        _last_known("profit").alias("profit"),
        _last_known("balance").alias("balance"),
        F.count_if(F.col("event_type") == "modify").alias("n_modify"),
    )


def open_leg(events: DataFrame) -> DataFrame:
    """First event of every order: opening type, size, time, price, stop-loss and take-profit."""
    first = F.min_by(
        F.struct(
            F.col("event_type").alias("open_type"), F.col("lots"), F.col("ts").alias("open_ts"),
            F.col("price").alias("open_price"), F.col("sl"), F.col("tp"),
        ),
        F.col("seq"),
    )
    return (
        distinct_events(events, ["event_type", "lots", "ts", "price", "sl", "tp"]).groupBy("run_id", "order_no").agg(first.alias("o"))
        .select("run_id", "order_no", "o.*")
    )


def close_leg(events: DataFrame) -> DataFrame:
    """Closing values of every order, each column its last non-NULL value in seq order."""
    return distinct_events(events, ["event_type", "ts", "price", "profit", "balance"]).groupBy("run_id", "order_no").agg(
        _last_known("event_type").alias("close_type"),
        _last_known("ts").alias("close_ts"),
        _last_known("price").alias("close_price"),
        _last_known("profit").alias("profit"),
        _last_known("balance").alias("balance"),
    )


def modify_counts(events: DataFrame) -> DataFrame:
    """Number of ``modify`` events per order (0 when never modified)."""
    return distinct_events(events, ["event_type"]).groupBy("run_id", "order_no").agg(
        F.count_if(F.col("event_type") == "modify").alias("n_modify")
    )


def assemble_trades(events: DataFrame) -> DataFrame:
    """One trade per order: open leg, close leg and modify count; missing profit and balance become 0.

    Equivalent to joining the three legs on the order, but computed as a single
    aggregate over one hash partitioning of the events.
    """
    legs = _order_legs(events)
    return legs.select(
        "run_id", "order_no",
        "open.open_type", "open.lots", "open.open_ts", "open.open_price", "open.sl", "open.tp",
        "close_type", "close_ts", "close_price",
        F.coalesce("profit", F.lit(0.0)).alias("profit"),
        F.coalesce("balance", F.lit(0.0)).alias("balance"),
        "n_modify",
    )


def filled_flag() -> Column:
    return F.when(F.col("close_type") == "delete", F.lit(0)).otherwise(F.lit(1)).cast("int")


def win_flag() -> Column:
    """1 for a profit, 0 for a loss, NULL for break-even (and so for deleted or unclosed orders)."""
    return F.when(F.col("profit") > 0, F.lit(1)).when(F.col("profit") < 0, F.lit(0)).cast("int")


def pips_expr(pip_value: float = PIP_VALUE_PER_LOT) -> Column:
    """Money profit per pip value of the position; NULL for zero lots."""
    return F.try_divide(F.col("profit"), F.lit(pip_value) * F.col("lots"))


def risk_expr() -> Column:
    return F.abs(F.col("open_price") - F.col("sl"))


def price_move_expr(side: str = "exact") -> Column:
    """Signed price move. ``exact``: only type ``buy`` is long. ``prefix``: every ``buy*`` type is long."""
    if side == "exact":
        is_long = F.col("open_type") == "buy"
    elif side == "prefix":
        is_long = F.col("open_type").startswith("buy")
    else:
        raise ValueError(f"side must be 'exact' or 'prefix', not {side!r}")
    return F.when(is_long, F.col("close_price") - F.col("open_price")).otherwise(
        F.col("open_price") - F.col("close_price")
    )


def holding_seconds() -> Column:
    return seconds_between(F.col("open_ts"), F.col("close_ts"))


def trade_outcome(trades: DataFrame) -> DataFrame:
    return trades.select("run_id", "order_no", filled_flag().alias("filled"), win_flag().alias("win"))


def trade_pips(trades: DataFrame, pip_value: float = PIP_VALUE_PER_LOT) -> DataFrame:
    return trades.select("run_id", "order_no", pips_expr(pip_value).alias("pips"))


def trade_r_multiple(trades: DataFrame, side: str = "exact") -> DataFrame:
    return (
        trades.select("run_id", "order_no", risk_expr().alias("risk"), price_move_expr(side).alias("price_move"))
        .withColumn("r_multiple", F.try_divide(F.col("price_move"), F.col("risk")))
    )


def trade_holding(trades: DataFrame) -> DataFrame:
    return (
        trades.select("run_id", "order_no", holding_seconds().alias("holding_s"))
        .withColumn("holding_label", dhm_label(F.col("holding_s")))
    )


def calendar_columns() -> list[Column]:
    return [
        F.date_format("close_ts", "yyyy").alias("close_year"),
        F.date_format("close_ts", "yyyy-MM").alias("close_month"),
        F.date_format("open_ts", "HH").alias("open_hour"),
        weekday_label(F.col("open_ts")).alias("open_weekday"),
    ]


def trade_calendar(trades: DataFrame) -> DataFrame:
    return trades.select("run_id", "order_no", *calendar_columns())


def with_carried_balance(trades: DataFrame) -> DataFrame:
    """``trades`` with ``balance`` replaced by the carried balance (see ``balance_ffill``).

    A blocked forward fill over order numbers: blocks of ``ORDER_BLOCK``
    consecutive order numbers are filled inside one task, and the last filled
    balance of each earlier block is carried in from a per-block summary, which
    is small (one row per block). The fill and the summary come from one
    window partitioning by (run, block) that carries every trade column, so
    the trades are shuffled once and only the small carry table is joined; a
    run of any size is never one task.
    """
    kept = F.when(filled_flag() == 1, F.col("balance"))
    base = trades.select("*", kept.alias("_kept"), F.floor(F.col("order_no") / ORDER_BLOCK).alias("_block"))
    in_block = Window.partitionBy("run_id", "_block").orderBy("order_no")
    local = base.select(
        "*",
        F.last("_kept", ignorenulls=True).over(
            in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("_local_fill"),
        F.last("_kept", ignorenulls=True).over(
            in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("_block_last"),
    )
    blocks = local.groupBy("run_id", "_block").agg(F.first("_block_last").alias("_block_last"))
    before = Window.partitionBy("run_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(
        "run_id", "_block", F.last("_block_last", ignorenulls=True).over(before).alias("_carry_in")
    )
    filled = local.join(carry, ["run_id", "_block"], "left")
    return filled.select(*[
        F.coalesce("_local_fill", "_carry_in").alias("balance") if c == "balance" else F.col(c)
        for c in trades.columns
    ])


def balance_ffill(trades: DataFrame) -> DataFrame:
    """Balance after each trade; a deleted order takes the balance of the nearest lower filled order.

    Ordering is by order number within a run; it is NULL when no lower filled
    order exists.
    """
    return with_carried_balance(trades.select("run_id", "order_no", "close_type", "balance")).select(
        "run_id", "order_no", "balance"
    )


def enrich_trades(trades: DataFrame, pip_value: float = PIP_VALUE_PER_LOT, side: str = "exact") -> DataFrame:
    """Trades with every derived column: outcome, pips, risk and R, holding time and calendar labels."""
    return trades.select(
        *trades.columns,
        filled_flag().alias("filled"),
        win_flag().alias("win"),
        pips_expr(pip_value).alias("pips"),
        risk_expr().alias("risk"),
        price_move_expr(side).alias("price_move"),
        holding_seconds().alias("holding_s"),
        *calendar_columns(),
    ).withColumn("r_multiple", F.try_divide(F.col("price_move"), F.col("risk")))


FULL_TRADE_COLUMNS = TRADE_COLUMNS + [
    "filled", "win", "pips", "risk", "price_move", "r_multiple", "holding_s",
    "close_month", "close_year", "open_hour", "open_weekday",
]


def full_trades(events: DataFrame, pip_value: float = PIP_VALUE_PER_LOT, side: str = "exact") -> DataFrame:
    """The complete trade table: assembled trades, every derived column, and the carried balance."""
    trades = enrich_trades(assemble_trades(events), pip_value, side)
    return with_carried_balance(trades).select(*FULL_TRADE_COLUMNS)


MEASURE_COLUMNS = [
    "n_orders", "n_filled", "n_wins", "n_losses", "win_rate", "total_pips",
    "avg_win_pips", "avg_loss_pips", "max_hold_h", "min_hold_h",
]


def measures() -> list[Column]:
    """The ten performance measures of a bucket of trades, as one fused aggregate."""
    n_wins = F.count_if(F.col("win") == 1)
    n_losses = F.count_if(F.col("win") == 0)
    hold_h = F.col("holding_s") / F.lit(3600.0)
    return [
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("filled").cast("bigint").alias("n_filled"),
        n_wins.alias("n_wins"),
        n_losses.alias("n_losses"),
        F.try_divide(n_wins.cast("double"), (n_wins + n_losses).cast("double")).alias("win_rate"),
        F.coalesce(F.sum("pips"), F.lit(0.0)).alias("total_pips"),
        F.coalesce(F.avg(F.when(F.col("win") == 1, F.col("pips"))), F.lit(0.0)).alias("avg_win_pips"),
        F.coalesce(F.avg(F.when(F.col("win") == 0, F.col("pips"))), F.lit(0.0)).alias("avg_loss_pips"),
        F.max(hold_h).alias("max_hold_h"),
        F.min(hold_h).alias("min_hold_h"),
    ]


SUMMARY_BUCKETS = {
    "year": "close_year",
    "month": "close_month",
    "hour": "open_hour",
    "weekday": "open_weekday",
}


def summarise(trades: DataFrame, bucket: str, keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Ten measures per run and calendar bucket (``year``, ``month``, ``hour`` or ``weekday``).

    ``trades`` must carry the columns of ``enrich_trades``. Partial aggregation
    runs before the shuffle, so only one row per bucket and task moves.
    """
    col = SUMMARY_BUCKETS[bucket]
    return trades.groupBy(*keys, col).agg(*measures())


def summary_by_year(trades: DataFrame) -> DataFrame:
    return summarise(trades, "year")


def summary_by_month(trades: DataFrame) -> DataFrame:
    return summarise(trades, "month")


def summary_by_hour(trades: DataFrame) -> DataFrame:
    return summarise(trades, "hour")


def summary_by_weekday(trades: DataFrame) -> DataFrame:
    return summarise(trades, "weekday")


def trade_streaks(trades: DataFrame) -> DataFrame:
    """Longest stretches of consecutive wins and losses per run, in closing order.

    Trades with NULL ``win`` are skipped. Islands of equal outcome are found by
    the difference of two positions: the position among decided trades and the
    position among trades with the same outcome. Positions are computed by a
    blocked scan: trades are grouped by closing day, counted per day, and the
    day offsets are carried from the small per-day summary.
    """
    decided = trades.where(F.col("win").isNotNull()).select(
        "run_id", "order_no", "close_ts", "win", F.to_date("close_ts").alias("day")
    )
    in_day = Window.partitionBy("run_id", "day").orderBy("close_ts", "order_no")
    in_day_same = Window.partitionBy("run_id", "day", "win").orderBy("close_ts", "order_no")
    local = decided.select(
        "run_id", "day", "win",
        F.row_number().over(in_day).alias("pos"),
        F.row_number().over(in_day_same).alias("pos_same"),
    )
    per_day = decided.groupBy("run_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("win") == 1).alias("n_win")
    )
    before = Window.partitionBy("run_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "run_id", "day",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("off"),
        F.coalesce(F.sum("n_win").over(before), F.lit(0)).alias("off_win"),
    ).withColumn("off_loss", F.col("off") - F.col("off_win"))
    positioned = local.join(offsets, ["run_id", "day"]).select(
        "run_id", "win",
        (F.col("off") + F.col("pos")
         - (F.when(F.col("win") == 1, F.col("off_win")).otherwise(F.col("off_loss")) + F.col("pos_same"))
         ).alias("island"),
    )
    islands = positioned.groupBy("run_id", "win", "island").agg(F.count(F.lit(1)).alias("length"))
    longest = islands.groupBy("run_id").agg(
        F.coalesce(F.max(F.when(F.col("win") == 1, F.col("length"))), F.lit(0)).cast("bigint").alias("max_win_streak"),
        F.coalesce(F.max(F.when(F.col("win") == 0, F.col("length"))), F.lit(0)).cast("bigint").alias("max_loss_streak"),
    )
    runs = trades.select("run_id").distinct()
    return runs.join(longest, "run_id", "left").select(
        "run_id",
        F.coalesce("max_win_streak", F.lit(0).cast("bigint")).alias("max_win_streak"),
        F.coalesce("max_loss_streak", F.lit(0).cast("bigint")).alias("max_loss_streak"),
    )


def equity_drawdown(events: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of the balance per run, over its closing events in seq order.

    The series starts at the deposit (first closing balance minus its profit).
    A blocked running maximum: blocks of ``SEQ_BLOCK`` sequence numbers are
    scanned inside one task; the peak before each block comes from the small
    per-block maximum table.
    """
    closes = (
        events.where(F.col("balance").isNotNull())
        .select("run_id", "seq", "balance", "profit").distinct()
        .select("run_id", "seq", "balance", "profit", F.floor(F.col("seq") / SEQ_BLOCK).alias("block"))
    )
    first = closes.groupBy("run_id").agg(
        F.min_by(F.col("balance") - F.coalesce(F.col("profit"), F.lit(0.0)), F.col("seq")).alias("deposit"),
        F.count(F.lit(1)).alias("n_closes"),
    )
    block_max = closes.groupBy("run_id", "block").agg(F.max("balance").alias("bmax"))
    before = Window.partitionBy("run_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.withColumn("peak_before", F.max("bmax").over(before)).select("run_id", "block", "peak_before")
    in_block = Window.partitionBy("run_id", "block").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peaks = (
        closes.withColumn("local_peak", F.max("balance").over(in_block))
        .join(carry, ["run_id", "block"])
        .join(first.select("run_id", "deposit"), "run_id")
        .withColumn("peak", F.greatest("local_peak", "peak_before", "deposit"))
    )
    falls = peaks.groupBy("run_id").agg(
        F.max(F.col("peak") - F.col("balance")).alias("max_drawdown"),
        F.max(F.when(F.col("peak") > 0, (F.col("peak") - F.col("balance")) / F.col("peak"))).alias("max_drawdown_ratio"),
    )
    return first.join(falls, "run_id").select(
        "run_id",
        "n_closes",
        F.greatest(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
        F.coalesce(F.greatest(F.col("max_drawdown_ratio"), F.lit(0.0)), F.lit(0.0)).alias("max_drawdown_ratio"),
    )


def event_quarantine(events: DataFrame) -> DataFrame:
    """Events breaking a basic rule, one row per (run_id, seq, rule), with the event's copy count.

    Rules: ``zero_lots`` (lots <= 0), ``unknown_type`` (not a tester event
    type), ``half_close`` (exactly one of profit and balance NULL) and
    ``no_open`` (the order's first event is not an opening type).
    """
    clustered = events.repartition("run_id", "order_no")
    copies = clustered.groupBy("run_id", "order_no", "seq").agg(
        F.first("event_type").alias("event_type"),
        F.first("lots").alias("lots"),
        F.first("profit").alias("profit"),
        F.first("balance").alias("balance"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    first_seq = F.min("seq").over(Window.partitionBy("run_id", "order_no"))
    flagged = copies.withColumn("is_first", F.col("seq") == first_seq)
    rules = F.array(
        F.when(F.col("lots") <= 0, F.lit("zero_lots")),
        F.when(~F.col("event_type").isin(*EVENT_TYPES) | F.col("event_type").isNull(), F.lit("unknown_type")),
        F.when(F.col("profit").isNull() != F.col("balance").isNull(), F.lit("half_close")),
        F.when(
            F.col("is_first") & (~F.col("event_type").isin(*OPEN_TYPES) | F.col("event_type").isNull()),
            F.lit("no_open"),
        ),
    )
    return flagged.select(
        "run_id", "seq", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"), "order_no", "n_copies"
    )


def monthly_profit_factor(trades: DataFrame) -> DataFrame:
    """Gross profit, gross loss, profit factor and expectancy per run and close month.

    ``trades`` needs the columns of ``enrich_trades``. Deleted orders carry no
    profit and count as neither. Profit factor is gross profit over the size of
    the gross loss (NULL without losses); expectancy is the mean profit of the
    decided trades (NULL without any).
    """
    gross_profit = F.coalesce(F.sum(F.when(F.col("profit") > 0, F.col("profit"))), F.lit(0.0))
    gross_loss = F.coalesce(F.sum(F.when(F.col("profit") < 0, F.col("profit"))), F.lit(0.0))
    return trades.groupBy("run_id", "close_month").agg(
        F.count_if(F.col("win").isNotNull()).alias("n_decided"),
        gross_profit.alias("gross_profit"),
        gross_loss.alias("gross_loss"),
        F.try_divide(gross_profit, -gross_loss).alias("profit_factor"),
        F.avg(F.when(F.col("win").isNotNull(), F.col("profit"))).alias("expectancy"),
    )
