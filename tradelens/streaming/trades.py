"""Keep the trade table current while order events arrive, in any order and any batch split.

Each order keeps a small mergeable state: its first event (minimum by seq),
for each closing column the last non-NULL value (maximum by seq), and the
set of seqs of its ``modify`` events. Merging states is a minimum, maxima and
a set union, so copies of an event arriving in different batches count once,
late events slot into place, and replaying a batch changes nothing. The trade
columns are read off the merged states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.operators.trades import TRADE_COLUMNS
from tradelens.sources.tables import TABLE_COLUMNS
from tradelens.streaming.store import BatchStore

ORDER = ["run_id", "order_no"]
CLOSING = [("event_type", "close_type"), ("ts", "close_ts"), ("price", "close_price"), ("profit", "profit"),
           ("balance", "balance")]

EVENT_DDL = ", ".join(f"{n} {t}" for n, t in TABLE_COLUMNS["order_events"])

STATE_DDL = (
    "run_id string, order_no bigint, "
    "open_state struct<seq:bigint, open_type:string, lots:double, open_ts:timestamp_ntz, open_price:double, "
    "sl:double, tp:double>, "
    "close_type_state struct<seq:bigint, v:string>, close_ts_state struct<seq:bigint, v:timestamp_ntz>, "
    "close_price_state struct<seq:bigint, v:double>, profit_state struct<seq:bigint, v:double>, "
    "balance_state struct<seq:bigint, v:double>, modify_seqs array<bigint>"
)


def _last_known_state(col: str) -> Column:
    return F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("seq"), F.col(col).alias("v"))))


def batch_state(events: DataFrame) -> DataFrame:
    """Per-order state of one batch of events (copies within the batch collapse by seq)."""
    return events.groupBy(*ORDER).agg(
        F.min(F.struct(
            "seq", F.col("event_type").alias("open_type"), "lots", F.col("ts").alias("open_ts"),
            F.col("price").alias("open_price"), "sl", "tp",
        )).alias("open_state"),
        *[_last_known_state(src).alias(f"{dst}_state") for src, dst in CLOSING],
        F.array_sort(F.collect_set(F.when(F.col("event_type") == "modify", F.col("seq")))).alias("modify_seqs"),
    )


def combine_states(rows: DataFrame) -> DataFrame:
    """Merge per-order states of several batches: minimum, maxima and set union."""
    return rows.groupBy(*ORDER).agg(
        F.min("open_state").alias("open_state"),
        *[F.max(f"{dst}_state").alias(f"{dst}_state") for _, dst in CLOSING],
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("modify_seqs")))).alias("modify_seqs"),
    )


class TradeStore:
    """The trade table as per-order states of the batches that arrived."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = BatchStore(spark, path, STATE_DDL, combine_states)

    def merge_events(self, events: DataFrame, batch_id: int) -> None:
        """Apply one batch of order events (any rows, any order, copies allowed)."""
        self.store.put(batch_state(events), batch_id)

    def trades(self) -> DataFrame:
        """The current trade table, in the columns of ``assemble_trades``."""
        closing = [F.col(f"{dst}_state.v").alias(dst) for _, dst in CLOSING]
        trades = self.store.read().select(*ORDER, "open_state.*", *closing, F.size("modify_seqs").cast("bigint").alias("n_modify"))
        return trades.fillna(0.0, ["profit", "balance"]).select(*TRADE_COLUMNS)


def start_trades_stream(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Stream order-event Parquet files landing in ``landing`` into the trade table at ``store_path``.

    Progress (which files each batch read, and which batches committed) is
    recorded under ``checkpoint``; after a stop, a restart resumes there. A
    batch replayed after a failure merges to the same table. Runs until the
    files present at start are processed.
    """
    store = TradeStore(spark, store_path)
    events = spark.readStream.schema(EVENT_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (
        events.writeStream.foreachBatch(store.merge_events)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def merge_event_batches(spark: SparkSession, batches: list[DataFrame], store_path: str) -> DataFrame:
    """Apply event batches to the stored trade table, numbered in the given order; return the table."""
    store = TradeStore(spark, store_path)
    for number, batch in enumerate(batches):
        store.merge_events(batch, number)
    return store.trades()
