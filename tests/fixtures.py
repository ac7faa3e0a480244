"""Small hand-built inputs with hand-worked expectations, including odd rows.

The order events, tracker rows, reports and parameter files below are made up
for the tests; they follow the layouts the tester writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = (
    "run_id string, seq bigint, ts timestamp_ntz, event_type string, order_no bigint, lots double, "
    "price double, sl double, tp double, profit double, balance double, loaded_at timestamp_ntz"
)

# seq, time, type, order, lots, price, sl, tp, profit, balance
HAND_WORKED_EVENTS = [
    (1, "2020-12-30 09:00", "buy limit", 1, 0.1, 102, 101.5, 0, None, None),
    (2, "2020-12-30 10:00", "delete", 1, 0.1, 102, 101.5, 0, None, None),
    (3, "2020-12-30 11:00", "buy", 2, 0.1, 103, 102.5, 104, None, None),
    (4, "2020-12-30 12:00", "modify", 2, 0.1, 103, 102.75, 104, None, None),
    (5, "2020-12-30 13:00", "modify", 2, 0.1, 103, 103, 104, None, None),
    (6, "2020-12-31 09:00", "sell", 3, 0.2, 103.5, 103.75, 0, None, None),
    (7, "2020-12-31 15:30", "s/l", 3, 0.2, 103.75, 103.75, 0, -5000, 995000),
    (8, "2021-01-04 11:00", "t/p", 2, 0.1, 104, 103, 104, 10000, 1005000),
    (9, "2021-01-05 09:00", "sell stop", 4, 0.1, 102, 102.5, 0, None, None),
    (10, "2021-01-05 09:30", "delete", 4, 0.1, 102, 102.5, 0, None, None),
    (11, "2021-01-06 09:00", "buy stop", 5, 0.1, 104, 103.5, 0, None, None),
    (12, "2021-01-06 10:00", "buy", 5, 0.1, 104, 103.5, 0, None, None),
    (13, "2021-01-06 12:00", "close", 5, 0.1, 104.25, 103.5, 0, 2500, 1007500),
    (14, "2021-02-01 09:00", "sell", 6, 0.1, 105, 105, 0, None, None),
    (15, "2021-02-01 09:00", "close", 6, 0.1, 105, 105, 0, 0, 1007500),
    (16, "2021-02-02 11:00", "buy", 7, 0.1, 100, 0, 0, None, None),
]


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def hand_worked_events(spark: SparkSession, run_id: str = "r1", repeat_seq: tuple[int, ...] = (4, 13)) -> DataFrame:
    """The hand-worked order events of one run, with some rows landed twice (exact copies)."""
    loaded = dt.datetime(2021, 3, 1)
    rows = []
    for seq, ts, typ, order, lots, price, sl, tp, profit, balance in HAND_WORKED_EVENTS:
        row = (run_id, seq, _ts(ts), typ, order, float(lots), float(price), float(sl), float(tp),
               None if profit is None else float(profit), None if balance is None else float(balance), loaded)
        rows.append(row)
        if seq in repeat_seq:
            rows.append(row)
    return spark.createDataFrame(rows, EVENT_SCHEMA)


TRACKER_SCHEMA = "path string, orderno bigint, shift int, time bigint, pl double"

# orderno, shift, epoch seconds, pl
HAND_WORKED_TRACKER = [
    (1, 1, 1609455600, 2.0),
    (1, 2, 1609459200, -4.0),
    (1, 3, 1609462800, 6.0),
    (2, 1, 1609369200, -2.0),
    (2, 3, 1609376400, 1.0),
    (3, 1, 1609750800, 1.0),
    (3, 2, 1609754400, 3.0),
    (3, 2, 1609754400, -1.0),
    (4, 2, 1609840800, 5.0),
]


def hand_worked_tracker(spark: SparkSession, path: str = "/t/VLD_X/TRACK-USDJPY-H1.csv") -> DataFrame:
    return spark.createDataFrame([(path, *r) for r in HAND_WORKED_TRACKER], TRACKER_SCHEMA)
