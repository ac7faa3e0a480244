"""Landed tables of tester output, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` under a root folder. Reads go through the
Parquet scan, so column pruning and filter pushdown reach the files; the
columns are cast to the types the operators expect, which is free when they
already match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the landed tables, as the operators expect them.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "run_specs": [
        ("spec_name", "string"), ("kind", "string"), ("ea", "string"), ("model", "string"),
        ("symbols", "array<string>"), ("timeframes", "array<string>"),
        ("date_from", "string"), ("date_to", "string"), ("window_months", "int"),
        ("initial_deposit", "double"),
    ],
    "param_files": [("path", "string"), ("line_no", "int"), ("line", "string")],
    "report_files": [
        ("path", "string"), ("modification_time", "timestamp"), ("length", "bigint"),
        ("content", "binary"),
    ],
    "order_events": [
        ("run_id", "string"), ("seq", "bigint"), ("ts", "timestamp_ntz"), ("event_type", "string"),
        ("order_no", "bigint"), ("lots", "double"), ("price", "double"), ("sl", "double"),
        ("tp", "double"), ("profit", "double"), ("balance", "double"), ("loaded_at", "timestamp_ntz"),
    ],
    "tracker_log": [
        ("path", "string"), ("orderno", "bigint"), ("shift", "int"), ("time", "bigint"), ("pl", "double"),
    ],
    "tracked_orders": [
        ("path", "string"), ("orderno", "bigint"), ("side", "string"), ("lots", "double"),
        ("open_time", "timestamp_ntz"), ("open_price", "double"), ("close_type", "string"),
        ("close_time", "timestamp_ntz"), ("close_price", "double"), ("profit", "double"),
    ],
    "opt_passes": [
        ("report_path", "string"), ("pass_no", "string"), ("params_text", "string"),
        ("profit", "double"), ("n_trades", "bigint"), ("profit_factor", "double"),
        ("expected_payoff", "double"), ("dd_amount", "double"), ("dd_pct", "double"),
    ],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with the column types of ``TABLE_COLUMNS``."""
    df = spark.read.parquet(table_path(root, name))
    columns = TABLE_COLUMNS.get(name)
    if columns is None:
        return df
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for col, typ in columns:
        if present.get(col) == typ or (typ == "timestamp" and present.get(col) == "timestamp_ntz"):
            out.append(F.col(col))
        else:
            out.append(F.col(col).cast(typ).alias(col))
    return df.select(*out)


def order_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_events")


def tracker_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracker_log")


def tracked_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_orders")


def opt_passes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "opt_passes")


def report_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_files")


def param_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "param_files")


def run_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_specs")
