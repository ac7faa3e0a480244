"""Ingest tester reports as they land in a folder, each file exactly once.

The stream source is the folder itself (binary files, oldest modification time
first). The source's own log in the checkpoint records which files each batch
read, so a restart neither re-reads committed files nor skips new ones. Each
batch writes its outputs into a partition named by the batch id, replacing
that partition: a batch replayed after a failure rewrites the same rows
instead of adding copies.

Outputs per batch: passes of usable optimization reports, rejected files with
their reason, and the header (as metric/value rows) and order events of
usable backtest reports.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.operators import reports as ops
from tradelens.sources import reports as src
from tradelens.sources.sinks import checkpointed, write_table
from tradelens.sources.tables import TABLE_COLUMNS

OUTPUTS = ("passes", "rejected", "headers", "events")


#: Reports read in one batch. Each batch has a fixed cost, so it is bounded by what tasks have to hold and not by a number of files.
BATCH_BYTES = 256 << 20


def landed_files(spark: SparkSession, landing: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Report files landing under ``landing`` as a stream, with their paths relative to it."""
    prefix = landing.rstrip("/")
    scheme = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
    folder = re.sub(scheme, "", prefix)
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.html")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(prefix)
    )
    local = F.regexp_replace(F.col("path"), scheme, "")
    return stream.select(
        F.substring(local, F.lit(len(folder) + 1), F.lit(1 << 30)).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def ingest_batch(files: DataFrame, batch_id: int, out: str) -> None:
    """Parse one batch of report files and write its outputs under ``out``, partitioned by batch."""
    spark = files.sparkSession
    files = checkpointed(files)
    grid = checkpointed(src.report_grid(files))
    empty_passes = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in TABLE_COLUMNS["opt_passes"]))
    verdicts = ops.usable_reports(files, grid, empty_passes)
    kept = verdicts.where(F.col("status") == "kept").select("path")
    usable = grid.join(kept, "path", "left_semi")
    tag = F.lit(batch_id).cast("bigint").alias("batch_id")
    write_table(ops.optimization_passes(usable).select("*", tag), f"{out}/passes", partition_by=["batch_id"])
    write_table(verdicts.where(F.col("status") == "rejected").select("*", tag), f"{out}/rejected",
                partition_by=["batch_id"])
    write_table(ops.summary_long(ops.backtest_summary(usable)).select("*", tag), f"{out}/headers",
                partition_by=["batch_id"])
    write_table(ops.report_order_events(usable).select("*", tag), f"{out}/events", partition_by=["batch_id"])


def start_report_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        bytes_per_batch: int = BATCH_BYTES) -> StreamingQuery:
    """Stream report files from ``landing`` into the tables under ``out``; progress kept in ``checkpoint``."""
    return (
        landed_files(spark, landing, bytes_per_batch).writeStream
        .foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


PASS_DDL = ", ".join(f"{n} {t}" for n, t in TABLE_COLUMNS["opt_passes"]) + ", batch_id bigint"


def ingested_passes(spark: SparkSession, out: str) -> DataFrame:
    """Passes ingested so far, one row per (report_path, pass_no)."""
    cols = [n for n, _ in TABLE_COLUMNS["opt_passes"]]
    return spark.read.schema(PASS_DDL).parquet(f"{out}/passes").select(*cols).dropDuplicates(["report_path", "pass_no"])
