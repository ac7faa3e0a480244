"""Readers for tester output files on disk, producing the same shapes as the landed tables.

* Tracker logs: header-less CSV ``orderno,shift,time,pl`` per run; the run is
  the file path, taken from the file metadata.
* Parameter files ``<ea>.set``: one row per line, with its 1-based line number.

Both read every matching file below a folder in parallel; a parameter file is small and is
read whole as one row, then split into lines inside the JVM.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRACKER_CSV_SCHEMA = "orderno bigint, shift int, time bigint, pl double"


SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def path_below(path: F.Column, folder: str) -> F.Column:
    """What follows ``folder`` in a file's path, from the slash on; scheme and host don't matter.

    Paths that begin as the folder is written are only cut, since a log repeats its path in every row.
    """
    written = re.sub("^file:(//)?", "", folder).rstrip("/")
    top = re.sub(SCHEME, "", folder).rstrip("/")
    below = F.substring(F.regexp_replace(path, SCHEME, ""), len(top) + 1, 1 << 30)
    return F.when(path.startswith(f"{written}/"), F.substring(path, len(written) + 1, 1 << 30)).otherwise(below)


def list_files(spark: SparkSession, folder: str, name: str = "*") -> DataFrame:
    """The ``path`` of every file below a folder, empty ones included, which Spark's readers leave out."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name).load(folder).inputFiles()
    return spark.createDataFrame([(unquote(path),) for path in found], "path string").select(_local_path("path").alias("path"))


def _local_path(col: str) -> F.Column:
    path = F.col(col)
    return F.when(path.startswith("file:///"), F.substring(path, len("file:///"), 1 << 30)).otherwise(
        F.regexp_replace(path, r"^file:(//)?", ""))


def read_tracker_csv(spark: SparkSession, path_glob: str) -> DataFrame:
    """Tracker logs as ``tracker_log`` rows (path, orderno, shift, time, pl); unparsable pl becomes NULL."""
    raw = (
        spark.read.schema(TRACKER_CSV_SCHEMA).option("header", "false").option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
        .csv(path_glob)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )
    return raw.select(_local_path("_file").alias("path"), "orderno", "shift", "time", "pl")


def read_param_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """``.set`` files as ``param_files`` rows (path, line_no, line), carriage returns kept as written."""
    whole = spark.read.text(path_glob, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.set").select(
        _local_path("_metadata.file_path").alias("path"), F.col("value")
    )
    lines = whole.select("path", "value", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    # A final newline leaves an empty last segment, which is not a line.
    last = F.col("pos") == F.size(F.split(F.col("value"), "\n")) - 1
    return lines.where(~(last & (F.col("line") == ""))).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
