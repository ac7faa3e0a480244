"""Tester report files: decoding, run keys from paths, and positioned cell text.

A report file is one row (path, modification_time, length, content), as a
binary-file listing gives it. Parsing is a narrow, per-file transformation:
the HTML is cut into tables, rows and cells with regular expressions inside
the JVM, producing a nested ``grid`` column, so no shuffle is involved and a
file is never split. UTF-8 is decoded natively; only files that are not valid
UTF-8 go through the cp932 decoder, a vectorised pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradelens.functions.html import cell_text, first_cell_title
from tradelens.functions.paths import report_keys, report_kind
from tradelens.sources.files import list_files

TABLE_PATTERN = r"(?is)<table\b[^>]*>(.*?)</table\s*>"
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|\z)"
CELL_PATTERN = r"""(?is)<td\b(?:[^>"']|"[^"]*"|'[^']*')*>(.*?)(?=<td\b|</tr\s*>|\z)"""
COMPLETE_PATTERN = r"(?i)</html>\s*\z"


@F.pandas_udf(StringType())
def decode_cp932(content: pd.Series) -> pd.Series:
    """Decode Shift-JIS (Windows code page 932) bytes; NULL stays NULL."""
    return content.map(lambda b: None if b is None else bytes(b).decode("cp932", errors="replace"))


def is_valid_utf8(content: Column) -> Column:
    return F.try_validate_utf8(content.cast("string")).isNotNull()


def encoding(length: Column, content: Column) -> Column:
    return (
        F.when(length == 0, F.lit("empty"))
        .when(is_valid_utf8(content), F.lit("utf-8"))
        .otherwise(F.lit("cp932"))
    )


def report_text(content: Column) -> Column:
    """The content as text: UTF-8 when valid, else cp932."""
    valid = is_valid_utf8(content)
    return F.when(valid, F.decode(content, "UTF-8")).otherwise(decode_cp932(F.when(~valid, content)))


def scan_reports(files: DataFrame) -> DataFrame:
    """One row per file with the run keys of its path, its length and its text encoding."""
    keys = report_keys(F.col("path"))
    return files.select(
        "path",
        keys["kind"].alias("kind"),
        keys["ea"].alias("ea"),
        keys["symbol"].alias("symbol"),
        keys["date_to"].alias("date_to"),
        keys["timeframe"].alias("timeframe"),
        F.col("length").cast("bigint").alias("length"),
        encoding(F.col("length"), F.col("content")).alias("encoding"),
    )


def read_report_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Report files straight from a folder tree, in the shape of the landed ``report_files`` table.

    Empty files have no modification time.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.html")
        .load(path_glob)
        .select(
            F.regexp_replace("path", "^file:(//)?", "").alias("path"),
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        )
    )
    empty = list_files(spark, path_glob, "*.html").join(files.select("path"), "path", "left_anti")
    return files.unionByName(empty.select("path", F.lit(0).cast("bigint").alias("length"), F.lit(b"").alias("content")), allowMissingColumns=True)


def _row_struct(row_html: Column) -> Column:
    cells = F.transform(F.regexp_extract_all(row_html, F.lit(CELL_PATTERN), 1), cell_text)
    return F.struct(cells.alias("cells"), first_cell_title(row_html).alias("title"))


def _parsed(text: Column) -> Column:
    """Tables of rows of (cells, title), in document order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(TABLE_PATTERN), 1),
        lambda table: F.transform(F.regexp_extract_all(table, F.lit(ROW_PATTERN), 1), _row_struct),
    )


def report_grid(files: DataFrame) -> DataFrame:
    """Complete reports with a ``grid``: tables of rows of (cells, title), in document order.

    Empty files and files cut short (text not ending in ``</html>``) are left
    out. Adds ``kind`` from the path.
    """
    return parsed_reports(files.where(F.col("length") > 0)).where(F.col("complete")).select("path", "kind", "grid")


def parsed_reports(files: DataFrame) -> DataFrame:
    """Every report file with its ``length``, ``kind``, whether it is ``complete``, and its ``grid`` if so."""
    text = files.select("path", "length", report_kind(F.col("path")).alias("kind"), report_text(F.col("content")).alias("text"))
    checked = text.withColumn("complete", F.coalesce(F.col("text").rlike(COMPLETE_PATTERN), F.lit(False)))
    return checked.select("path", "length", "kind", "complete", F.when(F.col("complete"), _parsed(F.col("text"))).alias("grid"))


def report_rows(grid: DataFrame) -> DataFrame:
    """One row per (path, table_no, row_no) with the row's cell texts and first-cell title."""
    tables = grid.select("path", F.posexplode("grid").alias("table_no", "rows"))
    rows = tables.select("path", "table_no", F.posexplode("rows").alias("row_no", "row"))
    return rows.select(
        "path",
        F.col("table_no").cast("int").alias("table_no"),
        F.col("row_no").cast("int").alias("row_no"),
        F.col("row.cells").alias("cells"),
        F.col("row.title").alias("title"),
    )
