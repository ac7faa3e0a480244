"""Character references in report cells."""

from pyspark.sql import functions as F

from tradelens.functions.html import cell_text


def test_references_are_unescaped_once(spark):
    cases = {"a &amp; b": "a & b", "&amp;lt;": "&lt;", "x&#160;y": "x y", "x&nbsp;y": "x\u00a0y", "&nbsp;z&nbsp;": "z", "&#x41;&#66;": "AB", "&copy; &yen;5": "© ¥5",
             "&unknown; &": "&unknown; &", "&#128512;": "\U0001f600", "<b>1</b>&lt;2": "1<2", "plain": "plain"}
    rows = spark.createDataFrame([(k,) for k in cases], "raw string").select("raw", cell_text(F.col("raw")).alias("text")).collect()
    assert {r["raw"]: r["text"] for r in rows} == cases
