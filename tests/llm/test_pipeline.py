"""Stages of the corpus preparation over odd rows: repeated ones, some without identifier or text, and a column named score."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double"


def test_stages_keep_odd_rows_apart(spark):
    rows = [(1, "a b c d e f g", None, "s", 1, 0.5), (1, "a b c d e f g", None, "s", 1, 0.5), (2, "a b c d e f g", None, "s", 1, 0.5),
            (None, "x y z w v u t", None, "s", 1, 0.5), (None, "k l m n o p q", None, "t", 1, 0.5), (3, None, None, None, 0, 0.5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[0], *rows[3:]]))
    mixed = corpus_pipeline.mix_to_weights(spark, kept, "")
    assert mixed.columns == docs.columns
    assert {row["text"] for row in mixed.collect()} <= {row[1] for row in rows if row[1]}
    assert mixed.where("doc_id is null").count() > 0


def test_quality_stage_allows_a_column_named_score(spark, scratch):
    docs = spark.createDataFrame([(1, "plain words", None, "s", 1, 0.5), (2, None, None, None, 0, None)], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert sorted(map(repr, corpus_pipeline.keep_good_quality(spark, docs, scratch).collect())) == sorted(map(repr, docs.collect()))
