"""Tests of the stages that clean a document table."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _kept(spark, rows):
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA).repartition(3)
    return sorted(((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=repr)


def test_copies_with_a_tenth_replaced_are_dropped(spark):
    words = [f"w{i}" for i in range(1000)]
    text = " ".join(words)
    close = " ".join([*words[:400], *(f"x{i}" for i in range(100)), *words[500:]])
    far = " ".join([*words[:400], *(f"y{i}" for i in range(200)), *words[600:]])
    assert _kept(spark, [(1, text), (2, close), (3, far)]) == [(1, text), (3, far)]


def test_only_repeated_rows_and_copies_are_dropped(spark):
    text, other, third = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(5, text), (5, text), (5, other), (7, other), (3, text + " end"), (5, third), (None, third), (None, third)]
    assert _kept(spark, rows) == sorted([(3, text + " end"), (5, other), (5, third), (None, third), (None, third)], key=repr)
