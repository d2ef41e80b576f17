"""Licence notices in documents.

A logistic regression over word one-, two- and three-grams, trained on licence
wording and on ordinary paragraphs, names the family of each paragraph or
``unknown``. Its weights are sparse, so a paragraph is scored by looking up the
few n-grams that matter. A prediction above the calibrated probability counts
only if the paragraph also shares enough wording with a template of the family.

Each line is taken as a paragraph. A notice may also be wrapped: runs of lines
that hold much of a template's wording between them are joined and judged the
same way, so neither other text around a notice nor its width matters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.llm.hashing import hash_words, signed, text_slices, window_hashes
from riskprep.llm.samples import sample_texts
from riskprep.sources.tables import read_table, saved

#: Wording by which each licence family is usually referred to or granted.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one.",
    ],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "You are free to share and adapt the material under the terms of the Creative Commons license.",
    ],
}
FAMILIES = [*TEMPLATES, "unknown"]
SAMPLE_DOCS = 1000
VARIANTS = 60
MAX_GRAM = 3
MIN_SHARED = 0.5
MAX_FALSE_SHARE = 0.001
CALIBRATION_LINES = 20_000
#: What starts a line of a comment in source code; it would come between the words of a wrapped notice.
_COMMENT_MARK = r"^\s*(?:[#*;%>]|//|--|/\*)+(?:\s+|$)"
_NEAR_MISSES = [
    "The driving license was issued by the public office.", "All terms and conditions of the agreement apply to this sale.",
    "She works with free software and general public data.", "The above notice shall be included in the letter.",
    "A copy of this file can be obtained from the library.", "Version 2.0 of the source code was released in May.",
    "He was granted permission to use the work free of charge.", "The foundation published a list of conditions for the license plate."]


def training_paragraphs(docs: DataFrame) -> DataFrame:
    """(text, label): template sentences with about a tenth of their words
    missing and ordinary text of ``docs`` around them, and as ``unknown``
    ordinary paragraphs and sentences that only sound like licences. Ordinary
    text comes from a bounded sample of ``SAMPLE_DOCS`` documents, chosen by hash."""
    spark = docs.sparkSession
    sample = sample_texts(docs, SAMPLE_DOCS)
    lines = saved(sample.select(F.explode(F.split("text", "\n")).alias("line")).where(
        "length(line) BETWEEN 20 AND 600 AND NOT lower(line) RLIKE 'licen[sc]e|copyright|permission'").distinct(), "licence-lines")
    around = lines.select(F.substring("line", 1, 80).alias("around"), F.pmod(F.xxhash64("line"), F.lit(VARIANTS)).alias("n")).groupBy("n").agg(F.min("around").alias("around"))
    wording = [(t, i) for i, family in enumerate(TEMPLATES.values()) for t in family] + [(t, len(TEMPLATES)) for t in _NEAR_MISSES]
    varied = spark.createDataFrame(wording, "template string, label int").crossJoin(spark.range(VARIANTS).toDF("n")).join(around, "n", "left")
    thinned = F.expr("array_join(filter(split(template, ' '), (w, i) -> n = 0 OR pmod(xxhash64(w, i, n), 10) > 0), ' ')")
    texts = varied.select(F.when(F.col("n") % 2 == 0, thinned).otherwise(F.concat_ws(" ", "around", thinned)).alias("text"), "label")
    return texts.union(lines.select("line", F.lit(len(TEMPLATES))))


def _grams(text: str) -> str:
    words = f"filter(split(lower({text}), '[ \\\\t\\\\n\\\\x0B\\\\f\\\\r]+'), w -> w <> '')"
    runs = ", ".join(f"transform(sequence(1, size(x)), i -> IF(i + {n - 1} <= size(x), array_join(slice(x, i, {n}), ' '), ''))" for n in range(1, MAX_GRAM + 1))
    return f"array_remove(flatten(flatten(transform(array({words}), x -> IF(size(x) = 0, array(), array({runs}))))), '')"


class LicenceModel:
    """Weights of the n-grams that matter, and what confirms a family."""

    def __init__(self, grams: list[str], weights: np.ndarray, bias: np.ndarray, limit: float) -> None:
        hashes = np.array([_hash(g.split(" "))[-1] for g in grams], np.int64)
        order = np.argsort(hashes)
        self.hashes, self.weights, self.bias, self.limit = hashes[order], weights[order], bias, limit
        self.lengths = sorted({len(g.split(" ")) for g in grams})
        self.templates = [[np.unique(_windows(t, 2)) for t in family] for family in TEMPLATES.values()]
        self.pairs = np.unique(np.concatenate([t for family in self.templates for t in family]))

    def scores(self, lines: pa.Array) -> np.ndarray:
        """The probability of each family for each line."""
        words = hash_words(lines, fold_case=True)
        total = np.tile(self.bias, (len(lines), 1))
        for length in self.lengths:
            runs = signed(window_hashes(words.hashes, length))
            at = np.minimum(np.searchsorted(self.hashes, runs), len(self.hashes) - 1)
            hit = np.flatnonzero((self.hashes[at] == runs) & (words.text[: len(runs)] == words.text[length - 1 :][: len(runs)]))
            seen = np.unique(np.stack([words.text[hit], at[hit]], 1), axis=0)  # a gram counts once
            np.add.at(total, seen[:, 0], self.weights[seen[:, 1]])
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)

    def confirmed(self, line: str, family: int) -> bool:
        """Whether the line holds enough of one template's word pairs."""
        own = _windows(line, 2)
        return any(np.isin(t, own).mean() >= MIN_SHARED for t in self.templates[family])

    def wrapped(self, lines: pa.Array, paragraph: np.ndarray) -> list[tuple[int, int]]:
        """The first and last line of each run of lines of one ``paragraph``
        that holds enough of a template's word pairs within its length."""
        words = hash_words(lines, fold_case=True)
        pairs = signed(window_hashes(words.hashes, 2))
        place = np.flatnonzero(np.isin(pairs, self.pairs))
        place = place[paragraph[words.text[place]] == paragraph[words.text[place + 1]]]
        runs = set()
        for template in (t for family in self.templates for t in family):
            at = place[np.isin(pairs[place], template)]
            beside = np.diff(at) == 1  # a pair alone, like "of the", is no sign of a notice
            at = at[np.append(beside, False) | np.append(False, beside)] if len(at) else at
            last = np.searchsorted(at, at + len(template)) - 1
            held = last - np.arange(len(at)) + 1
            same = paragraph[words.text[at]] == paragraph[words.text[at[last]]]
            likely = np.flatnonzero(same & (held >= MIN_SHARED * len(template)))
            k = 0
            while k < len(likely):
                rivals = likely[k : np.searchsorted(at[likely], at[likely[k]] + len(template))]
                best = rivals[held[rivals].argmax()]
                first, end = words.text[at[best]], words.text[at[last[best]] + 1]
                if first < end:
                    runs.add((int(first), int(end)))
                k = int(np.searchsorted(at[likely], at[best] + len(template)))
        return sorted(runs)


def _windows(text: str, size: int) -> np.ndarray:
    return signed(window_hashes(hash_words(pa.array([text]), fold_case=True).hashes, size))


def _hash(words: list[str]) -> np.ndarray:
    return _windows(" ".join(words), len(words))


def calibration_texts(unknown: DataFrame, most: int) -> list[str]:
    """At most ``most`` texts of ``unknown``, the same ones in any row order."""
    return [r["text"] for r in unknown.select("text").orderBy(F.xxhash64("text"), "text").limit(most).collect()]


def fit_licence_model(paragraphs: DataFrame, calibration_lines: int = CALIBRATION_LINES) -> LicenceModel:
    """Fit on three quarters of the labelled paragraphs; the rest sets the
    probability that at most ``MAX_FALSE_SHARE`` of the unknown ones exceed. The
    driver scores these, so at most ``calibration_lines`` of them are used,
    chosen by hash."""
    rows = saved(paragraphs.select("label", F.expr(f"array_distinct({_grams('text')})").alias("grams"), "text"), "licence-examples").coalesce(2)
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    train = rows.where(~held_out)
    counted = CountVectorizer(inputCol="grams", outputCol="features", vocabSize=3000, minDF=8, binary=True).fit(
        train.where(F.col("label") < len(TEMPLATES)))  # other n-grams say nothing about a licence
    fitted = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.9, maxIter=30).fit(counted.transform(train))
    weights = fitted.coefficientMatrix.toArray().T
    used = np.flatnonzero(np.abs(weights).max(1) > 1e-6)
    terms = counted.vocabulary
    model = LicenceModel([terms[i] for i in used], weights[used], fitted.interceptVector.toArray(), 0.5)
    texts = calibration_texts(rows.where(held_out & (F.col("label") == len(TEMPLATES))), calibration_lines)
    if texts:
        best = np.sort(model.scores(pa.array(texts))[:, :-1].max(1))
        model.limit = max(0.5, float(best[min(len(best) - 1, math.ceil(len(best) * (1 - MAX_FALSE_SHARE)))]))
    return model


def _judged(model: LicenceModel, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
    """(number, family, probability) of each text that is or holds a notice."""
    scores = model.scores(texts)
    family = scores[:, :-1].argmax(1)
    chance = scores[np.arange(len(texts)), family]
    for i in np.flatnonzero(chance >= model.limit).tolist():
        if model.confirmed(texts[i].as_py(), family[i]):
            yield i, int(family[i]), float(chance[i])


def find_notices(texts: pa.Array, model: LicenceModel) -> list[list[dict]]:
    """The notices of each text, by line. A wrapped notice counts once, at the
    line where it starts."""
    lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lists.flatten()
    first = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    notices = {(i, family): chance for i, family, chance in _judged(model, lines)}
    lines = pc.replace_substring_regex(lines, _COMMENT_MARK, "")
    breaks = np.asarray(pc.equal(pc.utf8_trim_whitespace(lines), "")).astype(np.int64)
    breaks[first[:-1]] += 1
    runs = model.wrapped(lines, np.cumsum(breaks))
    if runs:
        joined = pa.array([" ".join(lines[a : b + 1].to_pylist()) for a, b in runs], pa.string())
        for i, family, chance in _judged(model, joined):
            start, end = runs[i]
            inside = [n for n in range(start, end + 1) if (n, family) in notices]
            if not inside or (len(inside) == 1 and inside[0] > start):
                for n in inside:
                    del notices[n, family]
                notices[start, family] = chance
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for (i, family), chance in sorted(notices.items()):
        text = int(np.searchsorted(first, i, side="right")) - 1
        found[text].append({"line": i - int(first[text]), "family": FAMILIES[family], "probability": chance})
    return found


def licence_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, notices) for each row of ``docs``: the line number, counted
    from 0, family and probability of every line that is or holds a licence
    notice, or where one starts that is wrapped over several lines. A null or
    empty text has none. Other columns are ignored."""
    kind = "array<struct<line:int,family:string,probability:double>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64())]))
        for batch in batches:
            for part in text_slices(batch):
                found = find_notices(part.column("text"), model)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, shape)], names=["doc_id", "notices"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, notices {kind}")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families named in each document, and where."""
    docs = read_table(spark, data_dir, "documents")
    notices = licence_notices(docs, fit_licence_model(training_paragraphs(docs)))
    return notices.select("doc_id", F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"), "notices")
