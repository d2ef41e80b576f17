"""Removal of long passages that an earlier document already holds.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. A window
can only repeat elsewhere if its anchor, the short word run of smallest hash
inside it, does too; anchors are about one for twenty words, so counting them
first settles most windows before anything is shuffled. The windows that are
left are counted in Spark, and each document gets the hashes of those that an
earlier document holds. Overlapping repeated windows merge into maximal
intervals, which are cut from the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.llm.hashing import hash_words, signed, text_slices, window_hashes, window_minimum
from riskprep.sources.tables import read_table, saved

WINDOW_WORDS = 50
ANCHOR_WORDS = 8


def _windows(texts: pa.Array, size: int):
    """Hash, anchor and text number of every window that lies in one text."""
    words = hash_words(texts)
    if len(words.hashes) < size:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),)
    short = min(ANCHOR_WORDS, size)
    anchors = window_minimum(window_hashes(words.hashes, short), size - short + 1)
    whole = words.text[: len(anchors)] == words.text[size - 1 :]
    return window_hashes(words.hashes, size)[whole], anchors[whole], words.text[: len(anchors)][whole]


def _rows(ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(signed(hashes))], names=["doc_id", "hash"])


def _distinct_runs(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it in its text."""
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    return new


def _anchor_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                _, anchors, texts = _windows(part.column("text"), size)
                new = _distinct_runs(anchors, texts)
                yield _rows(part.column("doc_id").to_numpy()[texts[new]], anchors[new])

    return run


def _window_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                hashes, anchors, texts = _windows(part.column("text"), size)
                shared = np.isin(signed(anchors), part.column("hashes").flatten().to_numpy())
                hashes, texts = hashes[shared], texts[shared]
                order = np.lexsort((hashes, texts))
                order = order[_distinct_runs(hashes[order], texts[order])]
                yield _rows(part.column("doc_id").to_numpy()[texts[order]], hashes[order])

    return run


def _held_by_several(rows: DataFrame) -> DataFrame:
    """Rows of (doc_id, hash) whose hash several documents hold, with the
    smallest of their ids as ``owner``."""
    owners = (rows.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
              .where("owner < last").drop("last"))
    return rows.join(owners, "hash")


def _hashes_by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, hashes): for each document, the hashes of its windows of
    ``size`` words that also start in a document with a smaller id. Documents
    without such windows, without text or without an id have no row."""
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    schema = "doc_id long, hash long"
    anchors = saved(texts.mapInArrow(_anchor_rows(size), schema), "passage-anchors")
    shared = _hashes_by_document(_held_by_several(anchors))
    windows = saved(texts.join(shared, "doc_id").mapInArrow(_window_rows(size), schema), "passage-windows")
    return _hashes_by_document(_held_by_several(windows).where("doc_id > owner"))


def covered_words(text: bytes, hashes: np.ndarray, size: int) -> np.ndarray:
    """Marks the words of ``text`` inside any window whose hash is listed."""
    windows = window_hashes(hash_words(pa.array([text], pa.binary())).hashes, size)
    hit = np.isin(signed(windows), hashes).astype(np.int64)
    edges = np.zeros(len(windows) + size, np.int64)
    edges[: len(windows)] += hit
    edges[size:] -= hit
    return np.cumsum(edges)[:-1] > 0


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                out = []
                for text, hashes in zip(part.column("text").cast(pa.large_binary()), part.column("hashes"), strict=True):
                    words = (text.as_py() or b"").split()
                    total = len(words)
                    if hashes.is_valid:
                        gone = covered_words(text.as_py(), hashes.values.to_numpy(), size)
                        words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                    out.append((b" ".join(words).decode(), total, total - len(words)))
                texts, totals, removed = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                    names=["doc_id", "text", "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for each row of ``docs``: its text
    without the words of passages of ``size`` or more words that a document
    with a smaller id holds. The words left are joined by one space.

    Rows that share an id count as one document, so they never remove each
    other's passages. A null text has no words; a row without an id keeps its
    text and removes nothing elsewhere. Other columns are ignored."""
    found = repeated_windows(docs, size)
    return (docs.select("doc_id", "text").join(found, "doc_id", "left")
            .mapInArrow(_cut(size), "doc_id long, text string, n_words long, n_removed long"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document, and a digest of what is left."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
