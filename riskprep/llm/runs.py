"""Periodic runs: stretches of words that repeat with a fixed period.

Periods below ``3 * FIRST_SCALE`` are found directly, by comparing each word
with the one so many words later. Longer ones come from string synchronising
sets, one for each dyadic scale t and the periods from 3 t up to 6 t: a position is
selected if the smallest hash among the t + 1 windows of t words that start
from it on is the first or the last, which only depends on the 2 t words there.
So a run selects the same places in each of its repetitions, and two selected
places with equal context propose their distance as period. Windows with a
period of at most t / 3 would select every place; they are left out, since runs
of periods that short are known by then. Each proposal is extended word by word
to a maximal run."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.llm.hashing import hash_words, mix, text_slices, window_hashes, window_minimum

MIN_WORDS = 12
FIRST_SCALE = 8
_NEVER = np.uint64(2**64 - 1)


def _short_runs(words: np.ndarray, period: int, length: int) -> np.ndarray:
    """(start, end, period) of the maximal stretches of at least ``length``
    words in which words ``period`` apart are equal."""
    same = np.flatnonzero(words[:-period] == words[period:])
    if not len(same):
        return np.empty((0, 3), np.int64)
    breaks = np.flatnonzero(np.diff(same) > 1)
    first, last = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)]
    found = np.column_stack([first, last + 1 + period, np.full(len(first), period)])
    return found[found[:, 1] - found[:, 0] >= length]


def _extend(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The maximal stretch around ``at`` in which words ``period`` apart are equal."""
    end, size = at, 64
    while end + period < len(words):
        same = words[end : min(end + size, len(words) - period)] == words[end + period : end + period + size]
        stop = len(same) if same.all() else int(same.argmin())
        end, size = end + stop, 2 * size
        if stop < len(same):
            break
    start, size = at, 64
    while start:
        low = max(0, start - size)
        same = (words[low:start] == words[low + period : start + period])[::-1]
        stop = len(same) if same.all() else int(same.argmin())
        start, size = start - stop, 2 * size
        if stop < len(same):
            break
    return start, end + period


def _proposals(words: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """(period, position) of pairs of selected places with equal context whose
    distance is at least three and less than six times ``scale``."""
    ids = window_hashes(words, scale)
    periodic = np.zeros(len(ids) + 1, np.int64)
    short = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    np.add.at(periodic, short[:, 0], 1)
    np.add.at(periodic, short[:, 1] - scale + 1, -1)
    ids[np.cumsum(periodic[:-1]) > 0] = _NEVER
    least = window_minimum(ids, scale + 1)
    places = np.flatnonzero((least != _NEVER) & ((ids[: len(least)] == least) | (ids[scale:] == least)))
    context = window_hashes(words, 2 * scale)[places]
    found, step = [np.empty((0, 2), np.int64)], 1
    while step < len(places):
        apart = places[step:] - places[:-step]
        if apart.min() >= 6 * scale:
            break
        pair = (apart >= 3 * scale) & (apart < 6 * scale) & (context[step:] == context[:-step])
        found.append(np.column_stack([apart[pair], places[:-step][pair]]))
        step += 1
    pairs = np.concatenate(found)
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def periodic_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """(start, end, period) of every maximal run of at least ``min_words``
    words and two periods in ``words``, an array of hashes, by start and then
    period; ``longest`` bounds the length of a run."""
    direct = range(1, min(3 * FIRST_SCALE, len(words)))
    runs = np.concatenate([np.empty((0, 3), np.int64), *(_short_runs(words, p, max(2 * p, min(min_words, FIRST_SCALE))) for p in direct)])
    scale = FIRST_SCALE
    while 6 * scale <= longest:
        found, last = [np.empty((0, 3), np.int64)], (0, 0)
        for period, at in _proposals(words, scale, runs).tolist():
            if period != last[0] or at >= last[1]:
                start, end = _extend(words, at, period)
                last = period, end - period
                if end - start >= 2 * period:
                    found.append(np.array([[start, end, period]]))
        runs = np.concatenate([runs, *found])
        scale *= 2
    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)  # a run also has the multiples of its period
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                words = hash_words(texts)
                counts = np.diff(words.first)
                # A value of its own between two texts keeps runs inside one text.
                gaps = mix(np.arange(1, len(texts), dtype=np.uint64))
                runs = periodic_runs(np.insert(words.hashes, words.first[1:-1], gaps), int(counts.max()), min_words)
                begins = words.first[:-1] + np.arange(len(texts))
                owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
                starts = runs[:, 0] - begins[owner]
                lengths = runs[:, 1] - runs[:, 0]
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                kept = []
                for i, text in enumerate(texts.to_pylist()):
                    left = None if text is None else text.encode().split()
                    if bounds[i] < bounds[i + 1]:
                        own = slice(bounds[i], bounds[i + 1])
                        edges = np.zeros(counts[i] + 1, np.int64)
                        np.add.at(edges, starts[own] + runs[own, 2], 1)
                        np.add.at(edges, starts[own] + lengths[own], -1)
                        left = compress(left, (np.cumsum(edges[:-1]) == 0).tolist())
                    kept.append(None if left is None else b" ".join(left).decode())
                found = pa.StructArray.from_arrays([pa.array(starts), pa.array(lengths), pa.array(runs[:, 2])], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of ``docs``.

    ``runs`` lists, by start and then period, each run of its text: a stretch of
    at least ``min_words`` consecutive words and two periods, in which words one
    period apart are equal and which no neighbouring word extends; the period is
    the smallest one. ``start`` counts words from 0. ``collapsed`` is the text
    without the words that any run holds after its first period, the others
    joined by one space.

    Words are separated by ASCII white space. A null text has no words and stays
    null. Each row is judged alone, so repeated rows and rows without an id are
    no special case. Other columns are ignored."""
    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(
        _find(min_words),
        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: how many runs its text has, its longest run
    (the first one of equal length; null without runs), and digests of all runs,
    one line each, and of the collapsed text."""
    longest = "array_max(transform(runs, r -> struct(r.length, -r.start AS back, -r.period AS short)))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return collapse_runs(docs).withColumn("longest", F.expr(longest)).selectExpr(
        "doc_id", "CAST(size(runs) AS LONG) AS n_runs", "-longest.back AS start", "longest.length AS length", "-longest.short AS period",
        "1000 * longest.length div -longest.short AS exponent_milli", f"sha2({lines}, 256) AS runs_sha256",
        "sha2(coalesce(collapsed, ''), 256) AS collapsed_sha256")
