"""Removal of lines that an earlier document already holds.

Lines are compared by key: the line without ASCII white space at its ends,
with A-Z in lower case. Key hashes are range-partitioned with document and
position as secondary sort, so one very common line spreads over as many
partitions as its rows need. A single pass over the sorted rows keeps the
first document of each key; only the key that a partition starts with may have
begun earlier, and one row per partition settles that. The result is a
compressed bitmap per document, which is applied to the text where needed."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskprep.sources.tables import read_table, saved

MIN_CHARS = 10
_SPACE = " \t\n\u000b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SORTED = ["key", "check", "doc_id", "text_key", "position"]


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def _line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: two hashes of
    its key, the document, the text (ids may repeat) and the position."""
    lines = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
             .select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
             .withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars))
    return lines.select(F.xxhash64("line").alias("key"), F.hash("line").alias("check"), "doc_id", "text_key", "position")


def _later_lines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From one sorted partition: the lines of documents after the first one
    of their key, all lines of the partition's first key (``open``), and for
    the first and the last key the first document seen here (``position`` -1)."""
    first = last = owner = None
    for frame in frames:
        if frame.empty:
            continue
        key = frame["key"].to_numpy()
        check = frame["check"].to_numpy()
        docs = frame["doc_id"].to_numpy()
        new = np.ones(len(frame), bool)
        new[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
        new[0] = last != (key[0], check[0])
        starts = np.flatnonzero(new)
        owners = np.concatenate([[docs[0] if new[0] else owner], docs[starts]])[np.cumsum(new)]
        if first is None:
            first, begun = (key[0], check[0]), docs[0]
        opened = (key == first[0]) & (check == first[1])
        last, owner = (key[-1], check[-1]), owners[-1]
        yield frame.assign(open=opened)[opened | (docs > owners)]
    if first is not None:
        ends = {first: begun, last: owner}
        yield pd.DataFrame([(*k, d, 0, -1, True) for k, d in ends.items()], columns=[*_SORTED, "open"])


def _bitmaps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        maps, counts = [], []
        for positions in frame["dropped"]:
            dropped = np.unique(positions)  # a repeated row lists its lines twice
            keep = np.ones(8 * (int(dropped[-1]) // 8 + 1), bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
            counts.append(len(dropped))
        yield frame[["doc_id", "text_key"]].assign(keep=maps, n_dropped=counts)


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text_key, keep, n_dropped): for each text that loses lines, a compressed
    bitmap with a 0 for each line to drop; lines beyond its end stay.
    ``text_key`` is ``xxhash64(text)``, which tells rows of one id apart."""
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "key long, check int, doc_id long, text_key long, position int, open boolean"
    later = saved(_line_rows(docs, min_chars).repartitionByRange(count, *_SORTED)
                  .sortWithinPartitions(*_SORTED).mapInPandas(_later_lines, schema), "line-copies")
    owners = (later.where("position < 0").groupBy("key", "check").agg(F.min("doc_id").alias("owner")))
    opened = later.where("open AND position >= 0").join(F.broadcast(owners), ["key", "check"]).where("doc_id > owner")
    columns = ["doc_id", "text_key", "position"]
    dropped = later.where("NOT open").select(columns).union(opened.select(columns))
    return (dropped.groupBy("doc_id", "text_key").agg(F.collect_list("position").alias("dropped"))
            .mapInPandas(_bitmaps, "doc_id long, text_key long, keep binary, n_dropped long"))


@F.arrow_udf(StringType())
def _kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, bitmap in zip(texts, bitmaps, strict=True):
        value = text.as_py()
        if bitmap.is_valid:
            lines = value.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8)).tolist()
            value = "\n".join([x for x, k in zip(lines, keep, strict=False) if k] + lines[len(keep):])
        out.append(value)
    return pa.array(out, pa.string())


def _with_bitmaps(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each row of ``docs`` as one column ``row``, with the bitmap of its text."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"))
    found = line_bitmaps(docs, min_chars)
    return rows.join(found, (F.col("own_id") == F.col("doc_id")) & (F.col("own_key") == F.col("text_key")), "left")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with its texts stripped of every line whose key has at least
    ``min_chars`` characters and occurs in a document with a smaller id.

    Rows that share an id count as one document and keep each other's lines.
    A row without an id or text stays as it is. All columns are kept."""
    kept = _with_bitmaps(docs, min_chars).select(
        F.col("row").withField("text", _kept_lines("row.text", "keep")).alias("row"))
    return kept.select("row.*")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document, and a digest of those left."""
    rows = _with_bitmaps(read_table(spark, data_dir, "documents").select("doc_id", "text"), MIN_CHARS)
    return rows.select(
        F.col("own_id").alias("doc_id"),
        F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(_kept_lines("row.text", "keep"), F.lit("")), 256).alias("kept_sha256"))
