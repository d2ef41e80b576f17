"""Phrases whose words stand together more often than chance would have it.

Texts are gathered into shards of one language. Each shard becomes an FM-index:
its distinct words and the Burrows-Wheeler transform of its word ids. Extending
intervals of the transform, a word at a time and for all phrases at once, gives
each phrase of up to ``MAX_WORDS`` words with its count in the shard; the counts
are added up over all shards. A phrase can only be frequent if the two phrases
are that it has without its last and without its first word, so longer phrases
are counted after the short ones are known. What is known travels as a bitmap of
fixed size over phrase hashes, which lets all frequent phrases pass and few
others. In the end one shard gives the words of each frequent phrase."""

from __future__ import annotations

import secrets
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskprep.llm.hashing import hash_words, mix, signed, text_slices
from riskprep.sources.tables import read_table, saved

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
SHARD_WORDS = 500_000
FILTER_BITS = 2**26
_BREAK = b"\xff"  # never part of a UTF-8 text
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * _BREAK)
_BASE = np.uint64(0xD1342543DE82EF95)
_SHARDS = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("words", pa.binary()), ("transform", pa.binary())])


def _transform(ids: np.ndarray) -> np.ndarray:
    """The word before each suffix of ``ids``, in the order of the suffixes'
    first ``MAX_WORDS`` words."""
    padded = np.concatenate([ids, np.zeros(MAX_WORDS, np.int32)])
    order = np.lexsort([padded[k : k + len(ids)] for k in reversed(range(MAX_WORDS))])
    return ids[order - 1]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard. Id 0 is the break between pieces of text, which no
    phrase crosses."""
    parts, size, numbers = defaultdict(list), 0, {}

    def shards() -> Iterator[pa.RecordBatch]:
        for lang, ids in parts.items():
            array = np.concatenate(ids)
            row = {"shard": secrets.randbits(63), "lang": lang, "n_words": int(np.count_nonzero(array)),
                   "words": zlib.compress(b" ".join(w for w in numbers[lang] if w != _BREAK), 1), "transform": zlib.compress(_transform(array), 1)}
            yield pa.RecordBatch.from_pylist([row], schema=_SHARDS)

    for batch in batches:
        for part in text_slices(batch):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                if not text:
                    continue
                if lang not in parts:
                    numbers[lang] = known = defaultdict()
                    known.default_factory = known.__len__  # the next word gets the next number
                    known[_BREAK]
                words = (text.encode().translate(_BYTES).replace(_BREAK, b" \xff ") + b" \xff").split()
                parts[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)))
                size += len(words)
            if size >= SHARD_WORDS:
                yield from shards()
                parts.clear()
                size = 0
    yield from shards()


def _lets_pass(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values have their bit set."""
    slot = values % np.uint64(FILTER_BITS)
    return (bits[slot // np.uint64(64)] >> (slot % np.uint64(64)) & np.uint64(1)).astype(bool)


class Phrases(NamedTuple):
    """All phrases of one length in a shard: where each one's interval begins,
    its size, and a hash of language and words."""

    begin: np.ndarray
    count: np.ndarray
    key: np.ndarray


class Shard:
    """Queries on one row of the index."""

    def __init__(self, lang: str, words: bytes, transform: bytes) -> None:
        before = np.frombuffer(zlib.decompress(transform), np.int32)
        self.words = zlib.decompress(words).decode().split(" ")
        self.next = np.argsort(before, kind="stable")  # from a suffix to the one that starts a word later
        self.first = before[self.next]
        salt, *hashes = hash_words(pa.array([f"{lang.encode().hex()}.", *self.words])).hashes
        self.hashes = np.array([0, *hashes], np.uint64)
        self.salt = salt

    def phrases(self, longest: int, passes: np.ndarray | None, known: int) -> Iterator[Phrases]:
        """Phrases of 1, 2, ... ``longest`` words. An interval of k words splits
        into the intervals of its right extensions, and holds the left
        extensions of the intervals it leads to. Of the phrases of up to ``known``
        words, only those that the bitmap ``passes`` lets pass are given, and
        extended on either side."""
        fits = self.first > 0
        group = np.zeros(len(self.first), np.int32)
        total = np.zeros(len(self.first), np.uint64)
        own = self.hashes[self.first]
        for size in range(1, longest + 1):
            group, total = group[self.next], own + _BASE * total[self.next]
            if size > 1:
                fits = fits & fits[self.next]
            new = np.ones(len(group), bool)
            new[1:] = (self.first[1:] != self.first[:-1]) | (group[1:] != group[:-1])
            begin = np.flatnonzero(new)
            group = np.cumsum(new, dtype=np.int32)
            count = np.diff(np.append(begin, len(group)))
            key = mix(total[begin] ^ self.salt)
            given = fits[begin]
            if size <= known:
                given = given & _lets_pass(passes, key)
                fits = given[group - 1]
            yield Phrases(begin[given], count[given], key[given])

    def text(self, begin: np.ndarray, size: int) -> list[str]:
        """The phrases of ``size`` words that start the given suffixes."""
        columns = []
        for _ in range(size):
            columns.append([self.words[i - 1] for i in self.first[begin].tolist()])
            begin = self.next[begin]
        return [" ".join(words) for words in zip(*columns, strict=True)]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Shard]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, Shard(row["lang"], row.pop("words"), row.pop("transform"))


def _count_hashes(sizes: range, passes: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard in _shards(batches):
            for size, found in enumerate(shard.phrases(sizes[-1], passes, sizes[0] - 1), 1):
                if size in sizes:
                    yield pa.RecordBatch.from_arrays([pa.array(signed(found.key)), pa.array(found.count), pa.array(np.full(len(found.key), row["shard"]))],
                                                     names=["key", "count", "shard"])

    return run


def _texts(passes: np.ndarray, owned: np.ndarray):
    """The words of each phrase from the shard that owns it, and from few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard in _shards(batches):
            for size, found in enumerate(shard.phrases(MAX_WORDS, passes, MAX_WORDS), 1):
                own = _lets_pass(owned, found.key ^ np.uint64(row["shard"]))
                text = shard.text(found.begin[own], size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(found.key[own])), pa.array([row["lang"]] * len(text), pa.string()), pa.array(np.full(len(text), size, np.int32)), pa.array(text, pa.string())],
                    names=["key", "lang", "size", "phrase"])

    return run


def _frequent(index: DataFrame, sizes: range, passes: np.ndarray | None, least: int) -> DataFrame:
    """(key, count, shard) of all phrases of the given sizes that occur ``least``
    times or more; the shard is one of those that hold the phrase."""
    counts = index.mapInArrow(_count_hashes(sizes, passes), "key long, count long, shard long")
    counts = counts.groupBy("key").agg(F.sum("count").alias("count"), F.min("shard").alias("shard"))
    return saved(counts.where(F.col("count") >= least), "phrase-counts")


def _bitmap(values: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits with that of each number in the column ``v`` set."""
    slot = F.shiftright(F.col("v").bitwiseAND(F.lit(FILTER_BITS - 1)), 6)
    bits = values.groupBy(slot.alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(v & 63 AS INT)))").alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS // 64, np.uint64)
    found[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return found


def frequent_phrases(docs: DataFrame, least: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, size, phrase, count) of the phrases of 1 to ``MAX_WORDS`` words
    that occur ``least`` times or more, and (lang, n) with all words of each
    language. Phrases are counted by 64-bit hash."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    index = saved(texts.mapInArrow(_index, "shard long, lang string, n_words long, words binary, transform binary"), "phrase-index")
    short = _frequent(index, range(1, 3), None, least)
    counts = short.union(_frequent(index, range(3, MAX_WORDS + 1), _bitmap(short.selectExpr("key AS v")), least))
    named = index.mapInArrow(_texts(_bitmap(counts.selectExpr("key AS v")), _bitmap(counts.selectExpr("key ^ shard AS v"))),
                             "key long, lang string, size int, phrase string")
    phrases = counts.join(named.dropDuplicates(["key"]), "key").select("lang", "size", "phrase", "count")
    return saved(phrases, "phrases"), index.groupBy("lang").agg(F.sum("n_words").alias("n"))


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): for each language of ``docs``
    the ``top`` phrases of 2 to ``MAX_WORDS`` words by score.

    ``a`` is how often the phrase occurs, overlaps included, ``least`` times or
    more; ``l`` and ``r`` how often its two parts do when it is cut where that
    gives the lowest score; ``n`` how many words the language has; the score is
    1000 a n / (l r), rounded down: a thousand times what chance would give. A
    phrase that never occurs outside a longer one is left out.

    Words are separated by spaces and tabs, with A-Z in lower case; phrases do
    not cross punctuation or line ends. A null language counts as ``und``, null
    and empty texts have no words. Repeated rows count each time, and the id and
    other columns are ignored. Equal scores rank by ``a``, then by phrase."""
    phrases, totals = frequent_phrases(docs, least)
    long = phrases.where("size > 1").withColumnRenamed("count", "a")
    cuts = long.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).selectExpr(
        "*", "substring_index(phrase, ' ', cut) AS left", "substring_index(phrase, ' ', cut - size) AS right")
    part = lambda side, name: phrases.selectExpr("lang", f"phrase AS {side}", f"count AS {name}")
    score = "CAST(1000 AS DECIMAL(4)) * a * n div (CAST(l AS DECIMAL(19)) * r)"
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
              .withColumn("score", F.expr(score)).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")))
    inside = long.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = (scored.join(inside, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "n", "lowest.*")
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
