"""Token counts of whole documents for a byte-pair tokenizer.

A document of more than ``CHUNK_CHARS`` characters is cut into overlapping
chunks, which spread over the cluster and are encoded with offsets. Two
neighbouring chunks are spliced after a stretch of whole characters that both
encode with the same tokens. Such a stretch proves the splice: a token sequence
is what byte-pair merging gives if each pair of neighbours in it is, and every
pair left of the splice comes from one chunk, every pair right of it from the
other. Documents with an overlap that holds no such stretch (a very long run of
one letter, say) are done again with wider chunks and overlaps."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from riskprep.llm.hashing import text_slices
from riskprep.sources.tables import read_table, saved

TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 250
KNOWN_BYTES = 4_000_000
MAX_TOKENS = 2048
_KEY = ["doc_id", "text_key"]
_CHUNK = [(name, pa.int64()) for name in ("doc_id", "text_key", "n_bytes", "start")]
_TOKENS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("id", pa.int64())]))
_PIECES = pa.schema([*_CHUNK, ("text", pa.string())])
_ENCODED = pa.schema([*_CHUNK, ("n_tokens", pa.int64()), ("head", _TOKENS), ("tail", _TOKENS)])


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer; by default ``TOKENIZER_FILE`` in the folder
    that the environment variable TOKENIZER_DIR names. It is read by the driver
    and travels to the executors with the job."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        text = file.read()
    model = json.loads(text)["model"]
    if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        raise ValueError("chunks can only be spliced for plain byte-pair merging")
    return text


def _load(tokenizer: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Tokenizer.from_str(tokenizer)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for part in text_slices(batch) for row in part.to_pylist())


def _count_whole(tokenizer: str):
    """Counts of texts encoded as a whole. Where white space gives no tokens it
    only separates words, so each distinct word is encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load(tokenizer)
        by_word = not len(encoder.encode(" \t\n\v\f\r", add_special_tokens=False))
        known: dict[bytes, int] = {}
        for batch in batches:
            for part in text_slices(batch):
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                texts = [t.split() if by_word else [t] for t in texts]
                if sum(map(len, known)) > KNOWN_BYTES:
                    known.clear()
                new = list(set(chain.from_iterable(texts)).difference(known))
                encoded = encoder.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
                known.update(zip(new, map(len, encoded), strict=True))
                counts = [sum(map(known.__getitem__, words)) for words in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                                                 names=["doc_id", "n_bytes", "n_tokens"])

    return run


def _cut(chunk: int, overlap: int):
    """Chunk number i holds the characters from i * chunk on, and as many more
    as the overlap has; the last one is never contained in the one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            text = row.pop("text")
            for start in range(0, max(1, len(text) - overlap), chunk):
                piece = {"start": start, "text": text[start : start + chunk + overlap]}
                yield pa.RecordBatch.from_pylist([row | piece], schema=_PIECES)

    return run


def _encode_chunks(tokenizer: str, chunk: int, overlap: int):
    """Tokens of each chunk: how many, and those inside its two overlaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load(tokenizer)
        for row in _rows(batches):
            start, encoded = row["start"], encoder.encode(row.pop("text"), add_special_tokens=False)
            spans = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            tokens = np.column_stack([spans + start, np.array(encoded.ids, np.int64)])
            head, tail = tokens[spans[:, 1] <= overlap], tokens[spans[:, 0] >= chunk]
            named = [[dict(zip(("start", "end", "id"), t, strict=True)) for t in side.tolist()] for side in (head, tail)]
            yield pa.RecordBatch.from_pylist([row | {"n_tokens": len(tokens), "head": named[0], "tail": named[1]}], schema=_ENCODED)

    return run


def _stretches(tokens: list[dict]) -> dict[tuple, int]:
    """Smallest stretches of whole characters with their tokens, and how many
    of ``tokens`` end with each; a character can take several tokens."""
    found, ids = {}, []
    for count, token in enumerate(tokens, 1):
        ids.append(token["id"])
        if count == len(tokens) or tokens[count]["start"] >= token["end"]:
            found[tokens[count - len(ids)]["start"], token["end"], *ids] = count
            ids = []
    return found


def splice(left: list[dict], right: list[dict]) -> tuple[int, int] | None:
    """How many tokens of ``left`` and of ``right``, two encodings of one
    overlap, end with the first stretch that they share; None without one."""
    known = _stretches(left)
    return next(((known[s], count) for s, count in _stretches(right).items() if s in known), None)


def _splice_chunks(key: tuple, table: pa.Table) -> pa.Table:
    """Token count of one document from its chunks, null where two of them do
    not align. Repeated rows of a document bring each chunk several times."""
    rows = sorted(table.to_pylist(), key=lambda r: r["start"])
    chunks = list({r["start"]: r for r in rows}.values())
    total = chunks[-1]["n_tokens"]
    for left, right in zip(chunks, chunks[1:], strict=False):
        shared = splice(left["tail"], right["head"])
        if shared is None:
            total = None
            break
        total += left["n_tokens"] - len(left["tail"]) + shared[0] - shared[1]
    return pa.table({"doc_id": pa.array([rows[0]["doc_id"]], pa.int64()), "text_key": pa.array([rows[0]["text_key"]], pa.int64()),
                     "n_bytes": pa.array([rows[0]["n_bytes"]], pa.int64()), "n_tokens": pa.array([total], pa.int64()),
                     "copies": pa.array([len(rows) // len(chunks)], pa.int64())})


def token_counts(docs: DataFrame, tokenizer: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs``: the UTF-8 length
    of its text and the number of tokens that ``tokenizer``, the JSON of a
    byte-pair tokenizer, gives for the whole of it. No tokens are added, and
    the strings of special tokens inside a text count as one token each.

    A null text counts as an empty one: no bytes and no tokens. Repeated rows
    and rows without an id are counted like all others. Other columns are
    ignored. ``overlap`` must be longer than the string of any special token."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk + overlap
    counts = texts.where(~long).mapInArrow(_count_whole(tokenizer), "doc_id long, n_bytes long, n_tokens long")
    left = texts.where(long).withColumn("text_key", F.xxhash64("text"))
    while True:
        pieces = left.mapInArrow(_cut(chunk, overlap), from_arrow_schema(_PIECES)).repartition(*_KEY, "start")
        encoded = pieces.mapInArrow(_encode_chunks(tokenizer, chunk, overlap), from_arrow_schema(_ENCODED))
        spliced = saved(encoded.groupBy(*_KEY).applyInArrow(
            _splice_chunks, "doc_id long, text_key long, n_bytes long, n_tokens long, copies long"), "token-counts")
        done = spliced.where("n_tokens IS NOT NULL")
        counts = counts.union(done.select(F.explode(F.sequence(F.lit(1), "copies")), "doc_id", "n_bytes", "n_tokens").drop("col"))
        failed = spliced.where("n_tokens IS NULL").select(*_KEY)
        if failed.isEmpty():
            return counts
        same = F.col("own.doc_id").eqNullSafe(F.col("failed.doc_id")) & (F.col("own.text_key") == F.col("failed.text_key"))
        left = left.alias("own").join(failed.alias("failed"), same, "left_semi")
        chunk, overlap = 4 * chunk, min(8 * overlap, 4 * chunk)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``MAX_TOKENS``."""
    counts = token_counts(read_table(spark, data_dir, "documents"), read_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
