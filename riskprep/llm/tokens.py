"""SentencePiece encoding and decoding with a published BPE vocabulary.

A text becomes marked words: spaces turn into the mark U+2581, and one more
mark stands at the start. No piece crosses from a letter to a mark, so words
are encoded one by one. The best segmentation of a prefix ends in one certain
piece whatever follows it. Each task therefore sorts its distinct words, which
walks their trie depth-first, and computes that last piece only for the
characters that a word does not share with the word before it."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from riskprep.llm.hashing import text_slices
from riskprep.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
#: Encoded words are kept up to this many characters per task; a "word" of a text without spaces may be a whole line.
_KNOWN_CHARACTERS = 4_000_000


class Vocabulary:
    """Pieces with their scores, and encoding of words by shared prefixes."""

    def __init__(self, model: bytes) -> None:
        pieces = SentencePieceProcessor(model_proto=model)
        count = pieces.get_piece_size()
        names = [pieces.id_to_piece(i) for i in range(count)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(count) if pieces.is_byte(i)}
        special = {i for i in range(count) if pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i)}
        self.ids = {name: i for i, name in enumerate(names) if i not in special}
        self.scores = {name: pieces.get_score(i) for name, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        if not all(score.is_integer() for score in self.scores.values()):  # ranks of merges, not log-likelihoods
            raise ValueError("the model does not merge pairs by rank")
        probe = " \ufb01  \uff21 "
        if pieces.decode(pieces.encode(probe)) != probe:
            raise ValueError("the model rewrites texts before it encodes them")
        if any(re.search(f"[^{MARK}]{MARK}|.\n|\n.", name, re.DOTALL) for name in self.ids):
            raise ValueError("the vocabulary has pieces that span several words")
        self.written = [b"" if i in special else name.replace(MARK, " ").encode() for i, name in enumerate(names)]
        for byte, i in self.byte_ids.items():
            self.written[i] = bytes([byte])
        self.merge_alone = lru_cache(200_000)(self._merge_alone)
        self.stays_apart = lru_cache(1_000_000)(self._stays_apart)
        self.known: dict[str, tuple[int, ...]] = {}
        self.characters = 0

    def _merge_alone(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How the characters of a piece merge, best score first: the scores,
        and the first and last part before each merge and at the end. None if
        they never become the piece."""
        parts, scores, first, last = list(piece), [], [piece[0]], [piece[-1]]
        while len(parts) > 1:
            best, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best == -np.inf:
                return None
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            scores.append(best)
            first.append(parts[0])
            last.append(parts[-1])
        return [*scores, -np.inf], first, last

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces together gives back
        the two pieces: no merge across their border ever comes first."""
        a, b = self.merge_alone(left), self.merge_alone(right)
        if a is None or b is None:
            return False
        i = j = 0
        while True:
            across = self.scores.get(a[2][i] + b[1][j])
            if across is not None and across > a[0][i] and across >= b[0][j]:
                return False
            if a[0][i] == b[0][j] == -np.inf:
                return True
            if a[0][i] >= b[0][j]:
                i += 1
            else:
                j += 1

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet, in trie order."""
        last, before = [0], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in range(1, min(self.longest, end) + 1):
                    start = end - size
                    piece = word[start:end]
                    if (size == 1 or piece in self.ids) and (
                            not start or last[start] and self.stays_apart(word[start - last[start] : start], piece)):
                        last.append(size)
                        break
                else:
                    last.append(0)  # nothing but a longer prefix ends here
            before, found, end = word, [], len(word)
            while end:
                piece = word[end - last[end] : end]
                known = self.ids.get(piece)
                found += [known] if known is not None else [self.byte_ids[b] for b in reversed(piece.encode())]
                end -= last[end]
            self.known[word] = tuple(reversed(found))
            self.characters += len(word)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if self.characters > _KNOWN_CHARACTERS:
            self.known.clear()
            self.characters = 0
        self.learn(set(chain.from_iterable(split)).difference(self.known))
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of piece ids."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def read_model(path: str | None = None) -> bytes:
    """A model file; by default ``MODEL_FILE`` in the folder that the
    environment variable TOKENIZER_DIR names. It is read by the driver and
    travels to the executors with the job."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, tokens, n_tokens, round_trip) for each row of ``docs``;
    ``round_trip`` tells whether decoding the tokens gives the text back, which
    only fails for texts that hold the mark itself. An empty text has no
    tokens, a null text null tokens. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").to_pylist()
                tokens = vocabulary.encode([t or "" for t in texts])
                exact = [None if t is None else vocabulary.decode(ids) == t for t, ids in zip(texts, tokens, strict=True)]
                counts = np.array([len(t) for t in tokens])
                offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                missing = part.column("text").is_null()
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(tokens)), mask=missing)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(counts, pa.int64()), pa.array(exact, pa.bool_())],
                                                 names=["doc_id", "tokens", "n_tokens", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>, n_tokens long, round_trip boolean")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from (doc_id, tokens)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            texts = [vocabulary.decode(np.asarray(t)) if t is not None else None for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, text string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode(read_table(spark, data_dir, "documents"), read_model())
