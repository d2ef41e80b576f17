"""Collocations, periodic runs and token counts against plain Python versions,
on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from riskprep.llm import collocations, runs, token_counts


def _plain_collocations(rows, least, top):
    phrases, words = {}, Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                phrases.setdefault(lang, Counter()).update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, counts in phrases.items():
        ranked = []
        for phrase, a in counts.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = (p for p, c in counts.items() if len(p) > len(phrase) and c >= a)
            if any(p[i : i + len(phrase)] == phrase for p in longer for i in range(len(p))):
                continue
            cuts = [(1000 * a * words[lang] // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return out


def test_collocations_match_counting_all_phrases(spark, monkeypatch):
    draw = random.Random(8)
    words = ["Ab", "aB", "c", "dé", "e\x00", "f", "g", "日本"] + [f"w{i}" for i in range(30)]
    rows = [(i, draw.choice(["en", "de", "", None, "und"]),
             "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(draw.randint(1, 120))))
            for i in range(250)]
    rows += [(i, "en", "one fixed phrase of many words " + draw.choice(words)) for i in range(40)]
    rows += [(1, "en", "x " * 300), (2, "en", ""), (3, "en", None), (None, "de", "c f g"), (None, None, None), rows[0], rows[0], (4, "fr", "one, two")]
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, lang string, text string, phrase string, count int").repartition(6)
    monkeypatch.setattr(collocations, "SHARD_WORDS", 900)
    for least, top in ((4, 60), (25, 2000)):
        got = sorted(map(tuple, collocations.collocations(docs, least, top).collect()))
        want = sorted(_plain_collocations(rows, least, top))
        assert got == want and len(want) > 5


def test_collocation_scores_beyond_64_bits(spark, monkeypatch):
    many = 3_000_000_000_000
    phrases = spark.createDataFrame([("en", 1, "a", many + 1), ("en", 1, "b", many + 7), ("en", 2, "a b", many)], "lang string, size int, phrase string, count long")
    totals = spark.createDataFrame([("en", 900 * many)], "lang string, n long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda docs, least: (phrases, totals))
    row = collocations.collocations(phrases).collect()[0]
    assert row["score"] == 1000 * many * 900 * many // ((many + 1) * (many + 7))


def test_collocations_of_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, lang string, text string")).collect() == []


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            end = i
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(12, 2 * period):
                found.setdefault((i, end + period), period)
            i = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def test_runs_match_a_search_over_all_periods(spark):
    draw = random.Random(2)
    texts = []
    for _ in range(400):
        words = [draw.choice(["a", "b", "É", "c1"][: draw.randint(1, 4)] if draw.random() < 0.5 else [f"w{i}" for i in range(40)])
                 for _ in range(draw.choice([11, 12, 60, 400]))]
        for _ in range(draw.randint(0, 3)):
            start = draw.randrange(len(words))
            period = draw.randint(1, max(1, (len(words) - start) // 2))
            for i in range(start + period, min(len(words), start + int(period * draw.uniform(1.5, 9)))):
                words[i] = words[i - period]
        texts.append("".join(w + draw.choice([" ", " \n", "\t"]) for w in words))
    texts += ["", None, " \n ", "w " * 5000, "one"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (3, texts[3]), (3, texts[3]), (3, "again " * 12)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, runs string, n_words int").repartition(3)
    want = []
    for doc_id, text in rows:
        words = (text or "").split()
        found = _plain_runs(words)
        repeats = {i for start, period, length in found for i in range(start + period, start + length)}
        best = min(((-length, start, period) for start, period, length in found), default=None)
        longest = (None,) * 4 if best is None else (best[1], -best[0], best[2], -1000 * best[0] // best[2])
        lines = "".join(f"{start},{length},{period}\n" for start, period, length in found)
        kept = " ".join(w for i, w in enumerate(words) if i not in repeats)
        want.append((doc_id, len(found), *longest, *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept))))
    got = [tuple(r) for r in runs.run_report(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(r[1] > 0 for r in want) > 100


def test_runs_of_no_documents(spark):
    assert runs.run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.fixture(scope="module", params=[token_counts.TOKENIZER_FILE, "byte_bpe_50k.json"])
def tokenizer(request):
    """One vocabulary that drops white space and one that keeps it."""
    return token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_token_counts_match_the_tokenizer_on_whole_texts(spark, tokenizer):
    draw = random.Random(3)
    parts = ["the ", "don't ", "'s", "'re", " ", "\n", "日本語の文字", "。", "é", "é", "́", "<|endoftext|>", "<|startoftext|>", "<|end", "text|>",
             "123", "!!!", "''", "👩‍👩‍👧", "İ", "ABC", "aaaa", "ไทยภาษา", "가각", "가", "word", "ing", "　"]
    texts = ["".join(draw.choices(draw.sample(parts, draw.choice([1, 2, 4, 20])), k=draw.choice([3, 50, 300]))) for _ in range(300)]
    texts += ["a" * 3000, "ab" * 1500, " " * 2000 + "a", "ก" * 1500, "word " * 500, None, ""]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "hello " * 300), (None, None), (7, texts[7]), (7, texts[7]), (7, "other " * 400), (7, "other " * 400)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, n_tokens string, start string").repartition(4)
    whole = Tokenizer.from_str(tokenizer)
    want = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t in rows]
    for chunk, overlap in ((60, 20), (500, 40), (token_counts.CHUNK_CHARS, token_counts.OVERLAP_CHARS)):
        got = [tuple(r) for r in token_counts.token_counts(docs, tokenizer, chunk, overlap).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_token_counts_of_no_documents(spark, tokenizer):
    assert token_counts.token_counts(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


def test_other_kinds_of_tokenizers_are_refused(tmp_path):
    file = tmp_path / "unigram.json"
    file.write_text('{"model": {"type": "Unigram"}}')
    with pytest.raises(ValueError, match="byte-pair"):
        token_counts.read_tokenizer(str(file))
