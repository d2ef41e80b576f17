"""Repeated passages, repeated lines and near-duplicate groups against plain
Python versions, on small made-up documents with odd rows among them."""

from __future__ import annotations

import collections
import random

import pytest

from riskprep.llm import lines, near_duplicates, passages

SCHEMA = "doc_id long, text string, n_words string, keep string, hit string"


def _documents() -> list[tuple]:
    """Texts that share passages, lines and most of their words; the extra
    columns have names that the operators use themselves."""
    draw = random.Random(5)
    words = [f"w{i}é" if i % 9 == 0 else f"W{i}" for i in range(400)]
    base = draw.choices(words, k=130)
    shared = draw.choices(words, k=55)
    texts = []
    for i in range(60):
        own = draw.choices(words, k=draw.randint(1, 160))
        if i % 5 == 0:
            own = own[:40] + shared[draw.randint(0, 6):] + own[40:]
        if i % 4 == 0:
            own = [w if draw.random() > 0.01 * (i % 3) else draw.choice(words) for w in base]
        text = "".join(w + ("\n" if draw.random() < 0.1 else draw.choice([" ", "  ", "\t"])) for w in own)
        texts.append(text + "\nA common line of text \n" * (i % 3 == 0))
    texts += ["", None, " \n\t ", "one", "one", "w " * 300, "w " * 300, texts[0], texts[0].upper(), "\n".join(["short"] * 4)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (3, "another text of the same id\nA common line of text"), (None, texts[0]), (None, None)]
    return [(i, t, "x", "y", "z") for i, t in rows]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _sorted(items):
    return sorted(map(tuple, items), key=repr)


def _words(text):
    return (text or "").encode().split()


def test_passages_match_a_search_over_all_windows(docs, rows):
    size, first = 50, {}
    for i, text, *_ in rows:
        words = _words(text)
        for k in range(len(words) - size + 1) if i is not None else ():
            window = tuple(words[k:k + size])
            first[window] = min(first.get(window, i), i)
    expected = []
    for i, text, *_ in rows:
        words, gone = _words(text), set()
        for k in range(len(words) - size + 1) if i is not None else ():
            if first[tuple(words[k:k + size])] < i:
                gone.update(range(k, k + size))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected.append((i, kept, len(words), len(gone)))
    assert sum(e[3] for e in expected) > 500
    assert _sorted(passages.remove_repeated_passages(docs).collect()) == _sorted(expected)


def _key(line):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in line)
    return folded.strip(" \t\n\v\f\r")


def test_lines_stay_only_in_their_first_document(docs, rows):
    first = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n") if i is not None else ():
            first[_key(line)] = min(first.get(_key(line), i), i)
    expected = []
    for i, text, *other in rows:
        if text is not None and i is not None:
            text = "\n".join(x for x in text.split("\n") if len(_key(x)) < 10 or first[_key(x)] >= i)
        expected.append((i, text, *other))
    found = lines.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert _sorted(found.collect()) == _sorted(expected)
    assert sum(len(e[1] or "") for e in expected) < sum(len(r[1] or "") for r in rows)


def test_one_line_in_every_document_spans_partitions(spark):
    docs = spark.range(500).selectExpr("499 - id AS doc_id", "concat('The same line everywhere\nown line number ', id) AS text").repartition(7)
    left = {r.doc_id: r.text.split("\n") for r in lines.drop_repeated_lines(docs).collect()}
    assert [i for i, x in left.items() if len(x) == 2] == [0]


def test_near_duplicates_match_all_pairs(docs, rows):
    shingles = []
    for _, text, *_ in rows:
        words = [_key(w.decode()) for w in _words(text)]
        shingles.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    root = {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, x in enumerate(shingles):
        for b in range(a):
            y = shingles[b]
            if x and y and None not in (rows[a][0], rows[b][0]) and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((find(rows[a][0]), find(rows[b][0])))
                root[high] = low
    expected = [(r[0], len(s), None if r[0] is None else find(r[0])) for r, s in zip(rows, shingles, strict=True)]
    assert max(collections.Counter(e[2] for e in expected).values()) > 8
    assert _sorted(near_duplicates.near_duplicates(docs).collect()) == _sorted(expected)


@pytest.mark.parametrize("anchors", [0, 3, 64])
def test_large_clusters_are_split_without_losing_links(spark, monkeypatch, anchors):
    """Two chains in which each text differs a little from the one before; the
    step between the chains is just too large for a link."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 10)
    monkeypatch.setattr(near_duplicates, "ANCHORS", anchors)
    words = [f"v{i}" for i in range(400)]
    starts = [2 * i + 8 * (i >= 40) for i in range(70)]
    texts = [(i, " ".join(words[at:at + 120])) for i, at in enumerate(starts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 40 * (i >= 40) for i in range(70)}


def test_components_of_a_long_path(spark):
    edges = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.range(300, 310).selectExpr("id AS a", "300L AS b"))
    found = {r.node: r.component for r in near_duplicates.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 300 for i in range(300, 310)}


@pytest.mark.parametrize("operator", [passages.remove_repeated_passages, lines.drop_repeated_lines, near_duplicates.near_duplicates])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
