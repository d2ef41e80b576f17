"""Groups of documents whose word shingles overlap by a given Jaccard share.

Each global order ranks all shingles by a scrambled hash of their own. Similar
sets tend to begin with the same shingle under any order, so two documents are
candidates when they share that prefix under four orders at once; this is
repeated with fresh orders. With 32 repeats, two sets of Jaccard similarity
0.85 fail to become candidates with a chance below 1e-10, while sets of
similarity 0.3 become one in a quarter of the cases and those of 0.1 in 0.3%.

Documents with equal sets are joined before any comparison. Candidates are
gathered into clusters and compared exactly, in blocks of bounded size; a block
reports one link per document, not all its pairs.

A cluster larger than a block is not compared block by block. About ``ANCHORS``
of its documents go into each of its blocks, and a document similar to an
anchor is at home there. Jaccard distance obeys the triangle inequality, so only
documents within twice the allowed distance of an anchor can be linked with
those at home there. Such documents are compared with them. Documents without a
home are compared with each other where they share a prefix, so the work for
one of them does not grow with its cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.llm.hashing import hash_words, mix, signed, text_slices, window_hashes
from riskprep.sources.tables import read_table, saved

SHINGLE_WORDS = 4
MIN_PERCENT = 85
FILTERS = 32
ORDERS = 4
BLOCK_DOCS = 1000
ANCHORS = 64
ID_BUCKETS = 2**20
_ORDERS = np.random.default_rng(7).integers(1, 2**63, (FILTERS, ORDERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z folded."""
    words = hash_words(texts, fold_case=True)
    shingles = window_hashes(words.hashes, size)
    for at, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - at >= size:
            yield np.unique(shingles[at : end - size + 1])
        else:
            yield window_hashes(words.hashes[at:end], end - at) if end > at else shingles[:0]


def _set_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = list(_shingle_sets(part.column("text"), size))
                counts = np.array([len(s) for s in sets])
                full = counts > 0
                values = np.concatenate(sets)
                starts = (np.cumsum(counts) - counts)[full]
                sums = np.zeros((2, len(sets)), np.uint64)
                prefix = np.zeros((FILTERS, len(sets)), np.uint64)
                if len(starts):
                    sums[0, full] = np.add.reduceat(mix(values), starts)
                    sums[1, full] = np.add.reduceat(mix(values ^ _ORDERS[0, 0]), starts)
                    for k, orders in enumerate(_ORDERS):
                        key = np.full(len(starts), k, np.uint64)
                        for order in orders:
                            key = mix(key + np.minimum.reduceat(mix_order(values, order), starts))
                        prefix[k, full] = key
                keys = pa.ListArray.from_arrays(
                    np.arange(0, FILTERS * len(sets) + 1, FILTERS, dtype=np.int32), pa.array(signed(prefix.T).reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(signed(sums[0])), pa.array(signed(sums[1])), keys],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "prefixes"])

    return run


def mix_order(values: np.ndarray, order: np.uint64) -> np.ndarray:
    """Each shingle's rank under one global order."""
    ranks = values * order
    return (ranks ^ (ranks >> np.uint64(32))) * order


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the undirected ``edges`` (a, b),
    where component is the smallest node reachable. Each round hangs larger
    neighbours, then smaller ones, under the smallest neighbour, so the rounds
    grow with the logarithm of the longest path."""
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = saved(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.union(lowest).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node")).distinct()
            return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
        before = now


def overlap_counter(sets: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """A function from the number of a set to the sizes of its intersections
    with all ``sets``. They are counted through a list of the holders of each
    value, so unrelated sets cost nothing."""
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    begin = np.searchsorted(token[order], np.arange(token.max() + 2))
    first = np.cumsum(sizes) - sizes

    def shared(i: int) -> np.ndarray:
        mine = token[first[i] : first[i] + sizes[i]]
        spans = begin[mine + 1] - begin[mine]
        at = np.repeat(begin[mine] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
        return np.bincount(holders[at], minlength=len(sets))

    return shared


def linked_groups(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set the number of the first set that it is linked with,
    directly or through others."""
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    overlaps = overlap_counter(sets)
    for i in range(len(sets)):
        shared = overlaps(i)
        linked = (shared > 0) & (100 * shared >= percent * (sizes[i] + sizes - shared))
        groups = np.unique(np.append(label[linked], label[i]))
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    return label


def _cluster_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = [signed(s).tobytes() for s in _shingle_sets(part.column("text"), size)]
                yield part.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))

    return run


def _links(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        ids = frame["doc_id"].to_numpy()
        label = linked_groups([np.frombuffer(s, np.int64) for s in frame["shingles"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[label], "kind": "link"})[ids != ids[label]]

    return run


def _anchored_links(percent: int):
    """The links within a block. For a block of a split cluster also, for each
    of its own documents, the first anchor similar to it (``home``), or the
    cluster if there is none (``left``), and the anchors whose documents it may
    still be linked with (``close``)."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id", ignore_index=True)
        ids = frame["doc_id"].to_numpy()
        sets = [np.frombuffer(s, np.int64) for s in frame["shingles"]]
        label = linked_groups(sets, percent)
        found = [pd.DataFrame({"a": ids, "b": ids[label], "kind": "link"})[ids != ids[label]]]
        if frame["split"].iloc[0]:
            sizes = np.array([len(s) for s in sets])
            overlaps = overlap_counter(sets)
            homeless = ~frame["copy"].to_numpy()
            own = homeless.copy()
            for i in np.flatnonzero(frame["anchor"]):
                shared = overlaps(i)
                union = sizes[i] + sizes - shared
                linked = 100 * shared >= percent * union
                close = own & (label != label[i]) & (100 * shared >= (2 * percent - 100) * union)
                found.append(pd.DataFrame({"a": ids[homeless & linked], "b": ids[i], "kind": "home"}))
                found.append(pd.DataFrame({"a": ids[close], "b": ids[i], "kind": "close"}))
                homeless &= ~linked
            found.append(pd.DataFrame({"a": ids[homeless], "b": frame["bin"].iloc[0], "kind": "left"}))
        return pd.concat(found)

    return run


def _slot(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks))


def _slots(blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)


def _remaining_pairs(found: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(doc_id, kind, bin, low, high): groups of at most two blocks, in which
    all documents meet that may be linked but were not compared yet.
    ``prefixes`` (doc_id, key) tells which documents share a prefix."""
    rows = found.where("kind <> 'link'").select(F.col("a").alias("doc_id"), F.col("b").alias("bin"), "kind").distinct()
    blocks = lambda kind: F.ceil(F.count_if(F.col("kind") == kind) / BLOCK_DOCS).alias(kind)
    around = rows.where("kind <> 'left'")
    sizes = around.groupBy("bin").agg(blocks("home"), blocks("close")).where("home > 0 AND close > 0")
    home = F.col("kind") == "home"
    around = (around.join(sizes, "bin")
              .withColumn("low", F.explode(F.when(home, F.array(_slot("home"))).otherwise(_slots("home"))))
              .withColumn("high", F.explode(F.when(home, _slots("close")).otherwise(F.array(_slot("close")))))
              .select("doc_id", F.lit("close").alias("kind"), "bin", "low", "high"))
    left = rows.where("kind = 'left'").select("doc_id", "kind").join(prefixes, "doc_id").withColumnRenamed("key", "bin")
    left = (left.join(left.groupBy("bin").agg(F.count("*").alias("docs"), blocks("left")).where("docs > 1"), "bin")
            .withColumn("own", _slot("left")).withColumn("other", F.explode(_slots("left"))).where("left = 1 OR own <> other")
            .select("doc_id", "kind", "bin", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return around.union(left)


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``. Two
    documents are linked when their sets of ``size``-word shingles have
    ``100 * intersection >= percent * union``; ``component_id`` is the smallest
    id reachable by links, the document itself included.

    A text of fewer words is one shingle; a text without words, or null, has
    none and is linked with nothing. Rows that share an id are one document. A
    row without an id takes part in no link and has no component."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    sets = saved(texts.mapInArrow(
        _set_rows(size), "doc_id long, n_shingles long, set_a long, set_b long, prefixes array<long>"), "shingle-sets")
    same = ["set_a", "set_b", "n_shingles"]
    known = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = saved(known.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.first("prefixes").alias("prefixes")), "shingle-classes")

    keys = classes.select("first_id", F.explode("prefixes").alias("key"))
    shared = keys.groupBy("key").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low < high")
    prefixes = saved(keys.join(shared, "key").select(F.col("first_id").alias("doc_id"), "key", "low"), "shared-prefixes")
    clusters = connected_components(prefixes.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    clusters = saved(clusters, "clusters")

    sizes = clusters.groupBy("component").agg(F.count("*").alias("docs"))
    bins = F.lit(max(1, clusters.count() // BLOCK_DOCS))
    split = F.col("docs") > BLOCK_DOCS
    anchor = split & (F.pmod(F.xxhash64("doc_id", F.lit("anchor")), F.col("docs")) < ANCHORS)
    placed = (clusters.withColumnRenamed("node", "doc_id").join(sizes, "component")
              .withColumn("blocks", F.ceil(F.col("docs") / BLOCK_DOCS)).withColumn("own", _slot("blocks"))
              .withColumn("split", split).withColumn("anchor", anchor)
              .withColumn("bin", F.when(split, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), bins)))
              .withColumn("block", F.explode(F.when(F.col("anchor"), _slots("blocks")).otherwise(F.array("own"))))
              .select("doc_id", "split", "bin", "block", "anchor", (F.col("block") != F.col("own")).alias("copy")))
    # Texts of other documents stay where they are: candidates mark at most
    # ID_BUCKETS buckets of ids, and a text in an unmarked bucket is no candidate.
    bucket = lambda name: F.pmod(F.xxhash64(name), F.lit(ID_BUCKETS)).alias("bucket")
    marked = clusters.select(bucket("node")).distinct()
    near = texts.select("*", bucket("doc_id")).join(F.broadcast(marked), "bucket", "left_semi")
    sets_schema = "doc_id long, split boolean, bin long, block long, anchor boolean, copy boolean, shingles binary"
    compared = near.drop("bucket").join(placed, "doc_id").select("doc_id", "text", *placed.columns[1:])
    compared = saved(compared.mapInArrow(_cluster_sets(size), sets_schema).where("length(shingles) > 0"), "candidate-sets")
    links_schema = "a long, b long, kind string"
    found = saved(compared.groupBy("split", "bin", "block").applyInPandas(_anchored_links(percent), links_schema), "block-links")
    rest = compared.where("split AND NOT copy").select("doc_id", "shingles").join(_remaining_pairs(found, prefixes.select("doc_id", "key")), "doc_id")
    rest = rest.groupBy("kind", "bin", "low", "high").applyInPandas(_links(percent), links_schema)
    links = found.where("kind IN ('link', 'home')").union(rest).select("a", "b")
    components = connected_components(links).select(F.col("node").alias("first_id"), F.col("component"))

    first = classes.select(*same, "first_id").join(components, "first_id", "left")
    found = sets.join(first, same, "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
