"""Removal of benchmark text from a training corpus.

Benchmark items are cut into windows of ``size`` words. Each document's words
are hashed once; every window start looks its hashes up in the broadcast bitmap
of benchmark windows, and a hit is confirmed word by word. Only the hashes of
likely hits are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.sources.tables import read_table, saved

WINDOW_WORDS = 10
FILTER_BITS = 2**26
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_OTHER = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized_words(text: Column) -> Column:
    """Runs of a-z, 0-9 and non-ASCII characters, with A-Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(folded, F.lit("")), _NOT_WORD), "")


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(hash, window, items): each distinct run of ``size`` words of the
    benchmark with the ids of the items that hold it. An item of fewer words
    is one window; an item without words has none."""
    words = items.where("item_id IS NOT NULL").select("item_id", normalized_words(F.col("text")).alias("w")).where("size(w) > 0")
    windows = words.select("item_id", F.explode(F.expr(
        f"transform(sequence(1, greatest(size(w) - {size} + 1, 1)), i -> slice(w, i, {size}))")).alias("window"))
    hashes = F.expr("xxhash64(transform(window, x -> xxhash64(x)))")
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items")).select(hashes.alias("hash"), "window", "items")


def _window_hash(length: int) -> str:
    return "xxhash64(array(" + ", ".join(f"get(h, i + {k})" for k in range(length)) + "))"


def _bitmap(windows: DataFrame) -> Column:
    """``FILTER_BITS`` bits, 64 to a number, with those of all window hashes."""
    bits = windows.groupBy(F.shiftright(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)), 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(hash & 63 AS INT)))").alias("bits"))
    slots = windows.sparkSession.range(FILTER_BITS // 64).join(bits, F.col("id") == F.col("at"), "left")
    return slots.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))["bits"]).scalar()


def contaminated_spans(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_key, found) for each text with word runs that have the hash
    of a benchmark window: where each starts, counted from 0, the window and its
    items. ``text_key`` is ``xxhash64(text)``, which tells rows of one id apart.

    A bitmap of fixed size drops nearly all other runs before the join, however
    many windows there are."""
    windows = saved(benchmark_windows(items, size), "benchmark-windows")
    lengths = windows.agg(F.collect_set(F.size("window")).alias("lengths")).first()["lengths"] or [size]
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.transform(normalized_words(F.col("text")), lambda x: F.xxhash64(x)).alias("h"))
    starts = words.select("*", F.explode(F.sequence(F.lit(0), F.size("h"))).alias("i")).select(
        "*", F.explode(F.array(*map(F.lit, lengths))).alias("length")).where("i + length <= size(h)")
    hashes = "CASE length " + " ".join(f"WHEN {n} THEN {_window_hash(n)}" for n in lengths) + " END"
    runs = starts.select("doc_id", "text_key", "i", F.expr(hashes).alias("hash"))
    bits = F.get(_bitmap(windows), F.expr(f"CAST((hash & {FILTER_BITS - 1}) >> 6 AS INT)"))
    likely = runs.where(F.call_function("shiftrightunsigned", bits, F.expr("CAST(hash & 63 AS INT)")).bitwiseAND(F.lit(1)) == 1)
    return likely.join(windows, "hash").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("i", "window", "items")).alias("found"))


def with_hits(docs: DataFrame, items: DataFrame, size: int, **own: Column) -> DataFrame:
    """Each row of ``docs`` as column ``row`` with the numbers of its hit words
    and the items they come from, null if it has none. Runs are confirmed word
    by word here."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_key"),
                       *(c.alias(name) for name, c in own.items()))
    found = contaminated_spans(docs, items, size)
    rows = rows.join(found, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("text_key")), "left")
    rows = rows.withColumn("words", F.when(F.col("found").isNotNull(), normalized_words(F.col("row.text"))))
    equal = "element_at(transform(array(words), w -> filter(found, x -> slice(w, x.i + 1, size(x.window)) = x.window)), 1)"
    rows = rows.withColumn("found", F.expr(equal)).withColumn("found", F.expr("IF(size(found) > 0, found, NULL)"))
    return rows.withColumns({
        "hit": F.expr("array_distinct(flatten(transform(found, x -> sequence(x.i, x.i + size(x.window) - 1))))"),
        "items": F.array_distinct(F.flatten("found.items"))})


def remove_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark text: hit words are cut, and a document of
    which more than ``max_share`` of the words are hit goes as a whole. The
    words left in a cut document keep the characters that follow them.

    Rows without text, and all rows if the benchmark is empty, stay as they
    are. All columns are kept."""
    rows = with_hits(docs, items, size)
    text = F.col("row.text")
    total = F.size(normalized_words(text))
    # A piece is a word with the characters up to the next word.
    pieces = F.regexp_extract_all(text, F.lit(rf"[^{_OTHER}]+[{_OTHER}]*"), F.lit(0))
    head = F.regexp_extract(text, rf"\A[{_OTHER}]*", 0)
    numbered = lambda i, piece: F.struct(i.cast("int").alias("i"), piece.alias("piece"))
    gone = F.transform("hit", lambda i: numbered(i, F.get(pieces, i)))
    kept = F.array_join(F.array_except(F.transform(pieces, lambda piece, i: numbered(i, piece)), gone)["piece"], "")
    cut = F.when(F.col("hit").isNull(), text).otherwise(F.concat(head, kept))
    return (rows.where(F.col("hit").isNull() | (F.size("hit") <= max_share * total))
            .select(F.col("row").withField("text", cut).alias("row")).select("row.*"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document occur inside benchmark windows, and
    which benchmark items they come from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rows = with_hits(docs, read_table(spark, data_dir, "benchmark"), WINDOW_WORDS, n_words=F.size(normalized_words(F.col("text"))))
    names = F.array_join(F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<bigint>")), lambda x: x.cast("string"))), ",")
    count = lambda name: F.coalesce(F.size(name), F.lit(0)).cast("long")
    return rows.select(
        F.col("own_id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), count("hit").alias("n_hit"),
        count("items").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), F.col("hit").isNotNull().alias("contaminated"))
