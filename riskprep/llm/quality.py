"""Quality rules whose limits follow the corpus.

Each document is measured once: words, symbols, repeated lines and repeated
word windows. Mergeable quantile sketches per language and source give the
usual range of each rate there, and a document far outside that range fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.sources.tables import read_table, saved

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SPREADS = 6.0
MIN_GROUP = 100
#: The least excess over the group's upper quartile that can fail a document, for each rate.
SLACK = {"symbol_rate": 0.05, "dup_line_rate": 0.5, "repeat_rate": 0.4, "word_length": 3.0}
_SPACE = " \t\n\u000b\f\r"


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _covered(starts: str) -> str:
    """Words inside the 3-word windows at the given ascending starts."""
    return (f"aggregate({starts}, named_struct('n', 0, 'last', -3), "
            "(a, p) -> named_struct('n', a.n + least(3, p - a.last), 'last', p), a -> a.n)")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` as column ``row`` with n_words, word_chars (characters in
    words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines with a word that
    equal an earlier line) and n_repeat_words (words in 3-word windows that
    the text holds twice or more). A null text has none of them."""
    text = F.col("row.text")
    rows = docs.select(F.struct("*").alias("row")).select("row", _words(text).alias("w"))
    # A window's hash gives way in its low bits to its position, so sorting plain
    # numbers brings equal windows together; neighbours are confirmed by full hash.
    hashed = rows.withColumn("h", F.expr("transform(w, x -> xxhash64(x))"))
    windows = hashed.withColumn("g", F.expr(
        "CASE WHEN size(h) < 3 THEN array() ELSE transform(sequence(0, size(h) - 3), "
        "i -> xxhash64(get(h, i), get(h, i + 1), get(h, i + 2))) END"))
    windows = windows.withColumn("m", F.expr("shiftleft(1L, length(bin(size(g))))"))
    ordered = windows.withColumn("s", F.expr("sort_array(transform(g, (x, i) -> (x & -m) | i))"))
    same = "((x & -m) = (get(s, {0}) & -m) AND get(g, int(x & (m - 1))) = get(g, int(get(s, {0}) & (m - 1))))"
    repeated = ordered.withColumn("p", F.expr(
        f"sort_array(transform(filter(s, (x, j) -> coalesce((j > 0 AND {same.format('greatest(j - 1, 0)')}) OR {same.format('j + 1')}, false)), "
        "x -> int(x & (m - 1))))"))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    return repeated.select(
        "row",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        F.expr(_covered("p")).cast("long").alias("n_repeat_words"))


def _rates(measured: DataFrame) -> DataFrame:
    rate = lambda top, bottom: F.col(top) / F.greatest(F.col(bottom), F.lit(1))
    return measured.select(
        "*", rate("n_symbols", "word_chars").alias("symbol_rate"), rate("n_dup_lines", "n_lines").alias("dup_line_rate"),
        rate("n_repeat_words", "n_words").alias("repeat_rate"), rate("word_chars", "n_words").alias("word_length"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))).alias("base_failed"))


def adaptive_limits(rates: DataFrame) -> DataFrame:
    """(lang, source, <rate>_limit): the highest usual value of each rate,
    ``SPREADS`` interquartile ranges above the upper quartile and at least its
    slack above. Documents that fail the base rules don't count. A source with
    fewer than ``MIN_GROUP`` documents takes its language's limits from the
    merged sketches, and a language that small those of the whole corpus."""
    usual = rates.where("NOT base_failed")
    sketches = saved(usual.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in SLACK)), "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(r).alias(r) for r in SLACK)]

    def limits(table: DataFrame, tag: str) -> list[Column]:
        out = []
        for r, slack in SLACK.items():
            low, high = (F.kll_sketch_get_quantile_double(r, F.lit(q)) for q in (0.25, 0.75))
            out.append((high + F.greatest(SPREADS * (high - low), F.lit(slack))).alias(f"{r}_{tag}"))
        return out

    own = sketches.select("lang", "source", "n", *limits(sketches, "own"))
    langs = sketches.groupBy("lang").agg(*merged)
    langs = langs.select(F.col("lang").alias("of_lang"), F.col("n").alias("n_lang"), *limits(langs, "lang"))
    whole = sketches.agg(*merged).where("n > 0")
    whole = whole.select(*limits(whole, "all"))
    joined = own.join(langs, F.col("lang").eqNullSafe(F.col("of_lang"))).join(whole)
    return joined.select("lang", "source", *(
        F.when(F.col("n") >= MIN_GROUP, F.col(f"{r}_own")).when(F.col("n_lang") >= MIN_GROUP, F.col(f"{r}_lang"))
        .otherwise(F.col(f"{r}_all")).alias(f"{r}_limit") for r in SLACK))


def judge(rates: DataFrame, limits: DataFrame) -> DataFrame:
    """``rates`` with ``kept``: false if the base rules fail or a rate exceeds
    the limit of the document's language and source."""
    limits = limits.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    joined = rates.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    over = F.lit(False)
    for r in SLACK:
        over = over | F.coalesce(F.col(r) > F.col(f"{r}_limit"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~over)


def _figures(docs: DataFrame) -> DataFrame:
    """The rates of each row of ``docs``, saved, with what tells rows apart:
    id, language, source and ``text_key``, which is ``xxhash64(text)``."""
    rates = _rates(measure(docs.select("doc_id", "text", "lang", "source")))
    named = rates.select("row.doc_id", "row.lang", "row.source", F.xxhash64("row.text").alias("text_key"), "*").drop("row")
    return saved(named, "quality-rates")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the adaptive limits
    of their language and source (null counts as a value). A null or empty
    text fails. Columns are unchanged."""
    figures = _figures(docs)
    good = judge(figures, adaptive_limits(figures)).where("kept").select("doc_id", "lang", "source", "text_key").alias("good")
    same = F.xxhash64("docs.text") == F.col("good.text_key")
    for name in ("doc_id", "lang", "source"):
        same = same & F.col(f"docs.{name}").eqNullSafe(F.col(f"good.{name}"))
    return docs.alias("docs").join(good, same, "left_semi")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    figures = _figures(read_table(spark, data_dir, "documents"))
    return judge(figures, adaptive_limits(figures)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
