"""Credentials in texts: assignments, access keys, hex keys and random tokens.

Patterns find the known forms. For other long tokens two character Markov
models, one of random strings and one of ordinary identifiers, are compared:
the log-likelihood ratio per character is high for keys and low for words,
paths and names joined from words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.llm.samples import sample_texts
from riskprep.llm.spans import apart_from, find_spans, no_spans, span_names
from riskprep.sources.tables import read_table, saved

KINDS = ["assign", "access", "hex"]
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
}
_VALUE = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)\z"""
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
SAMPLE_DOCS = 2000
RANDOM_STRINGS = 5000
ALPHABETS = {
    "hex": "0123456789abcdef", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
_CODES = 96  # printable ASCII, counted from the space


def known_secrets(text: Column, kind: str) -> Column:
    """Spans of one known form. An assignment needs a value of 6 characters."""
    found = find_spans(text, PATTERNS[kind])
    if kind == "assign":
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["value"], _VALUE, 1)) >= 6)
    return found


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """(token, random): ordinary identifiers are words of a bounded sample of
    ``docs`` (``SAMPLE_DOCS``, chosen by hash) in lower, upper and title case,
    joined in fours as in paths, names and constants; random strings are drawn
    from the usual key alphabets."""
    texts = sample_texts(docs, SAMPLE_DOCS)
    words = texts.select(F.explode(F.split("text", "[^A-Za-z]+")).alias("w")).where("length(w) BETWEEN 2 AND 20").distinct()
    groups = words.groupBy(F.pmod(F.xxhash64("w"), F.lit(20_000)).alias("g")).agg(F.slice(F.sort_array(F.collect_list(F.lower("w"))), 1, 4).alias("w"))
    ordinary = groups.select(F.explode(F.expr(
        "array(array_join(w, '_'), array_join(w, '-'), array_join(w, '/'), upper(array_join(w, '_')), array_join(w, ''), upper(array_join(w, '')),"
        " replace(initcap(array_join(w, ' ')), ' ', ''), concat(array_join(w, '-'), '-', pmod(g, 2030)))")).alias("token"))
    drawn = [F.expr(f"array_join(transform(sequence(1, 40), i -> substr('{a}', int(pmod(xxhash64(id, i, '{n}'), {len(a)})) + 1, 1)), '')")
             for n, a in ALPHABETS.items()]
    random = docs.sparkSession.range(RANDOM_STRINGS).select(F.explode(F.array(*drawn)).alias("token"))
    return ordinary.select("token", F.lit(False).alias("random")).union(random.select("token", F.lit(True).alias("random"))).where("length(token) > 1")


def _codes(token: str) -> str:
    return f"transform(filter(split({token}, ''), c -> c <> ''), c -> least(greatest(ascii(c) - 32, 0), {_CODES - 1}))"


def _ratio(token: str, table: str) -> str:
    """Mean log-likelihood ratio of the character pairs of ``token``."""
    pairs = f"zip_with(slice(x, 1, size(x) - 1), slice(x, 2, size(x)), (a, b) -> {table}[a * {_CODES} + b])"
    return f"element_at(transform(array({_codes(token)}), x -> aggregate({pairs}, 0D, (s, r) -> s + r) / greatest(size(x) - 1, 1)), 1)"


def fit_markov_models(tokens: DataFrame) -> tuple[list[float], float]:
    """The log-likelihood ratio of each pair of characters, and the mean ratio
    above which a token counts as random: the highest among the held-out
    ordinary identifiers, so that none of them would be reported."""
    tokens = saved(tokens.withColumn("held_out", F.pmod(F.xxhash64("token"), F.lit(4)) == 0), "labelled-tokens")
    pairs = tokens.where("NOT held_out").select("random", F.explode(F.expr(
        f"element_at(transform(array({_codes('token')}), x -> zip_with(slice(x, 1, size(x) - 1), slice(x, 2, size(x)), (a, b) -> a * {_CODES} + b)), 1)"
    )).alias("pair"))
    counts = {True: [0.1] * _CODES**2, False: [0.1] * _CODES**2}
    for r in pairs.groupBy("random", "pair").count().collect():  # at most 2 * 96 * 96 rows
        counts[r["random"]][r["pair"]] += r["count"]
    logs = {}
    for label, table in counts.items():
        rows = [sum(table[i : i + _CODES]) for i in range(0, _CODES**2, _CODES)]
        logs[label] = [math.log(n / rows[i // _CODES]) for i, n in enumerate(table)]
    ratios = [round(a - b, 4) for a, b in zip(logs[True], logs[False], strict=True)]
    scored = tokens.where("held_out AND NOT random AND length(token) >= 20").crossJoin(_table(tokens.sparkSession, ratios))
    limit = scored.select(F.max(F.expr(_ratio("token", "ratios")))).first()[0]
    return ratios, max(limit or 0.0, 0.0)


def _table(spark: SparkSession, ratios: list[float]) -> DataFrame:
    """The ratios as one row, for a broadcast."""
    return F.broadcast(spark.createDataFrame([(ratios,)], "ratios array<double>"))


def secret_spans(docs: DataFrame, tokens: DataFrame | None = None) -> DataFrame:
    """Each row of ``docs`` as column ``row`` with an array of spans per known
    form, and ``random`` for further tokens that look drawn at random and
    overlap none of them. ``tokens`` replaces the labelled tokens. Null and
    empty texts have no spans."""
    ratios, limit = fit_markov_models(labelled_tokens(docs) if tokens is None else tokens)
    text = F.coalesce("row.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select("row", *(known_secrets(text, k).alias(k) for k in KINDS))
    rows = rows.withColumn("known", F.concat(*KINDS))
    proposed = rows.withColumn("random", apart_from(find_spans(text, TOKEN), F.col("known")))
    some = F.expr(f"filter(random, s -> {_ratio('s.value', 'ratios')} > {limit!r}D)")
    return proposed.join(_table(docs.sparkSession, ratios)).select(
        "row", *KINDS, F.when(F.size("random") > 0, some).otherwise(no_spans()).alias("random"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in each document, with counts and a digest of the
    known forms."""
    found = secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def ranked(rank: int, kind: str) -> Column:
        return F.zip_with(kind, span_names(kind, F.col(kind)), lambda s, name: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), name.alias("name")))

    def listed(kinds: list[str]) -> Column:
        return F.array_join(F.array_sort(F.concat(*(ranked(i, k) for i, k in enumerate(kinds))))["name"], ",")

    return found.select("row.doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(KINDS), 256).alias("base_sha256"), listed([*KINDS, "random"]).alias("spans"))
