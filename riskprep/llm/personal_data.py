"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the well-formed cases. Looser generators then propose
further spans of each kind, such as addresses written with "at" and "dot" or
phone numbers without a country code; many are dates, prices or order numbers.
Gradient-boosted trees score each proposal from its format and the words around
it, and a threshold per kind, calibrated on held-out examples, selects spans.
The fitted trees become one SQL expression, so texts are scored where they are
read."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.llm.spans import apart_from, find_spans, no_spans, span_names
from riskprep.sources.tables import read_table, saved

KINDS = ["email", "ip", "card", "phone"]
EXAMPLES = 6000
MIN_PRECISION = 0.98
CONTEXT_CHARS = 24

# The possessive and anchored forms match what the plain patterns match, in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
LOOSE = {
    "email": r"(?i)[\p{L}0-9._%+-]{1,64}\x20?(?:@|[(\[]at[)\]])\x20?[\p{L}0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[\p{L}0-9-]{2,63}){1,4}",
    "ip": r"(?i)(?<![0-9a-f:.])(?:[0-9a-f]{1,4}:){3,7}[0-9a-f]{1,4}(?![0-9a-f:.])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20./_-]{1,3}[0-9]{4}){2}[\x20./_-]{1,3}[0-9]{1,4}(?![0-9])",
    "phone": r"(?<![0-9.,])(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20./-]{1,2}[0-9]{2,4}(?:[\x20./-][0-9]{2,5}){1,3}(?![0-9.,]?[0-9])",
}
CONTEXT = {
    "email": "mail|contact|write|reach", "ip": r"\bip\b|host|server|login|client",
    "card": "card|visa|credit|payment|debit", "phone": "call|phone|tel|fax|mobile|dial|whatsapp",
    "other": r"order|invoice|version|isbn|\bref|date|price|total|page|serial|born|from|until|mac\b",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def strict_spans(text: Column, kind: str) -> Column:
    """Well-formed spans of one kind, without those that fail its check."""
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"),
        "card": lambda s: F.length(_digits(s["value"])).between(13, 19) & F.call_function("luhn_check", _digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
    }
    found = F.filter(find_spans(text, STRICT[kind]), checks[kind])
    return F.when(text.rlike("@" if kind == "email" else "[0-9]"), found).otherwise(no_spans())


def span_features(kind: str, value: Column, before: Column) -> Column:
    """Format and context of one proposed span as an array of numbers."""
    number = lambda c: c.cast("double")
    parts = F.transform(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.length)
    return F.array(
        *(F.lit(float(kind == k)) for k in KINDS),
        number(F.length(_digits(value))), number(F.size(parts)),
        number(F.coalesce(F.array_max(parts), F.lit(0))), number(F.coalesce(F.try_element_at(parts, F.lit(-1)), F.lit(0))),
        number(F.length(F.regexp_replace(value, r"[^./:]", ""))), number(F.length(F.regexp_replace(value, r"\P{L}", ""))),
        number(value.startswith("(")), number(F.call_function("luhn_check", _digits(value))),
        number(before.rlike(r"[$€£#]\x20?\z")),
        *(number(before.rlike(f"(?i){words}")) for words in CONTEXT.values()))


def _pick(seed: str, options: list[str]) -> str:
    return f"get(array({', '.join(map(repr, options))}), int(pmod(xxhash64(id, '{seed}'), {len(options)})))"


def example_spans(spark: SparkSession, count: int = EXAMPLES) -> DataFrame:
    """Labelled examples (id, kind, value, before, label) made from templates:
    # stands for a digit, a hex digit in addresses, and @ forms get random
    names. Personal data and look-alikes appear with fitting, neutral and
    misleading words before them."""
    yes = {"email": ["ann.lee (at) mail (dot) com", "jörg@büro.de", "k##@ mail.org", "info [at] site.net", "mia##(at)host.io"],
           "ip": ["fe80:0:0:#a#:b##:##ff:fe##:####", "2001:db8:##:##::1".replace("::", ":0:"), "2001:0db8:85a3:0:0:8a2e:0370:####"],
           "card": ["4### / #### / #### / ####", "5###.####.####.####", "4###  ####  ####  ####", "37##_####_####_###"],
           "phone": ["(###) ###-####", "###-###-####", "0### ### ####", "0## ## ## ## ##", "0###/###-####", "###.###.####"]}
    no = {"email": ["meet (at) noon.then", "sold@ 5.00", "x@y.z##", "a (at) b.cd"],
          "ip": ["10:##:1#:2#", "00:1a:##:##:c4:##", "1:2:3:4", "a#:b#:c#:d#:e#:f#"],
          "card": ["2019-2020-2021-2022", "1990 1991 1992 1993", "1000.2000.3000.4000", "####-####-####-#"],
          "phone": ["20##-0#-1#", "1#/0#/20##", "1#.0#.19##", "##-##-##", "12 34 56", "978-#-####-##", "10 200 3000", "4### #### #### ####"]}
    cues = {"email": ["mail me: ", "contact "], "ip": ["client ip ", "login from host "], "card": ["card number ", "pay by visa "],
            "phone": ["call ", "phone: ", "tel. "]}
    value = " ".join(f"WHEN kind = '{k}' THEN IF(label = 1, {_pick('v', yes[k])}, {_pick('w', no[k])})" for k in KINDS)
    cue = " ".join(f"WHEN kind = '{k}' THEN {_pick('c', cues[k])}" for k in KINDS)
    plain = _pick("p", ["and then the ", "it was ", "see ", ""])
    other = _pick("o", ["order ", "invoice ref ", "date: ", "version ", "page ", "total "])
    rows = spark.range(count).selectExpr("id", f"{_pick('k', KINDS)} AS kind", "int(pmod(xxhash64(id, 'l'), 2)) AS label")
    rows = rows.selectExpr("*", f"CASE {value} END AS shape", f"""CASE WHEN pmod(xxhash64(id, 'x'), 10) < 4 THEN {plain}
        WHEN label = 1 OR pmod(xxhash64(id, 'y'), 10) = 0 THEN CASE {cue} END ELSE {other} END AS before""")
    filled = """array_join(transform(split(shape, ''), (c, i) -> IF(c = '#', string(pmod(xxhash64(id, i), 10)), c)), '')"""
    return rows.selectExpr("id", "kind", f"{filled} AS value", "before", "label")


def _tree_sql(lines: list[str]) -> str:
    """One fitted tree, as Spark prints it, as nested IFs over the array ``f``."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return f"{float(line.split(':')[1])!r}D"
    feature, limit = re.match(r"If \(feature (\d+) <= ([-\d.Ee]+)\)", line).groups()
    low = _tree_sql(lines)
    lines.pop(0)
    return f"IF(f[{feature}] <= {limit}D, {low}, {_tree_sql(lines)})"


def fit_span_model(examples: DataFrame) -> tuple[str, dict[str, float]]:
    """A score as SQL over the feature array ``f``, and the lowest score of
    each kind at which at least ``MIN_PRECISION`` of the held-out examples that
    score as much are personal data. A kind that never gets there is left out."""
    features = F.lit(None).cast("array<double>")
    for kind in KINDS:
        features = F.when(F.col("kind") == kind, span_features(kind, F.col("value"), F.col("before"))).otherwise(features)
    rows = saved(examples.withColumn("f", features), "span-examples").coalesce(1)
    fitted = GBTClassifier(featuresCol="v", maxIter=8, maxDepth=4, seed=1).fit(
        rows.where("id % 3 <> 0").select("label", array_to_vector("f").alias("v")))
    score = " + ".join(f"{weight!r}D * {_tree_sql(tree.toDebugString.splitlines()[1:])}"
                       for tree, weight in zip(fitted.trees, fitted.treeWeights, strict=True))
    held_out = rows.where("id % 3 = 0").selectExpr("kind", "label", f"round({score}, 6) AS score")
    steps = held_out.groupBy("kind", "score").agg(F.sum("label").alias("hits"), F.count("*").alias("n"))
    ranked = steps.selectExpr(
        "kind", "score",
        "sum(hits) OVER (PARTITION BY kind ORDER BY score DESC) / sum(n) OVER (PARTITION BY kind ORDER BY score DESC) AS share")
    best = ranked.where(F.col("share") >= MIN_PRECISION).groupBy("kind").agg(F.min("score").alias("score"))
    return score, {r["kind"]: r["score"] for r in best.collect()}


def personal_spans(docs: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """Each row of ``docs`` as column ``row`` with two arrays of spans per
    kind: ``<kind>`` holds the well-formed ones, ``<kind>_more`` those that the
    model adds, none of which overlaps a well-formed one. ``examples`` replaces
    the built-in labelled examples. Null and empty texts have no spans."""
    score, limits = fit_span_model(example_spans(docs.sparkSession) if examples is None else examples)
    text = F.coalesce("row.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select("row", *(strict_spans(text, k).alias(k) for k in KINDS))
    rows = rows.withColumn("taken", F.concat(*KINDS))
    proposed = rows.select("*", *(
        F.when(text.rlike(r"[0-9@]|(?i:[(\[]at[)\]])"), apart_from(find_spans(text, LOOSE[k]), F.col("taken"))).otherwise(no_spans())
        .alias(f"{k}_loose") for k in KINDS))


    def with_features(kind: str) -> Column:
        before = lambda s: F.substring(
            text, F.greatest(s["start"] - CONTEXT_CHARS + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT_CHARS)))
        return F.transform(f"{kind}_loose", lambda s: F.struct(s.alias("span"), span_features(kind, s["value"], before(s)).alias("f")))

    featured = proposed.select("row", *KINDS, *(with_features(k).alias(f"{k}_loose") for k in KINDS))
    test = score.replace("f[", "c.f[")
    return featured.select("row", *KINDS, *(
        (F.expr(f"transform(filter({k}_loose, c -> round({test}, 6) >= {limits[k]!r}D), c -> c.span)") if k in limits else no_spans())
        .alias(f"{k}_more") for k in KINDS))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by ``[kind]``. Where
    spans of two kinds overlap, the later one only hides what is left of it."""
    found = personal_spans(docs)

    def marked(kind: str) -> Column:
        return F.transform(F.concat(kind, f"{kind}_more"), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind}]").alias("mark")))

    marks = F.array_sort(F.concat(*map(marked, KINDS)))
    text = F.col("row.text")
    piece = lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.concat(a["out"], F.substring(text, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0))), s["mark"]).alias("out"))
    done = F.aggregate(marks, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), piece,
                       lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return found.select(F.col("row").withField("text", done).alias("row")).select("row.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in each document, with counts and a digest of
    the well-formed ones."""
    found = personal_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    strict = F.array_join(F.concat(*(span_names(k, F.col(k)) for k in KINDS)), ",")
    every = F.concat(*(span_names(k, F.array_sort(F.concat(k, f"{k}_more"))) for k in KINDS))
    return found.select("row.doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(strict, 256).alias("base_sha256"), F.array_join(every, ",").alias("spans"))
