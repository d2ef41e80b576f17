"""Classifier evaluation as DataFrame aggregates.

Exact ROC and precision-recall areas need running totals over scores in
order. A global window would pull every score of a model into one task.
Instead, scores are first collapsed to one row per distinct value, so a score
shared by a third of all rows is one row, and then range-partitioned, so that
the cuts follow the scores however crowded they are. Each partition sums its own
rows, and what the partitions before it hold is added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from riskprep.functions.sql import ident
from riskprep.operators.clean import q
from riskprep.sources.tables import saved


def _groups(by) -> list[str]:
    return [by] if isinstance(by, str) else list(by or [])


def in_ranges(df: DataFrame, by, order: str, descending: bool = False) -> DataFrame:
    """``df`` written in range partitions of (``by``, ``order``), numbered by a
    column ``__range``. They are written since cuts are sampled anew each time."""
    key = F.desc(order) if descending else F.asc(order)
    count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(df.repartitionByRange(count, *by, key).withColumn("__range", F.spark_partition_id()), "score-ranges")


def sums_before(ranges: DataFrame, by, order: str, values, descending: bool = False) -> DataFrame:
    """Add ``before_<v>`` to a table in ranges: the sum of ``v`` over the rows of
    the same group whose ``order`` comes strictly earlier. ``order`` must be
    unique within a group. The table may have new columns since it was written."""
    by, values = list(by), list(values)
    totals = ranges.groupBy(*by, "__range").agg(*(F.sum(v).alias(f"__sum_{v}") for v in values))
    earlier = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*by, "__range", *(F.coalesce(F.sum(f"__sum_{v}").over(earlier), F.lit(0)).alias(f"__sum_{v}") for v in values))
    inside = Window.partitionBy(*by, "__range").orderBy(F.desc(order) if descending else F.asc(order)).rowsBetween(Window.unboundedPreceding, -1)
    joined = ranges.join(totals, [*by, "__range"])
    return joined.select(*ranges.columns, *((F.col(f"__sum_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).alias(f"before_{v}") for v in values))


def exclusive_running_sums(df: DataFrame, by, order: str, values, descending: bool = False) -> DataFrame:
    """``sums_before`` of a table that is not in ranges yet."""
    return sums_before(in_ranges(df, _groups(by), order, descending), _groups(by), order, values, descending).drop("__range")


def score_counts(df: DataFrame, by, label: str, score: str) -> DataFrame:
    """Rows with label 1 (``pos``) and other rows (``neg``) per group and distinct score ``__s``."""
    return df.groupBy(*by, F.col(score).alias("__s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", by=None) -> DataFrame:
    """Area under the ROC curve per group: the chance that a random positive
    outscores a random negative, ties counting half (the trapezoid area of
    the exact curve). Columns: by..., positives, negatives, area_under_roc
    (null when a class is absent)."""
    by = _groups(by)
    counts = score_counts(df, by, label, score)
    run = exclusive_running_sums(counts, by, "__s", ["neg"])
    part = run.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") * 0.5)).alias("__u"),
    )
    area = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                  F.col("__u") / (F.col("positives").cast("double") * F.col("negatives")))
    return part.select(*by, "positives", "negatives", area.alias("area_under_roc"))


def pr_auc(df: DataFrame, label: str = "label", score: str = "score", by=None) -> DataFrame:
    """Trapezoid area under the precision-recall curve per group. Points are
    taken at each distinct score, descending; the curve starts at
    (0, precision of the first point). Null without positives."""
    by = _groups(by)
    counts = score_counts(df, by, label, score)
    run = exclusive_running_sums(counts, by, "__s", ["pos", "neg"], descending=True)
    tp = F.col("before_pos") + F.col("pos")
    fp = F.col("before_neg") + F.col("neg")
    precision = tp / (tp + fp)
    prev_n = F.col("before_pos") + F.col("before_neg")
    prev_precision = F.when(prev_n > 0, F.col("before_pos") / prev_n).otherwise(precision)
    part = run.groupBy(*by).agg(
        F.sum("pos").alias("__p"),
        F.sum(F.col("pos") * (precision + prev_precision) / 2).alias("__a"),
    )
    return part.select(*by, F.when(F.col("__p") > 0, F.col("__a") / F.col("__p")).alias("area_under_pr"))


def precision_recall_curve(df: DataFrame, label: str = "label", score: str = "score", by=None) -> DataFrame:
    """One row per distinct score and group: how many rows a cutoff there flags,
    how many of them have label 1 (``caught``), recall, precision, and the
    trapezoid area of the curve up to there. The curve starts with a row without
    threshold at recall 0 and precision 1. Groups without label 1 are left out."""
    by = _groups(by)
    counts = in_ranges(score_counts(df, by, label, score), by, "__s", descending=True)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("__all")).where("__all > 0")
    run = sums_before(counts, by, "__s", ["pos", "neg"], descending=True)
    run = run.join(totals, by) if by else run.crossJoin(totals)
    run = run.withColumns({"caught": F.col("before_pos") + F.col("pos"), "__before": F.col("before_pos") + F.col("before_neg")})
    run = run.withColumn("flagged", F.col("__before") + F.col("pos") + F.col("neg"))
    run = run.withColumn("precision", F.col("caught") / F.col("flagged"))
    last = F.when(F.col("__before") > 0, F.col("before_pos") / F.col("__before")).otherwise(1.0)
    run = run.withColumn("__step", F.col("pos") / F.col("__all") * (F.col("precision") + last) / 2)
    run = sums_before(run.drop("before_pos", "before_neg", "__before"), by, "__s", ["__step"], descending=True)
    points = run.select(*by, F.col("__s").alias("threshold"), "flagged", "caught", (F.col("caught") / F.col("__all")).alias("recall"),
                        "precision", (F.col("before___step") + F.col("__step")).alias("area"))
    start = totals.selectExpr(*by, "CAST(NULL AS DOUBLE) AS threshold", "0L AS flagged", "0L AS caught", "0D AS recall", "1D AS precision", "0D AS area")
    return points.unionByName(start)


def class_separation(df: DataFrame, features, label: str) -> DataFrame:
    """(feature, area, outside_share) for each of ``features``: the chance that
    a random row of label 1 has a higher value than one of label 0, equal values
    counting one half, and the share of label-1 rows whose value no label-0 row
    reaches on either side. Null values are left out; both are null where a
    class has none left. All columns are ranked in one pass."""
    features = list(features)
    pairs = ", ".join(f"named_struct('feature', {i}, 'value', CAST({ident(c)} AS DOUBLE))" for i, c in enumerate(features))
    values = df.select(q(label).alias("label"), F.expr(f"inline(array({pairs}))")).where("value IS NOT NULL")
    counts = in_ranges(score_counts(values, ["feature"], "label", "value"), ["feature"], "__s")
    good = counts.where("neg > 0").groupBy("feature").agg(F.min("__s").alias("low"), F.max("__s").alias("high"))
    found = sums_before(counts, ["feature"], "__s", ["neg"]).join(good, "feature").groupBy("feature").agg(
        F.sum("pos").cast("double").alias("bad"), F.sum("neg").alias("good"),
        F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") / 2)).alias("above"),
        F.sum(F.when((F.col("__s") < F.col("low")) | (F.col("__s") > F.col("high")), F.col("pos")).otherwise(0)).alias("outside"))
    names = df.sparkSession.createDataFrame(list(enumerate(features)), "number int, name string")
    return names.join(found, F.col("number") == F.col("feature"), "left").select(
        F.col("name").alias("feature"), F.try_divide("above", F.col("bad") * F.col("good")).alias("area"), F.try_divide("outside", "bad").alias("outside_share"))


def binned_roc_auc(df: DataFrame, label: str = "label", score: str = "score", by=None, bins: int = 1000) -> DataFrame:
    """ROC area after grouping scores into at most ``bins`` equal-width bins
    between each group's lowest and highest score; scores sharing a bin tie.
    Cheaper than the exact area: the window runs over at most ``bins`` rows
    per group."""
    by = _groups(by)
    rng = df.groupBy(*by).agg(F.min(score).alias("__lo"), F.max(score).alias("__hi"))
    work = df.join(rng, by) if by else df.crossJoin(rng)
    width = F.col("__hi") - F.col("__lo")
    b = F.when(width > 0, F.least(F.floor((F.col(score) - F.col("__lo")) / width * bins), F.lit(bins - 1))).otherwise(F.lit(0))
    counts = score_counts(work.withColumn("__bin", b.cast("int")), by, label, "__bin")
    w = Window.partitionBy(*by).orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
    run = counts.withColumn("before_neg", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    part = run.groupBy(*by).agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
        F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") * 0.5)).alias("u"),
    )
    area = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("u") / (F.col("p").cast("double") * F.col("n")))
    return part.select(*by, area.alias("area_under_roc"))


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction", by=None) -> DataFrame:
    """Row count per (label, prediction) combination that occurs."""
    by = _groups(by)
    return df.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("rows"))


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction", by=None) -> DataFrame:
    """rows, correct and accuracy per group."""
    by = _groups(by)
    hit = (F.col(label) == F.col(prediction)).cast("long")
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    return out.withColumn("accuracy", F.col("correct") / F.col("rows"))


def _binary_counts(df: DataFrame, label: str, prediction: str, by) -> DataFrame:
    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    y = F.col(label)
    # A row without a prediction is not predicted positive.
    hit = F.coalesce(F.col(prediction) == 1, F.lit(False))
    return df.groupBy(*by).agg(
        cnt((y == 1) & hit).alias("tp"), cnt((y != 1) & hit).alias("fp"),
        cnt((y == 1) & ~hit).alias("fn"), cnt((y != 1) & ~hit).alias("tn"),
    )


def hard_prediction_areas(df: DataFrame, label: str = "label", prediction: str = "prediction", by=None) -> DataFrame:
    """ROC and precision-recall areas when the 0/1 prediction is the only
    score: (1 + tpr - fpr) / 2 and r p + (1 - r)(p + b) / 2, plus the legacy
    area whose curve starts at (0, 1), which adds r (1 - p) / 2. With no
    predicted positives p is 1."""
    by = _groups(by)
    c = _binary_counts(df, label, prediction, by)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    tpr = F.try_divide(tp, tp + fn)
    fpr = F.try_divide(fp, fp + tn)
    p = F.coalesce(F.try_divide(tp, tp + fp), F.lit(1.0))
    r = F.coalesce(tpr, F.lit(0.0))
    b = (tp + fn) / (tp + fp + fn + tn)
    roc = (F.lit(1.0) + F.coalesce(tpr, F.lit(0.0)) - F.coalesce(fpr, F.lit(0.0))) / 2
    pr = r * p + (F.lit(1.0) - r) * (p + b) / 2
    return c.select(*by, roc.alias("area_under_roc"), pr.alias("area_under_pr"),
                    (pr + r * (F.lit(1.0) - p) / 2).alias("legacy_area_under_pr"))


def class_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction", by=None,
                  classes=(0, 1)) -> DataFrame:
    """Per class (as the positive class): support, precision, recall, F1 and
    false-positive rate, 0 where a denominator is 0; plus 'weighted' rows
    averaging the classes by support."""
    by = _groups(by)
    y, p = F.col(label), F.col(prediction)

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    aggs = []
    for k in classes:
        # A row without a prediction is not predicted as any class.
        hit = F.coalesce(p == k, F.lit(False))
        aggs += [cnt((y == k) & hit).alias(f"tp{k}"), cnt((y != k) & hit).alias(f"fp{k}"),
                 cnt((y == k) & ~hit).alias(f"fn{k}"), cnt((y != k) & ~hit).alias(f"tn{k}")]
    c = df.groupBy(*by).agg(*aggs)

    def ratio(a, b):
        return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))

    rows = []
    for k in classes:
        tp, fp, fn, tn = (F.col(f"{x}{k}") for x in ("tp", "fp", "fn", "tn"))
        prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(str(k)).alias("class"), (tp + fn).alias("support"), prec.alias("precision"),
                             rec.alias("recall"), f1.alias("f1"), ratio(fp, fp + tn).alias("false_positive_rate")))
    per = c.select(*by, F.explode(F.array(*rows)).alias("m")).select(*by, "m.*")
    metrics = ["precision", "recall", "f1", "false_positive_rate"]
    weighted = per.groupBy(*by).agg(
        F.sum("support").alias("support"),
        *[F.sum(F.col(m) * F.col("support")).alias(m) for m in metrics],
    ).select(*by, F.lit("weighted").alias("class"), "support",
             *[ratio(F.col(m), F.col("support")).alias(m) for m in metrics])
    return per.unionByName(weighted)
