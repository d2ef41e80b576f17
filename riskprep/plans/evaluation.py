"""Evaluation of deployed models' stored scores against true loan outcomes.

Scored rows are the distinct ``loan_scores`` rows with a score whose loan is
a valid loan, labelled by the status map. The scores are joined to a narrow
(id, label) table; the join output is hash-partitioned on the loan id, which
already clusters (loan_id, model), so removing re-sent copies after the join
costs no further shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.functions.cleaning import normalize_nulls
from riskprep.functions.labels import status_label
from riskprep.operators import calibration as CA
from riskprep.operators import metrics as M
from riskprep.operators.combine import attach_columns
from riskprep.plans import loans as L
from riskprep.sources.tables import new_output_dir, read_table


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_nulls(read_table(spark, data_dir, "loan_scores"))


def labelled_scores(spark: SparkSession, data_dir: str, scored_only: bool = True) -> DataFrame:
    """loan_id, model, score, predicted, label for valid loans."""
    s = scores(spark, data_dir)
    if scored_only:
        s = s.where(F.col("score").isNotNull())
    labels = L.loan_labels(read_table(spark, data_dir, "loans"))
    joined = s.join(labels, s["loan_id"] == labels[L.KEY], "inner")
    return joined.select("loan_id", "model", "score", "predicted", "label").dropDuplicates(["loan_id", "model"])


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct score row of a valid loan, scored or not, with its label."""
    return labelled_scores(spark, data_dir, scored_only=False)


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows whose predicted class equals the true class."""
    s = labelled_scores(spark, data_dir)
    return s.where(F.col("predicted") == F.col("label"))


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, correct predictions and accuracy per model."""
    return M.accuracy(labelled_scores(spark, data_dir), "label", "predicted", by="model")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows per (model, label, predicted)."""
    return M.confusion(labelled_scores(spark, data_dir), "label", "predicted", by="model").select(
        "model", "label", "predicted", "rows")


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each model's scores."""
    return M.roc_auc(labelled_scores(spark, data_dir), "label", "score", by="model")


def pr_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall area of each model's scores."""
    return M.pr_auc(labelled_scores(spark, data_dir), "label", "score", by="model")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every score cutoff of a model flags and catches, and how precisely."""
    return M.precision_recall_curve(labelled_scores(spark, data_dir), "label", "score", by="model")


def attach_scores(spark: SparkSession, data_dir: str, models=("lr_base", "rf_100")) -> DataFrame:
    """One row per id of the loan export or of a score of ``models``: whether
    the export has it, its outcome, and each model's score, predicted class and
    time of scoring. Loans never scored and scores of unknown loans both stay."""
    loans = normalize_nulls(read_table(spark, data_dir, "loans").select(L.KEY, L.LABEL)).groupBy(L.KEY).agg(F.max(L.LABEL).alias("status"))
    loans = loans.select(L.KEY, F.lit(True).alias("in_loans"), status_label(F.col("status")).alias("label"))
    stored = scores(spark, data_dir).where(F.col("model").isin(*models)).withColumn("row", F.struct("scored_at", "score", "predicted"))
    wide = stored.groupBy(F.col("loan_id").alias(L.KEY)).agg(*(F.max(F.when(F.col("model") == m, F.col("row"))).alias(m) for m in models))
    both = attach_columns(loans, wide, L.KEY)
    return both.select(L.KEY, F.coalesce("in_loans", F.lit(False)).alias("in_loans"), "label",
                       *(F.col(m)[c].alias(f"{m}_{c}") for m in models for c in ("score", "predicted", "scored_at")))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default probability that each model's scores stand for, as the
    outcomes of its scored loans show."""
    return CA.calibrate(labelled_scores(spark, data_dir), "label", "score", by="model")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model ranks loans better than another beyond chance, over
    the loans that both have scored."""
    return CA.compare_scores(labelled_scores(spark, data_dir), "loan_id", "label", "score", by="model").withColumnRenamed("rows", "loans")


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from at most 1000 score bins per model."""
    return M.binned_roc_auc(labelled_scores(spark, data_dir), "label", "score", by="model", bins=1000)


def hard_prediction_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas with the 0/1 prediction as the score."""
    return M.hard_prediction_areas(labelled_scores(spark, data_dir), "label", "predicted", by="model")


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and support-weighted precision, recall, F1 and FPR per model."""
    return M.class_metrics(labelled_scores(spark, data_dir), "label", "predicted", by="model")


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model in loan_scores: scored and unscored valid loans,
    accuracy, ROC area and precision-recall area."""
    s = labelled_scores(spark, data_dir)
    n_valid = L.loan_labels(read_table(spark, data_dir, "loans")).select(F.count(F.lit(1))).scalar()
    models = scores(spark, data_dir).select("model").distinct()
    acc = M.accuracy(s, "label", "predicted", by="model")
    roc = M.roc_auc(s, "label", "score", by="model").select("model", "area_under_roc")
    pr = M.pr_auc(s, "label", "score", by="model")
    out = models.join(acc, "model", "left").join(roc, "model", "left").join(pr, "model", "left")
    scored = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return out.select(
        "model", scored.alias("scored"), (n_valid - scored).cast("long").alias("unscored"),
        "accuracy", "area_under_roc", "area_under_pr",
    )


def write_prediction_pairs(spark: SparkSession, data_dir: str, model: str = "rf_100") -> DataFrame:
    """Writes '(prediction,label)' text lines for one model's scored rows to
    a fresh folder and returns the lines read back. A row without a stored
    prediction leaves its place empty, as in the prediction CSV."""
    s = labelled_scores(spark, data_dir).where(F.col("model") == model)
    number = lambda name: F.coalesce(F.col(name).cast("double").cast("string"), F.lit(""))
    lines = s.select(F.format_string("(%s,%s)", number("predicted"), number("label")).alias("value"))
    path = new_output_dir(spark, "prediction-pairs")
    lines.write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_predictions(spark: SparkSession, data_dir: str, model: str = "lr_base") -> DataFrame:
    """Writes one all-text CSV record per prepared loan with a score from
    ``model``: id, label, predlabel and the 17 unscaled model features, to a
    fresh time-suffixed folder; returns the records read back as text."""
    from riskprep.sources.csv import write_prediction_csv

    prepared = L.prepare_loans(read_table(spark, data_dir, "loans")).table
    s = scores(spark, data_dir).where((F.col("model") == model) & F.col("score").isNotNull())
    s = s.select("loan_id", "predicted").dropDuplicates(["loan_id"])
    joined = prepared.join(s, prepared[L.KEY] == s["loan_id"], "inner")
    path = write_prediction_csv(
        joined.select(L.KEY, F.col(L.LABEL).alias("label"), F.col("predicted").alias("predlabel"), *L.MODEL_FEATURES),
        new_output_dir(spark, "predictions"),
    )
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


# Reference SQL (DuckDB) stating what the evaluation jobs return.
ACCURACY_BY_MODEL_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL}
SELECT model, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE predicted = label)::BIGINT AS correct,
       (count(*) FILTER (WHERE predicted = label))::DOUBLE / count(*) AS accuracy
FROM scored GROUP BY model"""

CONFUSION_MATRIX_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL}
SELECT model, label::INTEGER AS label, predicted, count(*)::BIGINT AS rows
FROM scored GROUP BY model, label, predicted"""

CORRECT_PREDICTIONS_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL}
SELECT loan_id, model, score, predicted, label::INTEGER AS label FROM scored WHERE predicted = label"""

ATTACH_LABELS_SQL = f"""WITH {L.VALID_LOANS_CTE_SQL}
SELECT DISTINCT s.loan_id, s.model, CASE WHEN isnan(s.score) THEN NULL ELSE s.score END AS score,
       s.predicted, v.label::INTEGER AS label
FROM loan_scores s JOIN valid v ON s.loan_id = v.id"""

# Every positive-negative pair compared directly: the definition of the area.
ROC_AUC_BY_MODEL_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL},
counts AS (SELECT model, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives FROM scored GROUP BY model),
pairs AS (
  SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u
  FROM scored p JOIN scored n ON p.model = n.model AND p.label = 1 AND n.label = 0
  GROUP BY p.model)
SELECT c.model, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN coalesce(u, 0) / (c.positives::DOUBLE * c.negatives) END AS area_under_roc
FROM counts c LEFT JOIN pairs USING (model)"""

PR_AUC_BY_MODEL_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL},
g AS (SELECT model, score, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY model, score),
c AS (SELECT model, score, pos, neg,
             sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model) AS p_all
      FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT *, tp / (tp + fp) AS prec,
             lag(tp) OVER (PARTITION BY model ORDER BY score DESC) AS tp0,
             lag(fp) OVER (PARTITION BY model ORDER BY score DESC) AS fp0
      FROM c)
SELECT model, CASE WHEN max(p_all) > 0 THEN sum(pos / p_all * (prec + coalesce(tp0 / (tp0 + fp0), prec)) / 2) END AS area_under_pr
FROM d GROUP BY model"""

HARD_PREDICTION_AREAS_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL},
c AS (SELECT model,
             count(*) FILTER (WHERE label = 1 AND predicted = 1)::DOUBLE AS tp,
             count(*) FILTER (WHERE label <> 1 AND predicted = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE label = 1 AND coalesce(predicted = 1, false) = false)::DOUBLE AS fn,
             count(*) FILTER (WHERE label <> 1 AND coalesce(predicted = 1, false) = false)::DOUBLE AS tn
      FROM scored GROUP BY model),
r AS (SELECT model,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r,
             CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0 END AS fpr,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1 END AS p,
             (tp + fn) / (tp + fp + fn + tn) AS b
      FROM c)
SELECT model, (1 + r - fpr) / 2 AS area_under_roc,
       r * p + (1 - r) * (p + b) / 2 AS area_under_pr,
       r * p + (1 - r) * (p + b) / 2 + r * (1 - p) / 2 AS legacy_area_under_pr
FROM r"""

CLASS_METRICS_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL},
k AS (SELECT * FROM (VALUES (0), (1)) t(cls)),
c AS (SELECT s.model, k.cls,
             count(*) FILTER (WHERE s.label = k.cls AND s.predicted = k.cls)::DOUBLE AS tp,
             count(*) FILTER (WHERE s.label <> k.cls AND s.predicted = k.cls)::DOUBLE AS fp,
             count(*) FILTER (WHERE s.label = k.cls AND coalesce(s.predicted = k.cls, false) = false)::DOUBLE AS fn,
             count(*) FILTER (WHERE s.label <> k.cls AND coalesce(s.predicted = k.cls, false) = false)::DOUBLE AS tn
      FROM scored s, k GROUP BY s.model, k.cls),
m AS (SELECT model, cls::VARCHAR AS class, (tp + fn)::BIGINT AS support,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
             CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0 END AS false_positive_rate
      FROM c),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT model, class, support, precision, recall, f1, false_positive_rate FROM f
UNION ALL
SELECT model, 'weighted', sum(support)::BIGINT,
       CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) ELSE 0 END,
       CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) ELSE 0 END,
       CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0 END,
       CASE WHEN sum(support) > 0 THEN sum(false_positive_rate * support) / sum(support) ELSE 0 END
FROM f GROUP BY model"""

WRITE_PREDICTION_PAIRS_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL}
SELECT '(' || coalesce(predicted::DOUBLE::VARCHAR, '') || ',' || label::DOUBLE::VARCHAR || ')' AS line
FROM scored WHERE model = 'rf_100'"""

EVALUATE_SCORES_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL},
acc AS ({ACCURACY_BY_MODEL_SQL}),
roc AS ({ROC_AUC_BY_MODEL_SQL}),
pr AS ({PR_AUC_BY_MODEL_SQL}),
models AS (SELECT DISTINCT model FROM loan_scores),
n AS (SELECT count(*) AS n_valid FROM valid)
SELECT m.model, coalesce(acc.rows, 0)::BIGINT AS scored, (n.n_valid - coalesce(acc.rows, 0))::BIGINT AS unscored,
       acc.accuracy, roc.area_under_roc, pr.area_under_pr
FROM models m CROSS JOIN n LEFT JOIN acc USING (model) LEFT JOIN roc USING (model) LEFT JOIN pr USING (model)"""

PRECISION_RECALL_CURVE_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL},
g AS (SELECT model, score, count(*) AS n, sum(label) AS pos FROM scored GROUP BY model, score),
c AS (SELECT model, score, sum(n) OVER w AS flagged, sum(pos) OVER w AS caught, sum(pos) OVER (PARTITION BY model) AS p
      FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
points AS (
  SELECT model, score AS threshold, flagged::BIGINT AS flagged, caught::BIGINT AS caught, caught / p AS recall, caught / flagged AS precision
  FROM c WHERE p > 0
  UNION ALL SELECT DISTINCT model, NULL, 0, 0, 0, 1 FROM c WHERE p > 0),
steps AS (SELECT *, coalesce((recall - lag(recall) OVER o) * (precision + lag(precision) OVER o) / 2, 0) AS step
          FROM points WINDOW o AS (PARTITION BY model ORDER BY flagged))
SELECT model, threshold, flagged, caught, recall, precision,
       sum(step) OVER (PARTITION BY model ORDER BY flagged ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS area
FROM steps"""

ATTACH_SCORES_SQL = f"""WITH s AS (
  SELECT DISTINCT loan_id, model, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, predicted, scored_at AT TIME ZONE 'UTC' AS scored_at
  FROM loan_scores WHERE model IN ('lr_base', 'rf_100')),
l AS (SELECT DISTINCT id, CASE WHEN loan_status IN ({L.BAD_STATUSES_SQL}) THEN 1
                               WHEN loan_status IN ({L.STANDARD_STATUSES_SQL}) THEN 0 END AS label FROM loans)
SELECT coalesce(l.id, a.loan_id, b.loan_id) AS id, l.id IS NOT NULL AS in_loans, l.label::INTEGER AS label,
       a.score AS lr_base_score, a.predicted AS lr_base_predicted, a.scored_at AS lr_base_scored_at,
       b.score AS rf_100_score, b.predicted AS rf_100_predicted, b.scored_at AS rf_100_scored_at
FROM l FULL JOIN (SELECT * FROM s WHERE model = 'lr_base') a ON l.id = a.loan_id
FULL JOIN (SELECT * FROM s WHERE model = 'rf_100') b ON coalesce(l.id, a.loan_id) = b.loan_id"""

# Each loan ranked by direct comparison with every loan of the other class.
COMPARE_MODELS_SQL = f"""WITH {L.SCORED_ROWS_CTE_SQL},
p AS (SELECT a.model AS a, b.model AS b, a.loan_id, a.label, a.score AS sa, b.score AS sb
      FROM scored a JOIN scored b ON a.loan_id = b.loan_id AND a.model < b.model),
v AS (SELECT x.a, x.b, x.loan_id, x.label,
             avg(CASE WHEN x.sa = y.sa THEN 0.5 WHEN (x.sa > y.sa) = (x.label = 1) THEN 1 ELSE 0 END) AS va,
             avg(CASE WHEN x.sb = y.sb THEN 0.5 WHEN (x.sb > y.sb) = (x.label = 1) THEN 1 ELSE 0 END) AS vb
      FROM p x LEFT JOIN p y ON x.a = y.a AND x.b = y.b AND x.label <> y.label GROUP BY ALL),
g AS (SELECT a, b, count(*) AS loans, count(*) FILTER (WHERE label = 1) AS bad,
             avg(va) FILTER (WHERE label = 1) AS area_a, avg(vb) FILTER (WHERE label = 1) AS area_b,
             var_samp(vb - va) FILTER (WHERE label = 1) AS of_bad, var_samp(vb - va) FILTER (WHERE label = 0) AS of_good FROM v GROUP BY a, b)
SELECT a AS model_a, b AS model_b, loans::BIGINT AS loans, bad::BIGINT AS bad, area_a, area_b, area_b - area_a AS difference,
       sqrt(of_bad / bad + of_good / (loans - bad)) AS standard_error FROM g"""
