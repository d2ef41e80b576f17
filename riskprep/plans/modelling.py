"""Jobs over the prepared modelling table: vectors, correlation, principal
components, feature selection, model fits, fixed-weight scoring, splits and
neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.operators import forest as FO
from riskprep.operators import metrics as M
from riskprep.operators import models as MO
from riskprep.operators import neighbors as N
from riskprep.operators import sampling as S
from riskprep.operators import selection as SE
from riskprep.operators import vectors as V
from riskprep.plans import loans as L
from riskprep.sources.tables import new_output_dir, read_table, saved, short_methods

RFE_KEEP = 30
PCA_COMPONENTS = 30


def prepared(spark: SparkSession, data_dir: str) -> L.PreparedLoans:
    return L.prepare_loans(read_table(spark, data_dir, "loans"))


def stored(spark: SparkSession, data_dir: str) -> L.PreparedLoans:
    return L.stored_loans(read_table(spark, data_dir, "loans"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, the 17 model features as an array in the trainer's order, label."""
    t = prepared(spark, data_dir).table
    return V.assemble_array(t, L.MODEL_FEATURES, "features", keep=[L.KEY, L.LABEL]).select(
        L.KEY, "features", F.col(L.LABEL).alias("label"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 model features as z-scores (mean, sample sd; constant gives 0)."""
    t = prepared(spark, data_dir).table
    return V.standardize_array(t, L.MODEL_FEATURES, "features", keep=[L.KEY], ddof=1)


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of every prepared column that is neither key,
    label nor a one-hot indicator."""
    p = prepared(spark, data_dir)
    indicators = set(L.indicator_columns(p.preparation))
    cols = [c for c in L.prepared_features(p.table) if c not in indicators]
    return V.standardize_columns(p.table, cols, ddof=0, keep=[L.KEY])


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared loan projected on the 30 leading principal components."""
    t = prepared(spark, data_dir).table
    feats = L.prepared_features(t)
    comps, _ = V.principal_components(t, feats, PCA_COMPONENTS)
    return V.project(t, feats, comps, "components", keep=[L.KEY])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of prepared features, as a long table."""
    t = prepared(spark, data_dir).table
    return V.correlation_long(t, L.prepared_features(t))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature pairs with |r| above 0.9; each col_b is redundant."""
    t = prepared(spark, data_dir).table
    return V.correlated_pairs(t, L.prepared_features(t), 0.9)


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared feature list without the eight known duplicates."""
    t = prepared(spark, data_dir).table
    kept = SE.prune_features(L.prepared_features(t), L.REDUNDANT_FEATURES)
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(kept)], "feature string, position int")


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every prepared feature in a 10-tree forest (seed 123)."""
    t = stored(spark, data_dir).table
    return SE.forest_importance(t, L.prepared_features(t), L.LABEL, trees=10, seed=123)


def cumulative_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest importances, largest first, with their running total."""
    return SE.cumulative_importance(forest_importance(spark, data_dir).select("feature", "importance"))


def rfe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive elimination of prepared features down to 30."""
    t = stored(spark, data_dir).table
    return SE.rfe(t, L.prepared_features(t), L.LABEL, n_select=RFE_KEEP)


def rfe_ranking_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same elimination on standardized values (0/1 indicators stay as they
    are), so that a column's unit does not decide its rank."""
    p = stored(spark, data_dir)
    feats, indicators = L.prepared_features(p.table), L.indicator_columns(p.preparation)
    scaled = V.standardize_columns(p.table, SE.prune_features(feats, indicators), ddof=0, keep=[L.KEY, L.LABEL, *indicators])
    return SE.rfe(scaled, feats, L.LABEL, n_select=RFE_KEEP)


def _survivors(ranks: DataFrame, feats) -> list[str]:
    """Selected features of an elimination, in table order."""
    chosen = {r["feature"] for r in ranks.where("selected").collect()}
    return [f for f in feats if f in chosen]


def pruned_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair among the elimination survivors once the
    eight known duplicates are removed: the second correlation check of the
    selection, showing what redundancy is left in the final feature set."""
    t = stored(spark, data_dir).table
    feats = L.prepared_features(t)
    survivors = _survivors(SE.rfe(t, feats, L.LABEL, n_select=RFE_KEEP), feats)
    return V.correlation_long(t, SE.prune_features(survivors, L.REDUNDANT_FEATURES))


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elimination rank, pruning and forest importance of every feature."""
    t = stored(spark, data_dir).table
    feats = L.prepared_features(t)
    ranks = SE.rfe(t, feats, L.LABEL, n_select=RFE_KEEP)
    kept = SE.prune_features(_survivors(ranks, feats), L.REDUNDANT_FEATURES)
    imp = SE.cumulative_importance(
        SE.forest_importance(t, kept, L.LABEL, trees=10, seed=123).select("feature", "importance"))
    pruned = F.col("selected") & F.col("feature").isin(*L.REDUNDANT_FEATURES)
    return ranks.join(imp, "feature", "left").select(
        "feature", ranks["rank"].alias("rfe_rank"), "selected",
        pruned.alias("pruned"), "importance", imp["rank"].alias("importance_rank"), "cumulative")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the reference logistic model: no intercept, no penalty."""
    t = stored(spark, data_dir).table
    model = MO.train_logistic(t, L.MODEL_FEATURES, L.LABEL, fit_intercept=False, reg=0.0, max_iter=100, tol=1e-6)
    return MO.weights_frame(spark, L.MODEL_FEATURES, model.coefficients.toArray())


def train_logistic_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling statistics and standardized-scale weights, with intercept."""
    t = stored(spark, data_dir).table
    means, sds, model = MO.train_logistic_scaled(t, L.MODEL_FEATURES, L.LABEL)
    w = model.coefficients.toArray()
    rows = [(f, m, s, float(x)) for f, m, s, x in zip(L.MODEL_FEATURES, means, sds, w)]
    rows.append(("(intercept)", None, None, float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, mean double, sd double, weight double")


def train_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-descent logistic weights with L2 0.01, after every step."""
    t = prepared(spark, data_dir).table
    history = MO.train_logistic_gd(t, L.MODEL_FEATURES, L.LABEL, iterations=500, step=1e-4, l2=0.01, tol=1e-3)
    return spark.createDataFrame([(step, f, w) for step, weights in enumerate(history, 1) for f, w in zip(L.MODEL_FEATURES, weights, strict=True)],
                                 "step int, feature string, weight double")


def train_logistic_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights per grade of a softmax model of the grade on the 17 features."""
    t = stored(spark, data_dir).table
    found = MO.train_logistic_multiclass(t, L.MODEL_FEATURES, "grade")
    return spark.createDataFrame([(grade, f, w) for grade, weights in found.items() for f, w in zip(L.MODEL_FEATURES, weights, strict=True)],
                                 "grade int, feature string, weight double")


def tune_application_model(spark: SparkSession, data_dir: str, penalties=(0.001, 0.01, 0.1, 1.0), folds: int = 5, model_path: str | None = None) -> DataFrame:
    """Choose the penalty of a default model for new applications, which sees
    only what is known when a loan is issued. One row per penalty: log-loss and
    ROC area over all loans, each judged by a model fitted on the other folds, and
    whether it was chosen. The chosen model is refitted on all loans and written
    to ``model_path`` (a new shared folder by default) as a table that
    ``score_with_weights`` reads."""
    t = prepared(spark, data_dir).table
    feats = SE.prune_features(L.prepared_features(t), ("member_id", *L.KNOWN_LATER))
    with short_methods(spark):
        t = saved(t.select(F.pmod(L.KEY, F.lit(folds)).alias("__fold"), *feats, L.LABEL), "applications")
    scored = saved(MO.cross_validate(t, feats, L.LABEL, "__fold", penalties), "application-scores")
    areas = M.roc_auc(scored, "label", "probability", by="penalty").select("penalty", "area_under_roc")
    rows = scored.groupBy("penalty").agg(F.avg("loss").alias("log_loss")).join(areas, "penalty").collect()
    best = min(rows, key=lambda r: (r["log_loss"], r["penalty"]))["penalty"]
    weights, intercept = MO.train_penalized(t, feats, L.LABEL, [best])[best]
    MO.weights_frame(spark, weights, weights.values(), intercept).select(F.lit("application").alias("model"), "*").write.parquet(
        model_path or new_output_dir(spark, "application-model"))
    return spark.createDataFrame([(r["penalty"], r["log_loss"], r["area_under_roc"], r["penalty"] == best) for r in rows],
                                 "penalty double, log_loss double, area_under_roc double, chosen boolean")


def outcome_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each prepared feature alone separates bad from good loans."""
    t = prepared(spark, data_dir).table
    return M.class_separation(t, L.prepared_features(t), L.LABEL)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the 100-tree, depth-8, 81-bin Gini forest."""
    t = stored(spark, data_dir).table
    model = FO.train_forest(t, L.MODEL_FEATURES, L.LABEL, trees=100, max_depth=8, max_bins=81, seed=0)
    return MO.importance_frame(spark, L.MODEL_FEATURES, model.importances)


def score_fixed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and prediction of every prepared loan under each stored
    logistic model."""
    t = prepared(spark, data_dir).table
    weights = read_table(spark, data_dir, "model_weights")
    out = MO.score_with_weights(t.select(L.KEY, *L.MODEL_FEATURES, L.LABEL), weights, L.KEY, keep=[L.LABEL])
    return out.select(L.KEY, "model", "probability", "prediction", F.col(L.LABEL).alias("label"))


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(30%) of prepared loans in test, seeded."""
    t = prepared(spark, data_dir).table.select(L.KEY, L.LABEL)
    return S.split_exact(t, L.KEY, 0.3, seed=0).select(L.KEY, "split", F.col(L.LABEL).alias("label"))


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared loan in test with chance 0.3, seeded by its id."""
    t = prepared(spark, data_dir).table.select(L.KEY)
    return S.split_random(t, L.KEY, 0.3, seed=0)


def _minority(t: DataFrame) -> DataFrame:
    minority, _, _ = S.minority_label(t, L.LABEL)
    return t.where(F.col(L.LABEL) == minority)


def class_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five nearest same-class loans of every minority-class loan."""
    t = stored(spark, data_dir).table
    return N.class_neighbors(_minority(t), L.KEY, L.prepared_features(t), k=5)


def approx_class_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest same-class loans, linear in the class size."""
    t = stored(spark, data_dir).table
    return N.approx_class_neighbors(_minority(t), L.KEY, L.prepared_features(t), k=5)
