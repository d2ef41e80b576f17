"""The loan preset end to end on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskprep.operators import models as MO
from riskprep.plans import loans as L
from riskprep.plans import modelling as MD
from riskprep.plans import preparation as PR
from riskprep.plans import profiling as PF
from riskprep.sources.tables import read_table

NON_INDICATOR = [
    "member_id", "loan_amnt", "funded_amnt", "funded_amnt_inv", "int_rate", "installment", "grade", "emp_length",
    "annual_inc", "dti", "delinq_2yrs", "inq_last_6mths", "open_acc", "pub_rec", "revol_bal", "revol_util",
    "total_acc", "out_prncp", "out_prncp_inv", "total_pymnt", "total_pymnt_inv", "total_rec_prncp", "total_rec_int",
    "total_rec_late_fee", "recoveries", "collection_recovery_fee", "last_pymnt_amnt", "collections_12_mths_ex_med",
    "acc_now_delinq", "tot_coll_amt", "tot_cur_bal", "installment_feat",
]


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return L.prepare_loans(read_table(spark, sf001, "loans"))


def test_prepared_table_shape_and_nulls(prepared):
    t = prepared.table
    cols = [c for c in t.columns if c not in ("id", "loan_status") and "_" in c and c not in NON_INDICATOR]
    assert [c for c in L.prepared_features(t) if c not in cols] == NON_INDICATOR
    assert all(c in t.columns for c in L.MODEL_FEATURES)
    nulls = t.select([F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in t.columns]).collect()[0]
    assert sum(nulls) == 0
    assert t.select("id").distinct().count() == t.count()
    assert dict(t.dtypes)["loan_status"] == "int" and dict(t.dtypes)["grade"] == "int"


def test_table_shape_stages(spark, sf001, prepared):
    rows = {r.stage: r for r in PF.table_shape(spark, sf001).collect()}
    assert [rows[s].step for s in ("read", "distinct", "valid", "encode")] == [1, 2, 3, 8]
    assert rows["encode"].columns == len(prepared.table.columns)
    assert rows["encode"].rows == prepared.table.count()
    assert rows["drop_list"].columns == rows["drop_constant"].columns - 11


def test_sparse_and_constant_drops(spark, sf001):
    sparse = PR.drop_sparse_columns(spark, sf001).columns
    assert "desc" not in sparse and "mths_since_last_delinq" not in sparse and "policy_code" in sparse
    const = PR.drop_constant_columns(spark, sf001).columns
    assert "policy_code" not in const and "desc" in const


def test_model_laws(spark, sf001, prepared):
    pdf = prepared.table.select(*L.MODEL_FEATURES, "loan_status").toPandas()
    x = pdf[list(L.MODEL_FEATURES)].to_numpy(float)
    y = pdf["loan_status"].to_numpy(float)
    w = np.array([r.weight for r in MD.train_logistic(spark, sf001).collect()])
    z = x @ w
    loss = np.sum(np.logaddexp(0, z) - y * z)
    assert loss <= len(y) * math.log(2)
    imp = MD.train_forest(spark, sf001).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0) and min(r.importance for r in imp) >= 0


def test_fixed_weight_scores_match_numpy(spark, sf001, prepared):
    pdf = prepared.table.select("id", *L.MODEL_FEATURES).toPandas().set_index("id")
    weights = read_table(spark, sf001, "model_weights").toPandas()
    got = MD.score_fixed_weights(spark, sf001).toPandas()
    for model, part in weights.groupby("model"):
        w = dict(zip(part.feature, part.weight))
        z = w.pop("(intercept)") + sum(pdf[f] * v for f, v in w.items())
        p = 1 / (1 + np.exp(-z))
        mine = got[got.model == model].set_index("id").probability.reindex(pdf.index)
        assert np.allclose(mine.to_numpy(), p.to_numpy(), rtol=1e-12, atol=1e-15)


def test_correlated_pairs_find_money_copies(spark, sf001, prepared):
    rows = MD.correlated_pairs(spark, sf001).collect()
    pairs = {(r.col_a, r.col_b) for r in rows}
    assert ("loan_amnt", "funded_amnt") in pairs and ("funded_amnt", "funded_amnt_inv") in pairs
    order = {c: i for i, c in enumerate(prepared.table.columns)}
    assert all(order[r.col_a] < order[r.col_b] and abs(r.r) > 0.9 for r in rows)


def _numpy_elimination(x, y, features, keep):
    """Single-machine recursive elimination with the same objective
    (summed log-loss plus 0.5 |w|^2 on raw weights, free intercept), solved
    by Newton steps with Armijo backtracking to a tight tolerance."""
    mu = x.mean(0)
    sd = x.std(0, ddof=1)
    const = sd == 0
    sd[const] = 1.0
    z = (x - mu) / sd
    z[:, const] = 0.0
    remaining = list(range(len(features)))
    dropped = []
    b = np.zeros(len(remaining) + 1)
    while len(remaining) > keep:
        a = np.hstack([z[:, remaining], np.ones((len(z), 1))])
        pen = np.r_[1.0 / sd[remaining] ** 2, 0.0]

        def objective(v):
            t = a @ v
            return np.sum(np.logaddexp(0.0, t) - y * t) + 0.5 * np.sum(pen * v * v)

        for _ in range(500):
            p = 0.5 * (1.0 + np.tanh(0.5 * (a @ b)))
            g = a.T @ (p - y) + pen * b
            h = (a * (p * (1 - p))[:, None]).T @ a + np.diag(pen) + 1e-12 * np.eye(len(b))
            d = np.linalg.solve(h, g)
            if np.max(np.abs(d)) < 1e-9 * max(1.0, np.max(np.abs(b))):
                b = b - d
                break
            t, f0 = 1.0, objective(b)
            while objective(b - t * d) > f0 - 1e-4 * t * (g @ d) and t > 1e-12:
                t *= 0.5
            b = b - t * d
        w = b[:-1] / sd[remaining]
        w[const[remaining]] = 0.0
        i = int(np.argmax(np.abs(w) <= np.abs(w).min() * (1 + 1e-6)))  # of tied weights the first
        dropped.append(remaining[i])
        kept = [j for j in range(len(remaining)) if j != i]
        b = np.r_[b[kept], b[-1]]
        remaining = [remaining[j] for j in kept]
    rank = {features[i]: 1 for i in remaining}
    for r, j in enumerate(reversed(dropped)):
        rank[features[j]] = r + 2
    return rank


def test_rfe_ranking_matches_numpy_elimination(spark, data_root):
    sf = data_root.rstrip("/") + "/sf0.001"
    table = L.prepare_loans(read_table(spark, sf, "loans")).table
    features = L.prepared_features(table)
    pdf = table.toPandas()
    expected = _numpy_elimination(pdf[features].to_numpy(float), pdf[L.LABEL].to_numpy(float), features, MD.RFE_KEEP)
    got = {r.feature: (r["rank"], r.selected) for r in MD.rfe_ranking(spark, sf).collect()}
    assert {f: v[0] for f, v in got.items()} == expected
    assert all(sel == (rank == 1) for rank, sel in got.values())

    kept = [f for f in features if expected[f] == 1 and f not in L.REDUNDANT_FEATURES]
    r = np.corrcoef(pdf[kept].to_numpy(float), rowvar=False)
    pairs = {(row.col_a, row.col_b): row.r for row in MD.pruned_correlation_matrix(spark, sf).collect()}
    assert len(pairs) == len(kept) * (len(kept) - 1) // 2
    for i, a in enumerate(kept):
        for j in range(i + 1, len(kept)):
            want = r[i, j]
            if np.isfinite(want):
                assert pairs[(a, kept[j])] == pytest.approx(want, abs=1e-9)
            else:
                assert pairs[(a, kept[j])] is None


def test_scaled_elimination_matches_numpy(spark, data_root):
    sf = data_root.rstrip("/") + "/sf0.001"
    prepared = L.prepare_loans(read_table(spark, sf, "loans"))
    features, flags = L.prepared_features(prepared.table), set(L.indicator_columns(prepared.preparation))
    pdf = prepared.table.toPandas()
    x = pdf[features].to_numpy(float)
    sd = x.std(axis=0)
    flag = np.array([f in flags for f in features])
    x = np.where(flag, x, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1))
    expected = _numpy_elimination(x, pdf[L.LABEL].to_numpy(float), features, MD.RFE_KEEP)
    got = {r.feature: (r["rank"], r.selected) for r in MD.rfe_ranking_scaled(spark, sf).collect()}
    assert got == {f: (rank, rank == 1) for f, rank in expected.items()}


def test_unconverged_fit_is_an_error(spark):
    rows = spark.range(40).selectExpr("CAST(id AS DOUBLE) AS x", "CAST(id % 7 > 2 AS INT) AS y")
    solver = MO.LogisticNewton(rows, ["x"], "y")
    with pytest.raises(RuntimeError, match="not converged after 2 passes"):
        solver.fit(max_iter=2)
    solver.close()
