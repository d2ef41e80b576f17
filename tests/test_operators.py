"""Hand-sized cases for the operators, built in the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskprep.functions.cleaning import normalize_nulls, parse_decimal
from riskprep.functions.labels import binarize_text_label, status_label
from riskprep.operators import clean as C
from riskprep.operators import encode as E
from riskprep.operators import metrics as M
from riskprep.operators import profile as P
from riskprep.operators import vectors as V


def test_tokens_and_nan_become_null(spark):
    df = spark.createDataFrame([("n/a", float("nan")), ("NA", 1.0), (" x ", None), ("", 2.0)], "t string, d double")
    rows = normalize_nulls(df).collect()
    assert [r.t for r in rows] == [None, None, " x ", None]
    assert [r.d for r in rows] == [None, 1.0, None, 2.0]


def test_parse_decimal_keeps_percent_texts_out(spark):
    df = spark.createDataFrame([(" 1.5 ",), (None,), ("13.5%",), ("-2",), ("1.",), (".5",)], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [1.5, None, None, -2.0, None, None]


def test_status_label_and_text_rule(spark):
    df = spark.createDataFrame([("Default",), ("Charged Off",), ("Charged Off ",), (None,)], "s string")
    assert [r[0] for r in df.select(status_label(F.col("s"))).collect()] == [0, 1, None, None]
    t = spark.createDataFrame([("1",), ("l",), ("1.0",), (" 1",), ("0",), (None,)], "s string")
    assert [r[0] for r in t.select(binarize_text_label(F.col("s"))).collect()] == [1, 1, 0, 0, 0, 0]


def test_drop_sparse_and_constant(spark):
    rows = [(i, None if i == 0 else 1, None if i < 2 else 2) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, a int, b int")
    assert C.drop_sparse_columns(df, 0.9).columns == ["id", "a"]
    df2 = spark.createDataFrame([(1, 1, None, 1), (1, None, None, 2)], "c1 int, c2 int, c3 int, c4 int")
    assert C.drop_constant_columns(df2).columns == ["c3", "c4"]


def test_drop_columns_is_strict(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert C.drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        C.drop_columns(df, ["zz"])


def test_impute_mean_in_double(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert [r.x for r in C.impute_mean(df).collect()] == [1.0, 2.0, 1.5]


def test_fill_strings(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "s string, n int")
    assert [r.s for r in C.fill_strings(df).collect()] == ["a", "Unknown"]


def test_recode_modes(spark):
    df = spark.createDataFrame([("Default",), ("Charged Off",), ("odd",)], "s string")
    from riskprep.functions.labels import STATUS_LABELS

    assert [r.s for r in E.recode(df, "s", STATUS_LABELS, on_unmapped="null").collect()] == [0, 1, None]
    with pytest.raises(Exception):
        E.recode(df, "s", STATUS_LABELS, on_unmapped="error").collect()


def test_one_hot_names_and_nulls(spark):
    df = spark.createDataFrame([("Not Verified",), ("Verified",), (None,)], "v string")
    out = E.one_hot(df, ["v"])
    assert out.columns == ["v_Not_Verified", "v_Verified"]
    assert [tuple(r) for r in out.collect()] == [(1, 0), (0, 1), (0, 0)]


def test_installment_ratio_edge_cases(spark):
    df = spark.createDataFrame([(100.0, 11999.0), (100.0, 0.0), (100.0, -1.0)], "installment double, annual_inc double")
    burden = F.try_divide(F.col("installment"), (F.col("annual_inc") + 1) / 12)
    got = [r[0] for r in df.select(burden).collect()]
    assert got[0] == pytest.approx(0.1) and got[1] == pytest.approx(1200.0) and got[2] is None


def test_null_fractions_and_string_nulls(spark):
    rows = [(i, None if i < 2 else 1.0, None if i < 3 else "x") for i in range(10)]
    df = spark.createDataFrame(rows + rows[:3], "id int, a double, b string")
    out = P.null_fractions(df, 0.2, key="id").collect()
    assert [(r.column_name, r.fraction, r["rank"]) for r in out] == [("b", 0.3, 1)]
    s = P.string_null_counts(df, key="id").collect()
    assert [(r.column_name, r.nulls) for r in s] == [("b", 3)]


def test_distinct_counts_exact_and_approx(spark):
    df = spark.createDataFrame([(1, 0.0, "a"), (2, -0.0, "a "), (2, None, None), (3, 1.5, "a")], "i long, d double, s string")
    got = {r.column_name: r.distinct_values for r in P.distinct_counts(df).collect()}
    assert got == {"i": 3, "d": 2, "s": 2}
    est = {r.column_name: r.distinct_estimate for r in P.approx_distinct_counts(df).collect()}
    assert est == {"i": 3.0, "d": pytest.approx(2.0, abs=1), "s": 2.0}


def test_head_and_tail_skip_copies(spark):
    rows = [(k, f"r{k}") for k in [5, 1, 1, 1, 1, 1, 1, 2, 9, 3, 4, 7, 7]]
    df = spark.createDataFrame(rows, "id long, v string")
    assert [r.id for r in P.head_distinct(df, "id", 5).collect()] == [1, 2, 3, 4, 5]
    assert [r.id for r in P.head_distinct(df, "id", 3, descending=True).collect()] == [5, 7, 9]


def test_hard_prediction_areas(spark):
    rows = [(1, 1)] * 3 + [(0, 1)] * 2 + [(1, 0)] * 1 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    acc = M.accuracy(df).collect()[0]
    assert acc.accuracy == pytest.approx(0.7)
    r = M.hard_prediction_areas(df).collect()[0]
    assert r.area_under_roc == pytest.approx(0.708333, abs=1e-6)
    assert r.area_under_pr == pytest.approx(0.575)
    assert r.legacy_area_under_pr == pytest.approx(0.725)
    roc = M.roc_auc(df.withColumn("s", F.col("prediction").cast("double")), "label", "s").collect()[0]
    pr = M.pr_auc(df.withColumn("s", F.col("prediction").cast("double")), "label", "s").collect()[0]
    assert roc.area_under_roc == pytest.approx(0.708333, abs=1e-6)
    assert pr.area_under_pr == pytest.approx(0.575)


def _brute_auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def _brute_pr(y, s):
    order = np.argsort(-s, kind="stable")
    P_ = y.sum()
    area, prev_r, prev_p = 0.0, 0.0, None
    for t in np.unique(s)[::-1]:
        sel = s >= t
        tp, fp = (y[sel] == 1).sum(), (y[sel] == 0).sum()
        r, p = tp / P_, tp / (tp + fp)
        if prev_p is None:
            prev_p = p
        area += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    del order
    return area


def test_exact_areas_match_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 3000
    y = (rng.random(n) < 0.2).astype(int)
    s = np.round(rng.random(n) * 0.6 + 0.3 * y, 2)
    df = spark.createDataFrame([(int(a), float(b), "m") for a, b in zip(y, s)], "label int, score double, model string")
    roc = M.roc_auc(df, "label", "score", by="model", ).collect()[0]
    pr = M.pr_auc(df, "label", "score", by="model").collect()[0]
    assert roc.area_under_roc == pytest.approx(_brute_auc(y, s), abs=1e-12)
    assert pr.area_under_pr == pytest.approx(_brute_pr(y, s), abs=1e-12)
    binned = M.binned_roc_auc(df, "label", "score", by="model").collect()[0]
    assert binned.area_under_roc == pytest.approx(roc.area_under_roc, rel=0.01)
    # Counts before each score are the same by a direct sum.
    few = M.exclusive_running_sums(M.score_counts(df, ["model"], "label", "score"), ["model"], "__s", ["neg"])
    u = few.select(F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") * 0.5))).collect()[0][0]
    assert u / (y.sum() * (n - y.sum())) == pytest.approx(roc.area_under_roc, abs=1e-12)


def test_class_metrics_weighted(spark):
    rows = [(1, 1)] * 3 + [(0, 1)] * 2 + [(1, 0)] * 1 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    out = {r["class"]: r for r in M.class_metrics(df).collect()}
    assert out["1"].precision == pytest.approx(0.6) and out["1"].recall == pytest.approx(0.75)
    assert out["0"].precision == pytest.approx(0.8) and out["0"].recall == pytest.approx(4 / 6)
    assert out["1"].false_positive_rate == pytest.approx(2 / 6)
    assert out["weighted"].support == 10
    assert out["weighted"].recall == pytest.approx(0.7)


def test_standardize_and_pca(spark):
    df = spark.createDataFrame([(11.0, 1.0), (12.0, 1.0), (13.0, 1.0)], "a double, b double")
    z = [r.features for r in V.standardize_array(df, ["a", "b"], ddof=1).collect()]
    assert [v[0] for v in z] == pytest.approx([-1.0, 0.0, 1.0]) and all(v[1] == 0.0 for v in z)
    zp = [r.a for r in V.standardize_columns(df, ["a"], ddof=0).collect()]
    assert zp == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    comps, _ = V.principal_components(df.select("b", "a"), ["b", "a"], 1)
    proj = [r.c[0] for r in V.project(df.select("b", "a"), ["b", "a"], comps, "c").collect()]
    assert [abs(v) for v in proj] == pytest.approx([11.0, 12.0, 13.0])


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], ",".join(f"c{i} double" for i in range(6)))
    comps, vals = V.principal_components(df, [f"c{i}" for i in range(6)], 3)
    w, v = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(w)[::-1][:3]
    assert vals == pytest.approx(w[order], rel=1e-8)
    for j in range(3):
        assert abs(float(np.dot(comps[:, j], v[:, order[j]]))) == pytest.approx(1.0, abs=1e-8)
        assert comps[np.argmax(np.abs(comps[:, j])), j] > 0


def test_missingness_by_key_range_matches_brute_force(spark):
    rows = [
        (1, "a", None), (1, "a", None),          # a re-sent copy counts once
        (2, None, 5.0), (3, "c", 1.0), (4, None, None),
        (40, "x", 2.0), (41, None, 3.0),        # ids 5..39 leave empty ranges
        (None, None, 1.0), (None, None, 1.0),   # null key: its own range
    ]
    df = spark.createDataFrame(rows, "id long, s string, v double")
    got = {(r.key_range, r.column_name): (r.range_start, r.range_end, r.rows, r.null_share)
           for r in P.missingness_by_key_range(df, "id", ranges=4).collect()}
    lo, span, ranges = 1, 41, 4
    distinct = {r[0]: r for r in rows}
    expected = {}
    for b in range(1, ranges + 1):
        start = lo + math.ceil((b - 1) * span / ranges)
        end = lo + math.ceil(b * span / ranges) - 1
        members = [r for k, r in distinct.items() if k is not None and start <= k <= end]
        for pos, name in enumerate(["id", "s", "v"]):
            if members:
                share = sum(r[pos] is None for r in members) / len(members)
                expected[(b, name)] = (start, end, len(members), share)
    expected.update({(None, "id"): (None, None, 1, 1.0), (None, "s"): (None, None, 1, 1.0),
                     (None, "v"): (None, None, 1, 0.0)})
    assert got == expected
    assert {k[0] for k in got} == {1, 4, None}


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 6.0)], "a double, k double, b double")
    out = {(r.col_a, r.col_b): r.r for r in V.correlation_long(df, ["a", "k", "b"]).collect()}
    assert out[("a", "k")] is None and out[("k", "b")] is None
    assert out[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 6])[0, 1])


def test_newton_fit_is_the_penalized_optimum(spark):
    from riskprep.operators.models import LogisticNewton

    rng = np.random.default_rng(2)
    n = 800
    x = np.column_stack([rng.normal(size=n) * 1000, rng.normal(size=n), np.ones(n) * 7.0])
    y = (x[:, 0] / 1000 + x[:, 1] + rng.normal(size=n) > 0).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, k double, y double")
    solver = LogisticNewton(df, ["a", "b", "k"], "y")
    try:
        w, b = solver.fit(None, l2=1.0, tol=1e-10, max_iter=60)
    finally:
        solver.close()
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x[:, :2].T @ (p - y) + w[:2]
    assert np.abs(grad_w).max() < 1e-4 and abs((p - y).sum()) < 1e-6 and w[2] == 0.0


def test_newton_fit_converges_on_nearly_separable_classes(spark):
    from riskprep.operators.models import LogisticNewton

    rng = np.random.default_rng(5)
    n = 600
    a = rng.normal(size=n) * 5000
    b = rng.normal(size=n)
    y = (a > 0).astype(float)
    x = np.column_stack([a, b])
    df = spark.createDataFrame([(float(r[0]), float(r[1]), float(t)) for r, t in zip(x, y)], "a double, b double, y double")
    solver = LogisticNewton(df, ["a", "b"], "y")
    try:
        w, c = solver.fit(None, l2=1.0, tol=1e-10, max_iter=100)
        steps = solver.steps
    finally:
        solver.close()
    p = 0.5 * (1.0 + np.tanh(0.5 * (x @ w + c)))
    assert steps < 100
    assert np.abs(x[:, 1] @ (p - y) + w[1]) < 1e-6
    assert np.abs(x[:, 0] @ (p - y) + w[0]) < 1e-6 * np.abs(x[:, 0]).sum()
    assert abs((p - y).sum()) < 1e-6


def test_newton_fit_recovers_from_a_far_start(spark):
    """The first full steps overshoot, so shorter ones are needed."""
    from riskprep.operators.models import LogisticNewton

    rng = np.random.default_rng(6)
    x = rng.normal(size=400)
    y = (x + rng.normal(size=400) > 0).astype(int)
    solver = LogisticNewton(spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "x double, y int"), ["x"], "y")
    try:
        near = solver.fit(tol=1e-10)
        far = solver.fit(tol=1e-10, init=[30.0, 0.0])
    finally:
        solver.close()
    assert [far[0][0], far[1]] == pytest.approx([near[0][0], near[1]], abs=1e-8)


def test_packed_rows_keep_every_value(spark):
    from riskprep.operators.models import packed_rows, sum_over_rows

    rows = [(0.0, 127.0, 0.1, 1), (1.0, -128.0, 1e18, 0), (1.0, 300.0, -2.5, 1)]
    packed = packed_rows(spark.createDataFrame(rows, "a double, b double, c double, y int").coalesce(1), ["a", "b", "c"], "y")
    sums = sum_over_rows(packed, lambda x: np.array([np.dot(v.astype(float), v) for v in x]), 4)
    assert sums.tolist() == [sum(float(r[i]) ** 2 for r in rows) for i in range(4)]


def test_attach_and_append(spark):
    from riskprep.operators.combine import append_rows, attach_columns, attach_labels

    a = spark.createDataFrame([(1, 10.0), (2, 20.0)], "id long, x double")
    b = spark.createDataFrame([(2, "b"), (3, "c")], "id long, y string")
    out = {r.id: (r.x, r.y) for r in attach_columns(a, b, "id").collect()}
    assert out == {1: (10.0, None), 2: (20.0, "b"), 3: (None, "c")}
    with pytest.raises(ValueError):
        attach_columns(a, a, "id")
    both = append_rows(a, a)
    assert both.count() == 4 and both.where("is_synthetic").count() == 2
    preds = spark.createDataFrame([(1, 1), (9, 0)], "loan_id long, p int")
    labels = spark.createDataFrame([(1, 0)], "id long, label int")
    assert [tuple(r) for r in attach_labels(preds, labels, "loan_id", "id").collect()] == [(1, 1, 0)]


def test_score_with_fitted_model(spark):
    from riskprep.operators.combine import score
    from riskprep.operators.models import train_logistic

    rows = [(i, float(i % 10), int(i % 10 >= 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, x double, y int")
    model = train_logistic(df, ["x"], "y", fit_intercept=True, reg=0.1)
    out = score(model, df, ["x"], keep=["id", "y"]).collect()
    assert sum(int(r.prediction) == r.y for r in out) / len(out) > 0.9
    assert all(0.0 <= r.probability <= 1.0 for r in out)
