"""Model fits, training sets and evaluations of the loan preset, each checked
against NumPy on the rows of the prepared table."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskprep.operators import metrics as M
from riskprep.operators import models as MO
from riskprep.plans import loans as L
from riskprep.plans import modelling as MD
from riskprep.sources.tables import read_table


@pytest.fixture(scope="module")
def table(spark, sf001):
    return L.prepare_loans(read_table(spark, sf001, "loans")).table


@pytest.fixture(scope="module")
def frame(table):
    return table.toPandas()


def test_dropped_columns_are_not_read_and_nothing_is_cached(table, capsys):
    table.explain("formatted")
    plan = capsys.readouterr().out
    assert "InMemoryTableScan" not in plan
    assert not [c for c in ("desc", "url", "emp_title", "mths_since_last_record") if f"{c}:" in plan]


def test_stored_loans_are_not_prepared_again(spark, sf001, frame, capsys):
    stored = MD.stored(spark, sf001).table
    stored.explain("formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Aggregate" not in plan and "Exchange" not in plan
    again = stored.toPandas()
    assert again.sort_values("id", ignore_index=True).equals(frame.sort_values("id", ignore_index=True))


def test_only_repeated_loans_are_compared(spark, data_root, capsys):
    raw = read_table(spark, data_root.rstrip("/") + "/sf0.001", "loans")
    twice = raw.union(raw.where("id % 3 = 0"))
    L.loans_once(twice).explain()
    assert "Exchange" not in capsys.readouterr().out
    # Rows of one key that are no copies of each other are different loans.
    differing = twice.union(raw.where("id % 5 = 0").withColumn("total_pymnt", F.col("total_pymnt") + 1))
    assert L.loans_once(differing) is None
    for loans in (twice, differing):
        want, got = (t.toPandas().sort_values(["id", "total_pymnt"], ignore_index=True) for t in (L.prepare_loans(loans).table, L.compact_loans(loans).table))
        assert got.equals(want)


def test_gradient_descent_returns_each_step(spark, sf001, frame):
    rows = MD.train_logistic_gd(spark, sf001).toPandas()
    steps = rows.pivot(index="step", columns="feature", values="weight")[list(L.MODEL_FEATURES)].to_numpy()
    x, y = frame[list(L.MODEL_FEATURES)].to_numpy(float), frame["loan_status"].to_numpy(float)
    last = np.zeros(x.shape[1])
    for t, w in enumerate(steps, 1):
        eta = 1e-4 / math.sqrt(t)
        gradient = x.T @ (0.5 * (1 + np.tanh(x @ last / 2)) - y) / len(y)
        assert np.abs(last * (1 - 0.01 * eta) - eta * gradient - w).max() <= 1e-6 * max(np.linalg.norm(w), 1)
        stops = t >= 2 and np.linalg.norm(w - last) < 1e-3 * max(np.linalg.norm(w), 1)
        assert stops == (t == len(steps)) or len(steps) == 500
        last = w


def _softmax_loss(x, classes, w):
    z = x @ w.T
    top = z.max(axis=1, keepdims=True)
    return float(np.mean(np.log(np.exp(z - top).sum(axis=1)) + top[:, 0] - z[np.arange(len(x)), classes]))


def _best_softmax_loss(x, classes, count):
    """Newton steps with halving on standardized columns, to a far lower
    gradient than the fit under test needs."""
    x = x / np.maximum(np.sqrt((x**2).mean(axis=0)), 1e-300)
    d, w = x.shape[1], np.zeros((count, x.shape[1]))
    target = np.eye(count)[classes]
    loss = _softmax_loss(x, classes, w)
    for _ in range(200):
        z = x @ w.T
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        gradient = ((p - target).T @ x / len(x)).ravel()
        hessian = np.zeros((count * d, count * d))
        for a in range(count):
            for b in range(count):
                weight = p[:, a] * ((a == b) - p[:, b])
                hessian[a * d : (a + 1) * d, b * d : (b + 1) * d] = (x * weight[:, None]).T @ x / len(x)
        step = np.linalg.lstsq(hessian + 1e-10 * np.eye(count * d), gradient, rcond=None)[0].reshape(count, d)
        size = 1.0
        while size > 1e-6 and _softmax_loss(x, classes, w - size * step) > loss:
            size /= 2
        new = _softmax_loss(x, classes, w - size * step)
        if loss - new < 1e-7:
            break
        w, loss = w - size * step, new
    return loss


def test_softmax_fit_reaches_the_lowest_loss(spark, sf001, frame):
    rows = MD.train_logistic_multiclass(spark, sf001).toPandas()
    assert np.isfinite(rows["weight"]).all()
    known = frame[frame["grade"].notna()]
    x, grades = known[list(L.MODEL_FEATURES)].to_numpy(float), sorted(known["grade"].unique())
    w = rows.pivot(index="grade", columns="feature", values="weight").loc[grades, list(L.MODEL_FEATURES)].to_numpy()
    classes = np.searchsorted(grades, known["grade"])
    assert _softmax_loss(x, classes, w) <= _best_softmax_loss(x, classes, len(grades)) + 0.01


def test_softmax_fit_of_made_up_classes(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 3)) * [1, 1000, 0.001]
    y = (x / [1, 1000, 0.001] + rng.gumbel(size=(600, 3)) * 0.5).argmax(axis=1) * 10
    rows = [(*map(float, r), int(c)) for r, c in zip(x, y, strict=True)] + [(1.0, 2.0, 3.0, None)]
    found = MO.train_logistic_multiclass(spark.createDataFrame(rows, "a double, b double, c double, y int"), ["a", "b", "c"], "y")
    assert list(found) == [0, 10, 20]
    assert _softmax_loss(x, y // 10, np.array(list(found.values()))) <= _best_softmax_loss(x, y // 10, 3) + 1e-4


def test_separation_of_each_feature_counts_all_pairs(spark, odd):
    frame = L.prepare_loans(read_table(spark, odd, "loans")).table.toPandas()
    got = MD.outcome_leak_report(spark, odd).toPandas().set_index("feature")
    for c in [c for c in frame.columns if c not in ("id", "loan_status")]:
        values = frame[[c, "loan_status"]].dropna()
        bad, good = (values.loc[values["loan_status"] == k, c].to_numpy(float) for k in (1, 0))
        ranks = np.sort(good)
        area = (np.searchsorted(ranks, bad, "left") + np.searchsorted(ranks, bad, "right")).sum() / 2 / len(bad) / len(good)
        assert got.loc[c, "area"] == pytest.approx(area, abs=1e-12), c
        assert got.loc[c, "outside_share"] == pytest.approx(((bad > ranks[-1]) | (bad < ranks[0])).mean(), abs=1e-12), c


def test_separation_of_odd_columns(spark):
    df = spark.createDataFrame([(1, 1.0, None, 5.0, None), (0, 0.0, 2.0, 5.0, None), (1, 1.0, None, 5.0, None)], "y int, same double, good double, flat double, none double")
    got = {r.feature: (r.area, r.outside_share) for r in M.class_separation(df, ["same", "good", "flat", "none"], "y").collect()}
    assert got == {"same": (1.0, 1.0), "good": (None, None), "flat": (0.5, 0.0), "none": (None, None)}


def test_crowded_scores_spread_over_partitions(spark):
    """99 percent of the scores lie below 0.0001."""
    df = spark.range(20_000).selectExpr("id", "IF(id % 100 = 0, id / 20000, id / 20000 / 10000) AS score", "CAST(hash(id) % 3 = 0 AS INT) AS label")
    counts = M.in_ranges(df.selectExpr("'a' AS g", "score", "1L AS one"), ["g"], "score")
    sizes = [r["count"] for r in counts.groupBy("__range").count().collect()]
    assert max(sizes) < 0.3 * 20_000
    run = M.sums_before(counts, ["g"], "score", ["one"]).toPandas().sort_values("score")
    assert run["before_one"].tolist() == list(range(20_000))
    x = df.toPandas()
    bad, good = (np.sort(x.loc[x["label"] == k, "score"]) for k in (1, 0))
    area = np.searchsorted(good, bad).sum() / len(bad) / len(good)
    assert M.roc_auc(df).first()["area_under_roc"] == pytest.approx(area, abs=1e-12)


def _penalized(x, y, s):
    """Newton steps on mean log-loss + 0.5 s |w|^2 with a free intercept last."""
    w = np.zeros(x.shape[1])
    penalty = np.r_[np.full(len(w) - 1, s), 0]
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(penalty), x.T @ (p - y) / len(y) + penalty * w)
    return w


def test_penalized_fits_take_few_passes(spark):
    """Strongly correlated features of different sizes."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(500, 1)) + rng.normal(size=(500, 12)) * np.logspace(-3, 0, 12)
    y = (x[:, 0] + rng.normal(size=500) > 0).astype(int)
    names = [f"f{i}" for i in range(12)]
    df = spark.createDataFrame([(*map(float, r), int(c)) for r, c in zip(x * np.logspace(0, 6, 12), y, strict=True)], [*names, "y"])
    spark.sparkContext.setJobGroup("penalized fits", "")
    found = MO.train_penalized(df, names, "y", [0.001, 1.0])
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("penalized fits"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 20
    z = np.hstack([(x - x.mean(axis=0)) / x.std(axis=0, ddof=1), np.ones((500, 1))])
    for s, (weights, _) in found.items():
        assert np.allclose(np.array(list(weights.values())) * x.std(axis=0, ddof=1) * np.logspace(0, 6, 12), _penalized(z, y, s)[:-1], atol=1e-6)


def test_penalty_is_chosen_on_held_out_loans(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    got = MD.tune_application_model(spark, data_dir, model_path=f"{tmp_path}/model").toPandas().set_index("penalty")
    pdf = L.prepare_loans(read_table(spark, data_dir, "loans")).table.toPandas()
    features = [c for c in pdf.columns if c not in ("id", "member_id", "loan_status", *L.KNOWN_LATER)]
    x, y, fold = pdf[features].to_numpy(float), pdf["loan_status"].to_numpy(float), pdf["id"].to_numpy() % 5

    def scaled(rows):
        sd = x[rows].std(axis=0, ddof=1)
        return np.hstack([np.where(sd > 1e-12, (x - x[rows].mean(axis=0)) / np.where(sd > 1e-12, sd, 1), 0), np.ones((len(x), 1))])

    for s, row in got.iterrows():
        z = np.zeros(len(x))
        for k in range(5):
            all_rows = scaled(fold != k)
            z[fold == k] = all_rows[fold == k] @ _penalized(all_rows[fold != k], y[fold != k], s)
        good, bad = np.sort(z[y == 0]), z[y == 1]
        assert row["log_loss"] == pytest.approx(np.mean(np.logaddexp(0, z) - y * z), rel=1e-5)
        assert row["area_under_roc"] == pytest.approx(np.searchsorted(good, bad).sum() / len(bad) / len(good), abs=1e-3)
    assert got.index[got["chosen"]].tolist() == [got["log_loss"].idxmin()]

    everyone = scaled(slice(None))
    z = everyone @ _penalized(everyone, y, got["log_loss"].idxmin())
    table = L.prepare_loans(read_table(spark, data_dir, "loans")).table
    stored = MO.score_with_weights(table, spark.read.parquet(f"{tmp_path}/model"), "id").toPandas().set_index("id")
    assert np.allclose(stored.loc[pdf["id"], "probability"], 1 / (1 + np.exp(-z)), atol=1e-4)
