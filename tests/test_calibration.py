"""Calibrated scores, checked against the min-max formula of isotonic
regression: the highest, over all starts, of the lowest mean over all ends."""

from __future__ import annotations

import numpy as np
import pytest

from riskprep.operators import calibration as CA
from riskprep.plans import evaluation as EV


def _isotonic(rows, bad):
    n, b = (np.concatenate([[0], np.cumsum(v)]) for v in (rows, bad))
    means = (b[None, 1:] - b[:-1, None]) / np.where(n[None, 1:] > n[:-1, None], n[None, 1:] - n[:-1, None], 1)
    size = len(rows)
    means[np.tril_indices(size, -1)] = np.inf
    lowest = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]  # [a, i]: lowest mean of a..b over b >= i
    lowest[np.tril_indices(size, -1)] = -np.inf
    return lowest.max(axis=0)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_calibrated_scores_are_the_best_rising_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = EV.calibrate_scores(spark, data_dir).toPandas()
    scored = EV.labelled_scores(spark, data_dir).toPandas()
    want = scored.groupby(["model", "score"])["label"].agg(["size", "sum"]).reset_index()
    assert len(got) == len(want)
    for model, part in got.sort_values("score").groupby("model"):
        expected = want[want["model"] == model]
        assert part[["score", "rows", "bad"]].to_numpy().tolist() == expected[["score", "size", "sum"]].to_numpy().tolist()
        assert np.allclose(part["calibrated"], _isotonic(expected["size"].to_numpy(), expected["sum"].to_numpy()), rtol=0, atol=1e-12)


def test_small_groups(spark):
    rows = [("a", 0.1, 0), ("a", 0.2, 1), ("a", 0.3, 0), ("a", 0.4, 1), ("b", 1.0, 1), ("c", 2.0, 1), ("c", 3.0, 0), ("c", 3.0, 0), (None, 1.0, 0)]
    got = CA.calibrate(spark.createDataFrame(rows, "m string, s double, y int"), "y", "s", by="m").collect()
    assert sorted((r.m or "", r.score, r.rows, r.bad, r.calibrated) for r in got if r.m) == [
        ("a", 0.1, 1, 0, 0.0), ("a", 0.2, 1, 1, 0.5), ("a", 0.3, 1, 0, 0.5), ("a", 0.4, 1, 1, 1.0), ("b", 1.0, 1, 1, 1.0),
        ("c", 2.0, 1, 1, 1 / 3), ("c", 3.0, 2, 0, 1 / 3)]


def test_comparison_of_models_without_a_class(spark):
    rows = [(i, m, s * i, y) for i, y in ((1, 1), (2, 1)) for m, s in (("x", 1.0), ("y", -1.0))] + [(9, "z", 1.0, 0)]
    got = CA.compare_scores(spark.createDataFrame(rows, "k long, m string, s double, y int"), "k", "y", "s", by="m").collect()
    assert [tuple(r) for r in got] == [("x", "y", 2, 2, None, None, None, None)]
