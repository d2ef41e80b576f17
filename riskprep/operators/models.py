"""Classifiers: logistic regression (L-BFGS and plain gradient descent) and
scoring with stored coefficients.

Fits run as distributed ``pyspark.ml`` jobs on a vector column; the driver
holds only coefficients. Gradient descent is one aggregate per step."""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.functions.math import sigmoid
from riskprep.operators.clean import q
from riskprep.operators.vectors import assemble_vector, checked, moments, project, second_moments, z_score


def train_logistic(df: DataFrame, features, label: str, fit_intercept: bool = False, reg: float = 0.0,
                   max_iter: int = 100, tol: float = 1e-6, standardization: bool = False):
    """Binary logistic regression by L-BFGS on the raw features. Returns the
    fitted ``LogisticRegressionModel``; ``reg`` is Spark's regParam (L2,
    intercept not penalized)."""
    features = list(features)
    data = df.select(*[q(c) for c in features], q(label).cast("double").alias("__y"))
    data = assemble_vector(data, features, "__x")
    lr = LogisticRegression(featuresCol="__x", labelCol="__y", fitIntercept=fit_intercept, regParam=reg,
                            elasticNetParam=0.0, maxIter=max_iter, tol=tol, standardization=standardization,
                            family="binomial")
    return lr.fit(data)


def weights_frame(spark, features, coefficients, intercept: float | None = None) -> DataFrame:
    rows = [(f, float(w)) for f, w in zip(features, coefficients)]
    if intercept is not None:
        rows.append(("(intercept)", float(intercept)))
    return spark.createDataFrame(rows, "feature string, weight double")


def train_logistic_scaled(df: DataFrame, features, label: str, max_iter: int = 100, tol: float = 1e-6):
    """Standardize with training means and sample sds (constant features
    become 0), then fit with an intercept and no penalty. Returns
    (means, sds, model); the model's weights are on the standardized scale."""
    features = list(features)
    means, sds = moments(df, features, 1)
    scaled = df.select(*[z_score(checked(c), m, s).alias(c) for c, m, s in zip(features, means, sds)], q(label))
    model = train_logistic(scaled, features, label, fit_intercept=True, max_iter=max_iter, tol=tol)
    return means, sds, model


def train_penalized(df: DataFrame, features, label: str, penalties) -> dict[float, tuple[dict[str, float], float]]:
    """For each penalty s, the raw-scale weights and the intercept that minimize
    mean log-loss + 0.5 s |w|^2, with w on standardized features (sample sd;
    constant ones get no weight). The intercept is not penalized."""
    features = list(features)
    newton = LogisticNewton(df, features, label)
    start, found = None, {}
    try:
        # Neighbouring penalties have close optima, so each fit starts at the last one.
        for penalty in sorted(penalties, reverse=True):
            weights, intercept = newton.fit(l2=penalty * newton.rows, init=start, scaled_penalty=True)
            found[penalty], start = (dict(zip(features, map(float, weights), strict=True)), intercept), newton.beta
    finally:
        newton.close()
    return {penalty: found[penalty] for penalty in penalties}


def cross_validate(df: DataFrame, features, label: str, fold: str, penalties) -> DataFrame:
    """(penalty, label, probability, loss) of every row under each penalty, from
    a model that was fitted on the rows of all other folds. ``loss`` is minus the
    log of the probability of the true label. ``df`` is read several times per
    fold, so pass a stored table."""
    parts = []
    for k in sorted(r[0] for r in df.select(fold).distinct().collect()):
        models = train_penalized(df.where(q(fold) != k), features, label, penalties)
        scores = (F.struct(F.lit(float(s)).alias("penalty"), linear_score(df, w, b).alias("z")) for s, (w, b) in models.items())
        parts.append(df.where(q(fold) == k).select(q(label).alias("label"), F.inline(F.array(*scores))))
    loss = F.log1p(F.exp(-F.abs("z"))) + F.greatest("z", F.lit(0.0)) - F.col("label") * F.col("z")
    return reduce(DataFrame.union, parts).select("penalty", "label", sigmoid(F.col("z")).alias("probability"), loss.alias("loss"))


def train_logistic_gd(df: DataFrame, features, label: str, iterations: int = 500, step: float = 1e-4,
                      l2: float = 0.01, tol: float = 1e-3):
    """Full-batch gradient descent for logistic regression without intercept:
    eta_t = step / sqrt(t), w <- w (1 - eta_t l2) - eta_t * mean gradient.
    From step 2 on, stop when |w_t - w_(t-1)| < tol * max(|w_t|, 1).

    Each step is one pass over the persisted rows. Returns the weights after
    each step."""
    import numpy as np

    features = list(features)
    d = len(features)
    data = packed_rows(df, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = np.zeros(d)
        history = []
        for t in range(1, iterations + 1):

            def gradient(columns, current=w):
                x, y = np.column_stack(columns[:-1]).astype(float, copy=False), columns[-1]
                p = 0.5 * (1.0 + np.tanh(0.5 * (x @ current)))
                return np.append(x.T @ (p - y), len(y))

            sums = sum_over_rows(data, gradient, d + 1)
            grad = sums[:d] / max(sums[d], 1)
            eta = step / math.sqrt(t)
            new = w * (1.0 - eta * l2) - eta * grad
            diff = float(np.linalg.norm(new - w))
            norm = float(np.linalg.norm(new))
            w = new
            history.append(w.tolist())
            if t >= 2 and diff < tol * max(norm, 1.0):
                break
        return history
    finally:
        data.unpersist()


def train_logistic_multiclass(df: DataFrame, features, label: str, max_iter: int = 1000, tol: float = 1e-8) -> dict[object, list[float]]:
    """Softmax regression without intercept or penalty: the weights of each
    class on the raw features. Rows without a label are left out.

    The features are first turned into uncorrelated ones of equal size, which
    changes no probability but lets L-BFGS converge where raw columns differ by
    orders of magnitude."""
    import numpy as np

    features = list(features)
    data = df.where(q(label).isNotNull()).select(q(label).alias("__y"), F.array(*map(checked, features)).alias("__x"))
    classes = sorted(r["__y"] for r in data.select("__y").distinct().collect())
    columns = data.select(*(F.col("__x")[i].alias(f"x{i}") for i in range(len(features))))
    size = np.sqrt(np.maximum(np.diag(second := second_moments(columns)), 1e-300))
    values, axes = np.linalg.eigh(second / np.outer(size, size))
    used = values > 1e-12 * values.max()
    turn = axes[:, used] * np.sqrt(data.count() / values[used]) / size[:, None]
    turned = project(df.where(q(label).isNotNull()), features, turn, "__t", keep=[label]).select(
        array_to_vector("__t").alias("__t"), F.array_position(F.array(*map(F.lit, classes)), q(label)).cast("double") - 1)
    fit = LogisticRegression(featuresCol="__t", labelCol="__c", family="multinomial", fitIntercept=False, standardization=False,
                             maxIter=max_iter, tol=tol).fit(turned.toDF("__t", "__c"))
    return dict(zip(classes, (fit.coefficientMatrix.toArray() @ turn.T).tolist(), strict=True))


def importance_frame(spark, features, importances) -> DataFrame:
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, importances)], "feature string, importance double")


def linear_score(df: DataFrame, weights: dict[str, float], intercept: float = 0.0):
    """intercept + sum of weight x column, as a column expression."""
    z = F.lit(float(intercept))
    for f, w in weights.items():
        z = z + q(f).cast("double") * F.lit(float(w))
    return z


def score_with_weights(df: DataFrame, weights: DataFrame, key: str, keep=(), intercept_name: str = "(intercept)") -> DataFrame:
    """Score each row with each model of a (model, feature, weight) table:
    probability = sigmoid(intercept + sum of weight x feature), prediction
    = probability > 0.5. Output: key, model, probability, prediction, keep...

    Each model becomes one row with its weights in feature order, which meets
    every row of ``df``. A null feature that a model uses gives a null
    probability; a model without an intercept has 0; a feature that ``df``
    lacks is an error."""
    used = [r["feature"] for r in weights.select("feature").distinct().collect() if r["feature"] != intercept_name]
    missing = sorted(set(used) - set(df.columns))
    if missing:
        raise ValueError(f"the models need columns the table lacks: {missing}")
    features = [f for f in df.columns if f in used]
    pick = lambda name: F.max(F.when(F.col("feature") == name, F.col("weight").cast("double")))
    models = weights.groupBy("model").agg(
        F.coalesce(pick(intercept_name), F.lit(0.0)).alias("__b"),
        F.array(*map(pick, features)).cast("array<double>").alias("__w"))
    rows = df.select(q(key), *map(q, keep), F.array(*(q(f).cast("double") for f in features)).cast("array<double>").alias("__x"))
    terms = F.zip_with("__x", "__w", lambda x, w: F.when(w.isNull(), 0.0).otherwise(x * w))
    score = F.aggregate(terms, F.col("__b"), lambda total, term: total + term)
    out = rows.join(models).select(q(key), "model", sigmoid(score).alias("probability"), *map(q, keep))
    return out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def packed_rows(df: DataFrame, features, label: str) -> DataFrame:
    """``df`` for repeated passes in NumPy: each row holds up to 10,000 rows as
    one byte string per feature, with the label last. Columns of small whole
    numbers, such as 0/1 flags, take one byte per value, others eight."""
    import numpy as np
    import pyarrow as pa

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                columns = []
                for column in batch.columns:
                    values = column.to_numpy(zero_copy_only=False).astype(float)
                    small = np.abs(values).max() < 128 and (values == np.trunc(values)).all()
                    columns.append((values.astype(np.int8) if small else values).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int32()), pa.array([columns], pa.list_(pa.binary()))], ["n", "x"])

    columns = [checked(c).alias(f"x{i}") for i, c in enumerate(features)]
    return df.select(*columns, q(label).cast("double").alias("y")).mapInArrow(pack, "n int, x array<binary>")


def sum_over_rows(packed: DataFrame, function, size: int) -> "np.ndarray":
    """The sum of ``function(columns)``, an array of ``size`` numbers, over all
    packed rows. Each partition returns one such array; the driver adds them up."""
    import numpy as np
    import pyarrow as pa

    def part(batches):
        total = np.zeros(size)
        for batch in batches:
            for n, columns in zip(batch.column("n"), batch.column("x"), strict=True):
                n, columns = n.as_py(), columns.as_py()
                total += function([np.frombuffer(c, np.int8 if len(c) == n else float) for c in columns])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["s"])

    return sum((np.frombuffer(r["s"]) for r in packed.mapInArrow(part, "s binary").collect()), np.zeros(size))


class LogisticNewton:
    """L2-penalized logistic regression by Newton's method on persisted rows.

    The penalty is 0.5 * l2 * |w|^2 on the *raw-scale* weights added to the
    summed log-loss (the intercept is not penalized). Solving in
    standardized space keeps the Hessian well conditioned when columns
    differ by orders of magnitude; the raw penalty becomes l2 / sd^2 there.
    With ``scaled_penalty`` a fit penalizes the standardized weights instead.
    Each Newton step is one distributed pass: every partition sums its
    log-loss, gradient and Hessian in NumPy. The pass also sums the log-loss
    at longer steps along the same direction: where the classes are nearly
    separable, the optimum lies many full steps away. If the full step raises
    the penalized objective, another pass finds the best shorter one. Fits on a
    subset of columns reuse the same data, and ``without`` starts them close to
    their optimum, so most rounds of an elimination take one or two passes."""

    def __init__(self, df: DataFrame, features, label: str):
        import numpy as np

        self.features = list(features)
        d = self.d = len(self.features)
        self.data = packed_rows(df, self.features, label).persist(StorageLevel.MEMORY_AND_DISK)
        first = self.data.first()
        start = np.array([np.frombuffer(c, np.int8 if len(c) == first["n"] else float)[0] for c in first["x"][:d]], float) if first else np.zeros(d)
        # Differences from one row are exactly 0 in constant columns.
        sums = sum_over_rows(self.data, lambda x: np.array([len(x[-1]), *((v - s).sum() for v, s in zip(x, start))]), 1 + d)
        n, shift = sums[0], sums[1:] / max(sums[0], 1)
        self.rows = int(n)
        squares = sum_over_rows(self.data, lambda x: np.array([((v - s - m) ** 2).sum() for v, s, m in zip(x, start, shift)]), d)
        self.mean = start + shift
        sd = np.sqrt(squares / max(n - 1, 1))
        self.constant = sd == 0
        self.sd = np.where(self.constant, 1.0, sd)

    def close(self) -> None:
        self.data.unpersist()

    def _columns(self, idx, fit_intercept: bool):
        """A function from packed columns to the standardized columns ``idx``, a
        row each, with ones for the intercept."""
        import numpy as np

        idx = list(idx)
        mean, scale = self.mean[idx], np.where(self.constant, 0.0, 1 / self.sd)[idx]

        def standardized(columns):
            x = np.ones((len(idx) + fit_intercept, len(columns[-1])))
            for row, i, m, s in zip(x, idx, mean, scale):
                np.multiply(columns[i] - m, s, out=row)
            return x

        return standardized

    def _step_sums(self, idx, beta, fit_intercept: bool, origin=None, direction=None, lengths=()):
        """Summed log-loss, gradient and Hessian of the unpenalized loss at
        ``beta``, and the summed log-loss at ``origin - t * direction`` for
        each ``t`` in ``lengths``, in one pass over the data."""
        import numpy as np

        standardized = self._columns(idx, fit_intercept)
        k, m = len(beta), len(lengths)

        def sums(columns):
            x, y = standardized(columns), columns[-1]
            z = beta @ x
            p = 0.5 * (1.0 + np.tanh(0.5 * z))
            line = _line_losses(x, y, origin, direction, lengths)
            return np.concatenate([[np.sum(np.logaddexp(0.0, z) - y * z)], line, x @ (p - y), ((x * (p * (1 - p))) @ x.T).ravel()])

        s = sum_over_rows(self.data, sums, 1 + m + k + k * k)
        return s[0], s[1:m + 1], s[m + 1:m + 1 + k], s[m + 1 + k:].reshape(k, k)

    # Multiples of a Newton step that are tried with it, and after it has failed.
    LONGER_STEPS = (2.0, 4.0, 8.0, 16.0)
    SHORTER_STEPS = tuple(0.5 ** i for i in range(1, 31))

    def fit(self, idx=None, l2: float = 1.0, fit_intercept: bool = True, max_iter: int = 100, tol: float = 1e-6, init=None,
            scaled_penalty: bool = False):
        """Raw-scale (weights, intercept) on the columns ``idx``; ``init`` is
        a standardized-space start (weights then intercept). ``max_iter``
        counts passes over the data; a fit that needs more is an error."""
        import numpy as np

        idx = list(range(self.d)) if idx is None else list(idx)
        k = len(idx) + (1 if fit_intercept else 0)
        beta = np.zeros(k) if init is None else np.array(init, dtype=float)
        pen = np.zeros(k)
        pen[:len(idx)] = l2 if scaled_penalty else l2 / self.sd[idx] ** 2

        def objective(loss, b):
            return loss + 0.5 * float(np.sum(pen * b * b))

        def best_of(lengths, line):
            return min((objective(loss, beta - t * step), t) for t, loss in zip(lengths, line))

        self.steps = 1
        loss, _, g, h = self._step_sums(idx, beta, fit_intercept)
        current = objective(loss, beta)
        while True:
            self.curvature = h + np.diag(pen) + np.eye(k) * 1e-12
            step = np.linalg.solve(self.curvature, g + pen * beta)
            if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta))):
                beta = beta - step
                break
            if self.steps >= max_iter:
                raise RuntimeError(f"the fit has not converged after {max_iter} passes over the data")
            self.steps += 1
            trial = beta - step
            loss, line, g_t, h_t = self._step_sums(idx, trial, fit_intercept, beta, step, self.LONGER_STEPS)
            reached = objective(loss, trial)
            best, length = best_of(self.LONGER_STEPS, line)
            # A longer step costs a pass of its own, so it has to gain much more.
            if reached <= current and current - best <= 1.5 * (current - reached):
                beta, g, h, current = trial, g_t, h_t, reached
                continue
            if not best < min(current, reached):
                self.steps += 1
                standardized, lengths = self._columns(idx, fit_intercept), self.SHORTER_STEPS
                line = sum_over_rows(self.data, lambda x: _line_losses(standardized(x), x[-1], beta, step, lengths), len(lengths))
                best, length = best_of(lengths, line)
                if not best < current:
                    break
            self.steps += 1
            beta = beta - length * step
            loss, _, g, h = self._step_sums(idx, beta, fit_intercept)
            current = objective(loss, beta)
        self.beta = beta
        w = beta[:len(idx)] / self.sd[idx]
        w[self.constant[idx]] = 0.0
        b = beta[-1] - float(np.sum(w * self.mean[idx])) if fit_intercept else 0.0
        return w, b

    def without(self, positions) -> "np.ndarray":
        """A start for the fit that lacks the columns at these positions of the
        last one: the minimum of the last fit's quadratic model with their
        weights held at 0."""
        import numpy as np

        gone = sorted(positions)
        effect = np.linalg.solve(self.curvature, np.eye(len(self.beta))[:, gone])
        moved = self.beta - effect @ np.linalg.solve(effect[gone], self.beta[gone])
        return np.delete(moved, gone)


def _line_losses(x, y, origin, direction, lengths) -> "np.ndarray":
    """Summed log-loss at ``origin - t * direction`` for each ``t``."""
    import numpy as np

    if not len(lengths):
        return np.zeros(0)
    start, change = origin @ x, direction @ x
    return np.array([np.sum(np.logaddexp(0.0, z) - y * z) for z in (start - t * change for t in lengths)])
