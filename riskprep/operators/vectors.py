"""Feature vectors: assembling, standardizing, correlation and principal
components.

Statistics are gathered by distributed aggregates and come back as
feature-by-feature summaries (bounded by the number of features, never by
rows). Applying them is a plain projection with literal coefficients, so
scaling and projecting stay inside generated code."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskprep.functions.sql import ident
from riskprep.operators.clean import q


def checked(col: str) -> Column:
    """The column as a double; a null fails the job."""
    return F.when(q(col).isNull(), F.raise_error(F.lit(f"null value in feature {col}"))).otherwise(q(col).cast("double"))


def assemble_array(df: DataFrame, cols, out: str = "features", keep=()) -> DataFrame:
    """Pack ``cols`` into an ``array<double>`` in the given order; a null in
    any of them fails the job."""
    return df.select(*[q(k) for k in keep], F.array(*[checked(c) for c in cols]).alias(out))


def assemble_vector(df: DataFrame, cols, out: str = "features") -> DataFrame:
    """Append an ML dense vector of ``cols``; nulls fail (handleInvalid=error).
    Columns are aliased by position first, because the assembler rejects
    names containing dots."""
    cols = list(cols)
    tmp = [f"__f{i}" for i in range(len(cols))]
    staged = df.select("*", *[q(c).cast("double").alias(t) for c, t in zip(cols, tmp)])
    va = VectorAssembler(inputCols=tmp, outputCol=out, handleInvalid="error")
    return va.transform(staged).drop(*tmp)


def moments(df: DataFrame, cols, ddof: int = 1) -> tuple[list[float], list[float]]:
    """Means and standard deviations (sample for ddof=1, population for 0)."""
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    row = df.agg(*[F.avg(q(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[sd(q(c)).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    return [row[f"m{i}"] for i in range(len(cols))], [row[f"s{i}"] for i in range(len(cols))]


def z_score(col: Column, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd, and 0 when sd is 0 or undefined."""
    if sd is None or sd == 0 or mean is None or not np.isfinite(sd):
        return F.lit(0.0)
    return (col.cast("double") - F.lit(float(mean))) / F.lit(float(sd))


def standardize_columns(df: DataFrame, cols, ddof: int = 0, keep=()) -> DataFrame:
    """Z-score each column (population sd by default); constant gives 0."""
    cols = list(cols)
    means, sds = moments(df, cols, ddof)
    return df.select(*[q(k) for k in keep], *[z_score(q(c), m, s).alias(c) for c, m, s in zip(cols, means, sds)])


def standardize_array(df: DataFrame, cols, out: str = "features", keep=(), ddof: int = 1) -> DataFrame:
    """Array of z-scores of ``cols`` with the sample sd; constant gives 0."""
    cols = list(cols)
    means, sds = moments(df, cols, ddof)
    return df.select(*[q(k) for k in keep], F.array(*[z_score(checked(c), m, s) for c, m, s in zip(cols, means, sds)]).alias(out))


def covariance(df: DataFrame, cols) -> np.ndarray:
    """Sample covariance matrix of ``cols``: one job for the means, one for
    the Gram matrix of centred rows (centring first keeps large-valued
    columns such as identifiers from cancelling digits away). A null or NaN
    fails the job."""
    cols = list(cols)
    d = len(cols)
    row = df.selectExpr("count(1) AS n", *[f"avg(CAST({ident(c)} AS DOUBLE)) AS m{i}" for i, c in enumerate(cols)]).collect()[0]
    n = row["n"]
    means = np.array([float(row[f"m{i}"] or 0.0) for i in range(d)])
    values = df.selectExpr(*[f"CAST({ident(c)} AS DOUBLE) AS c{i}" for i, c in enumerate(cols)])
    return _gram(values, means) / max(n - 1, 1)


def correlation_matrix(df: DataFrame, cols) -> np.ndarray:
    """Pearson matrix of ``cols``; NaN where a column is constant."""
    cov = covariance(df, cols)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = cov / np.outer(sd, sd)
    r[(sd == 0)[:, None] | (sd == 0)[None, :]] = np.nan
    return r


def correlation_long(df: DataFrame, cols) -> DataFrame:
    """Long table (col_a, col_b, r) for every pair with col_a before col_b;
    r is null when either column is constant."""
    cols = list(cols)
    m = correlation_matrix(df, cols)
    rows = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            r = float(m[i, j])
            rows.append((cols[i], cols[j], None if not np.isfinite(r) else max(-1.0, min(1.0, r))))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def correlated_pairs(df: DataFrame, cols, threshold: float = 0.9) -> DataFrame:
    """Pairs whose absolute correlation exceeds ``threshold``; every col_b is
    redundant with an earlier column."""
    return correlation_long(df, cols).where(F.abs(F.col("r")) > threshold)


def principal_components(df: DataFrame, cols, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-``k`` unit eigenvectors of the sample covariance (columns of the
    returned d x k matrix, largest eigenvalue first) and their eigenvalues.
    Each vector's sign makes its largest-magnitude entry positive.

    The covariance is a distributed aggregate of centred cross-products; the
    d x d eigen-decomposition is local, and d is the feature count."""
    cols = list(cols)
    d = len(cols)
    if k > d:
        raise ValueError(f"k={k} exceeds the {d} features")
    cov = covariance(df, cols)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vecs, vals


def second_moments(values: DataFrame) -> np.ndarray:
    """Sums of products of every pair of the double columns of ``values``."""
    return _gram(values, np.zeros(len(values.columns)))


def _gram(values: DataFrame, shift: np.ndarray) -> np.ndarray:
    """(X - shift)^T (X - shift) over the double columns of ``values``. Each
    partition multiplies its own rows in NumPy (plain Arrow columns, no
    vector conversion) and emits one d x d block; the blocks are summed
    entry by entry with a grouped aggregate, so no task holds more than one
    block and the driver receives d * d numbers."""
    import pandas as pd

    d = len(values.columns)

    def part(it):
        acc = np.zeros((d, d))
        for pdf in it:
            if len(pdf):
                x = pdf.to_numpy(dtype=float) - shift
                if np.isnan(x).any():
                    raise ValueError("null or NaN in a covariance input column")
                acc += x.T @ x
        yield pd.DataFrame({"g": [acc.ravel().tolist()]})


    blocks = values.mapInPandas(part, "g array<double>")
    sums = blocks.select(F.posexplode("g").alias("pos", "v")).groupBy("pos").agg(F.sum("v").alias("s")).collect()
    out = np.zeros(d * d)
    for r in sums:
        out[r["pos"]] = r["s"]
    return out.reshape(d, d)


def project(df: DataFrame, cols, components: np.ndarray, out: str = "components", keep=()) -> DataFrame:
    """Plain (uncentred) dot products of the feature vector with each
    component, as an ``array<double>``. A matrix product per Arrow batch in
    NumPy: a d x k projection written as SQL arithmetic would be one
    expression of d * k terms, too large for generated code."""
    import pandas as pd
    from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

    cols = list(cols)
    keep = list(keep)
    w = np.asarray(components, dtype=float)
    src = df.select(*[q(k) for k in keep], *[q(c).cast("double").alias(f"__c{i}") for i, c in enumerate(cols)])
    schema = StructType([df.schema[k] for k in keep] + [StructField(out, ArrayType(DoubleType()), True)])
    names = [f"__c{i}" for i in range(len(cols))]

    def part(it):
        for pdf in it:
            x = pdf[names].to_numpy(dtype=float)
            res = pdf[keep].copy() if keep else pd.DataFrame(index=pdf.index)
            res[out] = list(x @ w)
            yield res

    return src.mapInPandas(part, schema)
