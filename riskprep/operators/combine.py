"""Keyed combination of tables: side-by-side columns, appended rows, and
labels attached to predictions. Rows are matched by key, never by
position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.operators.clean import q


def attach_columns(left: DataFrame, right: DataFrame, key: str, how: str = "full") -> DataFrame:
    """Columns of both tables side by side, matched on ``key`` (a full outer
    join by default, so rows present on one side only are kept). Column
    names other than the key must not collide."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    if clash:
        raise ValueError(f"both tables have columns {sorted(clash)}")
    return left.join(right, key, how)


def append_rows(original: DataFrame, extra: DataFrame, flag: str = "is_synthetic") -> DataFrame:
    """All rows of ``original`` followed by those of ``extra`` (duplicates
    kept), matched by column name, with a flag telling which side a row
    came from."""
    a = original if flag in original.columns else original.withColumn(flag, F.lit(False))
    b = extra if flag in extra.columns else extra.withColumn(flag, F.lit(True))
    return a.unionByName(b)


def attach_labels(predictions: DataFrame, labels: DataFrame, left_key: str, right_key: str | None = None,
                  label: str = "label") -> DataFrame:
    """Predictions with the label of their row, by an inner join on the key:
    predictions without a labelled row drop out."""
    right_key = right_key or left_key
    lab = labels.select(q(right_key).alias("__k"), q(label).alias(label))
    return predictions.join(lab, predictions[left_key] == lab["__k"], "inner").drop("__k")


def score(model, df: DataFrame, features, keep=(), probability: bool = True) -> DataFrame:
    """Apply a fitted ``pyspark.ml`` classifier to the named feature columns:
    keep columns, prediction, and the probability of class 1 as a double."""
    from pyspark.ml.functions import vector_to_array

    from riskprep.operators.vectors import assemble_vector

    staged = assemble_vector(df, list(features), "__x")
    model = model.copy()
    model.setFeaturesCol("__x")
    out = model.transform(staged)
    cols = [q(k) for k in keep] + [F.col("prediction")]
    if probability and "probability" in out.columns:
        cols.append(vector_to_array("probability")[1].alias("probability"))
    return out.select(*cols)
