"""Column selection, dropping, filling and imputation.

Operators that learn from the data (sparse and constant columns, column
means) gather one small summary row with a single aggregate job and then
apply it as a lazy projection, so the table itself never reaches the
driver and the apply step fuses with whatever follows it."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskprep.functions.sql import ident, text


def q(name: str):
    """Column reference that survives spaces, dots and other odd names."""
    return F.col("`" + name.replace("`", "``") + "`")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def select_by_type(df: DataFrame, kind: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Keep only the ``kind`` ('string' or 'numeric') columns, in table order."""
    if kind == "string":
        cols = string_columns(df)
    elif kind == "numeric":
        cols = numeric_columns(df)
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    return df.select(*[q(c) for c in cols if c not in exclude])


def drop_columns(df: DataFrame, cols, strict: bool = True) -> DataFrame:
    """Drop the named columns. With ``strict`` an unknown name is an error
    (``DataFrame.drop`` alone ignores it silently)."""
    cols = list(cols)
    if strict:
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"columns not in the table: {missing}")
    drop = set(cols)
    return df.select(*[q(c) for c in df.columns if c not in drop])


@dataclass
class ColumnStats:
    """Per-column summary from one aggregate pass."""

    rows: int
    non_null: dict[str, int] = field(default_factory=dict)
    minimum: dict[str, object] = field(default_factory=dict)
    maximum: dict[str, object] = field(default_factory=dict)
    mean: dict[str, float | None] = field(default_factory=dict)

    def is_constant(self, col: str) -> bool:
        """Exactly one distinct non-null value: present, and min equals max."""
        return self.non_null[col] > 0 and self.minimum[col] == self.maximum[col]

    def is_sparse(self, col: str, min_present: float) -> bool:
        return self.non_null[col] < min_present * self.rows


def column_stats(df: DataFrame, cols=None, means=None, extra=None) -> ColumnStats:
    """Row count and, per column, non-null count, min and max, plus the mean
    of each column in ``means``. ``extra`` maps a summary name to SQL text
    of an expression whose mean is wanted too (e.g. a parsed text column). One job;
    the map side pre-aggregates, so only one partial row per task moves."""
    cols = list(df.columns if cols is None else cols)
    means = list(means or [])
    extra = dict(extra or {})
    exprs = ["count(1) AS __rows"]
    for i, c in enumerate(cols):
        exprs += [f"count({ident(c)}) AS n{i}", f"min({ident(c)}) AS lo{i}", f"max({ident(c)}) AS hi{i}"]
    for i, c in enumerate(means):
        exprs.append(f"avg(CAST({ident(c)} AS DOUBLE)) AS m{i}")
    extra_names = list(extra)
    for i, name in enumerate(extra_names):
        exprs.append(f"avg(CAST({extra[name]} AS DOUBLE)) AS x{i}")
    row = df.selectExpr(*exprs).collect()[0]
    stats = ColumnStats(rows=row["__rows"])
    for i, c in enumerate(cols):
        stats.non_null[c] = row[f"n{i}"]
        stats.minimum[c] = row[f"lo{i}"]
        stats.maximum[c] = row[f"hi{i}"]
    for i, c in enumerate(means):
        stats.mean[c] = row[f"m{i}"]
    for i, name in enumerate(extra_names):
        stats.mean[name] = row[f"x{i}"]
    return stats


def sparse_columns(df: DataFrame, min_present: float = 0.9, stats: ColumnStats | None = None) -> list[str]:
    """Columns with fewer than ``min_present`` x rows non-null values."""
    stats = stats or column_stats(df)
    return [c for c in df.columns if stats.is_sparse(c, min_present)]


def constant_columns(df: DataFrame, stats: ColumnStats | None = None) -> list[str]:
    """Columns holding exactly one distinct non-null value; an all-null
    column is not constant."""
    stats = stats or column_stats(df)
    return [c for c in df.columns if stats.is_constant(c)]


def drop_sparse_columns(df: DataFrame, min_present: float = 0.9) -> DataFrame:
    """Drop every column missing in more than ``1 - min_present`` of rows."""
    return drop_columns(df, sparse_columns(df, min_present))


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop every column with exactly one distinct non-null value."""
    return drop_columns(df, constant_columns(df))


def fill_strings(df: DataFrame, value: str = "Unknown", cols=None) -> DataFrame:
    """Replace nulls in every (or the given) text column with ``value``."""
    targets = set(string_columns(df) if cols is None else cols)
    return df.selectExpr(
        *[f"coalesce({ident(c)}, {text(value)}) AS {ident(c)}" if c in targets else ident(c) for c in df.columns]
    )


def fit_means(df: DataFrame, cols) -> dict[str, float | None]:
    """Mean of the non-null values of each column, in double."""
    cols = list(cols)
    if not cols:
        return {}
    row = df.selectExpr(*[f"avg(CAST({ident(c)} AS DOUBLE)) AS m{i}" for i, c in enumerate(cols)]).collect()[0]
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def apply_means(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Fill nulls with the fitted means; filled columns become double. A
    column with no fitted mean stays null where it was null."""
    out = []
    for c in df.columns:
        if c in means:
            filled = f"CAST({ident(c)} AS DOUBLE)"
            if means[c] is not None:
                filled = f"coalesce({filled}, CAST({float(means[c])!r} AS DOUBLE))"
            out.append(f"{filled} AS {ident(c)}")
        else:
            out.append(ident(c))
    return df.selectExpr(*out)


def impute_mean(df: DataFrame, cols=None) -> DataFrame:
    """Mean imputation of every (or the given) numeric column, in double so
    whole-number columns are not truncated."""
    cols = numeric_columns(df) if cols is None else list(cols)
    return apply_means(df, fit_means(df, cols))
