"""Missing-value tokens and numeric text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from riskprep.functions.sql import ident, text, text_list

# Texts that a loan export uses for "no value". They are matched exactly,
# without trimming, the way a CSV reader's missing-value list works.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# An optional sign, digits, and an optional fractional part.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def null_if_token(col: Column) -> Column:
    """Null when the text is one of the missing-value tokens."""
    return F.when(col.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(col)


def normalize_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Turn missing-value tokens in text columns and NaN in floating columns
    into SQL NULL. Spark counts NaN as a value and averages propagate it, so
    every statistic downstream needs this first. One projection, no shuffle."""
    wanted = set(cols) if cols is not None else None
    tokens = text_list(NULL_TOKENS)
    exprs = []
    for field in df.schema.fields:
        c = ident(field.name)
        if wanted is not None and field.name not in wanted:
            exprs.append(c)
        elif isinstance(field.dataType, StringType):
            exprs.append(f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}")
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            exprs.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            exprs.append(c)
    return df.selectExpr(*exprs)


def is_decimal_text(col: Column) -> Column:
    """True when the trimmed text is a plain decimal number ('13.5%' is not)."""
    return F.trim(col).rlike(DECIMAL_PATTERN)


def parse_decimal(col: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(is_decimal_text(col), F.trim(col).cast("double"))


def parse_decimal_sql(col: str) -> str:
    """SQL text of :func:`parse_decimal` for the named column."""
    c = ident(col)
    return f"CASE WHEN trim({c}) RLIKE {text(DECIMAL_PATTERN)} THEN CAST(trim({c}) AS DOUBLE) END"
