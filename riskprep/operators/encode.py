"""Recoding, ordinal codes and one-hot indicator columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.functions.labels import lookup
from riskprep.functions.sql import ident, text
from riskprep.operators.clean import q


def recode(df: DataFrame, col: str, mapping: dict, on_unmapped: str = "error",
           value_type: str = "int", flag: str | None = None) -> DataFrame:
    """Replace ``col`` by its value in ``mapping`` with one simultaneous lookup.

    ``on_unmapped``: 'error' fails the job on a value (or null) the map lacks,
    'null' leaves it null, 'keep' keeps the original value (only for maps whose
    values have the column's own type). ``flag`` names an optional boolean
    column telling whether the value was mapped."""
    src = q(col)
    mapped = lookup(src, mapping, value_type)
    found = src.isNotNull() & mapped.isNotNull()
    if on_unmapped == "error":
        value = F.when(found, mapped).otherwise(
            F.raise_error(F.concat(F.lit(f"unmapped value in {col}: "), F.coalesce(src, F.lit("null"))))
        ).cast(value_type)
    elif on_unmapped == "null":
        value = mapped
    elif on_unmapped == "keep":
        value = F.coalesce(mapped, src.cast(value_type))
    else:
        raise ValueError(f"on_unmapped must be error, null or keep, not {on_unmapped!r}")
    exprs = [value.alias(col) if c == col else q(c) for c in df.columns]
    if flag:
        exprs.append(found.alias(flag))
    return df.select(*exprs)


def ordinal_encode(df: DataFrame, mappings: dict[str, dict], value_type: str = "int") -> DataFrame:
    """Per-column literal maps applied in one projection; unlisted texts are
    null. The maps fix the order, unlike an indexer that picks its own."""
    return df.select(
        *[lookup(q(c), mappings[c], value_type).alias(c) if c in mappings else q(c) for c in df.columns]
    )


def dummy_name(col: str, value: str) -> str:
    """Indicator column name: ``<col>_<value>`` with spaces as underscores."""
    return f"{col}_{value}".replace(" ", "_")


def fit_categories(df: DataFrame, cols) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column.

    One job: the columns are unpivoted to (column, value) pairs, deduplicated
    with a map-side partial aggregate, and only the distinct pairs return:
    one for each indicator column to be made."""
    cols = list(cols)
    if not cols:
        return {}
    structs = ", ".join(f"named_struct('column', {text(c)}, 'value', CAST({ident(c)} AS STRING))" for c in cols)
    pairs = df.selectExpr(f"explode(array({structs})) AS p").selectExpr("p.column", "p.value").where("value IS NOT NULL").distinct()
    rows = pairs.collect()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        out[r["column"]].append(r["value"])
    for c in cols:
        out[c].sort()
        names = [dummy_name(c, v) for v in out[c]]
        if len(set(n.lower() for n in names)) != len(names):
            raise ValueError(f"indicator names of {c} collide: {names}")
    return out


def apply_one_hot(df: DataFrame, categories: dict[str, list[str]], drop_source: bool = True) -> DataFrame:
    """Append one 0/1 int column per fitted value (a null or unseen value is
    all zeros), in the order of ``categories``; optionally drop the sources."""
    taken = {c.lower() for c in df.columns}
    dummies = []
    for c, values in categories.items():
        for v in values:
            name = dummy_name(c, v)
            if name.lower() in taken:
                raise ValueError(f"indicator column {name} already exists")
            taken.add(name.lower())
            dummies.append(f"IF({ident(c)} = {text(v)}, 1, 0) AS {ident(name)}")
    keep = [ident(c) for c in df.columns if not (drop_source and c in categories)]
    return df.selectExpr(*keep, *dummies)


def one_hot(df: DataFrame, cols, drop_source: bool = True) -> DataFrame:
    """Fit the values of ``cols`` and expand each into indicator columns."""
    return apply_one_hot(df, fit_categories(df, cols), drop_source)
