"""Profiling: missing values, types, distinct values and class frequencies.

Every report is one or two distributed jobs whatever the column count;
nothing runs one job per column.

Counting over *distinct* rows needs de-duplication, which normally shuffles
whole rows. When the table has a key whose equal values are exact copies,
the missing-value reports shuffle only ``(key, null bitmask)``: each row is
reduced to one 64-bit mask per 63 columns before the shuffle, so a 60-column
row moves as two longs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType

from riskprep.functions.sql import ident, text
from riskprep.operators.clean import q

_BITS = 63


def _mask_sql(cols: list[str]) -> list[str]:
    """Bitmask expressions: bit i of mask j is set when column 63*j+i is null."""
    masks = []
    for j in range(0, len(cols), _BITS):
        chunk = cols[j:j + _BITS]
        bits = " | ".join(f"IF({ident(c)} IS NULL, {1 << i}L, 0L)" for i, c in enumerate(chunk))
        masks.append(f"({bits}) AS __mask{j // _BITS}")
    return masks


def null_summary(df: DataFrame, cols=None, key: str | None = None, by=None) -> DataFrame:
    """Long table ``[by...], column_name, position, rows, nulls``.

    ``key``: count each distinct key once (its rows must be copies).
    ``by``: list of (name, SQL expression text) groupings, e.g. an issue year."""
    cols = list(df.columns if cols is None else cols)
    by = list(by or [])
    by_names = [n for n, _ in by]
    slim = df.selectExpr(*([ident(key)] if key else []), *[f"{e} AS {ident(n)}" for n, e in by], *_mask_sql(cols))
    if key:
        slim = slim.dropDuplicates([key])
    aggs = ["count(1) AS rows"]
    for idx, c in enumerate(cols):
        j, i = divmod(idx, _BITS)
        aggs.append(f"CAST(sum((__mask{j} >> {i}) & 1) AS BIGINT) AS c{idx}")
    if by_names:
        grouped = slim.groupBy(*by_names).agg(*[F.expr(a) for a in aggs])
    else:
        grouped = slim.selectExpr(*aggs)
    structs = ", ".join(f"named_struct('column_name', {text(c)}, 'position', {p + 1}, 'nulls', c{p})" for p, c in enumerate(cols))
    long = grouped.selectExpr(*[ident(n) for n in by_names], "rows", f"explode(array({structs})) AS s")
    return long.select(*by_names, "s.column_name", "s.position", "rows", "s.nulls")


def missingness_by_key_range(df: DataFrame, key: str, ranges: int = 20, cols=None) -> DataFrame:
    """Where in the key space values are missing: ``key_range`` (1 ..
    ``ranges``), ``range_start``, ``range_end`` (the inclusive key bounds of
    the range), ``column_name``, ``rows`` (distinct keys in the range) and
    ``null_share`` per range and column. Ranges split [min key, max key]
    into equal widths; empty ranges give no rows, and a null key forms its
    own range with null bounds. Rows of one key must be copies.

    One small job finds the key bounds; the report itself is the one
    shuffle of :func:`null_summary`, grouped by range."""
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    lo, hi = df.agg(F.min(q(key)).cast("long"), F.max(q(key)).cast("long")).first()
    if lo is None:
        lo, span = 0, 1
        bucket = "CAST(NULL AS INT)"
    else:
        span = hi - lo + 1
        if span * ranges >= 1 << 63:
            raise ValueError("key span too wide for 64-bit range arithmetic")
        bucket = f"CAST((CAST({ident(key)} AS BIGINT) - {lo}L) * {ranges}L DIV {span}L AS INT) + 1"
    s = null_summary(df, cols, key=key, by=[("key_range", bucket)])
    return s.select(
        F.col("key_range").cast("int").alias("key_range"),
        (F.lit(lo) + F.expr(f"((CAST(key_range AS BIGINT) - 1) * {span}L + {ranges - 1}L) DIV {ranges}L")).alias("range_start"),
        (F.lit(lo) + F.expr(f"(CAST(key_range AS BIGINT) * {span}L + {ranges - 1}L) DIV {ranges}L") - 1).alias("range_end"),
        "column_name",
        "rows",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


def null_fractions(df: DataFrame, above: float = 0.2, key: str | None = None) -> DataFrame:
    """Columns whose missing share is strictly above ``above``, largest first:
    column_name, fraction, rank (ties by name)."""
    s = null_summary(df, key=key)
    s = s.select("column_name", (F.col("nulls") / F.col("rows")).alias("fraction")).where(F.col("fraction") > above)
    w = Window.orderBy(F.desc("fraction"), "column_name")
    return s.select("column_name", "fraction", F.row_number().over(w).alias("rank"))


def string_null_counts(df: DataFrame, key: str | None = None) -> DataFrame:
    """Missing count of every text column, largest first: column_name, nulls, rank."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    s = null_summary(df, cols, key=key)
    w = Window.orderBy(F.desc("nulls"), "column_name")
    return s.select("column_name", "nulls", F.row_number().over(w).alias("rank"))


def column_info(df: DataFrame, key: str | None = None) -> DataFrame:
    """Name, Spark SQL type, 1-based position and non-null count per column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    s = null_summary(df, key=key)
    type_map = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
    return s.select(
        "column_name",
        F.element_at(type_map, F.col("column_name")).alias("data_type"),
        F.col("position").cast("int").alias("position"),
        (F.col("rows") - F.col("nulls")).alias("non_null"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).alias("columns"))


def dtype_counts(df: DataFrame) -> DataFrame:
    """Number of columns of each Spark SQL type, from the schema alone."""
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        counts[t] = counts.get(t, 0) + 1
    spark = df.sparkSession
    return spark.createDataFrame(sorted(counts.items()), "data_type string, columns int")


def value_counts(df: DataFrame, col: str, key: str | None = None, name: str = "count") -> DataFrame:
    """Frequency of each non-null value, most frequent first (ties by value):
    value, count, rank. With ``key``, each distinct (key, value) pair counts once; rows with equal keys must be copies. The
    group-by pre-aggregates on the map side, so a hot value costs one row
    per task in the shuffle."""
    src = df.select(*([q(key)] if key else []), q(col).alias(col))
    if key:
        src = src.distinct()
    counts = src.where(q(col).isNotNull()).groupBy(q(col).alias(col)).agg(F.count(F.lit(1)).alias(name))
    w = Window.orderBy(F.desc(name), col)
    return counts.select(col, name, F.row_number().over(w).alias("rank"))


def _typed_groups(df: DataFrame, cols):
    groups: dict[str, list[str]] = {}
    for f in df.schema.fields:
        if f.name not in cols:
            continue
        t = f.dataType
        kind = "string" if isinstance(t, StringType) else "double" if isinstance(t, (DoubleType, FloatType)) else "long" if isinstance(t, LongType) else t.simpleString()
        groups.setdefault(kind, []).append(f.name)
    return groups


def distinct_counts(df: DataFrame, cols=None) -> DataFrame:
    """Exact number of distinct non-null values per column: column_name,
    distinct_values. Repeated rows do not change the answer, so no row
    de-duplication is needed. Columns of one type are unpivoted together to
    (column, value) and de-duplicated in one aggregate (which normalizes
    -0.0 and NaN for doubles); the types are then unioned."""
    cols = list(df.columns if cols is None else cols)
    parts = []
    for kind, names in _typed_groups(df, cols).items():
        structs = ", ".join(f"named_struct('column_name', {text(c)}, 'value', {ident(c)})" for c in names)
        pairs = df.selectExpr(f"explode(array({structs})) AS p").selectExpr("p.column_name", "p.value").where("value IS NOT NULL")
        parts.append(
            pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")
    )


def approx_distinct_counts(df: DataFrame, cols=None, lg_k: int = 14) -> DataFrame:
    """Estimate of distinct non-null values per column: column_name,
    distinct_estimate. Needs no de-duplication of rows or values: one
    aggregate pass keeps a compact HyperLogLog sketch per column (2^lg_k
    registers, about 0.8% relative error at lg_k = 14) as a binary buffer,
    merges the sketches and reads the estimates. Values are hashed to 64
    bits first, so every column type is accepted."""
    cols = list(df.columns if cols is None else cols)
    exprs = [
        f"hll_sketch_estimate(hll_sketch_agg(IF({ident(c)} IS NULL, NULL, xxhash64({ident(c)})), {int(lg_k)})) AS d{i}"
        for i, c in enumerate(cols)
    ]
    row = df.selectExpr(*exprs)
    structs = ", ".join(f"named_struct('column_name', {text(c)}, 'distinct_estimate', CAST(d{i} AS DOUBLE))"
                        for i, c in enumerate(cols))
    return row.selectExpr(f"explode(array({structs})) AS s").select("s.column_name", "s.distinct_estimate")


def head(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """First ``n`` rows by ``order_by``; a top-n sort, not a full sort."""
    return df.orderBy(q(order_by)).limit(n)


def tail(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Last ``n`` rows by ``order_by``, listed in ascending order."""
    return df.orderBy(q(order_by).desc()).limit(n).orderBy(q(order_by))


def smallest_keys(df: DataFrame, key: str, n: int = 5, descending: bool = False) -> list:
    """The ``n`` smallest (or largest) distinct non-null values of ``key``.

    A top-k over the key column alone (no shuffle, 4n values to the driver)
    answers it unless copies crowd the top; only then the key column is
    de-duplicated with a shuffle of keys, never of rows."""
    order = q(key).desc() if descending else q(key)
    keys = df.select(q(key).alias("k")).where(F.col("k").isNotNull())
    top = [r["k"] for r in keys.orderBy(order if not descending else F.col("k").desc()).limit(4 * n).collect()]
    uniq = sorted(set(top), reverse=descending)
    if len(uniq) >= n or len(top) < 4 * n:
        return uniq[:n]
    ordered = keys.distinct().orderBy(F.col("k").desc() if descending else F.col("k")).limit(n)
    return [r["k"] for r in ordered.collect()]


def head_distinct(df: DataFrame, key: str, n: int = 5, descending: bool = False) -> DataFrame:
    """Rows of the ``n`` smallest (or largest) distinct keys, one row per key,
    ascending by key. Rows with equal keys must be copies. The second scan
    filters on the few keys, which Parquet pushes down."""
    keys = smallest_keys(df, key, n, descending)
    if not keys:
        return df.limit(0)
    return df.where(q(key).isin(keys)).distinct().orderBy(q(key))
