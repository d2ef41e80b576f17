"""Cleaning and encoding jobs over the loan export, and projections of the
prepared modelling table.

Jobs that work on distinct loans project only the columns they need and
then drop exact repeats (re-sent copies agree on every column), so the
shuffle carries narrow rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.functions.cleaning import is_decimal_text, normalize_nulls, parse_decimal
from riskprep.functions.labels import EMP_LENGTH_CODES, GRADE_CODES, STATUS_LABELS, lookup
from riskprep.operators import clean as C
from riskprep.operators import encode as E
from riskprep.plans import loans as L
from riskprep.sources.tables import new_output_dir, read_table


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def _distinct(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    df = _loans(spark, data_dir)
    if cols is not None:
        df = df.select(*[C.q(c) for c in cols])
    return normalize_nulls(df.distinct())


def parse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate texts as doubles, with a flag for texts that are not numbers."""
    d = _distinct(spark, data_dir, [L.KEY, *L.RATE_COLUMNS])
    out = [C.q(L.KEY)]
    for c in L.RATE_COLUMNS:
        out += [parse_decimal(C.q(c)).alias(c), (C.q(c).isNull() | is_decimal_text(C.q(c))).alias(f"{c}_ok")]
    return d.select(*out)


def fill_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of distinct loans with nulls replaced by 'Unknown'."""
    raw = _loans(spark, data_dir)
    d = _distinct(spark, data_dir, [L.KEY, *C.string_columns(raw)])
    return C.fill_strings(d, "Unknown")


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of distinct loans with nulls replaced by the column
    mean over distinct loans, as doubles."""
    raw = _loans(spark, data_dir)
    cols = [c for c in C.numeric_columns(raw) if c != L.KEY]
    d = _distinct(spark, data_dir, [L.KEY, *cols])
    return C.impute_mean(d, cols)


def installment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly repayment burden: instalment over (annual income + 1) / 12,
    null where income is missing or -1."""
    d = _distinct(spark, data_dir, [L.KEY, "installment", "annual_inc"])
    burden = F.try_divide(F.col("installment"), (F.col("annual_inc") + F.lit(1.0)) / F.lit(12.0))
    return d.select(L.KEY, burden.alias("installment_feat"))


def recode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status text to the 0/1 default label; unmapped texts are flagged."""
    d = _loans(spark, data_dir).select(L.KEY, L.LABEL).distinct()
    out = E.recode(d.withColumn("label", F.col(L.LABEL)), "label", STATUS_LABELS, on_unmapped="null", flag="mapped")
    return out.select(L.KEY, L.LABEL, "label", "mapped")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment length in years (missing is 0) and grade rank 1..7."""
    d = _distinct(spark, data_dir, [L.KEY, "emp_length", "grade"])
    d = C.fill_strings(d, "Unknown", ["emp_length"])
    return E.ordinal_encode(d, {"emp_length": EMP_LENGTH_CODES, "grade": GRADE_CODES})


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per observed value of the six categorical columns."""
    d = _distinct(spark, data_dir, [L.KEY, *L.ONE_HOT_COLUMNS])
    return E.one_hot(d, L.ONE_HOT_COLUMNS)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export without its eleven descriptive columns."""
    return C.drop_columns(_loans(spark, data_dir), L.DESCRIPTIVE_COLUMNS, strict=True)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans without the columns missing in more than 10% of them."""
    return C.drop_sparse_columns(_distinct(spark, data_dir), L.MIN_PRESENT)


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans without columns holding a single distinct value."""
    return C.drop_constant_columns(_distinct(spark, data_dir))


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text columns of the export, as stored."""
    return C.select_by_type(_loans(spark, data_dir), "string")


def validate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected distinct loans with the reason and the offending text. The
    quarantine is written as Parquet to a fresh folder under the shared
    folder and read back, so the result is what was stored."""
    bad = L.invalid_loans(_loans(spark, data_dir))
    path = new_output_dir(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def _valid(spark: SparkSession, data_dir: str, cols) -> DataFrame:
    cols = [c for c in dict.fromkeys([L.KEY, *L.RATE_COLUMNS, L.LABEL, *cols])]
    d = _distinct(spark, data_dir, cols)
    return d.where(L.is_valid(d)).withColumn("label", lookup(F.col(L.LABEL), STATUS_LABELS))


def grade_delinquency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grade: valid loans, bad-status rate and mean repayment burden
    (income imputed with the valid-loan mean)."""
    v = _valid(spark, data_dir, ["grade", "installment", "annual_inc"])
    mean_inc = v.select(F.avg("annual_inc")).scalar()
    inc = F.coalesce(F.col("annual_inc"), mean_inc)
    burden = F.try_divide(F.col("installment"), (inc + F.lit(1.0)) / F.lit(12.0))
    return v.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("label").alias("bad_rate"),
        F.avg(burden).alias("mean_burden"),
    )


def bad_rate_by_purpose_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, bad loans, bad rate and funded amount per purpose and term."""
    v = _valid(spark, data_dir, ["purpose", "term", "funded_amnt"])
    return v.groupBy("purpose", "term").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("label").cast("long").alias("bad_loans"),
        F.avg("label").alias("bad_rate"),
        F.sum("funded_amnt").alias("funded"),
    )


def prepared(spark: SparkSession, data_dir: str) -> L.PreparedLoans:
    return L.prepare_loans(_loans(spark, data_dir))


def prepare_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: one all-numeric row per valid loan."""
    return prepared(spark, data_dir).table


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, the 17 model features and the label, in the trainer's order."""
    t = prepared(spark, data_dir).table
    return t.select(L.KEY, *L.MODEL_FEATURES, L.LABEL)


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the keyed feature table (every column but the label) to a fresh
    folder and returns the keyed label table."""
    t = prepared(spark, data_dir).table
    features = t.drop(L.LABEL)
    features.write.parquet(new_output_dir(spark, "features"))
    return t.select(L.KEY, F.col(L.LABEL).alias("label"))


# Reference SQL (DuckDB) stating what some cleaning and encoding jobs return.
_TOKENS = L.NULL_TOKENS_SQL
_RE = L.DECIMAL_RE_SQL


def _null_text_sql(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


def _null_double_sql(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


PARSE_RATES_SQL = f"""SELECT id,
  CASE WHEN regexp_full_match(trim(int_rate), {_RE}) THEN trim(int_rate)::DOUBLE END AS int_rate,
  (int_rate IS NULL OR regexp_full_match(trim(int_rate), {_RE})) AS int_rate_ok,
  CASE WHEN regexp_full_match(trim(revol_util), {_RE}) THEN trim(revol_util)::DOUBLE END AS revol_util,
  (revol_util IS NULL OR regexp_full_match(trim(revol_util), {_RE})) AS revol_util_ok
FROM (SELECT DISTINCT id, {_null_text_sql('int_rate')}, {_null_text_sql('revol_util')} FROM loans) d"""

INSTALLMENT_RATIO_SQL = f"""SELECT id,
  CASE WHEN i IS NULL OR a IS NULL OR a = -1 THEN NULL ELSE i / ((a + 1) / 12) END AS installment_feat
FROM (SELECT DISTINCT id, {_null_double_sql('installment')} AS i, {_null_double_sql('annual_inc')} AS a FROM loans) d"""

RECODE_STATUS_SQL = f"""SELECT id, loan_status,
  (CASE WHEN loan_status IN ({L.BAD_STATUSES_SQL}) THEN 1
        WHEN loan_status IN ({L.STANDARD_STATUSES_SQL}) THEN 0 END)::INTEGER AS label,
  coalesce(loan_status IN ({L.STANDARD_STATUSES_SQL}), false) AS mapped
FROM (SELECT DISTINCT id, loan_status FROM loans) d"""

ORDINAL_ENCODE_SQL = f"""SELECT id,
  (CASE WHEN emp_length IS NULL THEN 0 WHEN emp_length = '10+ years' THEN 10 WHEN emp_length = '1 year' THEN 1
        WHEN emp_length = '< 1 year' THEN 0 WHEN emp_length = 'Unknown' THEN 0
        WHEN regexp_full_match(emp_length, '[2-9] years') THEN left(emp_length, 1)::INTEGER END)::INTEGER AS emp_length,
  (CASE grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
              WHEN 'F' THEN 6 WHEN 'G' THEN 7 END)::INTEGER AS grade
FROM (SELECT DISTINCT id, {_null_text_sql('emp_length')}, {_null_text_sql('grade')} FROM loans) d"""

VALIDATE_LOANS_SQL = f"""WITH d AS (
  SELECT DISTINCT id, {_null_text_sql('int_rate')}, {_null_text_sql('revol_util')}, {_null_text_sql('loan_status')} FROM loans)
SELECT id, 'int_rate' AS reason, int_rate AS value FROM d
  WHERE int_rate IS NOT NULL AND NOT regexp_full_match(trim(int_rate), {_RE})
UNION ALL
SELECT id, 'revol_util', revol_util FROM d
  WHERE revol_util IS NOT NULL AND NOT regexp_full_match(trim(revol_util), {_RE})
UNION ALL
SELECT id, 'loan_status', loan_status FROM d
  WHERE NOT coalesce(loan_status IN ({L.STANDARD_STATUSES_SQL}), false)"""

GRADE_DELINQUENCY_SUMMARY_SQL = f"""WITH {L.valid_loans_cte_sql(['grade', 'installment', 'annual_inc'])},
v AS (SELECT grade, label, {_null_double_sql('installment')} AS installment, {_null_double_sql('annual_inc')} AS annual_inc FROM valid),
m AS (SELECT avg(annual_inc) AS mean_inc FROM v),
b AS (SELECT grade, label,
             CASE WHEN coalesce(annual_inc, mean_inc) + 1 = 0 THEN NULL
                  ELSE installment / ((coalesce(annual_inc, mean_inc) + 1) / 12) END AS burden
      FROM v CROSS JOIN m)
SELECT grade, count(*)::BIGINT AS loans, avg(label) AS bad_rate, avg(burden) AS mean_burden FROM b GROUP BY grade"""

BAD_RATE_BY_PURPOSE_TERM_SQL = f"""WITH {L.valid_loans_cte_sql(['purpose', 'term', 'funded_amnt'])}
SELECT purpose, term, count(*)::BIGINT AS loans, sum(label)::BIGINT AS bad_loans, avg(label) AS bad_rate,
       sum({_null_double_sql('funded_amnt')}) AS funded
FROM valid GROUP BY purpose, term"""

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (" + ", ".join(L.DESCRIPTIVE_COLUMNS) + ") FROM loans"
