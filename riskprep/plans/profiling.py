"""Profiling jobs over the loan export. Each takes the session and the folder
holding the tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskprep.functions.cleaning import normalize_nulls
from riskprep.operators import profile as P
from riskprep.plans.loans import KEY, LABEL, VALID_LOANS_CTE_SQL as L_VALID, loan_labels, prepare_loans
from riskprep.sources.tables import read_table


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns more than 20% missing among distinct loans, largest first."""
    return P.null_fractions(normalize_nulls(loans(spark, data_dir)), 0.2, key=KEY)


def string_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per text column among distinct loans, largest first."""
    return P.string_null_counts(normalize_nulls(loans(spark, data_dir)), key=KEY)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, position and present-value count of every loan column."""
    return P.column_info(normalize_nulls(loans(spark, data_dir)), key=KEY)


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of loan columns of each type, from the declared schema."""
    return P.dtype_counts(loans(spark, data_dir))


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans per raw status text, most frequent first."""
    return P.value_counts(loans(spark, data_dir), LABEL, key=KEY, name="loans").select(LABEL, "loans", "rank")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid loans per outcome class and their share."""
    counts = loan_labels(loans(spark, data_dir)).groupBy("label").agg(F.count(F.lit(1)).alias("loans"))
    total = counts.select(F.sum("loans")).scalar()
    return counts.select("label", "loans", (F.col("loans") / total).alias("share"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct present values of every loan column."""
    return P.distinct_counts(normalize_nulls(loans(spark, data_dir)))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct present values of every column;
    one pass with no shuffle, so it stays cheap on the full export."""
    return P.approx_distinct_counts(normalize_nulls(loans(spark, data_dir)))


def missingness_by_issue_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of every loan column per issue year, over distinct loans."""
    df = normalize_nulls(loans(spark, data_dir))
    year = "try_cast(nullif(regexp_extract(issue_d, '-([0-9]{4})', 1), '') AS INT)"
    s = P.null_summary(df, key=KEY, by=[("issue_year", year)])
    return s.select(
        F.col("issue_year").cast("int").alias("issue_year"),
        "column_name",
        "rows",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
    )


KEY_RANGES = 20


def missingness_by_key_range(spark: SparkSession, data_dir: str, ranges: int = KEY_RANGES) -> DataFrame:
    """Null share of every loan column per range of loan ids (20 equal-width
    ranges between the smallest and largest id), over distinct loans: the
    row-order view of missing values, where a band of rows loaded from one
    older export shows as ranges with a column missing."""
    df = normalize_nulls(loans(spark, data_dir))
    return P.missingness_by_key_range(df, KEY, ranges)


def profile_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan column: type, present values, missing share, distinct
    values, and whether it is constant or sparse."""
    df = normalize_nulls(loans(spark, data_dir))
    info = P.null_summary(df, key=KEY)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    type_map = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
    distinct = P.distinct_counts(df)
    out = info.join(distinct, "column_name").select(
        "column_name",
        F.element_at(type_map, F.col("column_name")).alias("data_type"),
        "rows",
        (F.col("rows") - F.col("nulls")).alias("non_null"),
        (F.lit(1.0) - (F.col("rows") - F.col("nulls")) / F.col("rows")).alias("null_fraction"),
        "distinct_values",
    )
    return out.withColumn("constant", F.col("distinct_values") == 1).withColumn("sparse", F.col("null_fraction") > 0.1)


def member_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loans and their total amount per borrower, with the share of
    all loans. Aggregation is partial on the map side, so the bulk-import
    borrower holding a tenth of the rows costs one row per task in the
    shuffle; de-duplication is on (member, loan), which spreads that
    borrower over all reducers."""
    df = loans(spark, data_dir).select("member_id", KEY, "loan_amnt")
    d = normalize_nulls(df, ["loan_amnt"]).dropDuplicates(["member_id", KEY])
    per = d.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amnt").alias("total_amount")
    )
    total = per.select(F.sum("loans")).scalar()
    return per.select("member_id", "loans", "total_amount", (F.col("loans") / total).alias("share"))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five distinct loans with the smallest ids, as stored."""
    return P.head_distinct(loans(spark, data_dir), KEY, 5)


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five distinct loans with the largest ids, as stored, ascending."""
    return P.head_distinct(loans(spark, data_dir), KEY, 5, descending=True)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the loan table after each preparation stage."""
    raw = loans(spark, data_dir)
    prepared = prepare_loans(raw)
    counts = raw.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(KEY).alias("d")).collect()[0]
    rows = prepared.preparation.shapes(counts["n"], counts["d"])
    return spark.createDataFrame(rows, "stage string, step int, rows bigint, columns int")


# Reference SQL (DuckDB) stating what some profiling jobs return.
LABEL_COUNTS_SQL = f"""WITH {L_VALID}
SELECT label::INTEGER AS label, count(*)::BIGINT AS loans, count(*) / sum(count(*)) OVER () AS share
FROM valid GROUP BY label"""

STATUS_VALUE_COUNTS_SQL = """SELECT loan_status, count(*)::BIGINT AS loans,
       (row_number() OVER (ORDER BY count(*) DESC, loan_status))::INTEGER AS rank
FROM (SELECT DISTINCT id, loan_status FROM loans) d
WHERE loan_status IS NOT NULL GROUP BY loan_status"""

MEMBER_LOAN_COUNTS_SQL = """SELECT member_id, count(*)::BIGINT AS loans,
       sum(CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END) AS total_amount,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT member_id, id, loan_amnt FROM loans) d GROUP BY member_id"""

HEAD_ROWS_SQL = "SELECT * FROM (SELECT DISTINCT * FROM loans) d ORDER BY id LIMIT 5"

TAIL_ROWS_SQL = "SELECT * FROM (SELECT * FROM (SELECT DISTINCT * FROM loans) d ORDER BY id DESC LIMIT 5) t ORDER BY id"
