"""The loan-default preset: constants and the preparation of the raw loan
export into an all-numeric, null-free modelling table.

Stages, in order: read, distinct (re-sent copies once), valid (rows whose
rate texts are numbers and whose status is standard), drop_sparse,
drop_constant, drop_list (descriptive text columns), derive
(``installment_feat``), encode (status label, ordinal codes, one-hot
indicators). Rate texts become doubles, remaining texts are filled with
'Unknown' and numeric columns are mean-imputed on the way.

Scale: columns that are dropped never enter a shuffle. Constant columns and
category values do not depend on repeated rows, so they come from aggregates
over the rows as stored. Missing shares are counted over distinct (id, bit set
of missing values) pairs, and means over the few kept columns that have gaps.
Only the kept columns are then de-duplicated. Nothing is cached. Jobs that store
the loans do so first and learn from the stored rows (``loans_once``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskprep.functions.cleaning import is_decimal_text, normalize_nulls, parse_decimal_sql
from riskprep.functions.sql import ident, text
from riskprep.functions.labels import EMP_LENGTH_CODES, GRADE_CODES, STATUS_LABELS, status_label
from riskprep.operators.clean import constant_columns, fit_means, q, string_columns
from riskprep.operators.encode import apply_one_hot, fit_categories
from riskprep.sources.tables import saved, short_methods

KEY = "id"
LABEL = "loan_status"

# Free-text, place and date columns the model does not use.
DESCRIPTIVE_COLUMNS = (
    "term", "sub_grade", "title", "zip_code", "addr_state", "earliest_cr_line",
    "url", "last_pymnt_d", "last_credit_pull_d", "issue_d", "emp_title",
)

# Categorical columns expanded into indicators, in this order.
ONE_HOT_COLUMNS = (
    "home_ownership", "verification_status", "purpose",
    "application_type", "initial_list_status", "pymnt_plan",
)

# Numbers that the export stores as text.
RATE_COLUMNS = ("int_rate", "revol_util")

STANDARD_STATUSES = tuple(STATUS_LABELS)

# The 17 features of the deployed logistic model, in the trainer's order.
MODEL_FEATURES = (
    "loan_amnt", "int_rate", "out_prncp", "total_pymnt", "total_rec_late_fee",
    "recoveries", "collection_recovery_fee", "last_pymnt_amnt",
    "home_ownership_ANY", "home_ownership_NONE", "home_ownership_OTHER",
    "purpose_car", "purpose_educational", "purpose_wedding",
    "application_type_INDIVIDUAL", "initial_list_status_f", "pymnt_plan_n",
)

# Features judged redundant with others after elimination.
REDUNDANT_FEATURES = (
    "funded_amnt", "funded_amnt_inv", "out_prncp_inv", "total_pymnt_inv",
    "total_rec_prncp", "total_rec_int", "verification_status_Not_Verified",
    "collection_recovery_fee",
)

# Prepared columns that say how a loan went, unknown when it is issued.
KNOWN_LATER = (
    "out_prncp", "out_prncp_inv", "total_pymnt", "total_pymnt_inv", "total_rec_prncp", "total_rec_int", "total_rec_late_fee",
    "recoveries", "collection_recovery_fee", "last_pymnt_amnt", "pymnt_plan_n", "pymnt_plan_y",
)

MIN_PRESENT = 0.9

# So many keys fit into the memory of every task.
BROADCAST_KEYS = 5_000_000


def invalid_reasons(df: DataFrame) -> Column:
    """Array of (reason, value) structs for the rules a row breaks."""
    checks = [
        F.when(q(c).isNotNull() & ~is_decimal_text(q(c)),
               F.struct(F.lit(c).alias("reason"), q(c).alias("value")))
        for c in RATE_COLUMNS
    ]
    checks.append(
        F.when(~F.coalesce(q(LABEL).isin(*STANDARD_STATUSES), F.lit(False)),
               F.struct(F.lit(LABEL).alias("reason"), q(LABEL).alias("value")))
    )
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def is_valid(df: DataFrame) -> Column:
    """A row is valid when its rate texts are null or numbers and its status
    is exactly one of the standard ten."""
    cond = q(LABEL).isin(*STANDARD_STATUSES)
    for c in RATE_COLUMNS:
        cond = cond & (q(c).isNull() | is_decimal_text(q(c)))
    return F.coalesce(cond, F.lit(False))


def valid_rows(raw: DataFrame, columns) -> DataFrame:
    """The given columns of every valid row, repeats included, with tokens and
    NaN as null."""
    rules = [*RATE_COLUMNS, LABEL]
    d = normalize_nulls(raw.select(*map(q, dict.fromkeys([*columns, *rules]))))
    return d.where(is_valid(d)).select(*map(q, columns))


def invalid_loans(raw: DataFrame) -> DataFrame:
    """One row per rejected distinct row and reason: id, reason, value."""
    d = normalize_nulls(raw.select(KEY, *RATE_COLUMNS, LABEL).distinct(), [*RATE_COLUMNS, LABEL])
    return (
        d.select(KEY, F.explode(invalid_reasons(d)).alias("r"))
        .select(KEY, F.col("r.reason").alias("reason"), F.col("r.value").alias("value"))
    )


def loan_labels(raw: DataFrame) -> DataFrame:
    """(id, label) of every valid loan, reading only the four columns the
    rules need so the scan prunes the rest of the wide export."""
    d = normalize_nulls(raw.select(KEY, *RATE_COLUMNS, LABEL).distinct(), [*RATE_COLUMNS, LABEL])
    return d.where(is_valid(d)).select(KEY, status_label(q(LABEL)).alias("label"))


@dataclass
class LoanPreparation:
    """What preparation learned from the valid loans. ``means`` has every
    numeric column, with a mean where values are missing."""

    input_columns: list[str]
    dropped_sparse: list[str]
    dropped_constant: list[str]
    means: dict[str, float | None]
    categories: dict[str, list[str]]
    rows_valid: int

    def kept_after(self, stage: str) -> list[str]:
        cols = [c for c in self.input_columns if c not in self.dropped_sparse]
        if stage == "drop_sparse":
            return cols
        cols = [c for c in cols if c not in self.dropped_constant]
        if stage == "drop_constant":
            return cols
        cols = [c for c in cols if c not in DESCRIPTIVE_COLUMNS]
        if stage == "drop_list":
            return cols
        raise ValueError(stage)

    def transform(self, valid: DataFrame) -> DataFrame:
        """Lazy projection of valid rows into the modelling table, written as
        one SQL projection (the fitted values are literals)."""
        def code_map(mapping: dict) -> str:
            return "map(" + ", ".join(f"{text(k)}, {v}" for k, v in mapping.items()) + ")"

        exprs = []
        one_hot_sources, texts = set(self.categories), set(string_columns(valid))
        for c in self.kept_after("drop_list"):
            col = ident(c)
            if c == KEY:
                exprs.append(col)
            elif c in one_hot_sources:
                exprs.append(f"coalesce({col}, 'Unknown') AS {col}")
            elif c == LABEL:
                exprs.append(f"CAST(try_element_at({code_map(STATUS_LABELS)}, {col}) AS INT) AS {col}")
            elif c in ("emp_length", "grade"):
                codes = EMP_LENGTH_CODES if c == "emp_length" else GRADE_CODES
                exprs.append(f"CAST(try_element_at({code_map(codes)}, coalesce({col}, 'Unknown')) AS INT) AS {col}")
            elif c in self.means:
                value = parse_decimal_sql(c) if c in texts else f"CAST({col} AS DOUBLE)"
                mean = self.means[c]
                exprs.append(f"coalesce({value}, CAST({float(mean)!r} AS DOUBLE)) AS {col}" if mean is not None else f"{value} AS {col}")
            else:
                exprs.append(f"coalesce({col}, 'Unknown') AS {col}")
        base = valid.selectExpr(*exprs)
        base = base.selectExpr("*", "try_divide(installment, (annual_inc + 1.0) / 12.0) AS installment_feat")
        return apply_one_hot(base, self.categories, drop_source=True)

    def shapes(self, rows_read: int, rows_distinct: int) -> list[tuple[str, int, int, int]]:
        n_in = len(self.input_columns)
        n_sparse = len(self.kept_after("drop_sparse"))
        n_const = len(self.kept_after("drop_constant"))
        n_list = len(self.kept_after("drop_list"))
        n_derive = n_list + 1
        n_dummies = sum(len(v) for v in self.categories.values())
        n_encode = n_derive - len(self.categories) + n_dummies
        v = self.rows_valid
        return [
            ("read", 1, rows_read, n_in),
            ("distinct", 2, rows_distinct, n_in),
            ("valid", 3, v, n_in),
            ("drop_sparse", 4, v, n_sparse),
            ("drop_constant", 5, v, n_const),
            ("drop_list", 6, v, n_list),
            ("derive", 7, v, n_derive),
            ("encode", 8, v, n_encode),
        ]


def _missing_bits(columns) -> list[str]:
    """SQL of the long columns w0, w1, ... with one bit per column that is null."""
    words = [columns[i : i + 63] for i in range(0, len(columns), 63)]
    return [" | ".join(f"IF({ident(c)} IS NULL, {1 << i}L, 0L)" for i, c in enumerate(word)) + f" AS w{k}" for k, word in enumerate(words)]


def _missing_counts(loans: DataFrame, columns) -> tuple[int, dict[str, int]]:
    """The number of rows, and how many of them miss each column, from the bits
    of ``_missing_bits``."""
    patterns = loans.groupBy(*(f"w{k}" for k in range(-(-len(columns) // 63)))).agg(F.count("*").alias("n"))
    counts = patterns.selectExpr("coalesce(sum(n), 0) AS n", *(
        f"coalesce(sum(n * (w{i // 63} >> {i % 63} & 1)), 0) AS c{i}" for i in range(len(columns)))).collect()[0]
    return counts["n"], {c: counts[f"c{i}"] for i, c in enumerate(columns)}


def _constant_columns(rows: DataFrame) -> list[str]:
    """Columns with exactly one value. A few rows rule out most columns; the
    others are decided on all rows."""
    few = rows.limit(200).collect()
    open_ = [c for c in rows.columns if len({r[c] for r in few} - {None}) < 2]
    return constant_columns(rows.select(*map(q, open_))) if open_ else []


def _check_columns(raw: DataFrame) -> None:
    unknown = [c for c in DESCRIPTIVE_COLUMNS if c not in raw.columns]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")


def fit_preparation(raw: DataFrame, min_present: float = MIN_PRESENT) -> LoanPreparation:
    """Learn dropped columns, means and categories from the valid loans."""
    _check_columns(raw)
    others = [c for c in raw.columns if c != KEY]
    rows, missing = _missing_counts(valid_rows(raw, raw.columns).selectExpr(ident(KEY), *_missing_bits(others)).distinct(), others)
    return _learn(raw, raw.columns, rows, missing, min_present, lambda columns: valid_rows(raw, columns), lambda columns: valid_rows(raw, columns).distinct())


def _learn(table: DataFrame, columns: list[str], rows: int, missing: dict[str, int], min_present: float, valid, once) -> LoanPreparation:
    """``valid`` gives some columns of the valid rows of ``table``, and ``once``
    those of each distinct loan."""
    others = [c for c in columns if c != KEY]
    sparse = [c for c in others if rows - missing[c] < min_present * rows]
    dense = [c for c in others if c not in sparse]
    prep = LoanPreparation(columns, sparse, _constant_columns(valid(dense)), {}, {}, rows)
    survivors = prep.kept_after("drop_list")
    numeric = [c for c in survivors if c != KEY and (c in RATE_COLUMNS or isinstance(table.schema[c].dataType, NumericType))]
    gaps = [c for c in numeric if missing[c]]
    texts = string_columns(table)
    values = once([KEY, *gaps]).selectExpr(*(f"{parse_decimal_sql(c) if c in texts else ident(c)} AS {ident(c)}" for c in gaps))
    # The last digits depend on the order of the rows; without them equal loans give equal means.
    prep.means = dict.fromkeys(numeric) | {c: m if m is None else float(f"{m:.12g}") for c, m in fit_means(values, gaps).items()}
    onehot = [c for c in ONE_HOT_COLUMNS if c in survivors]
    filled = valid(onehot).selectExpr(*[f"coalesce(CAST({ident(c)} AS STRING), 'Unknown') AS {ident(c)}" for c in onehot])
    prep.categories = fit_categories(filled.distinct(), onehot)
    for c in survivors:
        if c in (KEY, LABEL, "emp_length", "grade") or c in prep.means or c in onehot:
            continue
        if c in texts:
            raise ValueError(f"text column {c} has no encoding in the loan preset")
    return prep


def loans_once(raw: DataFrame) -> DataFrame | None:
    """Each valid loan once, stored: the columns that can be prepared, with rates
    as numbers, and the missing bits of all but the descriptive columns. Only
    rows whose key occurs again are compared with each other, so all others are
    written without a shuffle. None if rows of one key differ."""
    columns = [c for c in raw.columns if c not in DESCRIPTIVE_COLUMNS]
    keys = raw.groupBy(KEY).agg(F.count("*").alias("n")).where("n > 1")
    keys = saved(keys.select(q(KEY).alias("__key"), F.lit(True).alias("__again")), "repeated-keys")
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    rows = valid_rows(raw, columns).selectExpr(
        *(f"TRY_CAST(trim({ident(c)}) AS DOUBLE) AS {ident(c)}" if c in RATE_COLUMNS else ident(c) for c in columns if c not in _unencoded(raw)),
        *_missing_bits([c for c in columns if c != KEY]))
    stored = rows.columns
    rows = saved(rows.join(keys, q(KEY).eqNullSafe(F.col("__key")), "left").select(
        *map(q, stored), F.coalesce("__again", F.lit(False)).alias("__again")), "valid-loans")
    repeated = saved(rows.where("__again").drop("__again").distinct(), "repeated-loans")
    if not repeated.groupBy(KEY).count().where("count > 1").isEmpty():
        return None
    return rows.where("NOT __again").drop("__again").unionByName(repeated)


def _unencoded(raw: DataFrame) -> list[str]:
    """Text columns that preparation can only drop."""
    return [c for c in string_columns(raw) if c not in (KEY, LABEL, "emp_length", "grade", *RATE_COLUMNS, *ONE_HOT_COLUMNS)]


@dataclass
class PreparedLoans:
    table: DataFrame
    preparation: LoanPreparation


def prepare_loans(raw: DataFrame, min_present: float = MIN_PRESENT) -> PreparedLoans:
    """Raw loan export to the modelling table: one row per valid loan, key
    ``id``, label ``loan_status`` (0/1), every other column numeric and
    null-free (``installment_feat`` is null only where income is -1)."""
    with short_methods(raw.sparkSession):
        prep = fit_preparation(raw, min_present)
    return PreparedLoans(prep.transform(valid_rows(raw, prep.kept_after("drop_list")).distinct()), prep)


def compact_loans(raw: DataFrame, min_present: float = MIN_PRESENT) -> PreparedLoans:
    """The rows of ``prepare_loans``, computed from stored loans that take less
    room than the prepared columns. For jobs that read few columns or rows of
    them, best within ``short_methods``."""
    _check_columns(raw)
    with short_methods(raw.sparkSession):
        loans = loans_once(raw)
        if loans is None:
            return prepare_loans(raw, min_present)
        columns = [c for c in raw.columns if c not in DESCRIPTIVE_COLUMNS]
        rows, missing = _missing_counts(loans, [c for c in columns if c != KEY])
        if any(rows - missing[c] >= min_present * rows for c in _unencoded(raw) if c in columns):
            return prepare_loans(raw, min_present)
        pick = lambda chosen: loans.select(*map(q, chosen))
        prep = _learn(loans, columns, rows, missing, min_present, pick, pick)
    return PreparedLoans(prep.transform(loans.select(*map(q, prep.kept_after("drop_list")))), prep)


def stored_loans(raw: DataFrame) -> PreparedLoans:
    """The prepared loans written to a fresh shared folder, for jobs that read
    them many times."""
    p = compact_loans(raw)
    with short_methods(raw.sparkSession):
        return PreparedLoans(saved(p.table, "prepared-loans"), p.preparation)


def prepared_features(prepared: DataFrame) -> list[str]:
    """Every column of the modelling table except key and label, in order."""
    return [c for c in prepared.columns if c not in (KEY, LABEL)]


def indicator_columns(prep: LoanPreparation) -> list[str]:
    from riskprep.operators.encode import dummy_name

    return [dummy_name(c, v) for c, vs in prep.categories.items() for v in vs]


# Reference SQL (DuckDB dialect, tables as views under their names). The
# common table expression ``valid`` holds (id, label) of every valid loan.
NULL_TOKENS_SQL = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'"
DECIMAL_RE_SQL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
BAD_STATUSES_SQL = ", ".join(f"'{s}'" for s in STATUS_LABELS if STATUS_LABELS[s] == 1)
STANDARD_STATUSES_SQL = ", ".join(f"'{s}'" for s in STATUS_LABELS)


def valid_loans_cte_sql(extra_columns=()) -> str:
    """``valid AS (...)``: distinct valid loans with their label and the
    extra columns (tokens and NaN as null)."""
    extra = list(extra_columns)
    cols = ", ".join(
        [f"CASE WHEN {c} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in RATE_COLUMNS]
        + ["loan_status"] + extra
    )
    picked = ", ".join(["id"] + extra)
    return f"""valid AS (
  SELECT {picked}{', ' if picked else ''}CASE WHEN loan_status IN ({BAD_STATUSES_SQL}) THEN 1 ELSE 0 END AS label
  FROM (SELECT DISTINCT id, {cols} FROM loans) d
  WHERE (int_rate IS NULL OR regexp_full_match(trim(int_rate), {DECIMAL_RE_SQL}))
    AND (revol_util IS NULL OR regexp_full_match(trim(revol_util), {DECIMAL_RE_SQL}))
    AND loan_status IN ({STANDARD_STATUSES_SQL})
)"""


VALID_LOANS_CTE_SQL = valid_loans_cte_sql()

# Distinct score rows with a score, of valid loans, with the loan's label.
SCORED_ROWS_CTE_SQL = VALID_LOANS_CTE_SQL + """,
scored AS (
  SELECT DISTINCT s.loan_id, s.model, s.score, s.predicted, v.label
  FROM loan_scores s JOIN valid v ON s.loan_id = v.id
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)
)"""
