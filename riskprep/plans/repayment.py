"""How loans are repaid: what a borrower owes each month when taking a new
loan, and how long the loans of each grade keep being repaid.

Both jobs first count loans per calendar month. A borrower, however many loans
they have, then has at most two rows per month, so no window sees more rows than
there are months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskprep.functions.cleaning import normalize_nulls
from riskprep.functions.labels import status_label
from riskprep.operators.clean import apply_means, fit_means, q
from riskprep.plans import loans as L
from riskprep.sources.tables import read_table

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
MONTH_PATTERN = rf"({MONTHS.replace(' ', '|')})-[0-9]{{4}}"


def month_number(text: Column) -> Column:
    """Months since year 0 of a text like 'Mar-2014'; null for any other text."""
    month = F.floor(F.instr(F.lit(MONTHS), F.substring(text, 1, 3)) / 4)
    return F.when(text.rlike(rf"\A{MONTH_PATTERN}\z"), (F.substring(text, 5, 4).try_cast("int") * 12 + month).cast("int"))


def borrower_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct loan: how many loans its borrower took in earlier
    months, how many of those are still being repaid, their instalments, and the
    share of the monthly income that all instalments take. A missing income
    counts as the mean income. Loans without an issue month have only their id.

    A loan starts in its issue month and ends in its last payment month. Running
    totals of starts and ends give what is open before any month; amounts are
    summed as decimals, so that what has ended leaves exactly nothing."""
    raw = read_table(spark, data_dir, "loans")
    loans = normalize_nulls(raw.select(L.KEY, "member_id", "issue_d", "last_pymnt_d", "installment", "annual_inc")).distinct()
    loans = apply_means(loans, fit_means(loans, ["annual_inc"])).withColumn("month", month_number(F.col("issue_d")))
    started = loans.where("month IS NOT NULL").select(
        "member_id", "month", F.greatest("month", month_number(F.col("last_pymnt_d"))).alias("end"), F.col("installment").cast("decimal(28,10)").alias("amount"))
    changes = started.selectExpr("member_id", "inline(array(named_struct('month', month, 'taken', 1L, 'open', 1L, 'owed', amount), "
                                 "named_struct('month', end, 'taken', 0L, 'open', -1L, 'owed', -amount)))")
    totals = ("taken", "open", "owed")
    monthly = changes.groupBy("member_id", "month").agg(*(F.sum(c).alias(c) for c in totals))
    before = Window.partitionBy("member_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.select("member_id", "month", *(F.sum(c).over(before).alias(c) for c in totals))
    found = loans.join(monthly, ["member_id", "month"], "left")
    earlier, running, owed = (F.when(F.col("month").isNotNull(), F.coalesce(F.col(c).cast(t), F.lit(0).cast(t))) for c, t in zip(totals, ("long", "long", "double"), strict=True))
    return found.select(L.KEY, earlier.alias("earlier_loans"), running.alias("running_loans"), owed.alias("running_installments"),
                        F.try_divide(F.col("installment") + owed, (F.col("annual_inc") + 1) / 12).alias("total_burden"))


def repayment_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each grade's loans still being repaid after every age (months
    from issue to last payment) at which one stopped. A loan in good order
    counts only up to the age at which it was last seen, so young loans neither
    raise nor lower the share of later ages (the Kaplan-Meier estimate)."""
    loans = L.valid_rows(read_table(spark, data_dir, "loans"), [L.KEY, "grade", "issue_d", "last_pymnt_d", L.LABEL]).distinct()
    issued = month_number(F.col("issue_d"))
    age = F.greatest(F.lit(0), month_number(F.col("last_pymnt_d")) - issued)
    ages = loans.where(issued.isNotNull()).groupBy("grade", age.alias("age")).agg(
        F.count("*").alias("loans"), F.sum(status_label(q(L.LABEL))).alias("stopped"))
    order = Window.partitionBy("grade").orderBy("age")
    ages = ages.withColumn("at_risk", F.sum("loans").over(order.rowsBetween(0, Window.unboundedFollowing)))
    left = F.product((F.col("at_risk") - F.col("stopped")) / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return ages.select("grade", "age", "at_risk", "stopped", left.alias("surviving")).where("stopped > 0")


# Reference SQL (DuckDB): every loan compared with every other of its borrower or grade.
def _month_sql(column: str) -> str:
    date = f"strptime({column}, '%b-%Y')"
    return f"CASE WHEN regexp_full_match({column}, '{MONTH_PATTERN}') THEN date_part('year', {date}) * 12 + date_part('month', {date}) END"



BORROWER_BURDEN_SQL = f"""WITH l AS (
  SELECT DISTINCT id, member_id, installment, CASE WHEN isnan(annual_inc) THEN NULL ELSE annual_inc END AS annual_inc,
         {_month_sql('issue_d')} AS month, {_month_sql('last_pymnt_d')} AS last FROM loans),
e AS (SELECT a.id, count(b.id) AS earlier, count(b.id) FILTER (WHERE b.last >= a.month) AS running,
             coalesce(sum(b.installment) FILTER (WHERE b.last >= a.month), 0) AS owed
      FROM l a LEFT JOIN l b ON a.member_id = b.member_id AND b.month < a.month WHERE a.month IS NOT NULL GROUP BY a.id)
SELECT id, earlier::BIGINT AS earlier_loans, running::BIGINT AS running_loans, owed::DOUBLE AS running_installments,
       (installment + owed) / nullif((coalesce(annual_inc, (SELECT avg(annual_inc) FROM l)) + 1) / 12, 0) AS total_burden
FROM l LEFT JOIN e USING (id)"""

REPAYMENT_SURVIVAL_SQL = f"""WITH {L.valid_loans_cte_sql(['grade', 'issue_d', 'last_pymnt_d'])},
a AS (SELECT grade, label, greatest(0, coalesce({_month_sql('last_pymnt_d')}, 0) - {_month_sql('issue_d')})::INTEGER AS age
      FROM valid WHERE {_month_sql('issue_d')} IS NOT NULL),
s AS (SELECT grade, age, count(*) AS stopped FROM a WHERE label = 1 GROUP BY grade, age),
r AS (SELECT s.grade, s.age, count(*) AS at_risk, any_value(stopped) AS stopped FROM s JOIN a ON a.grade = s.grade AND a.age >= s.age GROUP BY s.grade, s.age)
SELECT grade, age, at_risk::BIGINT AS at_risk, stopped::BIGINT AS stopped,
       product(1 - stopped / at_risk) OVER (PARTITION BY grade ORDER BY age) AS surviving FROM r"""
