"""Streaming jobs run to completion over the export as it stands: each
starts a stream with a fresh checkpoint and output folder under the shared
folder, processes every available file, and returns the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskprep.sources.tables import new_output_dir, read_table
from riskprep.streaming import loans as SL


def _source(data_dir: str) -> str:
    # A glob naming just the export file: the file source takes folders or globs.
    return f"{data_dir.rstrip('/')}/loans.parque[t]"


def _finish(spark: SparkSession, run: SL.StreamRun) -> DataFrame:
    run.query.awaitTermination()
    if run.query.exception() is not None:
        raise RuntimeError(str(run.query.exception()))
    return spark.read.parquet(run.output)


def stream_validate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows of the loan stream that preparation would reject."""
    schema = read_table(spark, data_dir, "loans").schema
    base = new_output_dir(spark, "stream-quarantine")
    run = SL.run_validation(spark, _source(data_dir), schema, f"{base}/table", f"{base}/checkpoint")
    return _finish(spark, run)


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-loan count per status over the loan stream."""
    schema = read_table(spark, data_dir, "loans").schema
    base = new_output_dir(spark, "stream-status")
    run = SL.run_status_counts(spark, _source(data_dir), schema, f"{base}/table", f"{base}/checkpoint")
    return _finish(spark, run)


def stream_score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving loans with the stored logistic coefficients."""
    schema = read_table(spark, data_dir, "loans").schema
    weights = read_table(spark, data_dir, "model_weights")
    base = new_output_dir(spark, "stream-scores")
    run = SL.run_scoring(spark, _source(data_dir), schema, weights, f"{base}/table", f"{base}/checkpoint")
    return _finish(spark, run)


# Reference SQL (DuckDB): the final table of the status-count stream.
STREAM_STATUS_COUNTS_SQL = """SELECT loan_status, count(*)::BIGINT AS loans
FROM (SELECT DISTINCT id, loan_status FROM loans) d WHERE loan_status IS NOT NULL GROUP BY loan_status"""
