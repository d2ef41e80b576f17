"""Structured Streaming jobs over the loan export as it arrives.

Every job reads the export folder as a file stream with a declared schema
(no inference on a stream), drops re-sent copies of an id already seen
(the de-duplication state lives in the checkpoint), and writes to a sink
whose progress is tied to the same checkpoint, so a restart after a stop
neither loses nor repeats rows. ``trigger_once`` processes what is there
and stops, which suits scheduled runs; without it the query keeps running.

The seen-id state grows with the number of distinct loans; on a cluster
use the RocksDB state store provider so it lives off-heap and on disk."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskprep.functions.cleaning import normalize_nulls, parse_decimal
from riskprep.operators.models import score_with_weights
from riskprep.plans import loans as L

# Indicator features of the deployed model and the text each one tests.
INDICATOR_TESTS = {
    "home_ownership_ANY": ("home_ownership", "ANY"),
    "home_ownership_NONE": ("home_ownership", "NONE"),
    "home_ownership_OTHER": ("home_ownership", "OTHER"),
    "purpose_car": ("purpose", "car"),
    "purpose_educational": ("purpose", "educational"),
    "purpose_wedding": ("purpose", "wedding"),
    "application_type_INDIVIDUAL": ("application_type", "INDIVIDUAL"),
    "initial_list_status_f": ("initial_list_status", "f"),
    "pymnt_plan_n": ("pymnt_plan", "n"),
}

@dataclass
class StreamRun:
    query: StreamingQuery
    output: str
    checkpoint: str


def loan_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The export folder (or glob) as a stream of rows with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, output: str, checkpoint: str, fmt: str = "parquet", trigger_once: bool = True,
           mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint).option("path", output)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def validate_stream(stream: DataFrame) -> DataFrame:
    """Rejected rows with reason and offending text, one row per reason."""
    d = normalize_nulls(stream.select(L.KEY, *L.RATE_COLUMNS, L.LABEL), [*L.RATE_COLUMNS, L.LABEL]).dropDuplicates([L.KEY])
    return (d.select(L.KEY, F.explode(L.invalid_reasons(d)).alias("r"))
            .select(L.KEY, F.col("r.reason").alias("reason"), F.col("r.value").alias("value")))


def run_validation(spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str,
                   trigger_once: bool = True) -> StreamRun:
    """Append quarantined rows to a Parquet table at ``output``."""
    q = _start(validate_stream(loan_stream(spark, source, schema)), output, checkpoint, trigger_once=trigger_once)
    return StreamRun(q, output, checkpoint)


def status_count_stream(stream: DataFrame) -> DataFrame:
    """Running count of distinct loans per non-null status text."""
    d = stream.select(L.KEY, L.LABEL).dropDuplicates([L.KEY])
    return d.where(F.col(L.LABEL).isNotNull()).groupBy(L.LABEL).agg(F.count(F.lit(1)).alias("loans"))


def run_status_counts(spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str,
                      trigger_once: bool = True) -> StreamRun:
    """Keep the complete count table at ``output``: each micro-batch
    rewrites it from the checkpointed aggregate state, so a replayed batch
    writes the same table again instead of adding to it."""
    counts = status_count_stream(loan_stream(spark, source, schema))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return StreamRun(writer.start(), output, checkpoint)


def score_stream(stream: DataFrame, weights: DataFrame) -> DataFrame:
    """Probability and prediction per (loan, model) from stored logistic
    coefficients, on features taken straight from the export: amounts as
    stored, the rate text parsed, indicators tested against their text. A
    missing amount or an unparsable rate gives a null probability."""
    d = normalize_nulls(stream).dropDuplicates([L.KEY])
    feats = {}
    for f in L.MODEL_FEATURES:
        if f in INDICATOR_TESTS:
            col, text = INDICATOR_TESTS[f]
            feats[f] = F.col(col).eqNullSafe(F.lit(text)).cast("double")
        elif f == "int_rate":
            feats[f] = parse_decimal(F.col(f))
        else:
            feats[f] = F.col(f).cast("double")
    return score_with_weights(d.select(L.KEY, *(c.alias(f) for f, c in feats.items())), weights, L.KEY)


def run_scoring(spark: SparkSession, source: str, schema: StructType, weights: DataFrame, output: str,
                checkpoint: str, trigger_once: bool = True) -> StreamRun:
    """Append scores to a Parquet table at ``output``."""
    q = _start(score_stream(loan_stream(spark, source, schema), weights), output, checkpoint, trigger_once=trigger_once)
    return StreamRun(q, output, checkpoint)
