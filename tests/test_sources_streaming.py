"""CSV round trips and streams that stop and restart."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F
from riskprep.plans import loans as L
from riskprep.sources.tables import read_table
from riskprep.streaming import loans as SL


def _chunks(spark, sf001, parts):
    """The export cut into several files, as if it arrived in pieces."""
    raw = read_table(spark, sf001, "loans").withColumn("__p", F.pmod(F.xxhash64("url"), F.lit(parts)))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in range(parts):
        raw.where(F.col("__p") == p).drop("__p").coalesce(1).write.parquet(f"{root}/part{p}")
    return root, raw.drop("__p").schema


def test_validation_stream_survives_restart(spark, sf001):
    root, schema = _chunks(spark, sf001, 3)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = f"{inbox}/table", f"{inbox}/checkpoint"
    src = f"{inbox}/in"
    shutil.copytree(f"{root}/part0", src)
    run = SL.run_validation(spark, src, schema, out, ckpt)
    run.query.awaitTermination()
    for p in (1, 2):
        for f in glob.glob(f"{root}/part{p}/*.parquet"):
            shutil.copy(f, f"{src}/part{p}-" + f.rsplit("/", 1)[1])
        run = SL.run_validation(spark, src, schema, out, ckpt)
        run.query.awaitTermination()
    got = spark.read.parquet(out)
    want = L.invalid_loans(read_table(spark, sf001, "loans"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_status_count_stream_matches_batch(spark, sf001):
    root, schema = _chunks(spark, sf001, 2)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ckpt = f"{root}/part*", f"{inbox}/table", f"{inbox}/checkpoint"
    run = SL.run_status_counts(spark, src, schema, out, ckpt)
    run.query.awaitTermination()
    again = SL.run_status_counts(spark, src, schema, out, ckpt)
    again.query.awaitTermination()
    got = {r.loan_status: r.loans for r in spark.read.parquet(out).collect()}
    raw = read_table(spark, sf001, "loans").select("id", "loan_status").dropDuplicates(["id"])
    want = {r.loan_status: r["count"] for r in raw.where("loan_status IS NOT NULL").groupBy("loan_status").count().collect()}
    assert got == want
