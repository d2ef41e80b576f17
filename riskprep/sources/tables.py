"""Table access and output folders."""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs: the session's
    ``spark.checkpoint.dir`` (or the context's checkpoint directory). Without
    either, a session that runs in one local process gets a fresh temporary
    folder; on a cluster the job fails, since executors share no local disk."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = context._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not re.fullmatch(r"local(\[[^]]*\])?", context.master):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a location every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="spark-shared-")
        context.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, named with the purpose, the
    epoch milliseconds and a random suffix so runs never collide."""
    return f"{shared_dir(spark)}/{purpose}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


@contextmanager
def short_methods(spark: SparkSession):
    """Jobs that run in this block compute expressions over dozens of columns in
    many short methods. By default Spark writes one long method, and the JVM
    does not compile those above 8,000 bytes but interprets them for each row."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back: later
    uses neither recompute it nor depend on the executors that made it."""
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
