"""Bounded samples of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, most: int) -> DataFrame:
    """The ``most`` texts of smallest hash, the same ones in any row order, and
    copies of the last one. Hashes alone are compared first, so a task never
    gets more texts than the sample has."""
    texts = docs.where("text IS NOT NULL").select("text", F.xxhash64("text").alias("hash"))
    last = texts.select("hash").orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    return texts.where(F.col("hash") <= F.lit(last)).select("text")
