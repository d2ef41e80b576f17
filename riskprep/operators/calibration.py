"""Scores as probabilities, and comparison of two scores of the same rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskprep.operators.metrics import in_ranges, score_counts, sums_before
from riskprep.sources.tables import saved


def _pooled(rows: list[int], bad: list[int]) -> list[int]:
    """Length of each block once neighbours are merged until the share of bad
    rows rises from block to block. Counts are integers, so ties are exact."""
    blocks: list[tuple[int, int, int]] = []
    for n, b in zip(rows, bad, strict=True):
        length = 1
        while blocks and blocks[-1][1] * n >= b * blocks[-1][0]:
            before_n, before_b, before_length = blocks.pop()
            n, b, length = n + before_n, b + before_b, length + before_length
        blocks.append((n, b, length))
    return [length for _, _, length in blocks]


def _with_blocks(part: pd.DataFrame) -> pd.DataFrame:
    """Adds ``start``, the lowest score of each row's block."""
    part = part.sort_values("score", ignore_index=True)
    lengths = pd.Series(_pooled(part["rows"].tolist(), part["bad"].tolist()))
    firsts = part["score"].to_numpy()[(lengths.cumsum() - lengths).to_numpy()]
    return part.assign(start=firsts.repeat(lengths))


def calibrate(df: DataFrame, label: str, score: str, by: str) -> DataFrame:
    """(by, score, rows, bad, calibrated) for each distinct score of a group:
    the values that never fall as the score rises and are closest to the 0/1
    labels in the least-squares sense (isotonic regression). Rows without a
    score or group are left out.

    Neighbouring scores are pooled within range partitions first, and the blocks
    left over are pooled per group. Blocks have distinct, rising ratios of whole
    numbers, of which n rows allow only about n^(2/3), so that one task can take
    those of a group. The order of pooling does not change the result."""
    df = df.where(F.col(by).isNotNull() & F.col(score).isNotNull())
    counts = in_ranges(score_counts(df, [by], label, score), [by], "__s")
    counts = counts.select(F.col(by).alias("by"), "__range", F.col("__s").cast("double").alias("score"), (F.col("pos") + F.col("neg")).alias("rows"), F.col("pos").alias("bad"))
    schema = counts.schema.simpleString()[len("struct<") : -1].replace(":", " ")
    local = saved(counts.groupBy("by", "__range").applyInPandas(_with_blocks, f"{schema}, start double"), "calibration-blocks")
    blocks = local.groupBy("by", F.col("start").alias("score")).agg(F.sum("rows").alias("rows"), F.sum("bad").alias("bad"))
    final = blocks.groupBy("by").applyInPandas(_with_blocks, f"by {counts.schema['by'].dataType.simpleString()}, score double, rows long, bad long, start double")
    shares = final.groupBy("by", "start").agg((F.sum("bad") / F.sum("rows")).alias("calibrated"))
    blocks = final.select("by", F.col("score").alias("block"), "start").join(shares, ["by", "start"]).drop("start")
    found = local.withColumnRenamed("start", "block").join(blocks, ["by", "block"])
    return found.select(F.col("by").alias(by), "score", "rows", "bad", "calibrated")


def compare_scores(df: DataFrame, key: str, label: str, score: str, by: str) -> DataFrame:
    """One row per two groups of ``by`` (models) that scored the same rows:
    ``<by>_a`` < ``<by>_b``, rows, bad, the ROC area of each over those rows,
    their difference, and its standard error (DeLong's). A group has one score
    per ``key``.

    The area is the mean of each bad row's rank among the good ones, and the
    error follows from how the two ranks of the same row differ. Ranks are found
    per distinct score and joined back; adaptive execution splits the rows of a
    score that very many share."""
    stored = saved(df.select(F.col(key).alias("key"), F.col(by).alias("by"), F.col(label).alias("label"), F.col(score).alias("score")), "scores")
    first, second = (stored.select("key", *(["label"] if s == "a" else []), F.col("by").alias(s), F.col("score").alias(f"score_{s}")) for s in "ab")
    pairs = saved(first.join(second, "key").where("a < b"), "score-pairs")
    totals = pairs.groupBy("a", "b").agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("bad"))
    sides = pairs.selectExpr("a", "b", "label", "inline(array(named_struct('side', 'a', 'score', score_a), named_struct('side', 'b', 'score', score_b)))")
    group = ["a", "b", "side"]
    ranks = sums_before(in_ranges(score_counts(sides, group, "label", "score"), group, "__s"), group, "__s", ["pos", "neg"])
    ranks = saved(ranks.join(F.broadcast(totals), ["a", "b"]).select(
        *group, "__s", F.try_divide(F.col("before_neg") + F.col("neg") / 2, F.col("rows") - F.col("bad")).alias("above"),
        F.try_divide(F.col("bad") - F.col("before_pos") - F.col("pos") / 2, "bad").alias("below")), "score-ranks")
    for s in "ab":
        side = ranks.where(F.col("side") == s).select("a", "b", F.col("__s").alias(f"score_{s}"), F.col("above").alias(f"above_{s}"), F.col("below").alias(f"below_{s}"))
        pairs = pairs.join(side, ["a", "b", f"score_{s}"])
    is_bad = F.col("label") == 1
    found = pairs.groupBy("a", "b").agg(
        F.count("*").alias("rows"), F.count_if(is_bad).alias("bad"), *(F.avg(F.when(is_bad, F.col(f"above_{s}"))).alias(f"area_{s}") for s in "ab"),
        F.var_samp(F.when(is_bad, F.col("above_b") - F.col("above_a"))).alias("of_bad"), F.var_samp(F.when(~is_bad, F.col("below_b") - F.col("below_a"))).alias("of_good"))
    error = F.sqrt(F.try_divide("of_bad", "bad") + F.try_divide("of_good", F.col("rows") - F.col("bad")))
    return found.select(F.col("a").alias(f"{by}_a"), F.col("b").alias(f"{by}_b"), "rows", "bad", "area_a", "area_b",
                        (F.col("area_b") - F.col("area_a")).alias("difference"), error.alias("standard_error"))
