"""Character spans of regular-expression matches as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def find_spans(text: Column, pattern: str) -> Column:
    """(start, end, value) of the leftmost non-overlapping matches, counted in
    characters from 0 with ``end`` exclusive. The pieces between the matches
    give their places. Null and empty texts have none."""
    pieces = F.split(text, pattern, -1)
    step = lambda a, p: F.struct(
        (a["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("at"),
        F.concat(a["out"], F.array(F.struct(
            (a["at"] + F.length(p["gap"])).alias("start"),
            (a["at"] + F.length(p["gap"]) + F.length(p["value"])).alias("end"),
            p["value"].alias("value")).cast(SPAN))).alias("out"))
    pairs = F.zip_with(pieces, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    found = F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), no_spans().alias("out")), step, lambda a: a["out"])
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def apart_from(spans: Column, taken: Column) -> Column:
    """The spans that overlap none of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (s["start"] < t["end"]) & (t["start"] < s["end"])))


def span_names(kind: str, spans: Column) -> Column:
    """``kind:start:end`` of each span."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
