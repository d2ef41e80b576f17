"""Label and ordinal code maps of the loan preset, and the lookup expression
that applies them."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses that count as a bad outcome (label 1).
BAD_STATUSES = (
    "In Grace Period",
    "Late (16-30 days)",
    "Late (31-120 days)",
    "Charged Off",
    "Does not meet the credit policy. Status:Charged Off",
)

# Loan statuses that count as a good outcome (label 0). 'Default' is here on
# purpose: the original preparation maps it to 0, and the preset keeps that.
GOOD_STATUSES = (
    "Current",
    "Issued",
    "Fully Paid",
    "Default",
    "Does not meet the credit policy. Status:Fully Paid",
)

STATUS_LABELS = {**{s: 1 for s in BAD_STATUSES}, **{s: 0 for s in GOOD_STATUSES}}

# Employment length text to years; a missing length was filled with
# 'Unknown' and counts as 0.
EMP_LENGTH_CODES = {
    "10+ years": 10,
    "9 years": 9,
    "8 years": 8,
    "7 years": 7,
    "6 years": 6,
    "5 years": 5,
    "4 years": 4,
    "3 years": 3,
    "2 years": 2,
    "1 year": 1,
    "< 1 year": 0,
    "Unknown": 0,
}

# Credit grade letter to its rank.
GRADE_CODES = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7}


def lookup(col: Column, mapping: dict, value_type: str = "int") -> Column:
    """One simultaneous map lookup; null for keys the map lacks."""
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(m, col).cast(value_type)


def status_label(col: Column) -> Column:
    """0/1 default label of a status text; null for any unlisted text."""
    return lookup(col, STATUS_LABELS)


def binarize_text_label(col: Column, positive: tuple[str, ...] = ("1", "l")) -> Column:
    """The trainer's text rule: 1 when the label text is exactly one of
    ``positive``, else 0 (so '1.0', ' 1' and null give 0)."""
    return F.when(col.isin(*positive), F.lit(1)).otherwise(F.lit(0))
