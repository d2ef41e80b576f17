"""SQL text for wide projections and aggregates.

Building an expression over dozens of columns from ``Column`` objects costs
one call into the JVM per operator, a few milliseconds each on the driver;
a 60-column report built that way spends seconds before any task runs.
Writing the same expressions as SQL text and passing them in one
``selectExpr`` call plans the same Catalyst tree at once."""

from __future__ import annotations


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A quoted string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_list(values) -> str:
    return ", ".join(text(v) for v in values)
