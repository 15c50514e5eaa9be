"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_text(*parts: Column | str) -> Column:
    """Concatenate, treating a null part as empty text (null only if all are).

    Columns are passed as columns; plain strings are literal text.  ``concat``
    would return null for any null part, and ``concat_ws`` with a blank
    separator would drop the blank next to a null part.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.nullif(F.concat_ws("", *cols), F.lit(""))


def blank_to_null(col: Column | str) -> Column:
    """Empty text is missing: ``''`` becomes null, other text is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def null_placeholder(col: Column | str, text: str = "---") -> Column:
    """Replace a null with a marker; numbers are shown as text first."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(text))


def number_to_text(col: Column | str) -> Column:
    """A whole number as plain text (``3``, not ``3.00``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("long").cast("string")


def normalized_verb(col: Column | str) -> Column:
    """A feed verb trimmed of surrounding whitespace and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
