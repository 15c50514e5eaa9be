"""Printed forms of durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstats.functions.times import SECONDS_PER_DAY, whole_days


def remainder_hours_text(seconds: Column) -> Column:
    """Hours left after whole days, rounded to one place, halves up: ``3.0``.

    Always between ``0.0`` and ``24.0``; a remainder of 23:57 prints ``24.0``
    (no carry into days).  Computed in tenths of an hour with integer maths.
    """
    rest = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    tenths = F.floor((rest + F.lit(180)) / F.lit(360)).cast("long")
    return F.concat((tenths / 10).cast("long").cast("string"), F.lit("."), F.pmod(tenths, F.lit(10)).cast("string"))


def days_and_hours(seconds: Column) -> Column:
    """``7 days 3.0 hour(s)``: whole days, then the remaining hours."""
    return F.concat(whole_days(seconds).cast("string"), F.lit(" days "),
                    remainder_hours_text(seconds), F.lit(" hour(s)"))
