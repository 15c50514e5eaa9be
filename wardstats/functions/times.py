"""Time expressions on wall times (``timestamp_ntz``).

Nothing here depends on the session time zone: differences use
``timestampdiff`` and text is built from the zone-free string form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# English month abbreviations, January first, as the feed writes them.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# dd/MON/yyyy hh:mm:ss AM|PM with runs of blanks between the parts.
TWELVE_HOUR_PATTERN = r"^(\d{2})/([A-Za-z]{3})/(\d{4}) +(\d{2}):(\d{2}):(\d{2}) +([AaPp][Mm])\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall time, reading the wall clock as
    is.  Built from the date and the clock parts, which do not depend on the
    session time zone (``timestampdiff`` on wall times does, across daylight
    saving changes)."""
    c = _c(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(SECONDS_PER_DAY) + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return wall_seconds(end) - wall_seconds(start)


def add_seconds(ts: Column | str, seconds: Column) -> Column:
    """A wall time moved by a number of seconds, without any time zone."""
    return _c(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def whole_days(seconds: Column) -> Column:
    """``floor(seconds / 86400)`` in exact integer arithmetic (-1 second gives -1)."""
    return ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("long")


def minute_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm``, 24-hour, seconds dropped."""
    return F.substring(_c(ts).cast("string"), 1, 16)


def second_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(_c(ts).cast("string"), 1, 19)


def month_text(ts: Column | str) -> Column:
    """``yyyy-MM``."""
    return F.substring(_c(ts).cast("string"), 1, 7)


def parse_twelve_hour(text: Column | str) -> Column:
    """Parse ``dd/MON/yyyy hh:mm:ss AM`` text to a wall time, or null.

    Outer blanks are trimmed; inner runs of blanks count as one.  The month is
    an English abbreviation in any case, the hour runs from 01 to 12 (12 AM is
    midnight), and a date that does not exist (31/FEB) gives null, as does any
    other form.
    """
    t = F.trim(_c(text))

    def part(i: int) -> Column:
        return F.regexp_extract(t, TWELVE_HOUR_PATTERN, i)

    ok = t.rlike(TWELVE_HOUR_PATTERN)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(part(2)))
    hour12 = part(4).try_cast("int")
    hour = F.pmod(hour12, F.lit(12)) + F.when(F.upper(part(7)) == "PM", 12).otherwise(0)
    valid = ok & (month > 0) & hour12.between(1, 12)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(
            part(3).try_cast("int"), month.try_cast("int"), part(1).try_cast("int"),
            hour, part(5).try_cast("int"), part(6).try_cast("int"),
        ),
    )
