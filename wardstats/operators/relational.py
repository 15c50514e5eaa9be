"""Relational building blocks shared by the reports and checks.

Everything here is lazy and built from DataFrame operators: no Python UDFs, no
collects.  The helpers encode decisions that keep plans right at scale:

* repeats are removed with an aggregate (map-side combine first, so a hot
  group of copies is collapsed before the shuffle);
* whole-table means are compared exactly through one scalar subquery (a
  floor or ceiling of the mean in whole units), never by rounding the mean
  and never with a cross join;
* "how many distinct values are greater" uses a top-n of distinct values; a
  small ``n`` is merged in one task, a large one is ranked by value ranges.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ONE_TASK = 10_000  # values that one task may sort, and that may be broadcast
RANGE_BITS = 16  # a range holds up to 65,536 distinct values


def distinct_by_key(df: DataFrame, *key: str) -> DataFrame:
    """One row per key for tables whose rows with equal keys are copies.

    Cheaper than ``distinct()`` on every column, and it leaves the result
    hash-partitioned on the key, so a later join or aggregate on that key
    needs no further shuffle.
    """
    return df.dropDuplicates(list(key))


def minute_range_filter(df: DataFrame, column: str, start: datetime, end: datetime) -> DataFrame:
    """Rows whose time, printed to the minute, lies between the bounds (inclusive).

    Equivalent to ``start_minute <= ts < end_minute + 1 minute``; a plain range on
    the column, so Parquet row-group statistics can skip data.
    """
    lo = start.replace(second=0, microsecond=0)
    hi = end.replace(second=0, microsecond=0) + timedelta(minutes=1)
    c = F.col(column)
    return df.where((c >= wall_time(lo)) & (c < wall_time(hi)))


def wall_time(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _units(df: DataFrame, value: Column) -> tuple[Column, int]:
    """The value as a whole number of its smallest unit (cents for money)."""
    dtype = df.select(value.alias("_v")).schema["_v"].dataType
    scale = dtype.scale if isinstance(dtype, T.DecimalType) else 0
    return (value * F.lit(10 ** scale)).cast("long"), scale


def compare_with_mean(df: DataFrame, value: str | Column, side: str, over: DataFrame | None = None) -> DataFrame:
    """Rows whose value is strictly below (``side="below"``) or above the mean.

    The mean is over the non-null values of ``over`` (default ``df``), taken
    exactly: values are counted in whole units of their scale, and for a whole
    number ``x`` and a mean ``t / n``, ``x > t / n`` holds exactly when
    ``x > floor(t / n)`` and ``x < t / n`` exactly when ``x < ceil(t / n)``.
    That bound is one number computed by one scalar subquery, so the mean's
    input is aggregated once, and nothing is rounded.
    """
    v = F.col(value) if isinstance(value, str) else value
    source = over if over is not None else df
    units, _ = _units(df, v)
    src_units, _ = _units(source, v)
    total, n = F.sum(src_units), F.count(src_units)
    if side == "above":
        bound = (total - F.pmod(total, n)) / n            # floor(t / n), exact: divisible
        cond_bound = source.select(bound.cast("long").alias("b")).scalar()
        return df.where(units > cond_bound)
    if side == "below":
        bound = (total + F.pmod(-total, n)) / n           # ceil(t / n), exact: divisible
        cond_bound = source.select(bound.cast("long").alias("b")).scalar()
        return df.where(units < cond_bound)
    raise ValueError(f"side must be 'above' or 'below', not {side!r}")


def top_distinct_values(df: DataFrame, value: str | Column, n: int, name: str = "value") -> DataFrame:
    """The ``n`` largest distinct non-null values with ``greater``, the number of
    distinct values above each (0 for the largest).

    Up to ``ONE_TASK`` values, each partition keeps only its top ``n`` before the
    final merge.  Beyond, the distinct values are counted per range, and a value's
    rank is the count of the ranges above plus its place in its own, so no task
    sees more than one range.
    """
    v = F.col(value) if isinstance(value, str) else value
    if n > ONE_TASK:
        return _ranked_by_range(df.select(v.alias(name)), name, n)
    top = (df.select(v.alias(name)).where(F.col(name).isNotNull()).distinct()
           .orderBy(F.col(name).desc()).limit(n))
    ranked = top.withColumn("greater", F.row_number().over(Window.orderBy(F.col(name).desc())) - 1)
    return ranked.withColumn("greater", F.col("greater").cast("long"))


def _ranked_by_range(df: DataFrame, name: str, n: int) -> DataFrame:
    units, _ = _units(df, F.col(name))
    values = df.where(F.col(name).isNotNull()).distinct().withColumn("range", F.shiftright(units, RANGE_BITS))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (values.groupBy("range").agg(F.count(F.lit(1)).alias("held"))
              .select("range", F.coalesce(F.sum("held").over(above), F.lit(0)).alias("above")).where(F.col("above") < n))
    place = F.row_number().over(Window.partitionBy("range").orderBy(F.desc(name)))
    return (values.join(ranges, "range").select(name, (F.col("above") + place - 1).cast("long").alias("greater"))
            .where(F.col("greater") < n))


def nth_largest_per_group(df: DataFrame, group: list[str], value: str, n: int) -> DataFrame:
    """For each group, the n-th largest distinct non-null value (groups with fewer
    distinct values give no row).

    Distinct ``(group, value)`` pairs are ranked inside each group.  The rank
    filter lets Spark apply a partial per-group limit before the shuffle, so
    a hot group sends at most ``n`` values per input partition.
    """
    pairs = df.select(*group, value).where(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (pairs.withColumn("_rank", F.dense_rank().over(w))
            .where(F.col("_rank") == n).drop("_rank"))


def nulls_last(*cols: str | Column) -> list[Column]:
    """Ascending sort keys with nulls last."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]
