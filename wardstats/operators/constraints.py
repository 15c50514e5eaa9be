"""Integrity checks: the declared constraints of the model, run as data-quality
jobs over whole tables.

Parquet cannot enforce keys or required columns, so each constraint is a query
returning the rows that break it.  Every check works on distinct rows (exact
repeats count once), uses one aggregate or anti join per rule, and never
collects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.functions.times import second_text
from wardstats.sources.tables import Column as TableColumn
from wardstats.sources.tables import TableContract


def missing(df: DataFrame, name: str) -> Column:
    """Null, or empty text for string columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def key_text(df: DataFrame, key: list[str] | tuple[str, ...]) -> Column:
    """The key as text, parts joined by ``|``; null when any part is null."""
    parts = []
    for k in key:
        c = F.col(k)
        if isinstance(df.schema[k].dataType, T.TimestampNTZType):
            c = second_text(c)
        parts.append(c.cast("string"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return F.when(~any_null, F.concat_ws("|", *parts))


def not_null_violations(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per distinct row and required column that is missing there:
    ``table_name``, ``column_name`` and ``row_key`` (the first column as text)."""
    first = df.columns[0]
    absent = F.array_compact(F.array(*[F.when(missing(df, c), F.lit(c)) for c in columns]))
    return (df.distinct()
            .select(F.col(first).cast("string").alias("row_key"), F.explode(absent).alias("column_name"))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.when(F.col("column_name") != first, F.col("row_key")).alias("row_key")))


def primary_key_violations(df: DataFrame, table_name: str, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Key values that are null (any part) or held by two or more distinct rows,
    with ``copies``, the number of distinct rows holding them."""
    rows = df.distinct()
    return (rows.groupBy(key_text(rows, key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("key_value").isNull() | (F.col("copies") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "copies"))


def unique_violations(df: DataFrame, table_name: str, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Natural-key values held by two or more distinct rows.  A key with a null
    part never collides."""
    rows = df.distinct()
    return (rows.select(key_text(rows, key).alias("key_value"))
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value", "copies"))


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                           report: list[str]) -> DataFrame:
    """Distinct child rows whose non-null ``column`` names no parent row.

    An anti join against the parent's key values: no row pairs are formed,
    and a hot key on the child side is split by adaptive skew handling.
    """
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return (child.distinct().where(F.col(column).isNotNull())
            .join(keys, column, "left_anti")
            .select(*report))


def limit_flags(checks: list[tuple[str, Column]]) -> Column:
    """The names whose check is true, as an array in the given order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name))
                                     for name, bad in checks]))


def contract_checks(df: DataFrame, contract: TableContract) -> list[tuple[str, Column]]:
    """Per declared column: missing although required, text longer than declared
    (counted in code points), or a whole number with more digits than declared."""
    checks = []
    for c in contract.columns:
        bad = F.lit(False)
        if c.required:
            bad = bad | missing(df, c.name)
        if c.max_length is not None:
            bad = bad | (F.length(F.col(c.name)) > c.max_length)
        if c.max_digits is not None:
            bad = bad | (F.abs(F.col(c.name)) >= F.lit(10 ** c.max_digits))
        checks.append((c.name, bad))
    return checks


def conform_limits(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Rows breaking at least one check, with ``violations``, the failing names
    comma-separated in the order given."""
    return (df.withColumn("_v", limit_flags(checks))
            .where(F.size("_v") > 0)
            .withColumn("violations", F.array_join("_v", ","))
            .drop("_v"))


def conform_value(column: TableColumn, digits: bool = True) -> tuple[Column, Column]:
    """A column's value in its declared type, and whether it doesn't fit.

    Decimals are rounded to their scale, halves away from zero; empty text becomes null.  A value that
    overflows becomes null; one with too many characters, or (if ``digits``) too many digits, stays."""
    col = F.col(column.name)
    if isinstance(column.dtype, T.StringType):
        value = F.nullif(col.cast("string"), F.lit(""))
        return value, F.length(value) > column.max_length if column.max_length is not None else F.lit(False)
    if isinstance(column.dtype, T.DecimalType):
        value = F.round(col, column.dtype.scale).try_cast(column.dtype)
    elif isinstance(column.dtype, (T.LongType, T.IntegerType)):
        value = col.try_cast(T.DecimalType(38, 0)).try_cast(column.dtype)
    else:
        value = col.try_cast(column.dtype)
    bad = col.isNotNull() & value.isNull()
    if digits and column.max_digits is not None:
        bad = bad | (F.abs(value) >= F.lit(10 ** column.max_digits))
    return value, bad


def conform_types(df: DataFrame, contract: TableContract) -> DataFrame:
    """Values conformed to the declared column types (see :func:`conform_value`), with ``violations``: the
    columns whose value doesn't fit, or is missing after conforming although required.
    """
    out, checks = [], []
    for c in contract.columns:
        value, bad = conform_value(c)
        out.append(value.alias(c.name))
        checks.append((c.name, bad | value.isNull() if c.required else bad))
    flags = limit_flags(checks)
    return df.select(*out, F.when(F.size(flags) > 0, F.array_join(flags, ",")).alias("violations"))
