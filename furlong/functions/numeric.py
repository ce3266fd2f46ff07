"""Numeric parsing and missing-value rules shared by every operator.

One missing value: NaN and both infinities are treated as null wherever a
feature is computed, so aggregates, windows and comparisons never see them.
Text becomes a number only when it looks like one (optional sign, ASCII
digits with at most one point, optional exponent), which rejects what a bare
cast would accept, such as ``1d`` or ``Infinity``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal number text: sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Whole number text: sign and digits, or digits followed by a point and zeros.
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# Plain integer text as a CSV type inference reads it.
DIGITS_PATTERN = r"^[+-]?[0-9]+$"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def finite(c: Column) -> Column:
    """The value as double, null when it is null, NaN or infinite."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def finite_or_keep(c: Column, dt: T.DataType) -> Column:
    """Non-finite floating values become null; other types pass unchanged."""
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    return c


def sanitize_non_finite(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NaN and both infinities to null in the floating columns (all or the named ones)."""
    names = set(columns) if columns is not None else None
    exprs = {}
    for field in df.schema.fields:
        if names is not None and field.name not in names:
            continue
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            exprs[field.name] = finite_or_keep(F.col(f"`{field.name}`"), field.dataType)
    return df.withColumns(exprs) if exprs else df


def parse_number(text: Column) -> Column:
    """Number text (trimmed) to double; anything else to null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_integer_truncated(text: Column) -> Column:
    """Number text to bigint truncated toward zero; null when unparsable."""
    number = parse_number(text)
    whole = F.when(number.isNotNull(), F.trim(text).try_cast("bigint"))  # exact beyond 2 ** 53
    return F.coalesce(whole, F.when(number.isNotNull() & (F.abs(number) < F.lit(9.2e18)),
                                    F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number)).cast("bigint")))


def to_number(c: Column, dt: T.DataType) -> Column:
    """Any column as double: numbers keep their value, infinities too (NaN to null), booleans 1/0,
    timestamps as epoch microseconds, number text parsed, everything else null."""
    if isinstance(dt, T.BooleanType):
        return c.cast("double")
    if is_numeric_type(dt):
        return F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    if isinstance(dt, T.TimestampNTZType):  # from its fields, as a cast would shift it by the session's time zone
        seconds = F.unix_date(c.cast("date")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
        return (seconds * 1000000 + (F.extract(F.lit("SECOND"), c) * 1000000).cast("bigint")).cast("double")
    if isinstance(dt, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dt, T.DateType):
        return (F.unix_date(c).cast("bigint") * 86400000000).cast("double")
    if isinstance(dt, T.StringType):
        return parse_number(c)
    return F.lit(None).cast("double")


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Every column to double under its own name (see :func:`to_number`)."""
    return df.select([to_number(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
                      for f in df.schema.fields])


def lenient_float(value, default: float | None = None) -> float | None:
    """A step parameter as float; numbers may arrive as text."""
    if value is None or value == "":
        return default
    try:
        return float(value)
    except (TypeError, ValueError):
        return default


def lenient_int(value, default: int | None = None) -> int | None:
    """A step parameter as int; numbers may arrive as text such as ``"3"``."""
    f = lenient_float(value, None)
    return default if f is None else int(f)
