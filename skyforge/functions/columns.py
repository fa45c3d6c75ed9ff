"""Column expressions shared by the operators.

Everything here builds a JVM-side ``Column``: no Python runs per row, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.strip() removes: the Unicode White_Space property plus
# the ASCII information separators U+001C..U+001F.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"


def col(name: str) -> Column:
    """A column reference that tolerates dots and other odd characters in names."""
    return F.col(f"`{name}`")


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the numeric columns of ``df`` in schema order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN for a float/double column.

    NaN is only tested on floating-point columns: text, integer, boolean and
    timestamp columns have no NaN, and casting them would fail under ANSI mode.
    """
    c = col(name)
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def equals_sentinel(name: str, sentinel) -> Column:
    """True exactly when the value equals the sentinel; NULL and NaN give false."""
    return F.coalesce(col(name) == F.lit(sentinel), F.lit(False))


def binary_label(class_col: Column, negative: str) -> Column:
    """0.0 for the exact negative class text, 1.0 for anything else (NULL included)."""
    return F.when(class_col == F.lit(negative), F.lit(0.0)).otherwise(F.lit(1.0)).cast("double")


def keyed_bucket(id_col: Column, seed: int = 33, buckets: int = 10000) -> Column:
    """Stable hash bucket of an id: first 8 hex digits of md5('<seed>:<id>') mod buckets.

    The bucket depends only on the id, never on partitioning or run, so a split
    built on it is repeatable and agrees across engines.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, as Python's str.strip() does."""
    return F.regexp_replace(text, _STRIP_PATTERN, "")


def utf8_text(body: Column) -> Column:
    """Decode bytes as UTF-8; NULL when the bytes are NULL or not valid UTF-8."""
    as_text = body.cast("string")
    return F.when(F.call_function("is_valid_utf8", as_text), as_text)


def one_line_base64(content: Column) -> Column:
    """Standard Base64 of bytes on a single line (Spark's encoder wraps at 76 chars)."""
    return F.regexp_replace(F.base64(content), "[\r\n]", "")


def model_tag_from_path(path: Column) -> Column:
    """Last path segment after removing trailing '/' characters."""
    return F.regexp_extract(F.regexp_replace(path, "/+$", ""), "([^/]*)$", 1)


def utc_day(ts: Column, dtype: T.DataType | None = None) -> Column:
    """UTC calendar date of a timestamp.

    A TIMESTAMP_NTZ value is already a UTC wall-clock reading, so its date is
    taken as is; a zoned TIMESTAMP is converted from its epoch microseconds, so
    the session time zone never shifts the day.
    """
    if isinstance(dtype, T.TimestampType):
        days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
        return F.date_from_unix_date(days)
    return F.to_date(ts)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (works for zoned and NTZ timestamps)."""
    return F.timestamp_diff("MICROSECOND", start, end)
