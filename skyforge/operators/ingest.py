"""Parsing landed `;`-separated catalogue files, line by line, against a declared schema.

Input is a table of physical lines (file_name, line_no, line).  Every rule is a
column expression, so parsing is one projection over the lines - no inference
pass, no shuffle - and each line is classified exactly once: header, empty,
accepted (typed row) or rejected (with the first rule it breaks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyforge import catalog

# Fields of a data line: (name in the file, output column, type).
INTEGER_FIELDS = [("objid", "obj_id", "bigint"), ("field_id", "field_id", "bigint"), ("plate", "plate", "int"),
                  ("mjd", "mjd", "int"), ("fiber_id", "fiber_id", "int")]
NUMBER_FIELDS = ["ra", "dec", "u", "g", "r", "i", "z", "r_petro", "redshift"]
TYPED_COLUMNS = ["obj_id", "field_id", "ra", "dec", "u", "g", "r", "i", "z", "r_petro", "redshift",
                 "plate", "mjd", "fiber_id", "type"]

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN = r"^(?i)nan\z"


def _field(i: int) -> Column:
    # get() yields NULL past the end of a short line instead of failing under ANSI mode
    return F.get(F.col("__fields"), i)


def _position(name: str) -> int:
    return catalog.FILE_FIELDS.index(name)


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``kind`` (header, empty, accepted, rejected), ``reason`` and the typed fields.

    Clean-up before the rules: one trailing carriage return and a leading
    U+FEFF are removed.  Rules, first failure wins: exactly 15 fields after
    splitting on ';' (field_count); integer fields are optionally signed digits
    within range (bad_integer); measures are '.'-decimal numbers with optional
    exponent, or 'nan' in any case (bad_number).  Empty fields become NULL.
    """
    text = F.regexp_replace(F.regexp_replace(F.col(line), r"\r\z", ""), "^\\x{FEFF}", "")
    staged = lines.withColumn("__text", text).withColumn("__fields", F.split("__text", ";", -1))
    typed = []
    bad_int = F.lit(False)
    for raw_name, out_name, dtype in INTEGER_FIELDS:
        value = _field(_position(raw_name))
        empty = F.coalesce(value == F.lit(""), F.lit(True))
        cast = F.when(value.rlike(_INTEGER), F.expr(f"try_cast(get(`__fields`, {_position(raw_name)}) AS {dtype})"))
        bad_int = bad_int | (~empty & cast.isNull())
        typed.append(F.when(~empty, cast).alias(out_name))
    bad_num = F.lit(False)
    for name in NUMBER_FIELDS:
        value = _field(_position(name))
        empty = F.coalesce(value == F.lit(""), F.lit(True))
        ok = F.coalesce(value.rlike(_DECIMAL) | value.rlike(_NAN), F.lit(False))
        bad_num = bad_num | (~empty & ~ok)
        typed.append(F.when(~empty & ok, value.cast("double")).alias(name))
    type_value = _field(_position("type"))
    typed.append(F.when(type_value != F.lit(""), type_value).alias("type"))
    wrong_count = F.size("__fields") != F.lit(len(catalog.FILE_FIELDS))
    kind = (F.when(F.col("__text") == F.lit(""), F.lit("empty"))
             .when(F.col("__text") == F.lit(catalog.FILE_HEADER), F.lit("header"))
             .when(wrong_count | bad_int | bad_num, F.lit("rejected"))
             .otherwise(F.lit("accepted")))
    reason = (F.when(wrong_count, F.lit("field_count"))
               .when(bad_int, F.lit("bad_integer"))
               .when(bad_num, F.lit("bad_number")))
    out = staged.select("*", kind.alias("kind"), *typed)
    return out.withColumn("reason", F.when(F.col("kind") == "rejected", reason)).drop("__text", "__fields")


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of accepted lines: file_name, line_no and the 15 typed fields."""
    typed = [F.col(c) for c in TYPED_COLUMNS]
    return classified.filter(F.col("kind") == "accepted").select("file_name", "line_no", *typed)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines as stored, with the first rule each breaks."""
    return classified.filter(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")


def file_report(classified: DataFrame) -> DataFrame:
    """Per file: all lines, headers, empty, accepted and rejected lines, and the reject share."""
    kind = F.col("kind")
    out = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(kind == "header").alias("n_header"),
        F.count_if(kind == "empty").alias("n_empty"), F.count_if(kind == "accepted").alias("n_accepted"),
        F.count_if(kind == "rejected").alias("n_rejected"))
    checked = F.col("n_accepted") + F.col("n_rejected")
    return out.withColumn("reject_share", F.try_divide(F.col("n_rejected"), checked).cast("double"))


def ingest(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and write them once; returns the typed table and the quarantine table.

    The accepted rows lie in ``<path>/kind=accepted`` and the rejected lines next to them in
    ``<path>/kind=rejected``; header and empty lines are not kept.
    """
    classified = classify_lines(lines)
    kept = F.when(F.col("kind") == "rejected", F.col("line")).alias("line")
    written = classified.filter(F.col("kind").isin("accepted", "rejected")).select(
        "file_name", "line_no", *TYPED_COLUMNS, kept, "reason", "kind")
    written.write.mode("overwrite").partitionBy("kind").parquet(path)
    stored = lines.sparkSession.read.schema(written.schema).parquet(path)
    return accepted_rows(stored), rejected_lines(stored)
