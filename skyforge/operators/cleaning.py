"""Projections, filters and the class label.

All filters are plain column predicates, so Catalyst fuses them into one
``Filter`` next to the scan and pushes the NULL tests into the Parquet reader.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyforge import catalog
from skyforge.functions.columns import binary_label as label_expr
from skyforge.functions.columns import col, equals_sentinel, missing, numeric_columns


def _all(preds: list[Column]) -> Column:
    return reduce(and_, preds, F.lit(True))


def select_numeric(df: DataFrame, exclude=()) -> DataFrame:
    """Keep the numeric columns, in schema order; text, timestamps and others go."""
    return df.select(*[col(c) for c in numeric_columns(df, exclude)])


def complete_rows(df: DataFrame, cols=None) -> Column:
    """Predicate: no NULL in ``cols`` (default: all) and no NaN in float columns."""
    cols = list(cols) if cols is not None else df.columns
    return _all([~missing(df, c) for c in cols])


def no_sentinel(df: DataFrame, sentinel=catalog.SENTINEL, cols=None) -> Column:
    """Predicate: no numeric column of ``cols`` equals the sentinel exactly.

    NULL and NaN do not equal the sentinel, so this predicate only removes
    sentinel rows and leaves missing-value handling to :func:`drop_missing`.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    return _all([~equals_sentinel(c, sentinel) for c in cols if c in numeric_columns(df)])


def drop_missing(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows with NULL in any of ``cols`` or NaN in a float column; keeps infinity."""
    return df.filter(complete_rows(df, cols))


def drop_sentinel(df: DataFrame, sentinel=catalog.SENTINEL, cols=None) -> DataFrame:
    """Drop rows where any numeric column equals the sentinel exactly."""
    return df.filter(no_sentinel(df, sentinel, cols))


def binary_label(df: DataFrame, class_col: str = catalog.CLASS, negative: str = catalog.NEGATIVE_CLASS,
                 output: str = "label", keep_class: bool = False) -> DataFrame:
    """Replace the class text by a double label: exact ``negative`` gives 0.0, else 1.0.

    The comparison is exact: case, padding and Unicode variants, the empty string
    and NULL are all the positive class.
    """
    out = df.withColumn(output, label_expr(col(class_col), negative))
    return out if keep_class else out.drop(class_col)


def modelling_projection(raw: DataFrame, extra=()) -> DataFrame:
    """The id, the nine features and the class, plus any ``extra`` pass-through columns."""
    return raw.select(*[col(c) for c in [*catalog.MODEL_COLUMNS, *extra]])


def clean_catalog(raw: DataFrame, extra=()) -> DataFrame:
    """Clean rows of the modelling projection: complete and free of sentinels.

    ``extra`` columns (for example ``field_id`` or ``loaded_at``) ride along
    without being checked.  Repeated rows are kept.
    """
    proj = modelling_projection(raw, extra)
    # NULLs are already excluded by the completeness test, so a plain inequality
    # states the sentinel rule and can be pushed down to the Parquet scan
    sentinel_free = _all([col(c) != F.lit(catalog.SENTINEL) for c in catalog.SENTINEL_COLUMNS])
    return proj.filter(complete_rows(proj, catalog.MODEL_COLUMNS) & sentinel_free)


def labelled_catalog(raw: DataFrame, extra=()) -> DataFrame:
    """Clean rows with the class replaced by the binary label."""
    return binary_label(clean_catalog(raw, extra))
