"""Missing values, sentinels, labels and the clean-row rule on small hand-built tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from skyforge.operators import cleaning, profiling

NAN = float("nan")
INF = float("inf")


def dirty(spark):
    # made-up rows with each kind of missing value
    rows = [(1, 1.0, "a"), (2, NAN, "a"), (3, None, "a"), (4, -999.0, "a"), (5, INF, "a"), (6, 1.0, None),
            (7, 2.0, "NaN")]
    return spark.createDataFrame(rows, "id int, x double, y string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_missing_profile_counts_null_and_float_nan_only(spark):
    prof = as_dict(profiling.missing_profile(dirty(spark)), "column_name", "n_missing")
    assert prof == {"id": 0, "x": 2, "y": 1}


def test_sentinel_profile_counts_exact_sentinel_in_numeric_columns(spark):
    prof = as_dict(profiling.sentinel_profile(dirty(spark), -999), "column_name", "n_sentinel")
    assert prof == {"id": 0, "x": 1}


def test_drop_missing_then_sentinel_keeps_infinity_and_text_nan(spark):
    complete = cleaning.drop_missing(dirty(spark))
    assert sorted(r.id for r in complete.collect()) == [1, 4, 5, 7]
    clean = cleaning.drop_sentinel(complete, -999)
    assert sorted(r.id for r in clean.collect()) == [1, 5, 7]


def test_cleaning_is_idempotent(spark):
    once = cleaning.drop_sentinel(cleaning.drop_missing(dirty(spark)), -999)
    twice = cleaning.drop_sentinel(cleaning.drop_missing(once), -999)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_sentinel_filter_leaves_null_and_nan_to_missing_filter(spark):
    kept = cleaning.drop_sentinel(dirty(spark), -999)
    assert sorted(r.id for r in kept.collect()) == [1, 2, 3, 5, 6, 7]


def test_label_is_exact_galaxy_only(spark):
    classes = ["galaxy", "Galaxy", "galaxy ", None, "", "galáxia", "star"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(classes)], "i int, type string")
    labels = [r.label for r in cleaning.binary_label(df).orderBy("i").collect()]
    assert labels == [0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]


def test_select_numeric_keeps_schema_order(spark):
    df = spark.createDataFrame([(1, "a", 2.0, 3)], "a long, b string, c double, d int")
    assert cleaning.select_numeric(df).columns == ["a", "c", "d"]


def test_clean_catalog_rule(spark):
    cols = "obj_id long, ra double, dec double, u double, g double, r double, i double, z double, " \
           "r_petro double, redshift double, type string"
    good = (1, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 0.1, "galaxy")
    rows = [good, good,                                   # repeated rows are kept
            (2, NAN, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 0.1, "star"),
            (3, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, -999.0, "star"),
            (-999, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 0.1, "star"),
            (5, INF, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, -999.5, ""),
            (6, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 0.1, None)]
    df = spark.createDataFrame(rows, cols)
    clean = cleaning.clean_catalog(df)
    ids = sorted(r.obj_id for r in clean.collect())
    assert ids == [1, 1, 5]
    row5 = clean.filter(F.col("obj_id") == 5).first()
    assert math.isinf(row5.ra) and row5.type == ""
