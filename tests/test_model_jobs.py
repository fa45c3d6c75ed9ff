"""Halving, mislabelled rows, gaps, retraining and shared information, by the laws each result must keep."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyforge import catalog
from skyforge.operators import cleaning, features, metrics, profiling
from skyforge.plans import catalog as catalog_jobs
from skyforge.plans import deployment
from skyforge.sources import tables, versions


def test_every_row_gets_a_class(spark, medium, scratch):
    result = deployment.classify_whole_catalog(spark, medium, scratch)
    raw = tables.read_table(spark, medium, "sky_objects")
    assert result.count() == raw.count()
    assert result.filter("score is null or isnan(score) or not score between 0 and 1").count() == 0
    assert result.filter("prediction != cast(score > 0.5 as double)").count() == 0
    labels = raw.groupBy("obj_id").agg(F.max("type").alias("type")).filter("type is not null")
    test = features.with_keyed_split(result.join(labels, "obj_id")).filter("is_test").withColumn(
        "label", F.when(F.col("type") == "galaxy", 0.0).otherwise(1.0))
    assert metrics.auc(test.filter("n_missing = 0")).first()["auc"] >= 0.80
    assert metrics.auc(test.filter("n_missing > 0")).first()["auc"] >= 0.70  # few rows at this size


def test_all_kinds_of_missing_are_equal(spark):
    rows = [tuple([value] + [1.0] * 8) for value in (None, math.nan, -999.0)]
    gaps = deployment._with_gaps(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in catalog.FEATURES)))
    scaling = features.Standardizer((0.5,) * 9, (2.0,) * 9, 3)
    found = deployment.bridge_gaps(gaps, features.Preparation(tuple(catalog.FEATURES), scaling)).collect()
    assert {tuple(r["features"]) for r in found} == {(0.0, *[0.25] * 8, 1.0, *[0.0] * 8)} and {r["n_missing"] for r in found} == {1}


def test_retraining_deploys_only_a_better_model(spark, medium, scratch):
    first = deployment.retrain_and_promote(spark, medium, scratch).first()
    assert min(first["deployed_auc"], first["new_auc"]) >= 0.80 and first["n_train"] > first["n_test"] > 0
    gain, differ = first["new_only"] - first["deployed_only"], first["new_only"] + first["deployed_only"]
    assert first["promoted"] == (gain > 0 and gain * gain / differ > 3.841)
    store = versions.Versions(spark, f"{scratch}/deployed")
    before = store.current()
    again = deployment.retrain_and_promote(spark, medium, scratch).first()
    assert again["n_train"] == first["n_train"] and (store.current() != before) == again["promoted"]
    if first["promoted"]:  # the same data again gives the same model, which is no better than itself
        assert not again["promoted"] and again["deployed_auc"] == pytest.approx(first["new_auc"])
    assert spark.read.parquet(f"{scratch}/training_log").count() == 2


def plain_information(a, b, bins):
    n = len(a)
    place = lambda values: [bins * sum(w < v for w in values) // n for v in values]
    joint = Counter(zip(place(a), place(b)))
    return sum(c / n * math.log2(c * n / (sum(v for (x, _), v in joint.items() if x == i) * sum(v for (_, y), v in joint.items() if y == j)))
               for (i, j), c in joint.items())


def test_shared_information_finds_what_correlation_misses(spark):
    xs = [float(i % 41 - 20) for i in range(300)]
    columns = {"x": xs, "square": [x * x for x in xs], "noise": [float(i * 7919 % 300) for i in range(300)], "same": [3.0] * 300}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    found = {(r["feature_a"], r["feature_b"]): r["mutual_information"] for r in profiling.mutual_information(df, list(columns)).collect()}
    assert len(found) == 6 and abs(df.corr("x", "square")) < 0.05 and found["x", "square"] > 1.5
    assert all(bits == pytest.approx(plain_information(columns[a], columns[b], 10), abs=1e-9) for (a, b), bits in found.items())
    assert {r["mutual_information"] for r in profiling.mutual_information(df.limit(0), ["x", "noise"]).collect()} == {None}


def test_information_between_catalogue_features(spark, small):
    found = {(r[0], r[1]): r[2] for r in catalog_jobs.feature_mutual_information(spark, small).collect()}
    clean = cleaning.clean_catalog(tables.read_table(spark, small, "sky_objects")).toPandas()
    for a, b in [("ra", "dec"), ("r", "r_petro"), ("i", "z"), ("u", "redshift")]:
        assert found[a, b] == pytest.approx(plain_information(clean[a].tolist(), clean[b].tolist(), 10), abs=1e-9)
    assert len(found) == 36 and all(-1e-9 <= bits <= math.log2(10) + 1e-9 for bits in found.values())
