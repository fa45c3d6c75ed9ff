"""Splits, classifier invariants, model persistence and the training/evaluation jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skyforge.operators import features
from skyforge.plans import catalog as catalog_jobs
from skyforge.sources import tables


def test_keyed_split_is_a_pure_function_of_the_id(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "obj_id")
    a = {r.obj_id: r.bucket for r in features.with_keyed_split(ids).collect()}
    b = {r.obj_id: r.bucket for r in features.with_keyed_split(ids.repartition(13)).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v >= 8000) / len(a)
    assert 0.17 < share < 0.23


def test_random_split_covers_every_row_once(spark):
    df = spark.range(0, 20000).withColumn("label", (F.col("id") % 2).cast("double"))
    flagged = features.with_random_split(df, 0.2, 33)
    n_test = flagged.filter("is_test").count()
    assert flagged.count() == 20000
    assert abs(n_test - 4000) <= 4 * math.sqrt(0.16 * 20000) + 1
    train, test = features.random_split(df, (0.8, 0.2), 33)
    assert train.count() + test.count() == 20000
    assert train.join(test, "id").count() == 0


def test_feature_table_records_feature_order(spark, medium, tmp_path):
    raw = tables.read_table(spark, medium, "sky_objects")
    prepared = catalog_jobs.preprocess(raw, prune=True, output_path=f"{tmp_path}/features")
    assert tables.feature_names_of(prepared.features) == prepared.feature_names
    assert set(prepared.dropped).isdisjoint(prepared.feature_names)
    width = prepared.features.select(F.size("features").alias("d")).distinct().collect()
    assert [r.d for r in width] == [len(prepared.feature_names)]
    means = prepared.features.select(*[F.avg(F.col("features")[i]) for i in range(len(prepared.feature_names))]).first()
    assert all(abs(m) < 1e-9 for m in means)


def test_split_by_key_keeps_objects_together(spark):
    df = spark.range(0, 3000).select((F.col("id") % 700).alias("obj_id"), F.col("id").alias("row"))
    train, test = features.split(df, (0.8, 0.2), 33, key="obj_id")
    assert train.count() + test.count() == 3000
    assert train.select("obj_id").intersect(test.select("obj_id")).count() == 0
    a, b = features.split(df, (0.8, 0.2), 33)
    assert a.count() + b.count() == 3000
