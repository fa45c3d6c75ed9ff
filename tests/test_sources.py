"""Delimited and Parquet sources and sinks: exact round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyforge.operators import features, images, profiling
from skyforge.sources import runlogs, tables, workspace
from tests.test_images import GRAY, RGB, RGBA, TEXT


def write_csv(folder, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.csv"), "w") as handle:
        handle.write(text)


def test_delimited_round_trip_with_declared_and_inferred_schema(spark, scratch):
    folder = os.path.join(scratch, "landed")
    write_csv(folder, "objid;ra;type\n1;10.5;galaxy\n2;-999;star\n3;;qso\n")
    schema = T.StructType([T.StructField("objid", T.LongType()), T.StructField("ra", T.DoubleType()),
                           T.StructField("type", T.StringType())])
    declared = tables.read_delimited(spark, folder, ";", schema)
    assert [tuple(r) for r in declared.orderBy("objid").collect()] == [(1, 10.5, "galaxy"), (2, -999.0, "star"),
                                                                       (3, None, "qso")]
    inferred = tables.read_delimited(spark, folder, ";")
    assert dict(inferred.dtypes) == {"objid": "int", "ra": "double", "type": "string"}


def test_feature_table_round_trip_keeps_order_metadata(spark, scratch):
    df = spark.createDataFrame([(1, [1.0, 2.0], 0.0), (2, [3.0, 4.0], 1.0)],
                               "obj_id long, features array<double>, label double")
    path = tables.write_features(df, os.path.join(scratch, "features"), ["a", "b"])
    back = tables.read_features(spark, path)
    assert tables.feature_names_of(back) == ["a", "b"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    tables.write_features(df.limit(1), path, ["a", "b"])
    assert tables.read_features(spark, path).count() == 1


def test_run_logs_append_with_fixed_schema(spark, scratch):
    path = os.path.join(scratch, "log")
    runlogs.append_training_log(spark, [runlogs.training_row(None, "lr", 20, 5, 0.1, None, 0.7, "lr_i5_r0.1")], path)
    runlogs.append_training_log(spark, [runlogs.training_row(1, "rf", 10, 10, 0.0, 0.8, 0.75, "rf_t10")], path)
    back = spark.read.parquet(path)
    assert back.count() == 2
    assert [f.name for f in back.schema.fields] == ["sweep_id", "algorithm", "num_trees", "max_iter", "reg_param",
                                                    "auc", "accuracy", "model_tag", "logged_at"]
    assert back.filter(F.col("auc").isNull()).count() == 1


def test_prune_correlated_drops_in_column_order(spark):
    df = spark.createDataFrame([(1.0, 4.0, 7.0), (1.0, 2.0, 1.0), (-1.0, -2.0, -1.0), (-1.0, -4.0, -7.0)],
                               "a double, b double, c double")
    pruned, dropped = profiling.prune_correlated(df, ["a", "b", "c"], 0.9)
    assert dropped == ["b", "c"] and pruned.columns == ["a"]


def test_stored_files_feed_the_image_jobs(spark, scratch):
    folder = os.path.join(scratch, "images")
    os.makedirs(folder)
    for name, data in (("a.png", RGB), ("b.png", GRAY), ("c.png", TEXT)):
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(data)
    stored = tables.read_stored_files(spark, folder, "*.png")
    decoded = {os.path.basename(r.path): r for r in images.decode_images(stored).collect()}
    assert set(decoded) == {"a.png", "b.png", "c.png"}
    assert (decoded["a.png"].blue, decoded["a.png"].green, decoded["a.png"].red) == (30, 20, 10)
    assert decoded["b.png"].channels == 1 and decoded["c.png"].error


def test_jvm_image_source_agrees_with_table_decoder(spark, scratch):
    folder = os.path.join(scratch, "jvm-images")
    os.makedirs(folder)
    for name, data in (("rgb.png", RGB), ("gray.png", GRAY), ("rgba.png", RGBA), ("text.png", TEXT)):
        with open(os.path.join(folder, name), "wb") as handle:
            handle.write(data)
    jvm = {os.path.basename(r.path): r for r in tables.decode_image_files(spark, folder).collect()}
    table = {os.path.basename(r.path): r for r in
             images.decode_images(tables.read_stored_files(spark, folder)).collect()}
    assert set(jvm) == set(table) == {"rgb.png", "gray.png", "rgba.png", "text.png"}
    for name in ("rgb.png", "gray.png", "rgba.png"):
        a, b = jvm[name], table[name]
        assert (a.height, a.width, a.channels, a.blue, a.green, a.red) == \
            (b.height, b.width, b.channels, b.blue, b.green, b.red)
        assert a.error is None
    assert jvm["text.png"].error and jvm["text.png"].height is None


def test_job_folders_live_under_the_shared_checkpoint_folder(spark):
    root = workspace.shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured.rstrip("/").endswith(root.rstrip("/").split(":")[-1])
    first, second = workspace.run_dir(spark, "job"), workspace.run_dir(spark, "job")
    assert first != second and first.startswith(f"{root}/skyforge/job/")
