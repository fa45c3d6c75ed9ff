"""Jobs called again on their earlier output: nothing counts twice, and failed runs change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyforge.plans import catalog, ingest, logs
from skyforge.sources import tables

LINE = "{};301022;146.{};63.2;20.{};18.3;17.8;17.4;16.8;17.3;0.17;6319;56888;600;galaxy"


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_catalogue_in_two_runs_equals_one(spark, small, scratch):
    whole = tables.read_table(spark, small, "sky_objects")
    middle = whole.select(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    whole.filter(F.unix_micros(F.col("loaded_at").cast("timestamp")) <= middle).write.parquet(f"{scratch}/sky_objects.parquet")
    first = catalog.catalog_latest_observation(spark, scratch, f"{scratch}/out").count()
    second = catalog.catalog_latest_observation(spark, small, f"{scratch}/out")
    want = rows_of(catalog.catalog_latest_observation(spark, small))
    assert 0 < first < len(want) and rows_of(second) == want
    assert rows_of(catalog.catalog_latest_observation(spark, small, f"{scratch}/out")) == want  # nothing new


def test_an_empty_catalogue_can_start_the_table(spark, small, scratch):
    tables.read_table(spark, small, "sky_objects").limit(0).write.parquet(f"{scratch}/sky_objects.parquet")
    assert catalog.catalog_latest_observation(spark, scratch, f"{scratch}/out").count() == 0
    want = rows_of(catalog.catalog_latest_observation(spark, small))
    assert rows_of(catalog.catalog_latest_observation(spark, small, f"{scratch}/out")) == want


@pytest.mark.parametrize("job, log", [(logs.latest_run_per_tag, "training_runs"),
                                      (logs.evaluation_log_latest_per_tag, "evaluation_runs")])
def test_log_rows_merge_in_any_order(spark, small, scratch, job, log):
    whole = tables.read_table(spark, small, log)
    for name, part in (("even", whole.filter("sweep_id % 2 = 0")), ("odd", whole.filter("sweep_id % 2 <> 0"))):
        part.write.parquet(f"{scratch}/{name}/{log}.parquet")
    want = rows_of(job(spark, small))
    for name in ("even", "odd", "even"):
        merged = job(spark, f"{scratch}/{name}", f"{scratch}/out")
    assert rows_of(merged) == want


def test_a_failed_run_leaves_the_earlier_features(spark, scratch):
    # landed lines made up for the test
    def land(folder, lines):
        rows = [("f.csv", i, line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{folder}/catalog_lines.parquet")

    land(f"{scratch}/a", [LINE.format(i, i, i) for i in range(1, 6)])
    land(f"{scratch}/b", [LINE.format(i, i, i) for i in range(1, 9)])
    first = ingest.preprocess_landed_catalog(spark, f"{scratch}/a", f"{scratch}/out")
    assert first.count() == 5
    with pytest.raises(Exception):
        ingest.preprocess_landed_catalog(spark, f"{scratch}/absent", f"{scratch}/out")
    assert first.count() == 5
    assert ingest.preprocess_landed_catalog(spark, f"{scratch}/b", f"{scratch}/out").count() == 8


def test_delimited_files_by_column_name(spark, scratch):
    header = "type;redshift;obj_id;ra;dec;u;g;r;i;z;r_petro;remark"
    body = [f"{'galaxy' if n % 2 else 'star'};0.{n};{n};{n}.5;{n * n};2{n};1{n};{n};3;4{n};{n};x" for n in range(1, 7)]
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/a.csv", "w") as f:
        f.write("\n".join([header, *body, "star;;7;1;1;1;1;1;1;1;1;incomplete", "star;-999;8;1;1;1;1;1;1;1;1;sentinel"]))
    out = {r.obj_id: r for r in catalog.preprocess_delimited_files(spark, f"{scratch}/files", f"{scratch}/out").collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert [out[n].label for n in (1, 2)] == [0.0, 1.0]
    assert abs(sum(r.features[8] for r in out.values())) < 1e-9 and out[1].features[8] < out[6].features[8]
    with open(f"{scratch}/files/b.csv", "w") as f:
        f.write("\n".join([header.replace("ra;dec", "dec;ra"), *body]))
    with pytest.raises(Exception, match="(?i)header"):
        catalog.preprocess_delimited_files(spark, f"{scratch}/files", f"{scratch}/out2")
    with open(f"{scratch}/short.csv", "w") as f:
        f.write("obj_id;ra\n1;2\n")
    with pytest.raises(ValueError, match="dec"):
        catalog.preprocess_delimited_files(spark, f"{scratch}/short.csv", f"{scratch}/out3")
