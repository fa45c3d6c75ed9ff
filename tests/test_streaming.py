"""Streaming jobs: files land in parts, the job stops and restarts, the result equals the batch answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyforge.operators import profiling
from skyforge.sources import tables
from skyforge.streaming import jobs
from tests.compare import normalise


def land_in_parts(spark, base_dir, name, order_col, landing, parts=3):
    """Write the table into ``landing`` as ``parts`` files in ``order_col`` order; returns a writer per part."""
    df = tables.read_table(spark, base_dir, name)
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))

    def write(i):
        ranked.filter(F.col("__part") == i + 1).drop("__part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(landing, f"part={i}"))
    return df, write


def stream_of(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(landing)


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.fixture()
def landed_catalog(spark, small, scratch):
    landing = os.path.join(scratch, "landing")
    full, write = land_in_parts(spark, small, "sky_objects", "loaded_at", landing)
    return full, write, landing


def run_twice(start, write, spark, landing, schema):
    write(0)
    start(stream_of(spark, landing, schema))
    write(1)
    write(2)
    start(stream_of(spark, landing, schema))


def test_missing_profile_survives_restart(spark, landed_catalog, scratch):
    full, write, landing = landed_catalog
    out, ck = f"{scratch}/result", f"{scratch}/ck"
    run_twice(lambda s: jobs.start_missing_profile(s, out, ck), write, spark, landing, full.schema)
    assert rows(jobs.missing_long(spark.read.parquet(out))) == rows(profiling.missing_profile(full))


def test_daily_class_counts_survive_restart(spark, landed_catalog, scratch):
    full, write, landing = landed_catalog
    out, ck = f"{scratch}/partials", f"{scratch}/ck"
    run_twice(lambda s: jobs.start_daily_class_partials(s, out, ck), write, spark, landing, full.schema)
    got = jobs.combine_class_day(spark.read.parquet(out))
    assert rows(got) == rows(jobs.combine_class_day(jobs.class_day_partials(full)))


def test_clean_label_appends_each_row_once(spark, landed_catalog, scratch):
    full, write, landing = landed_catalog
    out, ck = f"{scratch}/table", f"{scratch}/ck"
    run_twice(lambda s: jobs.start_clean_label(s, out, ck), write, spark, landing, full.schema)
    assert rows(spark.read.parquet(out)) == rows(jobs.clean_labelled_rows(full))


def test_incremental_ingest_writes_each_distinct_row_once(spark, landed_catalog, scratch):
    full, write, landing = landed_catalog
    out, ck = f"{scratch}/raw", f"{scratch}/ck"
    run_twice(lambda s: jobs.start_incremental_ingest(s, out, ck), write, spark, landing, full.schema)
    assert rows(jobs.read_ingested(spark, out)) == rows(full.distinct())


def test_replayed_batch_adds_nothing(spark, small, scratch):
    part = tables.read_table(spark, small, "sky_objects").limit(200)
    out = f"{scratch}/raw"
    jobs.append_new_rows(part, out)
    jobs.append_new_rows(part, out)
    assert rows(jobs.read_ingested(spark, out)) == rows(part.distinct())


def test_model_accuracy_survives_restart(spark, small, scratch):
    landing = os.path.join(scratch, "landing")
    full, write = land_in_parts(spark, small, "predictions", "scored_at", landing)
    out, ck = f"{scratch}/result", f"{scratch}/ck"
    run_twice(lambda s: jobs.start_model_accuracy(s, out, ck), write, spark, landing, full.schema)
    assert rows(spark.read.parquet(out)) == rows(jobs.daily_model_accuracy(full))


def test_compacted_partials_give_the_same_counts(spark, landed_catalog, scratch):
    full, write, landing = landed_catalog
    out, ck = f"{scratch}/partials", f"{scratch}/ck"
    run_twice(lambda s: jobs.start_daily_class_partials(s, out, ck), write, spark, landing, full.schema)
    compacted = jobs.compact_partials(spark, out, f"{scratch}/compacted")
    assert rows(jobs.combine_class_day(compacted)) == rows(jobs.combine_class_day(spark.read.parquet(out)))
