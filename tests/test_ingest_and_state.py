"""Landed-line parsing, current-state merges, de-duplication and the log text export."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import functions as F

from skyforge import catalog
from skyforge.operators import ingest, state
from skyforge.plans import catalog as catalog_jobs
from skyforge.plans import logs

GOOD = "1237600005000000000;301022;146.3;63.2;20.4;18.3;17.8;17.4;16.8;17.3;0.17;6319;56888;600;galaxy"


def lines_table(spark):
    # landed lines made up for the test, several of them deliberately broken
    lines = [
        "\ufeff" + catalog.FILE_HEADER,                   # header behind a byte-order mark
        GOOD + "\r",                                      # carriage-return line ending
        "",                                               # empty line
        GOOD.replace("146.3", "146,3"),                   # decimal comma
        "1237600005;301",                                 # truncated
        GOOD + ";extra",                                  # one field too many
        GOOD.replace("20.4", "n/a"),                      # not a number
        GOOD.replace("20.4", "NaN").replace("0.17", ""),  # nan in any case, empty field
        GOOD.replace("6319", "99999999999"),              # integer out of range
        GOOD.replace("6319", "+12"),                      # signed integer
        catalog.FILE_HEADER,                              # header repeated mid-file
        GOOD.replace("600", "6.5"),                       # not an integer
        GOOD.replace("17.3", "1e-3"),                     # exponent
    ]
    return spark.createDataFrame([("f.csv", i + 1, text) for i, text in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_line_rules_and_first_failing_reason(spark):
    classified = {r.line_no: r for r in ingest.classify_lines(lines_table(spark)).collect()}
    kinds = [classified[i].kind for i in range(1, 14)]
    assert kinds == ["header", "accepted", "empty", "rejected", "rejected", "rejected", "rejected", "accepted",
                     "rejected", "accepted", "header", "rejected", "accepted"]
    reasons = {i: classified[i].reason for i in range(1, 14) if classified[i].kind == "rejected"}
    assert reasons == {4: "bad_number", 5: "field_count", 6: "field_count", 7: "bad_number", 9: "bad_integer",
                       12: "bad_integer"}
    nan_row = classified[8]
    assert math.isnan(nan_row.u) and nan_row.redshift is None
    assert classified[10].plate == 12 and classified[13].r_petro == 0.001


def test_every_checked_line_lands_in_exactly_one_output(spark, scratch):
    typed, quarantine = ingest.ingest(lines_table(spark), f"{scratch}/lines")
    accepted = {r.line_no for r in typed.collect()}
    rejected = {r.line_no for r in quarantine.collect()}
    assert accepted == {2, 8, 10, 13} and rejected == {4, 5, 6, 7, 9, 12}
    report = ingest.file_report(ingest.classify_lines(lines_table(spark))).first()
    assert (report.n_lines, report.n_header, report.n_empty, report.n_accepted, report.n_rejected) == (13, 2, 1, 4, 6)
    assert report.reject_share == 0.6


def observations(spark):
    # made-up observations of two objects
    rows = [(1, 10.0, "2024-01-01 00:00:00", "2024-01-01 01:00:00"),
            (1, 11.0, "2024-01-02 00:00:00", "2024-01-02 01:00:00"),
            (1, 12.0, None, "2024-03-01 00:00:00"),
            (2, 20.0, "2024-01-05 00:00:00", "2024-01-05 01:00:00"),
            (2, 21.0, "2024-01-05 00:00:00", "2024-01-06 01:00:00")]
    df = spark.createDataFrame(rows, "obj_id long, r double, obs_time string, loaded_at string")
    return df.select("obj_id", "r", F.col("obs_time").cast("timestamp"), F.col("loaded_at").cast("timestamp"))


def test_latest_observation_wins_and_counts_all_rows(spark):
    merged = {r.obj_id: r for r in catalog_jobs.latest_observations(observations(spark)).collect()}
    assert (merged[1].r, merged[1].n_rows) == (11.0, 3)
    assert (merged[2].r, merged[2].n_rows) == (21.0, 2)


def test_merge_in_two_loads_equals_one_load(spark):
    rows = observations(spark)
    first = rows.filter(F.col("loaded_at") < "2024-01-03")
    later = rows.filter(F.col("loaded_at") >= "2024-01-03")
    current = catalog_jobs.latest_observations(later)
    both = catalog_jobs.latest_observations(first, current)
    once = catalog_jobs.latest_observations(rows)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, once.collect()))


def test_dedup_rows_treats_nan_and_null_as_equal(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, nan, None), (1, nan, None), (1, 2.0, None)], "a long, b double, c string")
    out = sorted((r.b if not math.isnan(r.b) else -1.0, r.n_copies) for r in state.dedup_rows(df).collect())
    assert out == [(-1.0, 2), (2.0, 1)]


def test_training_log_export_lines_and_file(spark, scratch):
    # made-up log rows for the test
    rows = [(7, "rf", 10, 10, 0.0, 0.84563, 0.76, "rf_t10", "2024-01-01 10:00:00"),
            (7, "lr", 20, 5, 0.1, None, 0.70245, "lr_i5_r0.1", "2024-01-01 11:00:00"),
            (6, "svm", 20, 20, 0.0, 0.5, 0.25, "svm_i20_r0.0", "2024-01-01 09:00:00")]
    log = spark.createDataFrame(rows, "sweep_id long, algorithm string, num_trees int, max_iter int, "
                                      "reg_param double, auc double, accuracy double, model_tag string, "
                                      "logged_at string").withColumn("logged_at", F.col("logged_at").cast("timestamp"))
    lines = logs.export_training_log(log, f"{scratch}/export").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [
        (1, "svm,20,20,0.0,0.5000,0.2500,svm_i20_r0.0"),
        (2, "rf,10,10,0.0,0.8456,0.7600,rf_t10"),
        (3, "lr,20,5,0.1,,0.7025,lr_i5_r0.1")]
    parts = sorted(glob.glob(os.path.join(scratch, "export", "part-*")))
    text = "".join(open(p).read() for p in parts).splitlines()
    assert text[0] == logs.TRAINING_LOG_HEADER and len(text) == 4
