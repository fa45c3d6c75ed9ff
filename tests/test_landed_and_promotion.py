"""The job from landed text to features, the saved-model evaluation and promotion candidates."""

from __future__ import annotations

import math
import os
import statistics

from skyforge.plans import ingest, logs


def test_landed_lines_become_standardised_features(spark, small):
    out = ingest.preprocess_landed_catalog(spark, small).toPandas()
    typed = ingest.ingest_catalog_files(spark, small).toPandas()
    names = ["ra", "dec", "u", "g", "r", "i", "z", "r_petro", "redshift"]
    clean = typed.dropna(subset=[*names, "obj_id", "type"])
    clean = clean[(clean[[*names, "obj_id"]] != -999).all(axis=1)].set_index(["file_name", "line_no"])
    assert len(out) == len(clean) > 0
    scaled = (clean[names] - clean[names].mean()) / clean[names].std()
    for r in out.itertuples():
        want = scaled.loc[(r.file_name, r.line_no)]
        assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(r.features, want))
        assert r.label == float(clean.loc[(r.file_name, r.line_no), "type"] != "galaxy")


def test_a_trailing_line_break_is_no_digit(spark):
    from skyforge.operators.ingest import classify_lines

    line = "1;2;1;1;1;1;1;1;1;1;1;1;1;1;galaxy"
    rows = [("f", 1, line + "\r"), ("f", 2, line.replace("1;2;", "1;2\n;")), ("f", 3, line + "\r\r")]
    got = {r.line_no: (r.kind, r.type) for r in classify_lines(
        spark.createDataFrame(rows, "file_name string, line_no int, line string")).collect()}
    assert got[1] == ("accepted", "galaxy") and got[2][0] == "rejected" and got[3] == ("accepted", "galaxy\r")


def test_promotion_candidates(spark, scratch):
    def run(sweep, tag, auc, at, algorithm="lr"):
        return (sweep, algorithm, 20, 10, 0.0, auc, 0.5, tag, at)

    rows = [run(1, "a", 0.80, 1), run(2, "a", 0.82, 2), run(1, "b", 0.70, 1), run(2, "b", 0.72, 2), run(2, "c", 0.99, 2),
            run(3, "b", 0.90, 3), run(3, "b", 0.90, 3), run(3, "c", 0.82, 3), run(3, "a", 0.95, 3), run(3, "d", None, 4),
            run(5, "a", None, 5), run(5, "b", float("nan"), 6),  # a last sweep without figures does not count
            run(9, "x", 0.9, 9, "rf")]
    df = spark.createDataFrame(rows, "sweep_id long, algorithm string, num_trees int, max_iter int, reg_param double, "
                                     "auc double, accuracy double, model_tag string, at long")
    df.selectExpr("* except (at)", "timestamp_seconds(at) as logged_at").write.parquet(
        os.path.join(scratch, "training_runs.parquet"))
    got = [tuple(r) for r in logs.tag_promotion_candidates(spark, scratch).collect()]
    assert len(got) == 1 and got[0][:5] == ("lr", "b", 3, 0.9, "a")
    assert math.isclose(got[0][5], 0.81) and math.isclose(got[0][6], statistics.stdev([0.80, 0.82]))
