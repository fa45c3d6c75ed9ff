"""Jobs whose result SQL cannot state exactly, checked by brute force, laws or round trips on the tables."""

from __future__ import annotations

import base64
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyforge.functions import png
from skyforge.operators import images as image_operators
from skyforge.plans import catalog, images
from skyforge.plans import ingest as ingest_jobs
from tests.compare import duckdb_rows

CLEAN_FEATURES_SQL = """
SELECT obj_id, [ra, dec, u, g, r, i, z, r_petro, redshift] AS f,
       CASE WHEN type = 'galaxy' THEN 0.0 ELSE 1.0 END AS label
FROM sky_objects
WHERE obj_id IS NOT NULL AND type IS NOT NULL
  AND ra IS NOT NULL AND NOT isnan(ra) AND dec IS NOT NULL AND NOT isnan(dec)
  AND u IS NOT NULL AND NOT isnan(u) AND g IS NOT NULL AND NOT isnan(g)
  AND r IS NOT NULL AND NOT isnan(r) AND i IS NOT NULL AND NOT isnan(i)
  AND z IS NOT NULL AND NOT isnan(z) AND r_petro IS NOT NULL AND NOT isnan(r_petro)
  AND redshift IS NOT NULL AND NOT isnan(redshift)
  AND obj_id <> -999 AND ra <> -999 AND dec <> -999 AND u <> -999 AND g <> -999 AND r <> -999
  AND i <> -999 AND z <> -999 AND r_petro <> -999 AND redshift <> -999
"""


def test_approx_distinct_objects_within_five_percent(spark, medium):
    got = {r.field_id: r for r in catalog.approx_distinct_objects_by_field(spark, medium).collect()}
    exact = duckdb_rows(medium, "SELECT field_id, count(*), count(DISTINCT obj_id) FROM sky_objects GROUP BY 1")
    assert len(got) == len(exact)
    for field_id, n_rows, n_objects in exact:
        row = got[field_id]
        assert row.n_rows == n_rows
        assert abs(row.approx_objects - n_objects) <= 0.05 * n_objects
        assert 1 <= row.approx_objects <= n_rows


def test_standardized_features_have_zero_mean_unit_deviation(spark, medium):
    scaled = catalog.standardize_features(spark, medium)
    raw = np.array([row[1] for row in duckdb_rows(medium, CLEAN_FEATURES_SQL)], dtype=float)
    got = np.array([r.features for r in scaled.collect()], dtype=float)
    assert got.shape == raw.shape
    np.testing.assert_allclose(got.mean(axis=0), 0.0, atol=1e-9)
    np.testing.assert_allclose(got.std(axis=0, ddof=1), 1.0, atol=1e-9)
    want = np.sort((raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1), axis=0)
    np.testing.assert_allclose(np.sort(got, axis=0), want, atol=1e-9)


def test_train_only_scaling_centres_training_rows(spark, medium):
    rows = catalog.standardize_train_only(spark, medium).collect()
    train = np.array([r.features for r in rows if not r.is_test])
    test = np.array([r.features for r in rows if r.is_test])
    np.testing.assert_allclose(train.mean(axis=0), 0.0, atol=1e-9)
    assert len(test) > 0 and np.abs(test.mean(axis=0)).max() > 1e-6


def test_class_separation_equals_per_label_means(spark, medium):
    got = {(r.label, r.feature): r for r in catalog.class_separation(spark, medium).collect()}
    raw = duckdb_rows(medium, CLEAN_FEATURES_SQL)
    x = np.array([r[1] for r in raw], dtype=float)
    labels = np.array([r[2] for r in raw], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    for lab in (0.0, 1.0):
        means = z[labels == lab].mean(axis=0)
        for i, name in enumerate(["ra", "dec", "u", "g", "r", "i", "z", "r_petro", "redshift"]):
            row = got[(lab, name)]
            assert row.position == i + 1 and row.n_rows == int((labels == lab).sum())
            assert row.mean_scaled == pytest.approx(means[i], abs=1e-9)


def test_prune_threshold_sweep_is_monotone(spark, medium):
    rows = catalog.prune_threshold_sweep(spark, medium).collect()
    thresholds = sorted({r.threshold for r in rows})
    assert thresholds == [0.8, 0.85, 0.9, 0.95, 0.99]
    dropped = {(r.threshold, r.feature): r.dropped for r in rows}
    for t_low, t_high in zip(thresholds, thresholds[1:]):
        for feature in {r.feature for r in rows}:
            if dropped[(t_high, feature)]:
                assert dropped[(t_low, feature)]
    for t in thresholds:
        kept = [r for r in rows if r.threshold == t]
        assert all(r.n_kept == sum(not k.dropped for k in kept) for r in kept)


def test_random_split_laws_on_catalogue(spark, medium):
    rows = catalog.random_split(spark, medium).collect()
    n = len(rows)
    n_test = sum(r.is_test for r in rows)
    assert abs(n_test - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def python_strip_location(body):
    if body is None:
        return None
    try:
        text = bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return None
    text = text.strip()
    return text[len("file://"):] if text.startswith("file://") else text


def test_hot_image_requests_match_python(spark, medium):
    got = [(r.rank, r.location, r.n_requests) for r in images.hot_image_requests(spark, medium).collect()]
    counts = {}
    seen = set()
    for request_id, body in duckdb_rows(medium, "SELECT request_id, body FROM image_requests"):
        if request_id in seen:
            continue
        seen.add(request_id)
        loc = python_strip_location(body)
        if loc:
            counts[loc] = counts.get(loc, 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    assert sorted(got) == [(i + 1, loc, n) for i, (loc, n) in enumerate(top)]


def test_load_image_requests_locations_match_python(spark, medium):
    got = {r.request_id: r for r in images.load_image_requests(spark, medium).collect()}
    paths = {p for (p,) in duckdb_rows(medium, "SELECT path FROM image_files")}
    bodies = dict(duckdb_rows(medium, "SELECT request_id, any_value(body) FROM image_requests GROUP BY 1"))
    assert set(got) == set(bodies)
    for request_id, body in bodies.items():
        loc = python_strip_location(body)
        row = got[request_id]
        assert row.location == loc
        if body is None:
            assert row.outcome == "null_body"
        elif loc is None:
            assert row.outcome == "not_utf8"
        elif loc == "":
            assert row.outcome == "empty"
        elif loc.startswith(("http://", "https://")):
            assert row.outcome == "remote"
        else:
            assert row.outcome == ("found" if loc in paths else "not_found")
            assert (row.content is not None) == (loc in paths)


def test_status_report_agrees_with_annotation(spark, medium):
    # a detector made up for the test that never finds a face
    files = spark.read.parquet(f"{medium}/image_files.parquet")
    requests = spark.read.parquet(f"{medium}/image_requests.parquet").dropDuplicates()
    answered = image_operators.annotate_requests(requests, files, detector=lambda gray: [])
    per_day = answered.join(requests.select("request_id", "received_at"), "request_id").groupBy(
        F.to_date("received_at").alias("day"), "status").count()
    want = {(r.day, r.status): r["count"] for r in per_day.collect()}
    got = {(r.day, r.status): r.n_requests for r in images.request_status_daily(spark, medium).collect()}
    assert got == want and {status for _, status in want} <= {200, 400, 500}


def test_annotated_images_decode_to_the_same_pixels_without_faces(spark, medium):
    # a detector made up for the test that never finds a face
    files = spark.read.parquet(f"{medium}/image_files.parquet")
    annotated = {r.path: r for r in image_operators.annotate(files, detector=lambda gray: []).collect()}
    decoded = {r.path: r for r in images.decode_images(spark, medium).collect()}
    assert set(annotated) == set(decoded)
    for path, row in annotated.items():
        ref = decoded[path]
        if ref.error:
            assert row.body is None and row.error
            continue
        h, w, _, pixels = png.decode(base64.b64decode(row.body))
        assert (h, w) == (ref.height, ref.width) and row.n_faces == 0
        assert pixels[0, 0].tolist() == [ref.blue, ref.green, ref.red]


HEADER = "objid;field_id;ra;dec;u;g;r;i;z;r_petro;redshift;plate;mjd;fiber_id;type"
INT_FIELDS = {0: 2 ** 63, 1: 2 ** 63, 11: 2 ** 31, 12: 2 ** 31, 13: 2 ** 31}


def python_line_kind(line):
    """The landed-line rules written out independently in plain Python."""
    text = line[:-1] if line.endswith("\r") else line
    text = text[1:] if text.startswith("\ufeff") else text
    if text == "":
        return "empty", None
    if text == HEADER:
        return "header", None
    fields = text.split(";")
    if len(fields) != 15:
        return "rejected", "field_count"
    for pos, bound in INT_FIELDS.items():
        v = fields[pos]
        if v and (not re.fullmatch(r"[+-]?[0-9]+", v) or not -bound <= int(v) < bound):
            return "rejected", "bad_integer"
    for pos in range(2, 11):
        v = fields[pos]
        if v and not (re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
                      or v.lower() == "nan"):
            return "rejected", "bad_number"
    return "accepted", None


def test_ingest_jobs_match_a_plain_python_parser(spark, medium):
    lines = duckdb_rows(medium, "SELECT file_name, line_no, line FROM catalog_lines")
    kinds = {(f, n): python_line_kind(text) for f, n, text in lines}
    accepted = {(r.file_name, r.line_no) for r in ingest_jobs.ingest_catalog_files(spark, medium).collect()}
    rejected = {(r.file_name, r.line_no): r.reason for r in ingest_jobs.catalog_quarantine(spark, medium).collect()}
    assert accepted == {k for k, (kind, _) in kinds.items() if kind == "accepted"}
    assert rejected == {k: reason for k, (kind, reason) in kinds.items() if kind == "rejected"}
    report = {r.file_name: r for r in ingest_jobs.ingest_rejects_by_file(spark, medium).collect()}
    for name, row in report.items():
        mine = [kind for (f, _), (kind, _) in kinds.items() if f == name]
        assert (row.n_lines, row.n_header, row.n_empty, row.n_accepted, row.n_rejected) == (
            len(mine), mine.count("header"), mine.count("empty"), mine.count("accepted"), mine.count("rejected"))
