"""Ranking metrics against hand-computed values, brute force and MLlib's own evaluator."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from skyforge.operators import metrics, ordering

TIES = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.6, 1.0), (0.4, 0.0), (0.4, 1.0), (0.3, 0.0), (0.1, 0.0)]


def ties(spark):
    rows = [(s, lab, 1.0 if s > 0.5 else 0.0) for s, lab in TIES]
    return spark.createDataFrame(rows, "score double, label double, prediction double")


def brute_auc(pairs):
    pos = [s for s, lab in pairs if lab == 1.0 and s is not None]
    neg = [s for s, lab in pairs if lab == 0.0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_of_tied_scores(spark):
    row = metrics.auc(ties(spark)).first()
    assert row.auc == pytest.approx(0.8125)
    assert (row.n_rows, row.n_positive, row.n_negative) == (8, 4, 4)


def test_roc_curve_points_with_origin_and_no_repeated_end(spark):
    pts = metrics.roc_curve(ties(spark)).collect()
    got = sorted((round(r.fpr, 9), round(r.tpr, 9)) for r in pts)
    assert got == sorted([(0, 0), (0, .25), (.25, .5), (.25, .75), (.5, 1), (.75, 1), (1, 1)])
    assert sum(1 for r in pts if r.threshold is None) == 1
    ordered = sorted((r for r in pts if r.threshold is not None), key=lambda r: -r.threshold)
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(ordered, ordered[1:]))


def test_accuracy_and_confusion_at_threshold(spark):
    acc = metrics.accuracy(ties(spark)).first()
    assert acc.accuracy == pytest.approx(0.75)
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(ties(spark)).collect()}
    assert cells == {(0.0, 0.0): 3, (0.0, 1.0): 1, (1.0, 0.0): 1, (1.0, 1.0): 3}


def test_single_class_gives_null_auc_and_full_class_grid(spark):
    df = spark.createDataFrame([(0.2, 0.0, 0.0), (0.7, 0.0, 1.0)], "score double, label double, prediction double")
    assert metrics.auc(df).first().auc is None
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0.0, 0.0): 1, (0.0, 1.0): 1, (1.0, 0.0): 0, (1.0, 1.0): 0}
    roc = metrics.roc_curve(df).collect()
    assert all(r.tpr is None for r in roc)


def random_scores(seed, n, groups):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = groups[0] if i % 3 else rng.choice(groups)          # first group holds most rows
        score = None if rng.random() < 0.01 else round(rng.gauss(0.5, 0.2), 2)
        label = 1.0 if rng.random() < (0.3 + 0.4 * (score or 0.5)) else 0.0
        rows.append((g, score, label))
    return rows


def test_grouped_auc_equals_brute_force_pair_count(spark):
    rows = random_scores(3, 1500, ["hot", "b", "c"])
    df = spark.createDataFrame(rows, "model_tag string, score double, label double")
    got = {r.model_tag: r.auc for r in metrics.auc(df, ["model_tag"]).collect()}
    for g in ("hot", "b", "c"):
        want = brute_auc([(s, lab) for gg, s, lab in rows if gg == g])
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_auc_agrees_with_unbinned_mllib_evaluator(spark):
    rows = random_scores(5, 2000, ["m"])
    clean = [(s, lab) for _, s, lab in rows if s is not None]
    df = spark.createDataFrame(clean, "score double, label double")
    vec = spark.createDataFrame([(Vectors.dense([-s, s]), lab) for s, lab in clean], ["rawPrediction", "label"])
    mllib = BinaryClassificationEvaluator(numBins=0).evaluate(vec)
    exact = metrics.auc(df).first().auc
    assert exact == pytest.approx(brute_auc(clean), abs=1e-12)
    assert exact == pytest.approx(mllib, abs=1e-5)


def test_auc_is_invariant_under_increasing_transformations(spark):
    rows = random_scores(9, 800, ["m"])
    df = spark.createDataFrame(rows, "model_tag string, score double, label double")
    shifted = df.withColumn("score", F.exp(F.col("score") * 3) - 7)
    assert metrics.auc(df).first().auc == pytest.approx(metrics.auc(shifted).first().auc, abs=1e-12)


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(11)
    rows = [("m", rng.random(), 1.0 if rng.random() < 0.6 else 0.0) for _ in range(20000)]
    df = spark.createDataFrame(rows, "model_tag string, score double, label double")
    exact = metrics.auc(df, ["model_tag"]).first().auc
    binned = metrics.binned_auc(df, ["model_tag"], bins=1000).first()
    assert binned.n_rows == 20000
    assert abs(binned.auc_binned - exact) <= 0.005


def test_running_sums_match_cumulative_sums_across_many_ranges(spark):
    rng = random.Random(2)
    rows = [(g, float(v), rng.randint(0, 5)) for g in ("a", "b") for v in rng.sample(range(5000), 700)]
    df = spark.createDataFrame(rows, "g string, k double, x long")
    got = {(r.g, r.k): r.cum_x for r in ordering.running_sums(df, ["g"], "k", ["x"], descending=True,
                                                             ranges=16).collect()}
    for g in ("a", "b"):
        acc = 0
        for k, x in sorted(((k, x) for gg, k, x in rows if gg == g), reverse=True):
            acc += x
            assert got[(g, k)] == acc


def test_global_row_number_is_dense_and_ordered(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, i int").repartition(7)
    numbered = ordering.global_row_number(df, [F.col("k"), F.col("i")], "n").collect()
    by_n = sorted(numbered, key=lambda r: r.n)
    assert [r.n for r in by_n] == list(range(1, 3001))
    assert [(r.k, r.i) for r in by_n] == sorted((k, i) for k, i in rows)


def test_auc_and_roc_of_a_hot_model(spark):
    # one hot model spread over many partitions
    rows = random_scores(8, 1200, ["hot", "b"])
    df = spark.createDataFrame(rows, "model_tag string, score double, label double")
    got = {r.model_tag: r.auc for r in metrics.auc(df, ["model_tag"]).collect()}
    for g in ("hot", "b"):
        assert got[g] == pytest.approx(brute_auc([(s, lab) for gg, s, lab in rows if gg == g]), abs=1e-12)
    roc = [r for r in metrics.roc_curve(df, ["model_tag"]).collect() if r.model_tag == "hot" and r.threshold is not None]
    hot = [(s, lab) for gg, s, lab in rows if gg == "hot" and s is not None]
    n_pos = sum(1 for _, lab in hot if lab == 1.0)
    for r in roc:
        assert r.tpr == pytest.approx(sum(1 for s, lab in hot if lab == 1.0 and s >= r.threshold) / n_pos)
