"""Correlations, pruning, scaling statistics and quantiles against hand-computed values."""

from __future__ import annotations

import random

import pytest

from skyforge.operators import features, profiling


def corr_of(df, cols):
    rows = profiling.correlation_matrix(df, cols).collect()
    return {(r.feature_a, r.feature_b): r.corr for r in rows}


def test_chain_correlations_and_pruning_counts_dropped_features(spark):
    df = spark.createDataFrame([(1.0, 4.0, 7.0), (1.0, 2.0, 1.0), (-1.0, -2.0, -1.0), (-1.0, -4.0, -7.0)],
                               "a double, b double, c double")
    corr = corr_of(df, ["a", "b", "c"])
    assert corr[("a", "b")] == pytest.approx(0.948683, abs=1e-6)
    assert corr[("b", "c")] == pytest.approx(0.948683, abs=1e-6)
    assert corr[("a", "c")] == pytest.approx(0.8, abs=1e-9)
    assert corr[("c", "a")] == corr[("a", "c")]
    assert corr[("a", "a")] == 1.0
    decided = {r.feature: r.dropped for r in profiling.prune_decisions(
        profiling.correlation_matrix(df, ["a", "b", "c"]), 0.9).collect()}
    # c correlates above 0.9 only with b, which is itself dropped: c still goes
    assert decided == {"a": False, "b": True, "c": True}


def test_constant_feature_has_null_correlation_is_kept_and_scales_to_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "a double, b double, c double")
    corr = corr_of(df, ["a", "b", "c"])
    assert corr[("a", "b")] is None and corr[("b", "b")] is None and corr[("b", "c")] is None
    decided = {r.feature: (r.max_abs_corr, r.dropped) for r in profiling.prune_decisions(
        profiling.correlation_matrix(df, ["a", "b", "c"]), 0.9).collect()}
    assert decided["a"] == (None, False)
    assert decided["b"] == (None, False)
    assert decided["c"][1] is True
    assembled = features.assemble(df, ["a", "b", "c"])
    scaled, model = features.standardize(assembled)
    vals = sorted(tuple(r.features) for r in scaled.collect())
    assert [v[0] for v in vals] == pytest.approx([-1.0, 0.0, 1.0])
    assert all(v[1] == 0.0 for v in vals)
    assert model.stddevs[1] == 0.0


def test_strict_threshold(spark):
    df = spark.createDataFrame([(float(i), float(i)) for i in range(5)], "a double, b double")
    decided = {r.feature: r.dropped for r in profiling.prune_decisions(
        profiling.correlation_matrix(df, ["a", "b"]), 1.0).collect()}
    assert decided == {"a": False, "b": False}


def test_standardize_fit_on_subset_applies_to_all_rows(spark):
    rows = [(i, [float(i), 2.0 * i], i >= 8) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, features array<double>, is_test boolean")
    scaled, model = features.standardize(df, where=~df.is_test)
    train = [r.features for r in scaled.filter("not is_test").collect()]
    assert sum(f[0] for f in train) == pytest.approx(0.0, abs=1e-9)
    assert model.n == 8
    test_row = scaled.filter("id = 9").first().features
    assert test_row[0] == pytest.approx((9 - 3.5) / model.stddevs[0])


def test_feature_stats_match_python(spark):
    values = [random.Random(1).uniform(-5, 5) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = profiling.feature_stats(df, ["x"]).first()
    mean = sum(values) / len(values)
    var = sum((v - mean) ** 2 for v in values) / (len(values) - 1)
    assert row.n == 200 and row.mean == pytest.approx(mean) and row.stddev == pytest.approx(var ** 0.5)
    assert row.min_value == min(values) and row.max_value == max(values)


def test_approx_quantiles_have_bounded_rank_error(spark):
    rng = random.Random(7)
    values = [rng.gauss(0, 1) for _ in range(5000)] + [0.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "x double")
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r.q: r.value for r in profiling.approx_quantiles(df, ["x"], qs).collect()}
    ordered = sorted(values)
    n = len(values)
    for q in qs:
        rank = sum(1 for v in ordered if v <= got[q])
        low = sum(1 for v in ordered if v < got[q]) + 1
        assert got[q] in values
        assert low - 0.001 * n - 1 <= q * n <= rank + 0.001 * n + 1
    assert [got[q] for q in qs] == sorted(got[q] for q in qs)
