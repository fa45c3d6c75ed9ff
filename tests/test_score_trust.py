"""Intervals, calibration, as-of joins and streamed AUC against plain calculations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyforge.operators import calibration, metrics
from skyforge.operators.asof import asof_join
from skyforge.plans import streams
from skyforge.sources import tables


def greatest(value):
    """Order of Spark: NULL, then numbers, then NaN."""
    return (0,) if value is None else (2,) if value != value else (1, value)


@pytest.mark.parametrize("ranges", [1, 3, 8])
def test_asof_join_equals_a_plain_search(spark, ranges):
    dice = random.Random(ranges)
    left = [(i, dice.choice([1, 1, 1, 2, 3, None]), dice.choice([None, *range(60)])) for i in range(1500)]
    right = [(dice.choice([1, 1, 2, 4, None]), dice.choice([None, *range(0, 60, 4)]), dice.choice([None, 1.0, 2.0, math.nan]))
             for _ in range(200)]
    joined = asof_join(spark.createDataFrame(left, "i int, k int, t int"), spark.createDataFrame(right, "k int, s int, v double"),
                       "k", "t", "s", ranges)
    result = {r["i"]: r for r in joined.collect()}
    assert len(result) == joined.count() == len(left)
    for i, key, time in left:
        fit = [(s, v) for k, s, v in right if None not in (k, s, key, time) and k == key and s <= time]
        want = max(fit, key=lambda row: (row[0], greatest(row[1])), default=(None, None))
        assert repr(want) == repr((result[i]["s"], result[i]["v"]))


def plain_isotonic(rows):
    """Largest mean over starts at or before, of the smallest mean over ends at or after."""
    values = sorted({s for s, _ in rows})
    mean = lambda a, b: np.mean([y for s, y in rows if a <= s <= b])
    return {v: max(min(mean(a, b) for b in values if b >= v) for a in values if a <= v) for v in values}


def test_calibration_is_the_closest_rising_function(spark):
    dice = random.Random(4)
    rows = [(m, float(y), s) for m, n in (("svm_a", 150), ("svm_b", 40)) for _ in range(n)
            for s in [round(dice.gauss(0, 1), 1)] for y in [dice.random() < 1 / (1 + math.exp(-2 * s))]]
    odd = [("svm_a", 1.0, None), ("svm_a", 1.0, math.nan)]
    result = calibration.calibrated(spark.createDataFrame(rows + odd, "model_tag string, label double, score double"), "model_tag").collect()
    assert len(result) == len(rows) + 2
    for model in ("svm_a", "svm_b"):
        expected = plain_isotonic([(s, y) for m, y, s in rows if m == model])
        for r in result:
            if r["model_tag"] == model:
                usable = r["score"] is not None and r["score"] == r["score"]
                assert r["probability"] == (pytest.approx(expected[r["score"]]) if usable else None)


def test_intervals_hold_the_true_auc_at_the_stated_rate(spark):
    dice = np.random.default_rng(11)
    models, n = 150, 300
    labels = dice.integers(0, 2, (models, n))
    margins = dice.normal(labels * 1.0, 1.0)
    true_auc = 0.5 * (1 + math.erf(1.0 / 2))  # two normal curves one deviation apart
    rows = [(f"m{i}", float(y), float(s)) for i in range(models) for y, s in zip(labels[i], margins[i])]
    rows += [("one class", 1.0, 0.5), ("one class", 1.0, None)]
    result = calibration.auc_intervals(spark.createDataFrame(rows, "model_tag string, label double, score double"), "model_tag")
    found = {r["model_tag"]: r for r in result.collect()}
    assert tuple(found.pop("one class"))[1:] == (1, None, None, None)
    assert all(r["auc_low"] <= r["auc"] <= r["auc_high"] and r["n_rows"] == n for r in found.values())
    assert 0.89 <= np.mean([r["auc_low"] <= true_auc <= r["auc_high"] for r in found.values()]) <= 0.99
    spread = math.sqrt(true_auc * (1 - true_auc) / n) * 2  # rough size of an interval
    assert all(0.3 * spread < r["auc_high"] - r["auc_low"] < 4 * spread for r in found.values())


def test_streamed_auc_equals_the_batch_figure_after_a_restart(spark, medium, scratch):
    whole = tables.read_table(spark, medium, "predictions").withColumn("score", F.when(
        F.col("obj_id") % 97 == 0, F.lit(math.nan)).otherwise(F.col("score")))
    landing, out = f"{scratch}/in/predictions.parquet", f"{scratch}/out"
    for part in range(3):
        whole.filter(F.abs(F.xxhash64("obj_id")) % 3 == part).coalesce(1).write.mode("append").parquet(landing)
        result = streams.streaming_model_auc(spark, f"{scratch}/in", out)
    assert streams.streaming_model_auc(spark, f"{scratch}/in", out).count() == result.count()
    got = {r["model_tag"]: tuple(r)[1:] for r in result.collect()}
    for r in metrics.auc(spark.read.parquet(landing), ["model_tag"]).collect():
        assert got[r["model_tag"]] == pytest.approx(tuple(r)[1:])


def test_nan_ranks_above_every_number(spark):
    rows = [(1.0, math.nan), (0.0, 5.0), (0.0, math.inf), (1.0, 1.0)]
    assert metrics.auc(spark.createDataFrame(rows, "label double, score double")).first()["auc"] == 0.5
