"""How far model scores can be trusted: probabilities from margins, and confidence intervals of the AUC.

Both work on the labels counted at each distinct score, laid out in ranges of similar size, so a model
with most of the rows spreads over many tasks.  Each range is summed up by itself, and only these
summaries are put together per model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import skyforge
from skyforge.operators import metrics
from skyforge.operators.asof import asof_join

# the helpers below travel to the workers with the functions that use them
cloudpickle.register_pickle_by_value(skyforge)

RESAMPLES = 1000
#: Distinct scores whose resamples are drawn together; 8 MB for each class.
DRAWN_TOGETHER = 1000


def _in_ranges(counts: DataFrame, by: str) -> DataFrame:
    """``counts`` in order of model and score, with the number of the ``range`` each row lies in."""
    ranges = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.select(F.col(by).alias("model"), "score", "pos", "neg").repartitionByRange(ranges, "model", "score")
    return dealt.sortWithinPartitions("model", "score").withColumn("range", F.spark_partition_id())


def merge_falling(blocks):
    """Pool neighbours of ``(start, rows, positives)`` until the share of positives rises from block to block."""
    pooled: list[tuple] = []
    for start, rows, positives in blocks:
        while pooled and pooled[-1][2] * rows >= positives * pooled[-1][1]:
            first, n, p = pooled.pop()
            start, rows, positives = first, n + rows, p + positives
        pooled.append((start, rows, positives))
    return pooled


def isotonic_blocks(df: DataFrame, by: str, score: str = "score", label: str = "label") -> DataFrame:
    """The non-decreasing step function of ``score`` closest to ``label``, per ``by``: ``start, probability``.

    Pooling the blocks of whole ranges gives the same steps as pooling single scores.  Their number
    is small: shares of positives that keep rising need ever larger blocks, so n rows leave at most about
    n^(2/3) of them to the task that joins the ranges of a model.
    """
    counts = metrics.score_counts(df.filter(~F.isnan(score)), [by], score, label)

    def pool_range(frames):
        model, pooled = None, []
        for frame in frames:
            for name, part in frame.groupby("model", sort=False):
                if name != model:
                    if pooled:
                        yield pd.DataFrame([(model, *b) for b in pooled], columns=["model", "start", "rows", "positives"])
                    model, pooled = name, []
                rows = (part["pos"] + part["neg"]).tolist()
                pooled = merge_falling([*pooled, *zip(part["score"].tolist(), rows, part["pos"].tolist())])
        if pooled:
            yield pd.DataFrame([(model, *b) for b in pooled], columns=["model", "start", "rows", "positives"])

    def join_ranges(frame):
        frame = frame.sort_values("start")
        pooled = merge_falling(zip(frame["start"].tolist(), frame["rows"].tolist(), frame["positives"].tolist()))
        return pd.DataFrame([(frame["model"].iloc[0], start, p / n) for start, n, p in pooled],
                            columns=["model", "start", "probability"])

    partial = _in_ranges(counts, by).mapInPandas(pool_range, "model string, start double, rows bigint, positives bigint")
    steps = partial.groupBy("model").applyInPandas(join_ranges, "model string, start double, probability double")
    return steps.withColumnRenamed("model", by)


def calibrated(df: DataFrame, by: str, score: str = "score", label: str = "label") -> DataFrame:
    """``df`` with the ``probability`` of a positive label at each row's score, by isotonic regression per ``by``.

    Rows whose score is NULL or NaN take no part and get NULL.  Equal scores share one probability.
    """
    steps = isotonic_blocks(df, by, score, label)
    usable = df.withColumn("__usable", F.when(~F.isnan(score), F.col(score)))
    return asof_join(usable, steps, by, "__usable", "start").drop("__usable", "start")


def auc_intervals(df: DataFrame, by: str, score: str = "score", label: str = "label", resamples: int = RESAMPLES,
                  level: float = 0.95, seed: int = 33) -> DataFrame:
    """Exact AUC per ``by`` with bootstrap bounds: ``by, n_rows, auc, auc_low, auc_high``.

    A resample draws each row a Poisson number of times, one on average, so the rows at one score
    draw their sum at once and all resamples come out of a single pass.  Each range of scores gives, for each
    resample, its positives, its negatives, and the pairs it ranks rightly.  Resamples without a class are left out.
    """
    counts = metrics.score_counts(df, [by], score, label)

    def draw(frames):
        sums, dice = {}, None
        for frame in frames:
            dice = dice or np.random.default_rng([seed, int(frame["range"].iloc[0])])
            for model, part in frame.groupby("model", sort=False):
                where, positives, negatives, pairs = sums.setdefault(
                    model, (int(part["range"].iloc[0]), *(np.zeros(resamples) for _ in range(3))))
                for at in range(0, len(part), DRAWN_TOGETHER):
                    some = part.iloc[at:at + DRAWN_TOGETHER]
                    pos, neg = (dice.poisson(some[c].to_numpy()[:, None], (len(some), resamples)) for c in ("pos", "neg"))
                    below = negatives + np.cumsum(neg, axis=0) - neg
                    pairs += (pos * (below + neg / 2)).sum(axis=0)
                    positives += pos.sum(axis=0)
                    negatives += neg.sum(axis=0)
        yield pd.DataFrame([(m, w, p.tolist(), n.tolist(), r.tolist()) for m, (w, p, n, r) in sums.items()],
                           columns=["model", "range", "positives", "negatives", "pairs"])

    def bounds(frame):
        positives, negatives, pairs = (np.zeros(resamples) for _ in range(3))
        for row in frame.sort_values("range").itertuples():
            p, n = np.array(row.positives), np.array(row.negatives)
            pairs += np.array(row.pairs) + p * negatives
            positives, negatives = positives + p, negatives + n
        valid = positives * negatives > 0
        ends = [(1 - level) / 2, (1 + level) / 2]
        low, high = np.quantile(pairs[valid] / (positives * negatives)[valid], ends) if valid.any() else (None, None)
        return pd.DataFrame([(frame["model"].iloc[0], low, high)], columns=["model", "auc_low", "auc_high"])

    arrays = "positives array<double>, negatives array<double>, pairs array<double>"
    drawn = _in_ranges(counts, by).mapInPandas(draw, f"model string, range int, {arrays}")
    found = drawn.groupBy("model").applyInPandas(bounds, "model string, auc_low double, auc_high double")
    return metrics.auc_of_counts(counts, [by]).join(found.withColumnRenamed("model", by), by).select(
        by, "n_rows", "auc", *[F.when(F.col("auc").isNotNull(), F.col(c)).alias(c) for c in ("auc_low", "auc_high")])
