"""Profiling aggregations: missing values, sentinels, summaries, correlations.

Each profile is a single global aggregate over the table, so Spark computes
partial results inside every scan task and merges only one small row per task;
the long (one row per column or pair) shape is produced after that merge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyforge.operators.ordering import running_sums
from skyforge.functions.columns import col, equals_sentinel, missing, numeric_columns


def _long(one_row: DataFrame, entries: list[tuple[str, Column]], value: str) -> DataFrame:
    """Turn named aggregates of a one-row frame into rows (column_name, value)."""
    structs = [F.struct(F.lit(name).alias("column_name"), expr.alias(value)) for name, expr in entries]
    return one_row.select(F.inline(F.array(*structs)))


def missing_profile(df: DataFrame, cols=None) -> DataFrame:
    """Rows (column_name, n_missing): NULLs, plus NaNs in float/double columns."""
    cols = list(cols) if cols is not None else df.columns
    agg = df.agg(*[F.count_if(missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    return _long(agg, [(c, F.col(f"m{i}")) for i, c in enumerate(cols)], "n_missing")


def sentinel_profile(df: DataFrame, sentinel=-999, cols=None) -> DataFrame:
    """Rows (column_name, n_sentinel) for every numeric column, zero counts included."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    agg = df.agg(*[F.count_if(equals_sentinel(c, sentinel)).alias(f"s{i}") for i, c in enumerate(cols)])
    return _long(agg, [(c, F.col(f"s{i}")) for i, c in enumerate(cols)], "n_sentinel")


def raw_profiles(df: DataFrame, sentinel=-999) -> tuple[DataFrame, DataFrame]:
    """Missing and sentinel profiles of ``df`` from one shared scan.

    Both profiles come out of a single aggregate, so the raw table is read once
    for the two reports.
    """
    cols = df.columns
    nums = numeric_columns(df)
    agg = df.agg(*[F.count_if(missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.count_if(equals_sentinel(c, sentinel)).alias(f"s{i}") for i, c in enumerate(nums)])
    agg = agg.cache()
    miss = _long(agg, [(c, F.col(f"m{i}")) for i, c in enumerate(cols)], "n_missing")
    sent = _long(agg, [(c, F.col(f"s{i}")) for i, c in enumerate(nums)], "n_sentinel")
    return miss, sent


def summarize(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered 1..n as ``position``.

    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by a merge of at
    most n rows per task, never a full sort.
    """
    top = df.orderBy(*[col(c).asc() for c in order_by]).limit(n)
    w = Window.orderBy(*[col(c).asc() for c in order_by])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *[col(c) for c in df.columns])


CORRELATION_SCHEMA = "feature_a string, feature_b string, position_a int, position_b int, corr double"


@dataclass(frozen=True)
class Moments:
    """Row count, first and second moments of a set of columns, from one aggregate.

    Sums are taken over values shifted by each column's value in the first row;
    shifting does not change any statistic, it only keeps the sums small so
    that variances and covariances stay accurate when a column's mean is large
    next to its spread.  Size O(d^2), kept on the driver.
    """

    cols: tuple
    n: int
    shift: tuple
    sums: tuple
    products: dict
    varies: tuple

    def centred(self, i: int, j: int) -> float:
        """Sum over rows of (x_i - mean_i) * (x_j - mean_j)."""
        return self.products[(min(i, j), max(i, j))] - self.sums[i] * self.sums[j] / self.n

    def means(self) -> list:
        return [None if not self.n else self.shift[i] + self.sums[i] / self.n for i in range(len(self.cols))]

    def stddevs(self) -> list:
        """Sample standard deviations (n - 1); 0.0 for a constant column, None with fewer than two rows."""
        out = []
        for i in range(len(self.cols)):
            if self.n < 2:
                out.append(None)
            elif not self.varies[i]:
                out.append(0.0)
            else:
                out.append(math.sqrt(max(self.centred(i, i), 0.0) / (self.n - 1)))
        return out

    def correlations(self) -> list[tuple]:
        """(a, b, pos_a, pos_b, corr) for every ordered pair; None where undefined."""
        d = len(self.cols)
        out = []
        for i in range(d):
            for j in range(d):
                value = None
                if self.n and self.varies[i] and self.varies[j]:
                    if i == j:
                        value = 1.0
                    else:
                        denom = self.centred(i, i) * self.centred(j, j)
                        ratio = self.centred(i, j) / math.sqrt(denom) if denom > 0 else float("nan")
                        value = None if math.isnan(ratio) else max(-1.0, min(1.0, ratio))
                out.append((self.cols[i], self.cols[j], i + 1, j + 1, value))
        return out


def moments(df: DataFrame, cols: list[str]) -> Moments:
    """:class:`Moments` of ``cols`` in one pass: a single global aggregate, partial in every task.

    Rows must be complete in ``cols``.  Whether a column varies is decided
    exactly (min < max), never from a rounded variance.
    """
    d = len(cols)
    x = [col(c).cast("double") for c in cols]
    head = df.select(*[x[i].alias(f"h{i}") for i in range(d)]).first()
    shift = []
    for i in range(d):
        value = head[f"h{i}"] if head is not None else None
        shift.append(float(value) if value is not None and math.isfinite(value) else 0.0)
    z = [x[i] - F.lit(shift[i]) for i in range(d)]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(z[i]).alias(f"t{i}") for i in range(d)],
                 *[(F.min(x[i]) < F.max(x[i])).alias(f"v{i}") for i in range(d)],
                 *[F.sum(z[i] * z[j]).alias(f"s{i}_{j}") for i in range(d) for j in range(i, d)]).first()
    return Moments(tuple(cols), row["n"], tuple(shift), tuple(row[f"t{i}"] for i in range(d)),
                   {(i, j): row[f"s{i}_{j}"] for i in range(d) for j in range(i, d)},
                   tuple(bool(row[f"v{i}"]) for i in range(d)))


def correlation_values(df: DataFrame, cols: list[str]) -> list[tuple]:
    """Pearson correlations of every ordered pair of ``cols`` as (a, b, pos_a, pos_b, corr) tuples,
    from one pass (see :func:`moments`).  A constant column has an undefined correlation (None); a
    defined diagonal is exactly 1.0; NaN (from infinite values) becomes None."""
    return moments(df, cols).correlations()


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` as a long table (see
    :func:`correlation_values`): rows (feature_a, feature_b, position_a, position_b, corr)."""
    return df.sparkSession.createDataFrame(correlation_values(df, cols), CORRELATION_SCHEMA)


def prune_decisions(corr_long: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Which features correlation pruning drops, from a long correlation table.

    A feature is dropped when its absolute correlation with any *earlier*
    feature exceeds ``threshold`` strictly, even when that earlier feature is
    itself dropped.  Undefined correlations are ignored and never drop.
    Rows (feature, position, max_abs_corr, dropped).
    """
    earlier = F.when(F.col("position_b") < F.col("position_a"), F.abs("corr"))
    out = (corr_long.groupBy("feature_a", "position_a")
           .agg(F.max(earlier).alias("max_abs_corr")))
    return out.select(
        F.col("feature_a").alias("feature"), F.col("position_a").alias("position"), "max_abs_corr",
        F.coalesce(F.col("max_abs_corr") > F.lit(threshold), F.lit(False)).alias("dropped"))


def prune_correlated(df: DataFrame, cols: list[str], threshold: float = 0.9) -> tuple[DataFrame, list[str]]:
    """Drop every column of ``cols`` whose |correlation| with an earlier one exceeds ``threshold``.

    Returns the table without those columns and the dropped names in column
    order (see :func:`prune_decisions` for the rule).
    """
    decided = prune_decisions(correlation_matrix(df, cols), threshold)
    dropped = [r["feature"] for r in decided.filter("dropped").orderBy("position").collect()]
    return df.drop(*dropped), dropped


def feature_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows (feature, position, n, mean, stddev, min_value, max_value) from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        x = col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(i + 1).cast("int").alias("position"),
                        F.col("n").alias("n"), F.col(f"mean{i}").alias("mean"),
                        F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min_value"),
                        F.col(f"max{i}").alias("max_value"))
               for i, c in enumerate(cols)]
    return one.select(F.inline(F.array(*entries)))


def approx_quantiles(df: DataFrame, cols: list[str], probabilities: list[float],
                     relative_error: float = 1e-4) -> DataFrame:
    """Approximate quantiles of each column, rows (feature, q, value).

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per task, so
    the result is one pass with bounded memory; each value is an actual data
    value whose rank is within ``relative_error * n`` of the requested one.
    """
    accuracy = int(round(1.0 / relative_error))
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    one = df.agg(*[F.percentile_approx(col(c).cast("double"), qs, accuracy).alias(f"p{i}")
                   for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"), F.col(f"p{i}")[k].alias("value"))
               for i, c in enumerate(cols) for k, q in enumerate(probabilities)]
    return one.select(F.inline(F.array(*entries)))


# ----------------------------------------------------------------------------
# Shared information


def equal_bins(df: DataFrame, cols: list[str], bins: int) -> DataFrame:
    """One integer column per column of ``cols``: its bin among at most ``bins`` of about equal size.

    Bin of a value: ``bins`` times the share of rows with a strictly smaller value, rounded down, so equal values share
    a bin.  Values are counted and ranked in ranges; only the first value of each bin reaches the driver.
    """
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                          for c in cols])))
    ranked = running_sums(values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")), ["feature"], "value", ["n"])
    number = F.expr(f"{bins} * (cum_n - n) div total_n")
    firsts: dict[str, list[float]] = {}
    for row in ranked.groupBy("feature", number.alias("bin")).agg(F.min("value").alias("first")).orderBy("first").collect():
        firsts.setdefault(row["feature"], []).append(row["first"])
    return df.select(*[sum((F.col(c) >= F.lit(first)).cast("int") for first in firsts.get(c, [0.0])).alias(c) for c in cols])


def mutual_information(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Bits of information each pair of ``cols`` shares, from their joint histogram: ``feature_a, feature_b, mutual_information``.

    Unlike a correlation it also finds curved and other non-linear relations.  NULL without rows.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    binned = equal_bins(df, cols, bins)
    cell = lambda a, b: F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).alias("a"), F.col(b).alias("b"))
    joint = binned.select(F.inline(F.array(*[cell(a, b) for a, b in pairs]))).groupBy("feature_a", "feature_b", "a", "b").agg(
        F.count(F.lit(1)).alias("n"))
    within = lambda *more: F.sum("n").over(Window.partitionBy("feature_a", "feature_b", *more))
    shares = joint.select("feature_a", "feature_b", "n", within().alias("all"), within("a").alias("in_a"), within("b").alias("in_b"))
    bits = F.sum(F.col("n") / F.col("all") * F.log2(F.col("n") * F.col("all") / (F.col("in_a") * F.col("in_b"))))
    found = shares.groupBy("feature_a", "feature_b").agg(bits.alias("mutual_information"))
    return df.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string").join(found, ["feature_a", "feature_b"], "left")
