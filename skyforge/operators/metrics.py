"""Evaluation aggregates over any table of scores, labels and predictions.

They take plain columns, not models, so the same code scores a fresh hold-out
set, a stored table of model outputs, or a hand-built check table.  Every metric
is computed per group (``by``), e.g. per model tag, in one distributed plan.

Positive class: label 1.0; negative class: label 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyforge.operators.ordering import running_sums


def _group(by) -> list[str]:
    return list(by) if by else []


def _ensure_group(df: DataFrame, by) -> tuple[DataFrame, list[str], list[str]]:
    """Give an ungrouped metric one constant group so every plan is keyed."""
    by = _group(by)
    if by:
        return df, by, []
    return df.withColumn("__g", F.lit(0)), ["__g"], ["__g"]


def score_counts(df: DataFrame, by=(), score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per (group, distinct score); NULL scores are left out.

    This partial-aggregated table is what every ranking metric works from: its
    size is the number of distinct scores, not the number of rows.
    """
    by = _group(by)
    return (df.filter(F.col(score).isNotNull())
              .groupBy(*by, F.col(score).alias("score"))
              .agg(F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")))


def _with_totals(counts: DataFrame, by: list[str]) -> DataFrame:
    cum = running_sums(counts, by, "score", ["pos", "neg"], descending=True)
    return cum.withColumnsRenamed({"total_pos": "P", "total_neg": "N"})


def auc(df: DataFrame, by=(), score: str = "score", label: str = "label") -> DataFrame:
    """Exact, tie-aware area under the ROC curve per group.

    AUC = P(score of a random positive > score of a random negative), a tie
    counting one half - the trapezoid area under the unbinned ROC curve.  Rows:
    group columns, n_rows, n_positive, n_negative, auc (NULL when a class is
    missing).
    """
    df, by, extra = _ensure_group(df, by)
    return auc_of_counts(score_counts(df, by, score, label), by).drop(*extra)


def auc_of_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """:func:`auc` from a table of :func:`score_counts`; NaN ranks above every number."""
    cum = running_sums(counts, by, "score", ["pos", "neg"])
    # negatives strictly below this score = running negatives minus this score's
    below = F.col("cum_neg") - F.col("neg")
    pairs = F.col("pos") * (below + F.col("neg") * F.lit(0.5))
    agg = cum.groupBy(*by).agg(F.sum(pairs).alias("__pairs"), F.first("total_pos").alias("n_positive"),
                               F.first("total_neg").alias("n_negative"))
    n_rows = (F.col("n_positive") + F.col("n_negative"))
    value = F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0),
                   F.col("__pairs") / (F.col("n_positive").cast("double") * F.col("n_negative")))
    return agg.select(*by, n_rows.alias("n_rows"), "n_positive", "n_negative", value.alias("auc"))


def roc_curve(df: DataFrame, by=(), score: str = "score", label: str = "label") -> DataFrame:
    """Unbinned ROC curve per group: one point per distinct score, plus the origin.

    At threshold s: fpr = negatives with score >= s / all negatives, tpr likewise
    for positives.  The origin has a NULL threshold.  fpr (tpr) is NULL for a
    group without negatives (positives).
    """
    df, by, extra = _ensure_group(df, by)
    cum = _with_totals(score_counts(df, by, score, label), by)
    points = cum.select(*by, F.col("score").alias("threshold"),
                        F.try_divide(F.col("cum_neg"), F.col("N")).cast("double").alias("fpr"),
                        F.try_divide(F.col("cum_pos"), F.col("P")).cast("double").alias("tpr"))
    totals = cum.groupBy(*by).agg(F.first("P").alias("P"), F.first("N").alias("N"))
    origin = totals.select(*by, F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return points.unionByName(origin).drop(*extra)


def binned_auc(df: DataFrame, by=(), score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """AUC from a ROC curve down-sampled to about ``bins`` points of similar row counts.

    Scores are walked from high to low; a bin closes once it holds its share of
    the group's rows, and the curve keeps only the last point of each bin.  The
    area of that coarser curve is an approximation of :func:`auc` whose error
    shrinks with the bin size.  Rows: group columns, n_rows, auc_binned.
    """
    df, by, extra = _ensure_group(df, by)
    counts = score_counts(df, by, score, label).withColumn("rows", F.col("pos") + F.col("neg"))
    cum = running_sums(counts, by, "score", ["pos", "neg", "rows"], descending=True)
    cum = cum.withColumnsRenamed({"total_pos": "P", "total_neg": "N", "total_rows": "R"})
    before = F.col("cum_rows") - F.col("rows")
    cum = cum.withColumn("bin", F.floor(before * F.lit(bins) / F.col("R")))
    points = cum.groupBy(*by, "bin").agg(F.max("cum_pos").alias("cp"), F.max("cum_neg").alias("cn"),
                                         F.first("P").alias("P"), F.first("N").alias("N"))
    w = Window.partitionBy(*by).orderBy("bin")
    fpr = F.col("cn") / F.col("N")
    tpr = F.col("cp") / F.col("P")
    stepped = points.select(*by, "bin", "P", "N", fpr.alias("x"), tpr.alias("y")).withColumn(
        "px", F.coalesce(F.lag("x").over(w), F.lit(0.0))).withColumn("py", F.coalesce(F.lag("y").over(w), F.lit(0.0)))
    area = stepped.groupBy(*by).agg(
        F.sum((F.col("x") - F.col("px")) * (F.col("y") + F.col("py")) / 2).alias("area"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return area.select(*by, (F.col("P") + F.col("N")).alias("n_rows"),
                       F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("area")).alias("auc_binned")).drop(*extra)


def accuracy(df: DataFrame, by=(), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, correct rows and their share per group (every row counts)."""
    by = _group(by)
    correct = F.coalesce(F.col(prediction) == F.col(label), F.lit(False))
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(correct).alias("n_correct"))
    return out.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def confusion_matrix(df: DataFrame, by=(), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Zero-filled confusion counts per group: every (actual, predicted) pair of the group's classes.

    The classes of a group are the union of its label and prediction values, so
    predicting a class that never occurs as a label still gets a row.  The grid
    has (number of classes)^2 rows per group; row data is only aggregated.
    """
    by = _group(by)
    counts = df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
    classes = counts.groupBy(*by).agg(
        F.array_distinct(F.concat(F.collect_set("label"), F.collect_set("prediction"))).alias("__c"))
    grid = classes.select(*by, F.explode("__c").alias("label"), "__c").select(
        *by, "label", F.explode("__c").alias("prediction"))
    out = grid.join(counts, [*by, "label", "prediction"], "left")
    return out.select(*by, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
