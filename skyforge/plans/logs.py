"""Reports over the append-only training and evaluation logs.

The logs are never deduplicated when written, so most reports first collapse
rows that are identical in every column.  Latest-row-per-tag tables are built
as merges into a current-state table, the way an upsert would maintain them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyforge.functions.columns import model_tag_from_path
from skyforge.operators import ordering, state
from skyforge.plans.training import DEFAULT_GRID
from skyforge.sources import tables, versions, workspace

TRAINING_LOG_HEADER = "Algorithm,NumTrees,MaxIter,RegParam,AUC,Accuracy,ModelTag"
DEFAULT_TAGS = [c.tag for c in DEFAULT_GRID]


def _training(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "training_runs")


def _evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "evaluation_runs")


def training_log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct training-log row (NULL auc equal to NULL auc)."""
    return _training(spark, base_dir).distinct()


def training_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configurations ranked within each algorithm by mean hold-out AUC across sweeps."""
    runs = _training(spark, base_dir).distinct()
    per_tag = runs.groupBy("algorithm", "model_tag").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_distinct("sweep_id").alias("n_sweeps"),
        F.avg("auc").alias("mean_auc"), F.max("auc").alias("max_auc"), F.avg("accuracy").alias("mean_accuracy"))
    w = Window.partitionBy("algorithm").orderBy(F.col("mean_auc").desc_nulls_last(), F.col("model_tag").asc())
    return per_tag.withColumn("rank_in_algorithm", F.row_number().over(w).cast("int"))


def metric_stability_per_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of hold-out AUC and accuracy across the distinct runs of each tag."""
    runs = _training(spark, base_dir).distinct()
    return runs.groupBy("model_tag").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count("auc").alias("n_auc"), F.stddev_samp("auc").alias("auc_stddev"),
        (F.max("auc") - F.min("auc")).alias("auc_range"), F.stddev_samp("accuracy").alias("accuracy_stddev"))


def holdout_vs_full_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trained (sweep, tag) next to its full-table evaluation in the same sweep, with the gaps."""
    trained = _training(spark, base_dir).distinct().groupBy("sweep_id", "model_tag").agg(
        F.min("algorithm").alias("algorithm"), F.avg("auc").alias("holdout_auc"),
        F.avg("accuracy").alias("holdout_accuracy"))
    evaluated = (_evaluation(spark, base_dir).distinct()
                 .withColumn("model_tag", model_tag_from_path(F.col("model_path")))
                 .groupBy("sweep_id", "model_tag")
                 .agg(F.avg("auc").alias("full_auc"), F.avg("accuracy").alias("full_accuracy")))
    both = trained.join(evaluated, ["sweep_id", "model_tag"], "left")
    return both.select("sweep_id", "model_tag", "algorithm", "holdout_auc", "holdout_accuracy", "full_auc",
                       "full_accuracy", (F.col("full_auc") - F.col("holdout_auc")).alias("auc_gap"),
                       (F.col("full_accuracy") - F.col("holdout_accuracy")).alias("accuracy_gap"))


def sweep_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sweep: tags trained and evaluated, whether the full default grid ran, and its time span."""
    train = _training(spark, base_dir)
    evals = _evaluation(spark, base_dir).withColumn("model_tag", model_tag_from_path(F.col("model_path")))
    trained_tags = train.groupBy("sweep_id", "model_tag").agg(F.min("logged_at").alias("t0"),
                                                              F.max("logged_at").alias("t1"))
    eval_tags = evals.groupBy("sweep_id", "model_tag").agg(F.min("logged_at").alias("e0"),
                                                           F.max("logged_at").alias("e1"))
    eval_span = evals.groupBy("sweep_id").agg(F.min("logged_at").alias("e0"), F.max("logged_at").alias("e1"))
    joined = trained_tags.join(eval_tags.select("sweep_id", "model_tag", F.lit(True).alias("evaluated")),
                               ["sweep_id", "model_tag"], "left")
    per_sweep = joined.groupBy("sweep_id").agg(
        F.count(F.lit(1)).alias("n_trained"), F.count_if(F.col("evaluated").isNotNull()).alias("n_evaluated"),
        F.count_if(F.col("model_tag").isin(DEFAULT_TAGS)).alias("__n_default"),
        F.min("t0").alias("t0"), F.max("t1").alias("t1"))
    out = per_sweep.join(eval_span, "sweep_id", "left")
    return out.select(
        "sweep_id", "n_trained", "n_evaluated", (F.col("n_trained") - F.col("n_evaluated")).alias("n_unevaluated"),
        (F.col("__n_default") == F.lit(len(DEFAULT_TAGS))).alias("default_grid"),
        F.least("t0", "e0").alias("first_logged_at"), F.greatest("t1", "e1").alias("last_logged_at"))


# ----------------------------------------------------------------------------
# Current-state tables


def newest_first() -> list:
    """Ordering of log rows: greater logged_at wins, then greater sweep_id."""
    return [F.col("logged_at"), F.col("sweep_id")]


def _merged(spark: SparkSession, output_dir: str, merge: Callable, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the table kept at ``output_dir`` and return its new version.

    Rows merged before change nothing when they come again, so a run may be repeated.
    """
    store = versions.Versions(spark, output_dir)
    before = store.current()
    merged = merge(spark.read.parquet(before) if before else None, updates)
    return spark.read.parquet(store.replace(lambda folder: tables.write_table(merged, folder)))


def merge_latest_runs(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge training-log rows into a one-row-per-tag table; the newest logged row wins
    (ties: greater sweep_id)."""
    both = updates if current is None else current.select(*updates.columns).unionByName(updates)
    return state.latest_per_key(both, "model_tag", newest_first())


def latest_run_per_tag(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Table of the most recent training row per model tag; runs with the same ``output_dir`` merge into one."""
    out = output_dir or workspace.run_dir(spark, "latest_run_per_tag")
    return _merged(spark, out, merge_latest_runs, _training(spark, base_dir)).select(
        "model_tag", "sweep_id", "algorithm", "num_trees", "max_iter", "reg_param", "auc", "accuracy", "logged_at")


def merge_latest_evaluations(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge evaluation-log rows into a one-row-per-tag table; the newest logged row wins."""
    tagged = updates.withColumn("model_tag", model_tag_from_path(F.col("model_path")))
    both = tagged if current is None else current.select(*tagged.columns).unionByName(tagged)
    return state.latest_per_key(both, "model_tag", newest_first())


def evaluation_log_latest_per_tag(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Table of the most recent evaluation row per model tag; runs with the same ``output_dir`` merge into one."""
    out = output_dir or workspace.run_dir(spark, "evaluation_log_latest_per_tag")
    return _merged(spark, out, merge_latest_evaluations, _evaluation(spark, base_dir)).select(
        "model_tag", "sweep_id", "algorithm", "model_path", "auc", "accuracy", "logged_at")


# ----------------------------------------------------------------------------
# Text export


def _metric_text(c) -> F.Column:
    """Four decimals, rounded half up; an empty field for NULL (format_string would print 'null')."""
    return F.when(c.isNotNull(), F.format_string("%.4f", F.round(c, 4))).otherwise(F.lit(""))


def training_log_lines(log: DataFrame) -> DataFrame:
    """Log rows as comma-separated text lines numbered in (logged_at, sweep_id, model_tag) order.

    Integers in plain decimal, reg_param as Spark's shortest double text (0.0,
    0.1), auc and accuracy rounded to four decimals, empty fields for NULL.
    """
    fields = [F.col("algorithm"), F.col("num_trees").cast("string"), F.col("max_iter").cast("string"),
              F.col("reg_param").cast("string"), _metric_text(F.col("auc")), _metric_text(F.col("accuracy")),
              F.col("model_tag")]
    line = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    keyed = log.select("logged_at", "sweep_id", "model_tag", line.alias("line"))
    numbered = ordering.global_row_number(keyed, [F.col("logged_at"), F.col("sweep_id"), F.col("model_tag")],
                                          "line_no")
    return numbered.select(F.col("line_no").cast("bigint"), "line")


def export_training_log(log: DataFrame, path: str) -> DataFrame:
    """Write the log as delimited text with its header line first; returns the numbered lines."""
    lines = training_log_lines(log)
    header = log.sparkSession.createDataFrame([(0, TRAINING_LOG_HEADER)], "line_no bigint, line string")
    header.unionByName(lines).orderBy("line_no").select("line").write.mode("overwrite").text(path)
    return lines


def training_log_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training log exported as text the way the original log file looked."""
    out = workspace.run_dir(spark, "training_log_export")
    return export_training_log(_training(spark, base_dir), out)


def tag_promotion_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags worth deploying: per algorithm, those of the latest sweep that clearly beat the best tag so far.

    The best tag so far has the greatest mean AUC over the earlier sweeps, of which it needs two;
    a candidate must exceed that mean by more than its sample deviation between sweeps.
    """
    runs = _training(spark, base_dir).distinct().filter(F.col("auc").isNotNull() & ~F.isnan("auc"))
    last = runs.groupBy("algorithm").agg(
        F.max(F.struct("logged_at", "sweep_id"))["sweep_id"].alias("latest"))
    by_sweep = runs.groupBy("algorithm", "model_tag", "sweep_id").agg(F.avg("auc").alias("auc")).join(last, "algorithm")
    earlier = by_sweep.filter("sweep_id <> latest").groupBy("algorithm", "model_tag").agg(
        F.avg("auc").alias("mean"), F.stddev_samp("auc").alias("spread"), F.count("auc").alias("n")).filter("n >= 2")
    # the greatest mean, then the first tag by name
    best = earlier.groupBy("algorithm").agg(F.min(F.struct(
        (-F.col("mean")).alias("below"), F.col("model_tag").alias("best_tag"), F.col("mean").alias("best_mean_auc"),
        F.col("spread").alias("best_spread"))).alias("b"))
    newest = by_sweep.filter("sweep_id = latest").join(best.select("algorithm", "b.*"), "algorithm")
    return newest.filter("model_tag <> best_tag and auc > best_mean_auc + best_spread").select(
        "algorithm", "model_tag", "sweep_id", "auc", "best_tag", "best_mean_auc", "best_spread")
