"""Classifiers in daily use: one that copes with gaps, and one that is replaced only by a better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge import catalog
from skyforge.functions.columns import equals_sentinel, missing
from skyforge.operators import cleaning, features, ingest, metrics, models
from skyforge.plans import catalog as catalog_jobs
from skyforge.plans import training
from skyforge.plans.landed import score_measures
from skyforge.sources import runlogs, tables, versions, workspace

# ----------------------------------------------------------------------------
# Rows with missing measures

GAP_TREES = 50


def _with_gaps(rows: DataFrame) -> DataFrame:
    """Every kind of missing measure as NULL, and their number as ``n_missing``."""
    gaps = {name: missing(rows, name) | equals_sentinel(name, catalog.SENTINEL) for name in catalog.FEATURES}
    count = sum((gap.cast("int") for gap in gaps.values()), F.lit(0))
    return rows.withColumn("n_missing", count).withColumns(
        {name: F.when(~gap, F.col(name).cast("double")) for name, gap in gaps.items()})


def bridge_gaps(rows: DataFrame, preparation: features.Preparation) -> DataFrame:
    """Features of rows with NULL measures: the scaled measures, the mean standing in for a gap, then one flag for each gap."""
    scaled = preparation.apply(rows)
    known = F.transform("features", lambda x: F.coalesce(x, F.lit(0.0)))
    flags = F.array(*[F.col(name).isNull().cast("double") for name in preparation.names])
    return scaled.withColumn("features", F.concat(known, flags))


def classify_whole_catalog(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """A class for every catalogue row, also for those with missing measures; the model and the scores are kept."""
    out = output_dir or workspace.run_dir(spark, "classify_whole_catalog")
    raw = tables.read_table(spark, base_dir, "sky_objects").select("obj_id", *catalog.FEATURES, "type")
    tables.write_table(cleaning.binary_label(_with_gaps(raw), keep_class=True), f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    names = catalog.FEATURES
    train = features.with_keyed_split(rows).filter("not is_test and type is not null")
    scaling = features.fit_standardizer(features.assemble(train.select(*names), names), width=len(names))
    preparation = features.Preparation(tuple(names), scaling)
    model = models.fit(bridge_gaps(train, preparation).select("features", "label"), "rf", num_trees=GAP_TREES)
    models.save_model(model, f"{out}/models/whole_catalog", preparation)
    scored = models.positive_score(models.predict(model, bridge_gaps(rows, preparation)))
    tables.write_table(scored.select("obj_id", "n_missing", "score", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0).alias("prediction")),
                       f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


# ----------------------------------------------------------------------------
# Retraining

#: McNemar's statistic above which two models differ at the 5% level.
SIGNIFICANT = 3.841


def retrain_and_promote(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Retrain the 20-tree forest with newly landed objects, and deploy it only if it is better beyond chance.

    The deployed model lies in ``<output_dir>/deployed``; the first run trains it on ``sky_objects`` alone.  Both models
    are judged on objects of either source that neither has trained on.  The training log gets a row either way.
    """
    out = output_dir or workspace.run_dir(spark, "retrain_and_promote")
    run = workspace.run_dir(spark, "retrain_and_promote_run")
    config = training.Config("rf", num_trees=20)
    deployed = versions.Versions(spark, f"{out}/deployed")
    if deployed.current() is None:
        split = training.prepared_split(spark, base_dir, f"{run}/first")
        first = models.fit(split.filter("not is_test").select("features", "label"), config.algo, **config.params())
        deployed.replace(lambda folder: models.save_model(first, f"{folder}/{config.tag}", features.Preparation.of(split)))

    accepted, _ = ingest.ingest(tables.read_table(spark, base_dir, "catalog_lines"), f"{run}/lines")
    stored = tables.read_table(spark, base_dir, "sky_objects")
    both = stored.select(*catalog.MODEL_COLUMNS).unionByName(accepted.select(*catalog.MODEL_COLUMNS))
    prepared = catalog_jobs.preprocess(both, prune=True, output_path=f"{run}/features")
    split = training.split_table(prepared.features)
    train = split.filter("not is_test").select("features", "label")
    candidate = f"{run}/models/{config.tag}"
    model = models.fit(train, config.algo, **config.params())
    models.save_model(model, candidate, features.Preparation.of(split))

    test = features.with_keyed_split(cleaning.labelled_catalog(both)).filter("is_test").drop("bucket", "is_test")
    names = {"deployed": f"{deployed.current()}/{config.tag}", "new": candidate}
    for name, path in names.items():
        test = score_measures(test, path, config.algo).withColumnsRenamed({"score": f"{name}_score", "prediction": f"{name}_prediction"})
    tables.write_table(test, f"{run}/test_scores")
    test = spark.read.parquet(f"{run}/test_scores")
    right = {name: F.col(f"{name}_prediction") == F.col("label") for name in names}
    counts = test.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(right["deployed"] & ~right["new"]).alias("deployed_only"),
                      F.count_if(right["new"] & ~right["deployed"]).alias("new_only"), F.count_if(right["new"]).alias("right")).first()
    aucs = {}
    for name in names:
        found = metrics.auc(test, score=f"{name}_score").first()
        aucs[name] = found["auc"] if found else None
    gain, differ = counts["new_only"] - counts["deployed_only"], counts["new_only"] + counts["deployed_only"]
    promoted = gain > 0 and gain * gain / differ > SIGNIFICANT
    if promoted:
        deployed.replace(lambda folder: models.save_model(model, f"{folder}/{config.tag}", features.Preparation.of(split)))
    accuracy = counts["right"] / counts["n_test"] if counts["n_test"] else None
    runlogs.append_training_log(spark, [runlogs.training_row(None, config.algo, config.num_trees, config.max_iter, config.reg_param,
                                                             aucs["new"], accuracy, config.tag)], f"{out}/training_log")
    return spark.createDataFrame(
        [(train.count(), counts["n_test"], aucs["deployed"], aucs["new"], counts["deployed_only"], counts["new_only"], promoted)],
        "n_train bigint, n_test bigint, deployed_auc double, new_auc double, deployed_only bigint, new_only bigint, promoted boolean")
