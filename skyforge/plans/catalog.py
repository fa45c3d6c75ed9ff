"""Catalogue jobs: profiling, cleaning, labelling, feature preparation and reports.

Each public function with the signature ``(spark, base_dir)`` reads the tables
under ``base_dir`` and returns the result as a DataFrame; the building blocks it
uses take and return DataFrames and are reusable on any catalogue-shaped table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge import catalog
from skyforge.functions.columns import binary_label as label_expr
from skyforge.functions.columns import equals_sentinel, micros_between, strip_unicode, utc_day
from skyforge.operators import cleaning, features, profiling, state
from skyforge.sources import tables, versions, workspace

PRUNE_THRESHOLD = 0.9
PRUNE_THRESHOLDS = [0.8, 0.85, 0.9, 0.95, 0.99]
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "sky_objects")


# ----------------------------------------------------------------------------
# Projections, filters, label


def numeric_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric columns of the raw catalogue, in their original order, values unchanged."""
    return cleaning.select_numeric(_raw(spark, base_dir))


def drop_missing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modelling-projection rows with no NULL and no NaN; infinity and -999 are kept."""
    proj = cleaning.modelling_projection(_raw(spark, base_dir))
    return cleaning.drop_missing(proj)


def drop_sentinel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete rows that also carry no -999 in the id or the nine features."""
    complete = drop_missing_rows(spark, base_dir)
    return cleaning.drop_sentinel(complete, catalog.SENTINEL, catalog.SENTINEL_COLUMNS)


def binary_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row as (obj_id, loaded_at, label); only exact 'galaxy' is 0.0."""
    raw = _raw(spark, base_dir).select("obj_id", "loaded_at", "type")
    return cleaning.binary_label(raw)


def type_variants_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw class spelling with its row count, its label and a normalised form."""
    raw = _raw(spark, base_dir)
    counts = raw.groupBy(F.col("type").alias("type_raw")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "type_raw", "n_rows",
        F.when(F.col("type_raw").isNotNull(), label_expr(F.col("type_raw"), catalog.NEGATIVE_CLASS)).alias("label"),
        F.lower(strip_unicode(F.col("type_raw"))).alias("type_normalised"))


# ----------------------------------------------------------------------------
# Profiles and summaries


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """(column_name, n_missing) for every raw column: NULL, or NaN in float columns."""
    return profiling.missing_profile(_raw(spark, base_dir))


def sentinel_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """(column_name, n_sentinel) for every numeric raw column."""
    return profiling.sentinel_profile(_raw(spark, base_dir), catalog.SENTINEL)


def table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and column count of the clean modelling projection."""
    return profiling.summarize(cleaning.clean_catalog(_raw(spark, base_dir)))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five clean rows ordered by obj_id, loaded_at, ra, numbered 1-5."""
    clean = cleaning.clean_catalog(_raw(spark, base_dir), extra=["loaded_at"])
    return profiling.preview(clean, ["obj_id", "loaded_at", "ra"], 5)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered feature pair over the clean rows (81 rows)."""
    clean = cleaning.clean_catalog(_raw(spark, base_dir))
    return profiling.correlation_matrix(clean, catalog.FEATURES)


def prune_correlated_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: largest |corr| with an earlier feature and whether pruning at 0.9 drops it."""
    return profiling.prune_decisions(correlation_matrix(spark, base_dir), PRUNE_THRESHOLD)


def prune_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pruning decisions at several thresholds from one correlation pass."""
    corr = correlation_matrix(spark, base_dir)
    decided = profiling.prune_decisions(corr, PRUNE_THRESHOLD).select("feature", "position", "max_abs_corr")
    grid = decided.select("*", F.explode(F.array(*[F.lit(t) for t in PRUNE_THRESHOLDS])).alias("threshold"))
    out = grid.select("threshold", "feature", "position",
                      F.coalesce(F.col("max_abs_corr") > F.col("threshold"), F.lit(False)).alias("dropped"))
    kept = out.groupBy("threshold").agg(F.count_if(~F.col("dropped")).cast("int").alias("n_kept"))
    return out.join(kept, "threshold")


def feature_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each feature over the clean rows."""
    clean = cleaning.clean_catalog(_raw(spark, base_dir))
    return profiling.feature_stats(clean, catalog.FEATURES)


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1/25/50/75/99th percentiles of each clean feature (rank error <= 1e-4 n)."""
    clean = cleaning.clean_catalog(_raw(spark, base_dir))
    return profiling.approx_quantiles(clean, catalog.FEATURES, QUANTILES)


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at each stage of preprocessing, computed in one pass over the raw table."""
    raw = _raw(spark, base_dir)
    proj = cleaning.modelling_projection(raw)
    complete = cleaning.complete_rows(proj, catalog.MODEL_COLUMNS)
    clean = complete & cleaning.no_sentinel(proj, catalog.SENTINEL, catalog.SENTINEL_COLUMNS)
    negative = F.coalesce(F.col("type") == F.lit(catalog.NEGATIVE_CLASS), F.lit(False))
    one = proj.agg(F.count(F.lit(1)).alias("raw"), F.count_if(complete).alias("after_missing"),
                   F.count_if(clean).alias("after_sentinel"), F.count_if(clean & negative).alias("label_0"),
                   F.count_if(clean & ~negative).alias("label_1"))
    stages = ["raw", "after_missing", "after_sentinel", "label_0", "label_1"]
    entries = [F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(s).alias("n"))
               for i, s in enumerate(stages)]
    entries.append(F.struct(F.lit("columns").alias("stage"), F.lit(6).alias("stage_order"),
                            F.lit(len(catalog.MODEL_COLUMNS)).cast("bigint").alias("n")))
    return one.select(F.inline(F.array(*entries)))


def missing_profile_by_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL, NaN and sentinel counts of each measure per survey field, with field quality.

    Aggregated per field first (partial aggregation absorbs the hot field), then
    joined to the small field dimension, then unpivoted.
    """
    raw = _raw(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, m in enumerate(catalog.MEASURES):
        aggs += [F.count_if(F.col(m).isNull()).alias(f"nl{i}"), F.count_if(F.isnan(m)).alias(f"nn{i}"),
                 F.count_if(equals_sentinel(m, catalog.SENTINEL)).alias(f"ns{i}")]
    per_field = raw.groupBy("field_id").agg(*aggs)
    entries = [F.struct(F.lit(m).alias("column_name"), F.col(f"nl{i}").alias("n_null"),
                        F.col(f"nn{i}").alias("n_nan"), F.col(f"ns{i}").alias("n_sentinel"))
               for i, m in enumerate(catalog.MEASURES)]
    long = per_field.select("field_id", "n_rows", F.inline(F.array(*entries)))
    fields = tables.read_table(spark, base_dir, "survey_fields").select("field_id", "quality")
    out = long.join(fields, "field_id", "left")
    return out.select("field_id", "column_name", "n_rows", "n_null", "n_nan", "n_sentinel",
                      ((F.col("n_null") + F.col("n_nan") + F.col("n_sentinel")) / F.col("n_rows")).alias("missing_share"),
                      "quality")


def class_balance_by_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of non-galaxy clean rows per survey field, with run, camcol and quality."""
    labelled = cleaning.labelled_catalog(_raw(spark, base_dir), extra=["field_id"])
    per_field = labelled.groupBy("field_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1.0).alias("n_positive"))
    fields = tables.read_table(spark, base_dir, "survey_fields").select("field_id", "run", "camcol", "quality")
    return per_field.join(fields, "field_id", "left").select(
        "field_id", "n_rows", "n_positive", (F.col("n_positive") / F.col("n_rows")).alias("positive_share"),
        "run", "camcol", "quality")


def approx_distinct_objects_by_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct object estimate (about 1% error) per field.

    The estimate is clamped to [1, n_rows]: a field cannot hold more distinct
    objects than rows.
    """
    raw = _raw(spark, base_dir)
    out = raw.groupBy("field_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("obj_id", 0.01).alias("approx_objects"))
    clamped = F.greatest(F.lit(1), F.least(F.col("approx_objects"), F.col("n_rows"))).cast("bigint")
    return out.withColumn("approx_objects", clamped)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per observation day: rows, rows loaded more than 24 hours late, and the worst delay."""
    raw = _raw(spark, base_dir).filter(F.col("obs_time").isNotNull())
    delay = micros_between(F.col("obs_time"), F.col("loaded_at"))
    day_us = 24 * 3600 * 1_000_000
    out = raw.groupBy(utc_day(F.col("obs_time"), raw.schema["obs_time"].dataType).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(delay > F.lit(day_us)).alias("n_late"),
        (F.max(delay) / F.lit(3600 * 1_000_000.0)).alias("max_delay_hours"))
    return out.select("day", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"),
                      "max_delay_hours")


# ----------------------------------------------------------------------------
# Duplicates, re-observations and the current-state table


def dedup_catalog_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct raw row (NULL = NULL, NaN = NaN) with its copy count."""
    return state.dedup_rows(_raw(spark, base_dir), "n_copies")


def reobservation_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """For objects with two or more distinct rows: observation span and r-band range."""
    distinct_rows = state.dedup_rows(_raw(spark, base_dir), None)
    r = F.col("r")
    r_ok = F.when(r.isNotNull() & ~F.isnan(r) & (r != F.lit(catalog.SENTINEL)), r)
    out = distinct_rows.groupBy("obj_id").agg(
        F.count(F.lit(1)).alias("n_observations"), F.min("obs_time").alias("first_obs_time"),
        F.max("obs_time").alias("last_obs_time"), F.min(r_ok).alias("r_min"), F.max(r_ok).alias("r_max"))
    return out.filter(F.col("n_observations") >= 2).withColumn("r_range", F.col("r_max") - F.col("r_min"))


def latest_observation_order() -> list:
    """Latest first: a known obs_time beats NULL, then greater obs_time, then greater loaded_at."""
    return [F.col("obs_time").isNotNull(), F.col("obs_time"), F.col("loaded_at")]


def latest_observations(raw: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge catalogue rows into a one-row-per-object table; the latest observation wins.

    Latest means greatest ``obs_time`` (NULL loses), then greatest ``loaded_at``;
    ``n_rows`` counts every row ever merged for the object.
    """
    return state.merge_latest(current, raw, "obj_id", latest_observation_order(), "n_rows")


def catalog_latest_observation(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert the raw catalogue into a table with one row per object, its latest observation.

    Later runs with the same ``output_dir`` take only rows loaded after the newest one of the run before, so
    that none counts twice: rows with one load time must arrive together.
    """
    store = versions.Versions(spark, output_dir or workspace.run_dir(spark, "catalog_latest_observation"))
    before = store.current()
    raw = _raw(spark, base_dir)
    current, new = None, raw
    if before and not (seen := spark.read.parquet(f"{before}/objects")).isEmpty():
        current = seen
        new = raw.filter(F.col("loaded_at") > spark.read.parquet(f"{before}/loaded").scalar())

    def write(folder: str) -> None:
        tables.write_table(latest_observations(new, current), f"{folder}/objects")
        tables.write_table(raw.agg(F.max("loaded_at").alias("loaded_at")), f"{folder}/loaded")

    return spark.read.parquet(f"{store.replace(write)}/objects")


# ----------------------------------------------------------------------------
# Features, scaling, splits


def assembled(raw: DataFrame) -> DataFrame:
    """Clean, labelled rows as (obj_id, features array of the nine doubles, label).

    A table that already has a ``features`` column is returned unchanged.
    """
    if "features" in raw.columns:
        return raw
    labelled = cleaning.labelled_catalog(raw)
    return features.assemble(labelled, catalog.FEATURES, "features", keep=["obj_id"]).select(
        "obj_id", "features", "label")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows with the nine unscaled features packed into one array, next to the label."""
    return assembled(_raw(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assembled rows scaled per position to mean 0 and sample deviation 1."""
    scaled, _ = features.standardize(assemble_features(spark, base_dir), width=len(catalog.FEATURES))
    return scaled.select("obj_id", "features", "label")


def keyed_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket and test flag of each distinct object id."""
    ids = _raw(spark, base_dir).select("obj_id").distinct()
    return features.with_keyed_split(ids)


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean labelled rows flagged test by a seeded draw (about 20%, seed 33)."""
    labelled = cleaning.labelled_catalog(_raw(spark, base_dir)).select("obj_id", "label")
    return features.with_random_split(labelled, 0.2, 33)


def standardize_train_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaling fitted on keyed-split training rows only, applied to every row."""
    flagged = features.with_keyed_split(assemble_features(spark, base_dir)).drop("bucket")
    scaled, _ = features.standardize(flagged, where=~F.col("is_test"), width=len(catalog.FEATURES))
    return scaled.select("obj_id", "is_test", "features", "label")


def keyed_split_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (split, label) of the clean catalogue, zero-filled, with the share in the split."""
    labelled = features.with_keyed_split(cleaning.labelled_catalog(_raw(spark, base_dir)))
    test = F.col("is_test")
    one = labelled.agg(*[F.count_if((test if s == "test" else ~test) & (F.col("label") == lab)).alias(f"{s}{int(lab)}")
                         for s in ("train", "test") for lab in (0.0, 1.0)])
    entries = []
    for s in ("train", "test"):
        total = F.col(f"{s}0") + F.col(f"{s}1")
        for lab in (0.0, 1.0):
            n = F.col(f"{s}{int(lab)}")
            entries.append(F.struct(F.lit(s).alias("split"), F.lit(lab).alias("label"), n.alias("n_rows"),
                                    F.try_divide(n, total).cast("double").alias("share")))
    return one.select(F.inline(F.array(*entries)))


def class_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each standardised feature per label: how far apart the classes sit."""
    scaled = standardize_features(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.avg(F.col("features")[i]).alias(f"m{i}")
                                                   for i in range(len(catalog.FEATURES))]
    per_label = scaled.groupBy("label").agg(*aggs)
    entries = [F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"m{i}").alias("mean_scaled"))
               for i, f in enumerate(catalog.FEATURES)]
    return per_label.select("label", "n_rows", F.inline(F.array(*entries))).select(
        "label", "feature", "position", "n_rows", "mean_scaled")


# ----------------------------------------------------------------------------
# The preprocessing job


@dataclass
class Preprocessed:
    """Outcome of :func:`preprocess`: the feature table and what the run reported."""

    features: DataFrame
    feature_names: list
    standardizer: features.Standardizer
    missing: DataFrame
    sentinels: DataFrame
    summary: DataFrame
    correlations: DataFrame | None = None
    pruning: DataFrame | None = None
    dropped: list = field(default_factory=list)
    path: str | None = None


def preprocess(raw: DataFrame, prune: bool = False, threshold: float = PRUNE_THRESHOLD,
               output_path: str | None = None, report_dir: str | None = None) -> Preprocessed:
    """Raw catalogue rows to a standardised (obj_id, features, label) table.

    Steps: missing and sentinel profiles of the raw rows (one shared scan),
    removal of incomplete then sentinel rows, the binary label, optionally
    correlation pruning, then standardisation over all clean rows.  With
    ``output_path`` the feature table is written there (replacing earlier
    output, feature order kept as column metadata) and returned from the
    written files; with ``report_dir`` the raw profiles, the clean-table summary,
    the correlations and pruning decisions (when
    pruning) and the fitted scaling statistics are written next to it as tables.
    The dropped feature names are returned in ``Preprocessed.dropped``.
    """
    miss, sent = profiling.raw_profiles(raw, catalog.SENTINEL)
    labelled = cleaning.labelled_catalog(raw)
    names = list(catalog.FEATURES)
    corr = decisions = None
    dropped: list = []
    scaler = None
    if prune:
        # one pass gives the correlations and, for the kept features, the scaling statistics
        stats = profiling.moments(labelled, names)
        corr = raw.sparkSession.createDataFrame(stats.correlations(), profiling.CORRELATION_SCHEMA)
        decisions = profiling.prune_decisions(corr, threshold).cache()
        dropped = [r["feature"] for r in decisions.filter("dropped").orderBy("position").collect()]
        kept = [i for i, n in enumerate(names) if n not in dropped]
        means, stddevs = stats.means(), stats.stddevs()
        scaler = features.Standardizer(tuple(means[i] for i in kept), tuple(stddevs[i] for i in kept), stats.n)
        names = [names[i] for i in kept]
    assembled_rows = features.assemble(labelled, names, "features", keep=["obj_id"]).select("obj_id", "features", "label")
    if scaler is None:
        scaled, scaler = features.standardize(assembled_rows, width=len(names))
    else:
        scaled = scaler.transform(assembled_rows)
    # the clean rows were counted when the scaling was fitted
    summary = raw.sparkSession.createDataFrame([(scaler.n, len(cleaning.clean_catalog(raw).columns))],
                                               "n_rows bigint, n_columns int")
    if report_dir:
        tables.write_table(miss, f"{report_dir}/missing_profile")
        tables.write_table(sent, f"{report_dir}/sentinel_profile")
        tables.write_table(summary, f"{report_dir}/summary")
        if corr is not None:
            tables.write_table(corr, f"{report_dir}/correlation_matrix")
            tables.write_table(decisions, f"{report_dir}/pruning")
        tables.write_table(scaler.to_frame(raw.sparkSession, names), f"{report_dir}/scaler")
    if output_path:
        tables.write_features(scaled, output_path, names, scaler.as_metadata())
        scaled = raw.sparkSession.read.parquet(output_path)
    return Preprocessed(scaled, names, scaler, miss, sent, summary, corr, decisions, dropped, output_path)


def _preprocess_job(spark: SparkSession, base_dir: str, prune: bool, job: str, output_dir: str | None) -> DataFrame:
    out = output_dir or workspace.run_dir(spark, job)
    result = preprocess(_raw(spark, base_dir), prune=prune, output_path=f"{out}/features", report_dir=f"{out}/report")
    return result.features


def preprocess_catalog(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Standardised nine-feature table with binary label, written under the shared folder."""
    return _preprocess_job(spark, base_dir, False, "preprocess_catalog", output_dir)


def preprocess_delimited_files(spark: SparkSession, path: str, output_dir: str | None = None, sep: str = ";",
                               prune: bool = False) -> DataFrame:
    """Delimited catalogue files with a header line, straight to a standardised feature table with a binary label.

    Columns are found by name, and others are ignored; an empty field is a missing value, also as the class.
    A file whose header differs from the first one's is an error.  The same report tables as for
    :func:`preprocess_catalog` are written next to the features.
    """
    names = spark.read.option("header", True).option("sep", sep).csv(path).columns
    absent = [c for c in catalog.MODEL_COLUMNS if c not in names]
    if absent:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    kinds = {catalog.ID: "bigint", catalog.CLASS: "string"} | dict.fromkeys(catalog.FEATURES, "double")
    schema = ", ".join(f"`{name}` {kinds.get(name, 'string')}" for name in names)
    raw = tables.read_delimited(spark, path, sep, schema).select(*catalog.MODEL_COLUMNS)
    out = output_dir or workspace.run_dir(spark, "preprocess_delimited_files")
    return preprocess(raw, prune=prune, output_path=f"{out}/features", report_dir=f"{out}/report").features


def preprocess_catalog_pruned(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """As :func:`preprocess_catalog`, after dropping features correlated above 0.9 with an earlier one."""
    return _preprocess_job(spark, base_dir, True, "preprocess_catalog_pruned", output_dir)


def feature_mutual_information(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bits of information each pair of features shares over the clean rows, in ten bins each."""
    return profiling.mutual_information(cleaning.clean_catalog(_raw(spark, base_dir)), catalog.FEATURES)


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC month of observation and feature: clean rows, mean and sample deviation, to spot
    shifts in the photometry before a model is retrained."""
    raw = _raw(spark, base_dir)
    clean = cleaning.clean_catalog(raw, extra=["obs_time"]).filter(F.col("obs_time").isNotNull())
    month = F.date_format(utc_day(F.col("obs_time"), raw.schema["obs_time"].dataType), "yyyy-MM")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(catalog.FEATURES):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_samp(f).alias(f"s{i}")]
    per_month = clean.groupBy(month.alias("month")).agg(*aggs)
    entries = [F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("stddev")) for i, f in enumerate(catalog.FEATURES)]
    return per_month.select("month", F.col("n").alias("n_rows"), F.inline(F.array(*entries))).select(
        "month", "feature", "position", "n_rows", "mean", "stddev")



def reobservation_class_flips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects whose normalised class differs between their distinct observations.

    Per object with at least two normalised classes (NULL classes left out):
    distinct rows, number of classes, the class at the earliest observation
    (ties: the smaller class text) and at the latest (ties: the larger), and
    those two times.  One grouped aggregate, combined map-side per object.
    """
    normalised = F.lower(strip_unicode(F.col("type")))
    rows = (state.dedup_rows(_raw(spark, base_dir), None)
            .select("obj_id", "obs_time", normalised.alias("class"))
            .filter(F.col("class").isNotNull()))
    timed = F.when(F.col("obs_time").isNotNull(), F.struct("obs_time", "class"))
    per_obj = rows.groupBy("obj_id").agg(
        F.count(F.lit(1)).alias("n_observations"), F.count_distinct("class").alias("n_classes"),
        F.min(timed).alias("first"), F.max(timed).alias("last"))
    return per_obj.filter(F.col("n_classes") >= 2).select(
        "obj_id", "n_observations", "n_classes", F.col("first.class").alias("first_class"),
        F.col("last.class").alias("last_class"), F.col("first.obs_time").alias("first_obs_time"),
        F.col("last.obs_time").alias("last_obs_time"))


def field_seeing_vs_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per survey field: seeing and quality next to the share of photometric values that are
    missing (NULL or NaN) or the sentinel, over the seven measures - bad weather versus pipeline faults."""
    raw = _raw(spark, base_dir)
    bad = sum((F.when(F.col(m).isNull() | F.isnan(m) | (F.col(m) == F.lit(catalog.SENTINEL)), 1).otherwise(0)
               for m in catalog.MEASURES), F.lit(0))
    per_field = raw.groupBy("field_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(bad).alias("n_bad_values"))
    fields = tables.read_table(spark, base_dir, "survey_fields").select("field_id", "seeing_arcsec", "quality")
    share = F.col("n_bad_values") / (F.col("n_rows") * F.lit(len(catalog.MEASURES)))
    return per_field.join(fields, "field_id", "left").select(
        "field_id", "seeing_arcsec", "quality", "n_rows", "n_bad_values", share.alias("bad_value_share"))
