"""Continuous jobs run over the stored tables as streams of landed files.

Each function runs its streaming job over everything available and returns the
job's output table as it stands afterwards.  Output and checkpoint go to
``output_dir``, by default a fresh folder under the shared one.  Running the job
again with the same folder picks up only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyforge.sources import tables, workspace
from skyforge.streaming import jobs


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return tables.stream_table(spark, base_dir, name)


def streaming_model_accuracy(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily accuracy per model, maintained as scored rows arrive."""
    out = output_dir or workspace.run_dir(spark, "streaming_model_accuracy")
    jobs.start_model_accuracy(_stream(spark, base_dir, "predictions"), f"{out}/result", f"{out}/checkpoint")
    return jobs.with_accuracy(spark.read.parquet(f"{out}/result"))


def streaming_model_auc(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Exact AUC per model, maintained as scored rows arrive."""
    out = output_dir or workspace.run_dir(spark, "streaming_model_auc")
    jobs.start_model_auc(_stream(spark, base_dir, "predictions"), f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")


def streaming_missing_profile(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-column missing counts of the catalogue, kept current as rows arrive."""
    out = output_dir or workspace.run_dir(spark, "streaming_missing_profile")
    jobs.start_missing_profile(_stream(spark, base_dir, "sky_objects"), f"{out}/result", f"{out}/checkpoint")
    return jobs.missing_long(spark.read.parquet(f"{out}/result"))


def streaming_daily_class_counts(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows and distinct objects per observation day and normalised class, late rows included."""
    out = output_dir or workspace.run_dir(spark, "streaming_daily_class_counts")
    jobs.start_daily_class_partials(_stream(spark, base_dir, "sky_objects"), f"{out}/partials", f"{out}/checkpoint")
    return jobs.combine_class_day(spark.read.parquet(f"{out}/partials"))


def streaming_clean_label(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean, labelled, unscaled catalogue rows appended to a modelling table as they arrive."""
    out = output_dir or workspace.run_dir(spark, "streaming_clean_label")
    jobs.start_clean_label(_stream(spark, base_dir, "sky_objects"), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def incremental_catalog_ingest(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw catalogue rows ingested continuously into a duplicate-free append-only table."""
    out = output_dir or workspace.run_dir(spark, "incremental_catalog_ingest")
    jobs.start_incremental_ingest(_stream(spark, base_dir, "sky_objects"), f"{out}/table", f"{out}/checkpoint")
    return jobs.read_ingested(spark, f"{out}/table")
