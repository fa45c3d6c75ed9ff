"""Ingest of landed catalogue files: typed rows, quarantined lines, per-file report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyforge import catalog
from skyforge.operators import cleaning, features, ingest, profiling
from skyforge.sources import tables, versions, workspace


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "catalog_lines")


def _ingested(spark: SparkSession, base_dir: str, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed and rejected lines, written as a new version of the tables kept at ``output_dir``."""
    made = []
    versions.Versions(spark, output_dir).replace(lambda out: made.append(ingest.ingest(_lines(spark, base_dir), f"{out}/lines")))
    return made[0]


def ingest_catalog_files(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed rows of every accepted line; rejected lines go to a quarantine table next to them.

    A later run with the same ``output_dir`` replaces both once it is complete.
    """
    return _ingested(spark, base_dir, output_dir or workspace.run_dir(spark, "ingest_catalog_files"))[0]


def catalog_quarantine(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every rejected landed line with the first rule it breaks, written next to the typed table.

    A later run with the same ``output_dir`` replaces both once it is complete.
    """
    return _ingested(spark, base_dir, output_dir or workspace.run_dir(spark, "catalog_quarantine"))[1]


def ingest_rejects_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: header, empty, accepted and rejected line counts."""
    return ingest.file_report(ingest.classify_lines(_lines(spark, base_dir)))


def preprocess_landed_catalog(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Landed text files straight to a standardised feature table with a binary label.

    Rejected lines, profiles of the accepted rows and the feature table are written next to each other.  A later
    run with the same ``output_dir`` replaces them together; if it fails, the earlier ones stay.
    """
    def write(out: str) -> None:
        accepted, _ = ingest.ingest(_lines(spark, base_dir), f"{out}/lines")
        for name, profile in zip(("missing", "sentinel"), profiling.raw_profiles(accepted)):
            tables.write_table(profile, f"{out}/report/{name}")
        place = ["file_name", "line_no", "obj_id"]
        labelled = cleaning.labelled_catalog(accepted, extra=place[:2])
        scaled, _ = features.standardize(features.assemble(labelled, catalog.FEATURES, keep=place))
        tables.write_table(scaled.select(*place, "features", "label"), f"{out}/features")

    store = versions.Versions(spark, output_dir or workspace.run_dir(spark, "preprocess_landed_catalog"))
    return spark.read.parquet(f"{store.replace(write)}/features")
