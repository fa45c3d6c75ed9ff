"""Image jobs over the request log and the stored image files.

A request names an image by its body; the jobs resolve it to a stored file,
decode and annotate it, and answer with a status for every distinct request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyforge.functions.columns import utc_day
from skyforge.operators import images
from skyforge.sources import tables, workspace


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "image_requests")


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "image_files")


def image_request_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request id with its number of delivered copies."""
    return images.dedup_requests(_requests(spark, base_dir), count_col="n_copies").select(
        "request_id", "received_at", "body", "source", "n_copies")


def load_image_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct request resolved to a stored file's bytes, or flagged why it cannot be served."""
    return images.load_images(_requests(spark, base_dir), _files(spark, base_dir))


def hot_image_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most requested normalised locations (distinct requests; ties by location)."""
    located = images.request_locations(images.dedup_requests(_requests(spark, base_dir)))
    counts = (located.filter(F.col("location").isNotNull() & (F.col("location") != ""))
                     .groupBy("location").agg(F.count(F.lit(1)).alias("n_requests")))
    order = [F.col("n_requests").desc(), F.col("location").asc()]
    top = counts.orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "location", "n_requests")


def decode_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored file decoded to 3-channel BGR (size, source channels, top-left pixel) or an error."""
    return images.decode_images(_files(spark, base_dir))


def detect_faces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frontal faces (scale 1.1, 5 neighbours) in every stored image: boxes and counts."""
    return images.detect_faces(_files(spark, base_dir), 1.1, 5)


def annotate_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored image with faces outlined in green, as one-line Base64 PNG."""
    return images.annotate(_files(spark, base_dir), 1.1, 5)


def image_base64_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored file's bytes as one unbroken line of Base64."""
    return images.base64_export(_files(spark, base_dir))


def annotate_image_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status, face count and annotated Base64 PNG for every distinct request, written as a table."""
    out = workspace.run_dir(spark, "annotate_image_requests")
    answered = images.annotate_requests(_requests(spark, base_dir), _files(spark, base_dir))
    tables.write_table(answered, out)
    return spark.read.parquet(out)


def request_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per received day and response status.

    The status needs only whether each referenced file decodes, so this job
    decodes files (once per referenced path) without running the detector.
    """
    located = images.located_requests(_requests(spark, base_dir))
    decoded = images.decode_images(images.referenced_files(_files(spark, base_dir), located))
    statuses = images.request_statuses(located, decoded.select("path", "error"))
    day = utc_day(F.col("received_at"), located.schema["received_at"].dataType)
    return statuses.groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("n_requests"))
