"""Readers and writers of the tables the jobs exchange.

Between stages everything is Parquet: columnar, so scans read only the columns a
plan needs and receive its pushed-down filters.  Delimited text is read only at
the edge, with a declared schema whenever one is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of newly landed files.

    The schema is taken from the table once and declared to the stream, as file
    streams require.  A single-file table is addressed through a one-file glob,
    which the file stream source accepts where it rejects a plain file path.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_stored_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` as (path, modification_time, length, content), one row per file.

    This is Spark's ``binaryFile`` source, listed and read in parallel; the
    columns match the stored-image table, so the image jobs accept either.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", F.col("modificationTime").alias("modification_time"), "length",
                                    "content")


def read_delimited(spark: SparkSession, path: str, sep: str = ";", schema: T.StructType | str | None = None) -> DataFrame:
    """Read delimited text with a header line.

    With a schema nothing is inferred and the scan is a single pass; a file whose header does not
    name its columns in order is an error.  Without a schema Spark first reads all files to infer
    column types, as a first look at new data.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=()) -> str:
    """Write ``df`` as Parquet, replacing earlier output by default; returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_features(df: DataFrame, path: str, feature_names: list[str], scaling: dict | None = None) -> str:
    """Write a feature table, replacing earlier output, and record the feature order.

    The order of the values inside ``features``, and how they were scaled, are kept as column
    metadata, so a reader of the table knows which position holds which measure.
    """
    meta = {"feature_names": list(feature_names), **(scaling or {})}
    out = df.withMetadata("features", meta) if "features" in df.columns else df
    return write_table(out, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table written by :func:`write_features`."""
    return spark.read.parquet(path)


def feature_names_of(df: DataFrame) -> list[str] | None:
    """Feature order recorded by :func:`write_features`, if any."""
    if "features" not in df.columns:
        return None
    return df.schema["features"].metadata.get("feature_names")


def _byte_at(data: F.Column, position: int) -> F.Column:
    """Unsigned value of the byte at 1-based ``position`` of a binary column."""
    return F.conv(F.hex(F.substring(data, position, 1)), 16, 10).cast("int")


def decode_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode image files on disk with Spark's image source, entirely in the JVM.

    Rows (path, height, width, channels, blue, green, red, error) like the
    table-based decoder: channels as stored (1 gray, 3 colour, 4 with alpha),
    the top-left pixel after conversion to three-channel BGR (gray repeated,
    alpha dropped), and an error for files the source cannot decode.  Spark's
    file sources skip zero-byte files, so those get no row here; decode the
    stored-file table instead when every file must be reported.
    """
    images = (spark.read.format("image").option("dropInvalid", False)
              .option("recursiveFileLookup", "true").load(path))
    img = F.col("image")
    ok = img.height > 0
    data = img.data
    gray = img.nChannels == 1
    blue = _byte_at(data, 1)
    green = F.when(gray, blue).otherwise(_byte_at(data, 2))
    red = F.when(gray, blue).otherwise(_byte_at(data, 3))
    return images.select(
        img.origin.alias("path"),
        F.when(ok, img.height).alias("height"), F.when(ok, img.width).alias("width"),
        F.when(ok, img.nChannels).alias("channels"),
        F.when(ok, blue).alias("blue"), F.when(ok, green).alias("green"), F.when(ok, red).alias("red"),
        F.when(~ok, F.lit("not a decodable image")).alias("error"))
