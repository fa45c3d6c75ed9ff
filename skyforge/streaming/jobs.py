"""Continuous jobs on Structured Streaming.

Each job reads newly landed files of a table as a stream and keeps its output
current.  Progress lives in a checkpoint folder, so a stopped job restarts where
it left off: committed micro-batches are never re-read, and a batch that was
interrupted is re-run with the same input.  The sinks are chosen so such a
re-run cannot double-count:

* running aggregates keep their state in Spark's state store and rewrite a
  small result table in full each batch (complete mode);
* appends go through the file sink's commit log, or through an anti-join
  against what is already written;
* distinct counts are kept as per-batch partial aggregates written under the
  batch id (rewriting a batch replaces its own output) and combined on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyforge import catalog
from skyforge.functions.columns import binary_label, missing, strip_unicode, utc_day
from skyforge.operators import cleaning, metrics
from skyforge.sources.tables import path_exists


def run_available(writer, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and, with ``once``, process all available input and stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ----------------------------------------------------------------------------
# Running aggregates (state store, complete mode)


def daily_model_accuracy(scores: DataFrame) -> DataFrame:
    """Per (model_tag, UTC day of scored_at): rows and correct rows; valid for batch or stream input."""
    day = utc_day(F.col("scored_at"), scores.schema["scored_at"].dataType)
    correct = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    return scores.groupBy("model_tag", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(correct).alias("n_correct"))


def with_accuracy(counts: DataFrame) -> DataFrame:
    return counts.withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def missing_counts(rows: DataFrame) -> DataFrame:
    """One row of per-column missing counts (NULL, or NaN in float columns); batch or stream."""
    return rows.agg(*[F.count_if(missing(rows, c)).alias(c) for c in rows.columns])


def missing_long(counts_row: DataFrame) -> DataFrame:
    """The one-row missing counts as (column_name, n_missing) rows."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("n_missing"))
               for c in counts_row.columns]
    return counts_row.select(F.inline(F.array(*entries)))


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_model_accuracy(scores_stream: DataFrame, result_path: str, checkpoint: str, once: bool = True):
    """Keep per-model daily accuracy counts current at ``result_path``."""
    writer = (daily_model_accuracy(scores_stream).writeStream.outputMode("complete")
              .foreachBatch(_overwrite_each_batch(result_path)))
    return run_available(writer, checkpoint, once)


def start_missing_profile(rows_stream: DataFrame, result_path: str, checkpoint: str, once: bool = True):
    """Keep the per-column missing counts of a growing table current at ``result_path``."""
    writer = (missing_counts(rows_stream).writeStream.outputMode("complete")
              .foreachBatch(_overwrite_each_batch(result_path)))
    return run_available(writer, checkpoint, once)


def start_model_auc(scores_stream: DataFrame, result_path: str, checkpoint: str, once: bool = True):
    """Keep each model's exact AUC current at ``result_path``.

    The state is the number of positives and negatives at each distinct score, so it grows with the
    scores a model gives and not with its rows, and any order of arrival gives the same figures.
    """
    def write(counts: DataFrame, batch_id: int) -> None:
        metrics.auc_of_counts(counts, ["model_tag"]).write.mode("overwrite").parquet(result_path)

    counts = metrics.score_counts(scores_stream, ["model_tag"])
    return run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, once)


# ----------------------------------------------------------------------------
# Distinct counts from per-batch partial aggregates


def normalised_class(col) -> F.Column:
    """Class text in lower case without surrounding white space (NULL stays NULL)."""
    return F.lower(strip_unicode(col))


def class_day_partials(rows: DataFrame) -> DataFrame:
    """(day, class, obj_id, n) for rows with an observation time: the mergeable partial state."""
    day = utc_day(F.col("obs_time"), rows.schema["obs_time"].dataType)
    return (rows.filter(F.col("obs_time").isNotNull())
                .groupBy(day.alias("day"), normalised_class(F.col("type")).alias("class"), "obj_id")
                .agg(F.count(F.lit(1)).alias("n")))


def combine_class_day(partials: DataFrame) -> DataFrame:
    """Final (day, class, n_rows, n_distinct_objects) from any set of partials."""
    return partials.groupBy("day", "class").agg(F.sum("n").alias("n_rows"),
                                                 F.count_distinct("obj_id").alias("n_distinct_objects"))


def compact_partials(spark: SparkSession, partials_path: str, output_path: str) -> DataFrame:
    """Re-aggregate all per-batch partials into one (day, class, obj_id, n) table at ``output_path``.

    The partials are additive, so the compacted table gives exactly the same
    final counts; a long-running job can point its readers at the compacted
    table plus the batches written after it.
    """
    merged = (spark.read.parquet(partials_path).groupBy("day", "class", "obj_id")
              .agg(F.sum("n").alias("n")))
    merged.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def start_daily_class_partials(rows_stream: DataFrame, partials_path: str, checkpoint: str, once: bool = True):
    """Write each micro-batch's partial aggregates under its batch id (idempotent on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        class_day_partials(batch).write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}")
    return run_available(rows_stream.writeStream.foreachBatch(write), checkpoint, once)


# ----------------------------------------------------------------------------
# Appends


def clean_labelled_rows(rows: DataFrame) -> DataFrame:
    """Clean catalogue rows as (obj_id, unscaled features array, label, loaded_at); batch or stream."""
    clean = cleaning.clean_catalog(rows, extra=["loaded_at"])
    feats = F.array(*[F.col(c).cast("double") for c in catalog.FEATURES]).alias("features")
    return clean.select("obj_id", feats, binary_label(F.col("type"), catalog.NEGATIVE_CLASS).alias("label"),
                        "loaded_at")


def start_clean_label(rows_stream: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    """Append clean, labelled rows to a Parquet table through the exactly-once file sink."""
    writer = (clean_labelled_rows(rows_stream).writeStream.format("parquet").outputMode("append")
              .option("path", table_path))
    return run_available(writer, checkpoint, once)


# Partition column of the ingested table: the UTC month of loaded_at.
LOAD_MONTH = "load_month"


def append_new_rows(batch: DataFrame, table_path: str) -> None:
    """Append the rows of ``batch`` not already in the table, each distinct row once.

    Rows equal in every column (NULL = NULL, NaN = NaN) are written once.
    Identical rows share their ``loaded_at``, so a batch is compared only with
    stored rows whose ``loaded_at`` lies in the batch's own range: the table is
    partitioned by load month and written sorted by ``loaded_at``, so that
    filter prunes partitions and skips Parquet row groups by their statistics,
    and a micro-batch reads back only the few stored rows near its own arrival
    times.  Replaying a batch after a failure writes nothing twice.
    """
    spark = batch.sparkSession
    cols = batch.columns
    month = F.date_format(utc_day(F.col("loaded_at"), batch.schema["loaded_at"].dataType), "yyyy-MM")
    fresh = batch.dropDuplicates().withColumn(LOAD_MONTH, month).persist()
    if path_exists(spark, table_path):
        span = fresh.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi"),
                         F.collect_set(LOAD_MONTH).alias("months")).first()
        existing = (spark.read.parquet(table_path)
                    .filter(F.col(LOAD_MONTH).cast("string").isin(list(span["months"] or [])))
                    .filter(F.col("loaded_at").between(span["lo"], span["hi"])))
        cond = [fresh[c].eqNullSafe(existing[c]) for c in cols]
        deduped = fresh.join(existing, cond, "left_anti")
    else:
        deduped = fresh
    (deduped.repartitionByRange(LOAD_MONTH, "loaded_at").sortWithinPartitions("loaded_at")
          .write.mode("append").partitionBy(LOAD_MONTH).parquet(table_path))
    fresh.unpersist()


def start_incremental_ingest(rows_stream: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    """Ingest a stream of raw rows into an append-only table without duplicates."""
    writer = rows_stream.writeStream.foreachBatch(lambda batch, _: append_new_rows(batch, table_path))
    return run_available(writer, checkpoint, once)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop(LOAD_MONTH)
