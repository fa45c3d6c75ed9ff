"""Append-only logs of training and evaluation runs, kept as Parquet tables.

The logs have fixed, typed schemas - the same as the stored run-log tables the
log reports read - so a job's own log can be analysed by those reports.  Rows
are appended, never deduplicated; metrics are stored at full precision and only
rounded when exported as text.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

TRAINING_LOG_SCHEMA = ("sweep_id bigint, algorithm string, num_trees int, max_iter int, reg_param double, "
                       "auc double, accuracy double, model_tag string, logged_at timestamp_ntz")
EVALUATION_LOG_SCHEMA = ("sweep_id bigint, algorithm string, model_path string, auc double, accuracy double, "
                         "logged_at timestamp_ntz")


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


def training_row(sweep_id, algorithm, num_trees, max_iter, reg_param, auc, accuracy, model_tag) -> tuple:
    return (sweep_id, algorithm, int(num_trees), int(max_iter), float(reg_param),
            None if auc is None else float(auc), None if accuracy is None else float(accuracy), model_tag, _now())


def evaluation_row(sweep_id, algorithm, model_path, auc, accuracy) -> tuple:
    return (sweep_id, algorithm, model_path, None if auc is None else float(auc),
            None if accuracy is None else float(accuracy), _now())


def append_training_log(spark: SparkSession, rows: list[tuple], path: str) -> DataFrame:
    """Append training rows (see :func:`training_row`) to the log at ``path``."""
    df = spark.createDataFrame(rows, TRAINING_LOG_SCHEMA)
    df.write.mode("append").parquet(path)
    return df


def append_evaluation_log(spark: SparkSession, rows: list[tuple], path: str) -> DataFrame:
    """Append evaluation rows (see :func:`evaluation_row`) to the log at ``path``."""
    df = spark.createDataFrame(rows, EVALUATION_LOG_SCHEMA)
    df.write.mode("append").parquet(path)
    return df
