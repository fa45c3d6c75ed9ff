"""Joins that stay balanced when a few keys carry a large share of the rows.

A hash join sends all rows of one key to one task.  :func:`skew_aware_join`
finds the heavy keys of the large (left) side first - keys with more rows than an
even share of one task, so there are fewer of them than tasks and that list can be
broadcast - then deals each heavy key's left rows over as many sub-keys as they
fill tasks and copies the matching right rows once per sub-key.  Other keys join as
usual.  Every left row meets exactly one copy of its right rows, so the result
equals the plain join.  Left rows with a NULL key (which match nothing) are spread
the same way instead of piling into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_keys(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_task`` rows, and the number of ``parts`` of that size they fill."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
              .filter(F.col("__n") > rows_per_task)
              .select(F.col(key).alias("__hot_key"), F.ceil(F.col("__n") / rows_per_task).cast("int").alias("__parts")))


def skew_aware_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left",
                    rows_per_task: int | None = None, salt_source: str | None = None) -> DataFrame:
    """``left.join(right, left[left_key] == right[right_key], how)`` with heavy keys salted.

    ``how`` is 'inner' or 'left'.  ``rows_per_task`` defaults to an even share of the
    left rows per shuffle partition.  ``salt_source`` names a left column (for example
    a request id) that spreads a heavy key's rows; by default a hash of all left
    columns is used.  The right side's key column is kept.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_aware_join supports inner and left joins")
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = rows_per_task or max(1, -(-left.count() // tasks))
    hot = F.broadcast(heavy_keys(left, left_key, share))
    spread = F.xxhash64(F.col(salt_source)) if salt_source else F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    parts = F.when(F.col(left_key).isNull(), F.lit(tasks)).otherwise(F.coalesce("__parts", F.lit(1)))
    salted_left = (left.join(hot, F.col(left_key) == F.col("__hot_key"), "left")
                       .withColumn("__salt", F.pmod(spread, parts).cast("int")).drop("__hot_key", "__parts"))
    copies = F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)
    salted_right = (right.join(hot, F.col(right_key) == F.col("__hot_key"), "left")
                         .withColumn("__salt", F.explode(copies)).drop("__hot_key", "__parts"))
    cond = (salted_left[left_key] == salted_right[right_key]) & (salted_left["__salt"] == salted_right["__salt"])
    joined = salted_left.join(salted_right, cond, how)
    return joined.drop(salted_left["__salt"]).drop(salted_right["__salt"])
