"""As-of join: each row meets the latest row of the same key that is not later than itself.

A window over a key would send every row of a hot key to one task, and a join of all pairs grows with
its square.  Here both sides are laid out in order of key and time, cut into even ranges, and the
latest value is carried forward inside each range; what a range leaves over is handed to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyforge.functions.columns import col
from skyforge.operators.ordering import materialize


def asof_join(left: DataFrame, right: DataFrame, by: str, left_at: str, right_at: str,
              ranges: int | None = None) -> DataFrame:
    """``left`` with the columns of the latest row of ``right`` that has the same ``by`` and is not later.

    ``right_at`` is kept; rows of ``right`` that share key and time compete by their other columns in order,
    the greatest winning (NULL lowest, NaN highest, text by bytes).  The added columns are NULL where no
    row qualifies, and where the key or the time of the left row is NULL.  Every left row stays.  Names
    of added columns must not occur in ``left``.
    """
    values = [c for c in right.columns if c not in (by, right_at)]
    known = right.filter(col(by).isNotNull() & col(right_at).isNotNull()).select(
        col(by).alias("key"), col(right_at).alias("at"), F.struct(col(right_at), *[col(c) for c in values]).alias("value"))
    asked = left.select(col(by).alias("key"), col(left_at).alias("at"), F.lit(None).cast(known.schema["value"].dataType).alias("value"))
    # one row per key and time: repeated rows of either side are merged before the shuffle
    times = known.unionByName(asked.filter("key is not null and at is not null")).groupBy("key", "at").agg(
        F.max("value").alias("value"))
    count = ranges or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(times.repartitionByRange(count, "key", "at").withColumn("range", F.spark_partition_id()))

    # only a key that lies in several ranges is carried over, so there are fewer of these than ranges
    split = dealt.groupBy("key").agg(F.min("range").alias("first"), F.max("range").alias("last")).filter("first < last")
    latest = dealt.filter("value is not null").join(F.broadcast(split), "key").groupBy("key", "range").agg(
        F.max_by("value", "at").alias("latest"))
    passed = split.select("key", F.explode(F.sequence("first", "last")).alias("range")).join(latest, ["key", "range"], "left")
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    passed = passed.select("key", "range", F.last("latest", ignorenulls=True).over(before).alias("carried"))

    so_far = Window.partitionBy("range", "key").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = dealt.withColumn("value", F.last("value", ignorenulls=True).over(so_far)).join(
        F.broadcast(passed), ["key", "range"], "left").select(
        F.col("key").alias("__key"), F.col("at").alias("__at"), F.coalesce("value", "carried").alias("__value"))
    joined = left.join(filled, (col(by) == F.col("__key")) & (col(left_at) == F.col("__at")), "left")
    return joined.select(*[col(c) for c in left.columns], *[F.col("__value")[c].alias(c) for c in (right_at, *values)])
