"""Order-dependent operators that stay distributed: running sums and row numbering.

A window ordered over a whole group (or over the whole table) would send every
row of that group to one task.  These operators split the order into ranges
first, compute the order-dependent part inside each range in parallel, and add
small per-range offsets afterwards, so no task holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyforge.sources.workspace import ensure_checkpoint_dir

def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where a plan would otherwise recompute the same intermediate table from
    the raw input several times; it also cuts the lineage, so a lost executor
    re-reads the checkpoint instead of re-running the upstream stages.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def deal_evenly(df: DataFrame, rows: int, rows_per_task: int = 20_000) -> DataFrame:
    """Spread the ``rows`` rows of ``df`` evenly over the cores, for tables that are read in many passes.

    Input files rarely fill all cores evenly: a single file may keep only one core busy, and with one file
    more than there are cores, every pass waits for the last one.  Tasks get at least ``rows_per_task`` rows, so small tables
    stay as they are.  Rows are sorted within their partition, since seeded sampling depends on their order
    and a shuffle delivers them in any.
    """
    count = min(df.sparkSession.sparkContext.defaultParallelism, rows // rows_per_task)
    return df.repartition(count).sortWithinPartitions(*df.columns) if count > 1 else df


def running_sums(df: DataFrame, by: list[str], order: str, values: list[str], descending: bool = False,
                 ranges: int | None = None) -> DataFrame:
    """Inclusive running totals of ``values`` along ``order`` within each ``by`` group.

    ``df`` must hold one row per (group, order value) - aggregate first - so that
    ties are already merged.  For every row the output adds ``cum_<v>``, the sum of
    ``v`` over rows of the group whose order value comes at or before this one
    (``descending`` reverses the direction), and ``total_<v>``, the group's sum.

    Rows are dealt into ``ranges`` of similar size by group and order value (by
    default one per shuffle partition), so a large group spreads over many tasks,
    and written once, so that both passes see the same ranges.  Each range's sums
    become the offsets of the later ranges of its group, and a window adds up the
    rows within a range.
    """
    key = F.col(order) * F.lit(-1.0) if descending else F.col(order).cast("double")
    count = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("__k", key).repartitionByRange(count, *by, "__k").withColumn("__range", F.spark_partition_id())
    dealt = materialize(dealt)
    sums = dealt.groupBy(*by, "__range").agg(*[F.sum(v).alias(f"__s_{v}") for v in values])
    # one element per range of the group, not per row
    of_group = sums.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("__range", *[f"__s_{v}" for v in values]))).alias("__all"))

    def added(ranges_: Column, value: str) -> Column:
        return F.aggregate(ranges_, F.lit(0).cast(sums.schema[f"__s_{value}"].dataType), lambda n, r: n + r[f"__s_{value}"])

    offsets = of_group.select(*by, "__all", F.posexplode("__all").alias("__at", "__one")).select(
        *by, F.col("__one.__range").alias("__range"),
        *[added(F.slice("__all", F.lit(1), F.col("__at")), v).alias(f"__o_{v}") for v in values],
        *[added(F.col("__all"), v).alias(f"total_{v}") for v in values])
    inside = Window.partitionBy(*by, "__range").orderBy("__k").rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.join(offsets, [*by, "__range"]).select(
        "*", *[(F.col(f"__o_{v}") + F.sum(v).over(inside)).alias(f"cum_{v}") for v in values])
    return summed.drop("__k", "__range", *[f"__o_{v}" for v in values])


def global_row_number(df: DataFrame, order: list, output: str = "row_no") -> DataFrame:
    """Number all rows 1..n in the given order without funnelling them through one task.

    The table is range-partitioned and sorted by ``order`` and checkpointed to the
    shared folder, so both passes below see the same partitions; per-partition
    row counts (one row per partition) become offsets, and each row's number is
    its offset plus its position inside its partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    with_pos = sorted_df.select("*", F.spark_partition_id().alias("__p"),
                                F.monotonically_increasing_id().alias("__m"))
    counts = with_pos.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"), F.min("__m").alias("__first"))
    w = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    numbered = with_pos.join(F.broadcast(offsets), "__p")
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns],
                           (F.col("__off") + F.col("__m") - F.col("__first") + F.lit(1)).alias(output))
