"""Current-state tables: exact de-duplication and latest-row-per-key merges.

Both are grouped aggregates rather than windows, so Spark combines rows inside
each map task before the shuffle: a key (or a group of identical rows) holding a
large share of the table is reduced to one partial row per task instead of
arriving whole at a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyforge.functions.columns import col


def dedup_rows(df: DataFrame, count_col: str | None = "n_copies") -> DataFrame:
    """One row per distinct row of ``df``, with the number of identical input rows.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    keys = [col(c) for c in df.columns]
    if count_col is None:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).drop("__n")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def latest_per_key(df: DataFrame, key: str, order: list[Column], count_col: str | None = None,
                   weight: Column | None = None) -> DataFrame:
    """For each ``key`` keep the row that is greatest under ``order`` (compared left to right).

    ``order`` entries are column expressions; put ``F.col(c).isNotNull()`` before
    a nullable ordering column to make NULL lose.  Rows still tied are ranked by
    their remaining columns in table order (greater wins, NULL loses), so the
    chosen row never depends on the order rows arrive in.  With ``count_col``
    the output also carries the sum of ``weight`` (default 1 per row) for the
    key, so that merging a current table with new rows keeps row counts exact.
    """
    cols = [c for c in df.columns if c != key and c != count_col]
    value = F.struct(*[col(c) for c in cols])
    rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], value.alias("rest"))
    aggs = [F.max_by(value, rank).alias("__row")]
    if count_col:
        aggs.append(F.sum(weight if weight is not None else F.lit(1)).cast("bigint").alias(count_col))
    out = df.groupBy(col(key)).agg(*aggs)
    tail = [count_col] if count_col else []
    return out.select(col(key), *[F.col(f"__row.`{c}`").alias(c) for c in cols], *tail)


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str, order: list[Column],
                 count_col: str = "n_rows") -> DataFrame:
    """Upsert ``updates`` into a current-state table keyed by ``key``.

    ``current`` has the columns of ``updates`` plus ``count_col``; the result
    holds, per key, the greatest row of both under ``order`` and the total
    number of rows ever seen for the key.  The result does not depend on the
    order in which updates arrive.
    """
    incoming = updates.withColumn(count_col, F.lit(1).cast("bigint"))
    both = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_per_key(both, key, order, count_col=count_col, weight=F.col(count_col))
