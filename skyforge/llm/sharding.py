"""Deals documents into equal shards along a Hilbert curve through their metadata.

The curve visits a grid of quantised metadata (language, source, length ...) so that
neighbours on it are neighbours in all dimensions.  Files cut from runs of the curve
therefore cover narrow ranges of every dimension at once, and a reader that filters by
any of them skips most files by their statistics.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from skyforge.llm.staging import table
from skyforge.sources.workspace import run_dir

#: Grid cells of all dimensions together, as a power of two: the cell table always fits the session and a broadcast.
GRID_BITS = 12


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place on the Hilbert curve of a point whose coordinates have ``bits`` bits each."""
    axes, n = list(point), len(point)
    # undo the turns and mirrorings of the sub-cubes, from the coarsest down
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for i in range(n):
            if axes[i] & bit:
                axes[0] ^= lower
            else:
                swap = (axes[0] ^ axes[i]) & lower
                axes[0] ^= swap
                axes[i] ^= swap
    # interleave from the top; each digit is a Gray code of the path through its sub-cubes
    place, running = 0, 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            running ^= axis >> level & 1
            place = place << 1 | running
    return place


def _scale(df: DataFrame, column: str) -> Column:
    """A number that orders like the column: itself, or the first six bytes of other values as text."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.NumericType):
        return F.col(column).cast("double")
    head = F.rpad(F.hex(F.encode(F.substring(F.col(column).cast("string"), 1, 6), "UTF-8")), 12, "0")
    return F.conv(head, 16, 10).cast("double")


def write_shards(docs: DataFrame, folder: str, dimensions: list[str], shards: int = 16,
                 key: str = "doc_id") -> DataFrame:
    """Write ``docs`` into ``shards`` folders whose row counts differ by one at most; returns the written table.

    Its rows have ``row`` (all columns of ``docs``), ``shard``, ``run`` (a stretch of the curve,
    one file each) and ``slot``, the place in the shard, counted from 0 without gaps.  Numeric
    dimensions are cut at their quantiles, others by the quantiles of their first bytes; NULLs
    come first.  Ties and repeated rows are ordered arbitrarily but keep a place each.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, GRID_BITS // len(dimensions))
    scales = [_scale(docs, d) for d in dimensions]
    fractions = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = docs.agg(*[F.percentile_approx(s, fractions, 10_000).alias(f"d{i}") for i, s in enumerate(scales)]).first()
    coordinates = [F.coalesce(F.size(F.filter(F.lit(sorted(set(found or [0.0]))), lambda c, s=s: c <= s)), F.lit(0))
                   for s, found in zip(scales, cuts)]
    cell = F.lit(0)
    for coordinate in coordinates:
        cell = F.shiftleft(cell, bits).bitwiseOR(F.greatest(F.lit(0), coordinate))
    placed = docs.select(F.struct("*").alias("row"), cell.alias("cell"))

    # a crowded cell is dealt into pieces by key, so that no task holds more than its share
    in_cells = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    total = sum(in_cells.values())
    share = max(1, total // (4 * parts))
    mask = (1 << bits) - 1
    point = lambda c: tuple(c >> bits * i & mask for i in reversed(range(len(dimensions))))
    order = sorted(in_cells, key=lambda c: hilbert_index(point(c), bits))
    cells = spark.createDataFrame([(c, at, -(-in_cells[c] // share)) for at, c in enumerate(order)],
                                  "cell int, at int, pieces int")
    placed = placed.join(F.broadcast(cells), "cell").withColumn(
        "piece", F.pmod(F.xxhash64(F.col("row").getField(key)), F.col("pieces")).cast("int"))
    counts = sorted((r["at"], r["piece"], r["count"]) for r in placed.groupBy("at", "piece").count().collect())
    starts = [0, *accumulate(n for _, _, n in counts)]
    pieces = spark.createDataFrame([(at, piece, start, start // share)
                                    for (at, piece, _), start in zip(counts, starts)],
                                   "at int, piece int, start bigint, run bigint")
    within = Window.partitionBy("run", "at", "piece").orderBy(F.col("row").getField(key))
    position = F.col("start") + F.row_number().over(within) - 1
    ranked = (placed.join(F.broadcast(pieces), ["at", "piece"]).repartition(parts, "run")
              .withColumn("position", position)
              .withColumn("shard", F.expr(f"position * {shards} div {max(1, total)}").cast("int"))
              .withColumn("slot", F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}")))
    out = ranked.select("row", "slot", "shard", "run").sortWithinPartitions("shard", "run", "slot")
    out.write.partitionBy("shard", "run").parquet(folder)
    return spark.read.schema(out.schema).parquet(folder)


def sharded_documents(spark, base_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of equal row counts, ordered by language, source and length."""
    written = write_shards(table(spark, base_dir, "documents"), run_dir(spark, "document_shards"),
                           ["lang", "source", "n_chars"])
    text = F.coalesce("row.text", F.lit(""))
    return written.select("row.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
