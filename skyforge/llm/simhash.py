"""Near-duplicate documents by 64-bit similarity fingerprints.

Two documents are linked when their fingerprints differ in few bits; a group is
everything that links connect.  Close pairs are found without comparing all:

* A fingerprint is cut into 32 segments of two bits, and each segment keeps only
  the number of its set bits.  The Manhattan distance of two such count vectors is
  never above the number of differing bits.
* The vectors are dealt into seven blocks.  Counts that differ by four in total can
  touch four blocks at most, so close vectors agree in at least three.  Each choice
  of three blocks is a grid whose cells hold equal counts, and a range join looks
  for partners within a cell.
* A pair stays if the Manhattan distance allows it and the differing bits confirm it.

Cells crowded by one large group of near copies would emit its pairs squared.
Their fingerprints take another exact way: two fingerprints within four bits of each
other have a common neighbour within two bits of both, so each meets the others at
its neighbours, a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyforge.llm.graph import connected_components
from skyforge.llm.staging import map_arrow, staged, table

LOW = 0x5555555555555555
BLOCKS = 7
MAX_DISTANCE = 4
#: Fingerprints in one grid cell from which its members meet at their neighbours instead.
CROWD = 2000


def fingerprint(text: str, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of a text's word shingles, as a signed 64-bit number."""
    import xxhash

    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    digest = xxhash.xxh64_intdigest
    ends = starts[min(shingle, len(words)):]
    ones, total = np.zeros(64, np.int64), len(ends)
    for first in range(0, total, 1 << 16):  # long texts in bounded steps
        last = first + (1 << 16)
        hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts[first:last], ends[first:last])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``row`` (all columns of ``docs``) and the ``fingerprint`` of each row's text."""
    schema = docs.select(F.struct("*").alias("row")).schema.add("fingerprint", T.LongType())

    def compute(batches):
        for batch in batches:
            values = [fingerprint(x.as_py() or "", shingle) for x in batch.column(0).field(text)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["row", "fingerprint"])

    return map_arrow(docs.select(F.struct("*").alias("row")), compute, schema)


def _ones_per_segment(bits: Column) -> Column:
    """Set bits of each two-bit segment, written in that segment."""
    shifted = F.shiftrightunsigned(bits, 1)
    both = F.shiftleft(bits.bitwiseAND(shifted).bitwiseAND(F.lit(LOW)), 1)
    return both.bitwiseOR(bits.bitwiseXOR(shifted).bitwiseAND(F.lit(LOW)))


def _manhattan(a: Column, b: Column) -> Column:
    """Sum of the differences of two vectors of segment counts."""
    x = a.bitwiseXOR(b)  # per segment: 01 or 11 for a difference of one, 10 for two
    odd, high = x.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(LOW))
    return F.bit_count(odd) + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(odd)))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _block_masks() -> list[int]:
    segments = np.array_split(np.arange(32), BLOCKS)
    return [_signed(sum(3 << (2 * int(s)) for s in block)) for block in segments]


def _neighbours(bits: Column, radius: int) -> Column:
    flips = [_signed(sum(1 << i for i in chosen)) for r in range(radius + 1) for chosen in combinations(range(64), r)]
    return F.transform(F.lit(np.array(flips, np.int64)), lambda flip: bits.bitwiseXOR(flip))


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct ``fingerprint`` values within ``distance`` (at most 4) bits.

    Outside crowded cells every such pair is returned once; inside, enough pairs to connect the same groups.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MAX_DISTANCE}")
    masks = _block_masks()
    grids = [(sum(1 << k for k in chosen), reduce(int.__or__, (masks[k] for k in chosen)))
             for chosen in combinations(range(BLOCKS), BLOCKS - MAX_DISTANCE)]
    counts = prints.select("fingerprint", _ones_per_segment(F.col("fingerprint")).alias("ones"))
    cells = counts.select("fingerprint", "ones", F.explode(F.array(*[
        F.struct(F.lit(grid).alias("grid"), F.col("ones").bitwiseAND(F.lit(mask)).alias("cell"))
        for grid, mask in grids])).alias("at")).select("fingerprint", "ones", "at.grid", "at.cell")
    crowded = staged(cells.groupBy("grid", "cell").count().filter(F.col("count") > crowd).drop("count"), "crowded_cells")

    sparse = cells.join(crowded, ["grid", "cell"], "left_anti")
    a, b = sparse.alias("a"), sparse.alias("b")
    changed = F.col("a.ones").bitwiseXOR(F.col("b.ones"))
    agree = reduce(Column.bitwiseOR, [F.when(changed.bitwiseAND(F.lit(mask)) == 0, F.lit(1 << k)).otherwise(F.lit(0))
                                      for k, mask in enumerate(masks)])
    lowest, rest = F.lit(0), agree  # the first grid in which both lie in one cell reports the pair
    for _ in range(BLOCKS - MAX_DISTANCE):
        bit = rest.bitwiseAND(-rest)
        lowest, rest = lowest.bitwiseOR(bit), rest.bitwiseXOR(bit)
    # Spark sizes exploded rows by the file they come from, and would send millions of them to all machines
    near = a.join(b.hint("merge"), (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (_manhattan(F.col("a.ones"), F.col("b.ones")) <= distance)
                  & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance)
                  & (F.col("a.grid") == lowest)
                  ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    dense = cells.join(crowded, ["grid", "cell"], "left_semi").select("fingerprint").distinct()
    # an odd distance leaves one side a step shorter than the other
    far, short = (distance + 1) // 2, distance // 2
    at_far = dense.select("fingerprint", F.explode(_neighbours(F.col("fingerprint"), far)).alias("at"))
    at_short = dense.select("fingerprint", F.explode(_neighbours(F.col("fingerprint"), short)).alias("at"))
    first = at_short.groupBy("at").agg(F.min("fingerprint").alias("first"))
    meeting = at_far.join(first.hint("merge"), "at").filter("fingerprint <> first").select(
        F.least("fingerprint", "first").alias("a"), F.greatest("fingerprint", "first").alias("b")).distinct()
    return near.unionByName(meeting)


def components(prints: DataFrame, distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """``fingerprint, root`` for every fingerprint with a partner; fingerprints of a group share the root."""
    return connected_components(close_pairs(prints, distance, crowd)).select(
        F.col("node").alias("fingerprint"), "root")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Group of every document: ``key, fingerprint`` (16 hex digits) and ``component_id``, the group's smallest key.

    One row per input row.  Words are split at ASCII white space with A-Z lowered;
    texts with fewer words than a shingle hash whole, and NULL, empty and blank texts
    have fingerprint zero and are linked like any other.  Rows with equal texts share
    a group; a group whose keys are all NULL has a NULL id.  Other columns are ignored.
    """
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = staged(with_fingerprints(narrow, "text", shingle).select("row.key", "fingerprint"), "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("key").alias("first"))
    named = _named_groups(groups, distance)
    return marked.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _named_groups(groups: DataFrame, distance: int) -> DataFrame:
    """``fingerprint, component_id, kept_print`` from distinct fingerprints with their smallest keys.

    ``kept_print`` is the fingerprint under which the component's smallest key lies.
    """
    linked = components(groups, distance)
    rooted = groups.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    best = rooted.groupBy("root").agg(
        F.min(F.struct(F.col("first").isNull().alias("none"), "first", "fingerprint")).alias("best"))
    return staged(rooted.join(best, "root").select("fingerprint", F.col("best.first").alias("component_id"),
                                                   F.col("best.fingerprint").alias("kept_print")), "near_duplicates")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                       distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest key stays, with all its columns.

    Should that row occur several times, one copy stays; of a group with only NULL keys, one row.
    """
    marked = staged(with_fingerprints(docs, text, shingle), "fingerprinted_documents")
    field = F.col("row").getField(key)
    groups = marked.groupBy("fingerprint").agg(F.min(field).alias("first"))
    kept = _named_groups(groups, distance).filter("fingerprint = kept_print").select("kept_print", "component_id")
    rows = marked.join(kept, (F.col("fingerprint") == F.col("kept_print")) & field.eqNullSafe(F.col("component_id")))
    copies = Window.partitionBy("kept_print", "component_id").orderBy(F.lit(0))
    return rows.withColumn("copy", F.row_number().over(copies)).filter("copy = 1").select("row.*")


def document_near_duplicates(spark, base_dir: str) -> DataFrame:
    """Groups of near-identical ``documents``, so that training sees each text once."""
    return near_duplicates(table(spark, base_dir, "documents"))
