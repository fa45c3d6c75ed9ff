"""Mixing sources to target weights: how often each document enters a training mix.

A source gives whole passes over its documents, and then those whose hash lies below a
threshold.  The threshold comes from histograms of words by hash: find the bucket in which the
budget runs out, count again inside that bucket alone, and so on.  No document is sorted, and a
larger budget keeps every document that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyforge.llm.staging import staged, table
from skyforge.operators.ordering import global_row_number

#: Hashes have 63 bits; each histogram but the last tells buckets of this many more bits apart.
HASH_BITS = 63
BUCKET_BITS = 12
HISTOGRAMS = 3


def shared_budget(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Add ``target``: ``budget`` dealt over ``sources`` (``weight``, ``source_size``) by weight.

    No source gets more than ``most`` times its size; what it leaves is dealt again over the others
    until none is above.  Only sums over all sources reach the driver.
    """
    ceiling, level = F.col("source_size") * F.lit(float(most)), 0.0
    while True:
        full = ceiling <= F.col("weight") * F.lit(level)
        sums = sources.agg(F.sum(F.when(full, ceiling)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not sums["open"]:
            return sources.withColumn("target", ceiling)
        shared = (budget - (sums["used"] or 0.0)) / sums["open"]
        if shared <= level:
            return sources.withColumn("target", F.least(ceiling, F.col("weight") * F.lit(level)))
        level = shared


def thresholds(rows: DataFrame, budgets: DataFrame, group: str, size: str, hashed: str) -> DataFrame:
    """Where the ``left`` of each group in ``budgets`` runs out, walking ``rows`` by ``hashed``.

    Rows: ``group``, ``last_hash``, the size ``at_hash`` of the rows with that very hash, and what is
    ``left`` for them.  Each histogram has at most 4,096 buckets a group; the last one counts single
    hashes, inside a bucket that holds one of 16 million documents.
    """
    for step in range(1, HISTOGRAMS + 1):
        shift = HASH_BITS - BUCKET_BITS * step if step < HISTOGRAMS else 0
        bucket = F.shiftright(hashed, shift)
        inside = F.lit(True) if step == 1 else (
            F.shiftright(hashed, HASH_BITS - BUCKET_BITS * (step - 1)) == F.col("within"))
        counted = (rows.join(budgets.withColumnRenamed(group, "of"), (F.col(group).eqNullSafe(F.col("of"))) & inside)
                       .groupBy(group, "left", bucket.alias("bucket")).agg(F.sum(size).alias("held")))
        walk = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = counted.withColumn("before", F.sum("held").over(walk) - F.col("held"))
        budgets = staged(before.filter("before <= left and left < before + held").select(
            group, (F.col("left") - F.col("before")).alias("left"), F.col("bucket").alias("within"), "held"), "mix_thresholds")
    return budgets.select(group, F.col("within").alias("last_hash"), F.col("held").alias("at_hash"), "left")


def mixture(docs: DataFrame, size: Column, weights: tuple[float, ...], share: float = 1.5, most: float = 2.0,
            key: str = "doc_id", source: str = "source") -> DataFrame:
    """How much of every document a mix takes: ``key, size, source, source_size, target, taken``.

    Sources in text order, NULL last, take ``weights`` in turn, and together ``share`` times the size of
    all documents.  ``taken`` is the document's size times its whole passes, plus its size again if
    its hash lies below the threshold of its source; the one document at the threshold is cut, so the
    taken sizes of a source add up to its target, rounded.  Copies of a key share a hash, and
    the cut.  Empty documents take 0; a table without words has targets of 0.  The mix depends on keys,
    sources and sizes alone, so repeating it gives the same documents.  Other columns are ignored.
    """
    chosen = F.shiftrightunsigned(F.xxhash64(F.col(f"`{key}`")), 1)
    sized = staged(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"),
                               size.cast("bigint").alias("size"), chosen.alias("hashed")), "mix_sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(totals, [F.col("source").asc_nulls_last()])
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("row_no") - 1) % len(weights)).cast("int"))
    sources = ranked.select("source", "source_size", turn.alias("weight"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    goal = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(F.lit(0))
    planned = staged(shared_budget(sources, share * total, most).withColumn("passes", passes).select(
        "*", (goal - F.col("passes") * F.col("source_size")).alias("left")), "mix_targets")
    ends = thresholds(sized, planned.filter("source_size > 0").select("source", "left"), "source", "size", "hashed")
    plan = planned.drop("left", "weight").alias("p").join(ends.alias("e"), F.expr("p.source <=> e.source"), "left").select(
        F.col("p.source").alias("of"), "source_size", "target", "passes", "last_hash", "at_hash", "left")
    extra = (F.when(F.col("hashed") < F.col("last_hash"), F.col("size"))
              .when(F.col("hashed") == F.col("last_hash"), F.expr("cast(cast(size as decimal(19)) * left div at_hash as bigint)"))
              .otherwise(F.lit(0)))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "size", F.col("source").alias(source), "source_size", "target",
        (F.col("size") * F.col("passes") + extra).alias("taken"))


def n_words(text: str = "text") -> Column:
    """Words of a text, as ASCII white space separates them; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^ \t-\r]+")), F.lit(0))


def document_mixture(spark, base_dir: str) -> DataFrame:
    """The words each of ``documents`` gives to a mix half as large again as the corpus, no source taken more than twice."""
    return mixture(table(spark, base_dir, "documents"), n_words(), weights=(3, 1, 2))
